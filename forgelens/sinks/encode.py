"""Encoding rows as JSON text inside Spark.

Dates are written either as whole epoch seconds of the wall time (``utime``) or as
ISO 8601 wall times without zone (``iso``); NULL is always JSON ``null``, never
dropped; text keeps its non-ASCII characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelens.functions import epoch_seconds, iso_datetime

DATE_FORMATS = ("utime", "iso")


def _check_format(dateformat: str) -> None:
    if dateformat not in DATE_FORMATS:
        raise ValueError(f"unknown date format {dateformat!r}; use one of {DATE_FORMATS}")


def encoded_column(field: T.StructField, dateformat: str) -> Column:
    """One column ready for JSON: dates converted, everything else as it is."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        return epoch_seconds(c) if dateformat == "utime" else iso_datetime(c)
    if isinstance(field.dataType, T.DateType):
        day = c.cast("timestamp_ntz")
        return epoch_seconds(day) if dateformat == "utime" else c.cast("string")
    return c


def json_array(df: DataFrame, dateformat: str = "utime") -> Column:
    """The row as a compact JSON array in column order."""
    _check_format(dateformat)
    items = [encoded_column(f, dateformat).cast("variant") for f in df.schema.fields]
    return F.to_json(F.array(*items))


def json_object(df: DataFrame, dateformat: str = "iso") -> Column:
    """The row as a JSON object with every column, NULLs included."""
    _check_format(dateformat)
    fields = [encoded_column(f, dateformat).alias(f.name) for f in df.schema.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
