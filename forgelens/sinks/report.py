"""Report files in the names/values form.

A report file is one JSON object ``{"names": [column names], "values": [[row], ...]}``.
It is written in parallel as a folder of shards, one row a line: the first shard opens
the object and the last one closes it, so the shards joined in name order are one
object. No row passes through the driver, and a small table is a single shard.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelens.sinks.encode import json_array


SHARD_ROWS = 500_000


def write_names_values(df: DataFrame, path: str, dateformat: str = "utime",
                       order_by: Sequence[str | Column] | None = None,
                       shard_rows: int = SHARD_ROWS, rows: int | None = None) -> str:
    """Writes ``df`` as one names/values object under ``path`` (a new folder).

    With ``order_by`` the rows are in that order over all shards. A shard has about
    ``shard_rows`` rows. ``rows`` is the number of rows, counted if not given. The rows
    travel once, as columns: the end of the object is a row of its own that sorts last,
    and the first row of the first shard opens the object.
    """
    shards = max(1, -(-(df.count() if rows is None else rows) // shard_rows))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by or [F.xxhash64(*df.columns)]]
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *(c.alias(k) for c, k in zip(order, keys)), F.lit(False).alias("_end"))
    end = df.sparkSession.range(1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in keyed.schema.fields[:-1]), F.lit(True).alias("_end"))
    dealt = keyed.unionByName(end).repartitionByRange(shards, "_end", *keys).sortWithinPartitions("_end", *keys)
    placed = dealt.withColumn("_at", F.monotonically_increasing_id())
    head = json.dumps({"names": list(df.columns)}, ensure_ascii=False)[:-1] + ', "values": ['
    opening = F.when(F.col("_at") == 0, F.lit(f"{head}\n")).when(F.col("_end"), F.lit("")).otherwise(F.lit(","))
    value = F.when(F.col("_end"), F.lit("]}")).otherwise(json_array(df, dateformat))
    placed.select(F.concat(opening, value).alias("line")).write.mode("errorifexists").text(path)
    return path


def _value_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).filter(~F.col("value").startswith("{") & (F.col("value") != "]}"))


def count_names_values(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``rows``: the number of value rows of a report, counted line by line."""
    return _value_lines(spark, path).agg(F.count(F.lit(1)).alias("rows"))


def read_names_values(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a names/values report: ``names`` and one ``row`` of JSON values as text."""
    head = spark.read.text(path).filter(F.col("value").startswith("{")).first()[0]
    names = F.array(*[F.lit(name).cast("string") for name in json.loads(f"{head}]}}")["names"]])
    row = F.from_json(F.ltrim("value", F.lit(",")), "array<string>")
    return _value_lines(spark, path).select(names.alias("names"), row.alias("row"))


def restore_rows(rows: DataFrame, schema: T.StructType, dateformat: str = "utime") -> DataFrame:
    """Typed columns back from the text values of :func:`read_names_values`."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    out = []
    for i, field in enumerate(schema.fields):
        text = F.col("row")[i]
        if isinstance(field.dataType, T.TimestampNTZType):
            if dateformat == "utime":
                value = F.timestamp_add("SECOND", text.cast("long"), epoch)
            else:
                value = F.regexp_replace(text, "T", " ").cast("timestamp_ntz")
        elif isinstance(field.dataType, T.DateType):
            value = (F.timestamp_add("SECOND", text.cast("long"), epoch).cast("date")
                     if dateformat == "utime" else text.cast("date"))
        else:
            value = text.cast(field.dataType)
        out.append(value.alias(field.name))
    return rows.select(*out)
