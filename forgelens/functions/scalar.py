"""Column expressions shared by the datasets.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Times are ``TIMESTAMP_NTZ`` wall times; the helpers below never convert
them to zoned timestamps, because Spark's zoned conversions shift wall times that
fall into a daylight-saving gap of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_message(message: ColumnOrName, length: int = 30) -> Column:
    """Leading U+0020 spaces removed (tabs and line breaks kept), then the first
    ``length`` characters. NULL stays NULL."""
    return F.left(F.ltrim(_col(message)), F.lit(length))


def tz_hour(offset_seconds: ColumnOrName) -> Column:
    """Whole hours of an offset, truncated toward zero and wrapped into -12..11.

    +5:30 gives 5, -3:30 gives -3, +12 and -12 give -12, +13 gives -11.
    """
    s = _col(offset_seconds)
    whole = ((s - s % 3600) / 3600).cast("long")
    return (F.pmod(whole + 12, F.lit(24)) - 12).cast("long")


def to_utc(local: ColumnOrName, offset_seconds: ColumnOrName) -> Column:
    """UTC wall time: the local time minus its offset in seconds. NULL offset gives NULL."""
    return F.timestamp_add("SECOND", -_col(offset_seconds), _col(local))


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall time, independent of any zone."""
    t = _col(ts)
    day = F.unix_date(t.cast("date")).cast("long")
    return day * _SECONDS_PER_DAY + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall time, independent of any zone."""
    t = _col(ts)
    fraction = F.date_format(t, "SSSSSS").cast("long")
    return epoch_seconds(t) * _MICROS_PER_SECOND + fraction


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return _trunc_div(epoch_micros(end) - epoch_micros(start), _MICROS_PER_SECOND)


def _trunc_div(x: Column, d: int) -> Column:
    """Integer division truncated toward zero (the remainder takes the sign of ``x``)."""
    return ((x - x % d) / d).cast("long")


def days_open(opened: ColumnOrName, closed: ColumnOrName) -> Column:
    """Elapsed whole days, truncated toward zero, so it can be negative."""
    return F.date_part(F.lit("DAY"), _col(closed) - _col(opened)).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed hours as a double."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / (3600.0 * _MICROS_PER_SECOND)


def iso_datetime(ts: ColumnOrName) -> Column:
    """ISO 8601 wall time without zone: ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only
    when the fraction is not zero."""
    text = _col(ts).cast("string")
    base = F.regexp_replace(F.regexp_replace(text, r"\.\d+$", ""), " ", "T")
    fraction = F.regexp_extract(text, r"\.(\d+)$", 1)
    return F.when(
        fraction == "", base
    ).otherwise(F.concat(base, F.lit("."), F.rpad(fraction, 6, "0")))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month of a wall time, as a DATE."""
    return F.trunc(_col(ts).cast("date"), "MM")


def week_start(ts: ColumnOrName) -> Column:
    """The Monday on or before the date of a wall time, as a DATE."""
    day = _col(ts).cast("date")
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def author_label(name: ColumnOrName, org: ColumnOrName) -> Column:
    """``name (org)``; NULL when either part is NULL."""
    return F.concat(_col(name), F.lit(" ("), _col(org), F.lit(")"))


def index_name(dashboard: str, kind: str) -> str:
    """Search index of one community and source: lower-cased name plus ``-scm`` or ``-scr``."""
    return f"{dashboard.lower()}-{kind}"


# Predicates over review changes.


def is_opening(field: ColumnOrName = "field", old: ColumnOrName = "old_value",
               new: ColumnOrName = "new_value") -> Column:
    """An upload, or a status change to UPLOADED from patchset 1 read as a number."""
    f, o, n = _col(field), _col(old), _col(new)
    # The cast alone would also read type suffixes and hexadecimal text such as 1d or 0x1p0.
    first = o.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$") & (o.try_cast("double") == 1.0)
    return F.coalesce(
        (f == "Upload") | ((f == "status") & (n == "UPLOADED") & first), F.lit(False)
    )


def is_closing(field: ColumnOrName = "field", new: ColumnOrName = "new_value") -> Column:
    """A status change to MERGED or ABANDONED (exact case)."""
    f, n = _col(field), _col(new)
    return F.coalesce((f == "status") & n.isin("MERGED", "ABANDONED"), F.lit(False))


def patchset_value(old: ColumnOrName = "old_value") -> Column:
    """The old value as a patchset label, or NULL when it is NULL or empty."""
    o = _col(old)
    return F.when(o != "", o)


def is_event(field: ColumnOrName = "field") -> Column:
    """Review changes other than uploads; a NULL field is not an event."""
    f = _col(field)
    return f.isNotNull() & (f != "Upload")


def any_null(columns: list[str]) -> Column:
    """True when at least one of the columns is NULL (empty strings are values)."""
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def patchset_number(text: ColumnOrName) -> Column:
    """A patchset label as an integer, or NULL when it is not a number."""
    return F.trim(_col(text)).try_cast("int")
