"""Scalar column expressions: time zones, wall-time arithmetic, encodings and predicates."""

from forgelens.functions.scalar import (
    any_null,
    author_label,
    days_open,
    epoch_micros,
    epoch_seconds,
    hours_between,
    index_name,
    is_closing,
    is_event,
    is_opening,
    iso_datetime,
    month_start,
    patchset_number,
    patchset_value,
    seconds_between,
    short_message,
    to_utc,
    tz_hour,
    week_start,
)

__all__ = [
    "any_null",
    "author_label",
    "days_open",
    "epoch_micros",
    "epoch_seconds",
    "hours_between",
    "index_name",
    "is_closing",
    "is_event",
    "is_opening",
    "iso_datetime",
    "month_start",
    "patchset_number",
    "patchset_value",
    "seconds_between",
    "short_message",
    "to_utc",
    "tz_hour",
    "week_start",
]
