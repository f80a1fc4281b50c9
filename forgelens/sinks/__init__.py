"""Sinks: JSON encodings, names/values report files and search index loading."""

from forgelens.sinks.encode import json_array, json_object
from forgelens.sinks.report import count_names_values, read_names_values, restore_rows, write_names_values

__all__ = [
    "json_array",
    "json_object",
    "count_names_values",
    "read_names_values",
    "restore_rows",
    "write_names_values",
]
