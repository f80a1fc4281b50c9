"""Helpers to compare a Spark result with rows computed another way."""

from forgelens.testing.compare import duckdb_views, normalise_rows, rows_of, same_rows

__all__ = ["duckdb_views", "normalise_rows", "rows_of", "same_rows"]
