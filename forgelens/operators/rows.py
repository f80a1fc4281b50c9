"""Row-level building blocks: completeness, defaults and lost keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows without a NULL in ``columns`` (all columns by default); empty strings stay."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one NULL in ``columns`` (all columns by default)."""
    cols = list(columns) if columns else df.columns
    gap = F.lit(False)
    for c in cols:
        gap = gap | F.col(c).isNull()
    return df.filter(gap)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Each named column with NULL replaced by its default, column by column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
