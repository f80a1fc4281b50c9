"""Row-multiset comparison between Spark DataFrames and DuckDB results.

Values are normalised before comparison: timestamps and dates to ISO text,
floating values rounded, NaN to None, so that only real differences remain.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "scmlog", "actions", "branches", "repositories", "project_repositories",
    "people_uidentities", "identities", "enrollments", "organizations", "issues",
    "changes", "trackers",
)


def _value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _value(v.item(), digits)
    return v


def normalise_rows(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(_value(v, digits) for v in row) for row in rows)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_views(folder: str):
    """A DuckDB connection with every source table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return con


def same_rows(df: DataFrame, con, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Whether ``df`` and the SQL result hold the same multiset of rows (column order
    and names included); returns a short report of the differences."""
    ours = normalise_rows(rows_of(df), digits)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    theirs = normalise_rows(result.fetchall(), digits)
    if names != df.columns:
        return False, f"columns differ: {df.columns} vs {names}"
    if ours == theirs:
        return True, f"{sum(ours.values())} rows"
    only_ours = ours - theirs
    only_theirs = theirs - ours
    return False, (
        f"{sum(ours.values())} vs {sum(theirs.values())} rows; "
        f"only in Spark {sum(only_ours.values())}: {list(only_ours)[:3]}; "
        f"only in SQL {sum(only_theirs.values())}: {list(only_theirs)[:3]}"
    )
