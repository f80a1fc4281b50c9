"""Reading the source tables of one community.

A :class:`Sources` object binds a Spark session to a *loader* that returns the raw
DataFrame of a table by name: Parquet files in one folder, tables of a catalog
database, or a JDBC connection. Every table is checked against its declared schema
(:mod:`forgelens.schemas`) and projected to the declared columns, so a renamed
column or a changed type fails the job instead of silently turning into NULLs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelens.schemas import SOURCE_SCHEMAS

Loader = Callable[[SparkSession, str], DataFrame]

# What databases say of an unknown table: SQL states, then messages.
_UNKNOWN_TABLE = re.compile(
    r"42S02|42P01|ORA-00942|no such table|invalid object name|(table|relation).*(doesn't exist|does not exist|not found)", re.I
)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it in an unreadable type."""


class MissingTable(LookupError):
    """A source table that the loader cannot find."""


# Widening that reading as declared allows without loss; anything else is a mismatch.
_WIDENING = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.LongType()),
    (T.ByteType(), T.LongType()),
    (T.IntegerType(), T.IntegerType()),
}


def parquet_folder(root: str) -> Loader:
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    base = root.rstrip("/")

    def load(spark: SparkSession, name: str) -> DataFrame:
        path = f"{base}/{name}.parquet"
        try:
            return spark.read.parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise MissingTable(path) from exc
            raise

    return load


def catalog_database(database: str) -> Loader:
    """Tables registered in the session catalog under ``database``."""

    def load(spark: SparkSession, name: str) -> DataFrame:
        qualified = f"{database}.{name}" if database else name
        if not spark.catalog.tableExists(qualified):
            raise MissingTable(qualified)
        return spark.table(qualified)

    return load


@dataclass(frozen=True)
class JdbcPartitioning:
    """Parallel JDBC read of one table: ``column`` split into ``partitions`` ranges."""

    column: str
    lower: int
    upper: int
    partitions: int


def jdbc_database(
    url: str,
    properties: dict[str, str],
    partitioning: dict[str, JdbcPartitioning] | None = None,
) -> Loader:
    """Tables of a relational database read in parallel over JDBC.

    Large tables should be given a numeric ``partitioning`` column (usually the
    row id) so that each executor reads one range; filters and column lists are
    pushed into the generated SQL by Spark. Times are read without a zone. A table
    that the database does not know raises :class:`MissingTable`; other errors pass.
    """
    split = dict(partitioning or {})
    properties = {"preferTimestampNTZ": "true", **properties}

    def load(spark: SparkSession, name: str) -> DataFrame:
        try:
            return read(spark, name)
        except Exception as error:
            if _UNKNOWN_TABLE.search(str(error)):
                raise MissingTable(name) from error
            raise

    def read(spark: SparkSession, name: str) -> DataFrame:
        part = split.get(name)
        if part is None:
            return spark.read.jdbc(url, name, properties=properties)
        return spark.read.jdbc(
            url, name, column=part.column, lowerBound=part.lower, upperBound=part.upper,
            numPartitions=part.partitions, properties=properties,
        )

    return load


def conform(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Project ``df`` to the declared columns, failing on a missing column or type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for want in declared.fields:
        if want.name not in actual:
            raise SchemaMismatch(f"{table}: column {want.name!r} is missing")
        got = actual[want.name]
        if got == want.dataType:
            columns.append(F.col(want.name))
        elif (got, want.dataType) in _WIDENING:
            columns.append(F.col(want.name).cast(want.dataType).alias(want.name))
        else:
            raise SchemaMismatch(
                f"{table}: column {want.name!r} is {got.simpleString()}, "
                f"declared {want.dataType.simpleString()}"
            )
    return df.select(*columns)


@dataclass
class Sources:
    """The source tables of one community, read lazily and checked on first use."""

    spark: SparkSession
    loader: Loader
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Sources":
        """Sources stored as Parquet under ``root``."""
        return cls(spark, parquet_folder(root))

    @classmethod
    def of_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        """Sources given as DataFrames, for instance tables built in memory."""

        def missing(_spark: SparkSession, name: str) -> DataFrame:
            raise MissingTable(name)

        return cls(spark, missing, dict(frames))

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy whose table ``name`` is ``df`` (for instance a stream or a filtered view)."""
        return Sources(self.spark, self.loader, {**self.overrides, name: df})

    def table(self, name: str) -> DataFrame:
        declared = SOURCE_SCHEMAS[name]
        if name in self.overrides:
            return conform(self.overrides[name], declared, name)
        return conform(self.loader(self.spark, name), declared, name)

    def has_table(self, name: str) -> bool:
        if name in self.overrides:
            return True
        try:
            self.loader(self.spark, name)
        except MissingTable:
            return False
        return True

    # Short names for the tables, as the plans use them.
    def scmlog(self) -> DataFrame:
        return self.table("scmlog")

    def actions(self) -> DataFrame:
        return self.table("actions")

    def branches(self) -> DataFrame:
        return self.table("branches")

    def repositories(self) -> DataFrame:
        return self.table("repositories")

    def project_repositories(self) -> DataFrame:
        return self.table("project_repositories")

    def people(self) -> DataFrame:
        return self.table("people_uidentities")

    def identities(self) -> DataFrame:
        return self.table("identities")

    def enrollments(self) -> DataFrame:
        return self.table("enrollments")

    def organizations(self) -> DataFrame:
        return self.table("organizations")

    def issues(self) -> DataFrame:
        return self.table("issues")

    def changes(self) -> DataFrame:
        return self.table("changes")

    def trackers(self) -> DataFrame:
        return self.table("trackers")
