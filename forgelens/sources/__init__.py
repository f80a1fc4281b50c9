"""Source tables: loaders for Parquet, catalog and JDBC, checked against declared schemas."""

from forgelens.sources.tables import (
    JdbcPartitioning,
    MissingTable,
    SchemaMismatch,
    Sources,
    catalog_database,
    conform,
    jdbc_database,
    parquet_folder,
)

__all__ = [
    "JdbcPartitioning",
    "MissingTable",
    "SchemaMismatch",
    "Sources",
    "catalog_database",
    "conform",
    "jdbc_database",
    "parquet_folder",
]
