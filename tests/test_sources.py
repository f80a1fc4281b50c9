"""Loading source tables: declared schemas, widening, loaders and missing tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgelens.plans import commits as C
from forgelens.sources import MissingTable, SchemaMismatch, Sources, catalog_database, conform
from forgelens.schemas import BRANCHES, SOURCE_SCHEMAS


def test_integer_columns_widen_to_declared_longs(spark):
    df = spark.createDataFrame([(1, "master")], "id int, name string")
    out = conform(df, BRANCHES, "branches")
    assert out.schema == BRANCHES


def test_extra_columns_are_dropped_and_missing_ones_fail(spark):
    df = spark.createDataFrame([(1, "master", "x")], "id long, name string, extra string")
    assert conform(df, BRANCHES, "branches").columns == ["id", "name"]
    with pytest.raises(SchemaMismatch):
        conform(df.drop("name"), BRANCHES, "branches")


def test_catalog_loader_reads_registered_tables(spark, tiny_dir):
    parquet = Sources.at(spark, tiny_dir)
    for name in SOURCE_SCHEMAS:
        parquet.loader(spark, name).createOrReplaceTempView(f"fl_test_{name}")

    def load(session, name):
        return catalog_database("")(session, f"fl_test_{name}")

    catalog = Sources(spark, load)
    got = C.commit_documents(catalog).agg(F.count(F.lit(1))).first()[0]
    assert got == C.commit_documents(parquet).count()


def test_missing_tables_are_reported(spark, tiny_dir, scratch):
    src = Sources.at(spark, scratch)
    assert not src.has_table("project_repositories")
    with pytest.raises(MissingTable):
        src.table("scmlog")
    assert Sources.at(spark, tiny_dir).has_table("project_repositories")
