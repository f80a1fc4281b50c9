"""Report files, bulk lines and index loading: written output parses back to the rows."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import ts
from forgelens.plans import commits as C
from forgelens.plans import dashboard as D
from forgelens.plans import reviews as R
from forgelens.plans.inventory import source_snapshot
from forgelens.sinks import (
    count_names_values,
    read_names_values,
    restore_rows,
    write_names_values,
)
from forgelens.sources import SchemaMismatch, Sources
from forgelens.testing import normalise_rows, rows_of


def recording_transport(folder: str, reject: bool = False):
    """A stand-in for a search server: every request body is written to its own file."""

    def send(method, path, content_type, body):
        name = f"{method}-{path.replace('/', '_')}-{os.getpid()}-{len(os.listdir(folder)):05d}"
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body or b"")
        if reject and path == "_bulk":
            return {"status": 200, "errors": True, "items": [{"index": {"status": 400}}]}
        return {"status": 200, "errors": False}

    return send


def test_bulk_lines_shape(spark, tiny_dir):
    src = Sources.at(spark, tiny_dir)
    lines = D.document_lines(src).collect()
    types = {r.doc_type for r in lines}
    assert types == {"commit", "repo", "review", "event"}
    from forgelens.schemas import DOCUMENT_SCHEMAS

    for r in lines:
        action = json.loads(r.action)
        assert action["index"]["_type"] == r.doc_type
        assert action["index"]["_id"] == r.key
        assert action["index"]["_index"] == ("dashboard-scm" if r.doc_type in ("commit", "repo") else "dashboard-scr")
        source = json.loads(r.source)
        assert list(source) == DOCUMENT_SCHEMAS[r.doc_type].fieldNames()
        if r.doc_type == "event":
            assert source["patchset"] is None or isinstance(source["patchset"], int)
        for v in source.values():
            assert not (isinstance(v, float) and v != v)
    commit = next(json.loads(r.source) for r in lines if r.doc_type == "commit")
    assert "T" in commit["author_date"] and len(commit["author_date"]) == 19


@pytest.mark.parametrize("dateformat", ["utime", "iso"])
def test_report_round_trip(spark, tiny_dir, scratch, dateformat):
    src = Sources.at(spark, tiny_dir)
    for df in (C.commits_packed(src), R.review_documents(src)):
        path = write_names_values(df, f"{scratch}/{dateformat}-{len(os.listdir(scratch))}", dateformat,
                                  order_by=["id"])
        parts = sorted(glob.glob(f"{path}/part-*"))
        doc = json.loads("".join(open(part, encoding="utf-8").read() for part in parts))
        assert len(parts) == 1 and doc["names"] == df.columns and len(doc["values"]) == df.count()
        back = restore_rows(read_names_values(spark, path), df.schema, dateformat)
        assert normalise_rows(rows_of(back)) == normalise_rows(rows_of(df))


@pytest.mark.parametrize("rows", [0, 1, 95])
def test_report_shards_join_to_one_object(spark, scratch, rows):
    df = spark.range(rows).select("id", F.concat(F.lit("]},{\n"), "id").alias("text")).repartition(5)
    path = write_names_values(df, f"{scratch}/report", order_by=["id"], shard_rows=10)
    parts = sorted(glob.glob(f"{path}/part-*"))
    doc = json.loads("".join(open(part, encoding="utf-8").read() for part in parts))
    assert doc == {"names": ["id", "text"], "values": [[i, "]},{\n" + str(i)] for i in range(rows)]}
    assert len(parts) <= max(1, -(-rows // 10)) and (rows < 20 or len(parts) > 1)
    assert count_names_values(spark, path).first()[0] == rows


def test_report_dates_are_epoch_seconds_of_the_wall_time(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(7, ts("2015-07-01 00:00:00"), None, 0, 5, 2)],
                                   "id long, date timestamp_ntz, author long, org long, repo long, tz long")
        path = write_names_values(df, f"{scratch}/packed")
        text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/part-*"))
        assert "[7,1435708800,null,0,5,2]" in text
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_report_is_written_without_copies_of_its_rows(spark, scratch):
    def files():
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}

    before = files()
    write_names_values(spark.range(30).select("id"), f"{scratch}/report", order_by=["id"], shard_rows=10)
    assert files() == before


def test_a_report_in_no_order_and_with_equal_keys_keeps_every_row(spark, scratch):
    df = spark.range(40).select(F.lit(None).cast("string").alias("text"), (F.col("id") % 2).alias("id"))
    for name, order in (("any", None), ("equal", ["id", "text"])):
        path = write_names_values(df, f"{scratch}/{name}", order_by=order, shard_rows=10)
        doc = json.loads("".join(open(part, encoding="utf-8").read() for part in sorted(glob.glob(f"{path}/part-*"))))
        assert sorted(row[1] for row in doc["values"]) == [0] * 20 + [1] * 20


def test_source_snapshot_refuses_a_changed_schema(spark, tiny_dir):
    src = Sources.at(spark, tiny_dir)
    renamed = src.scmlog().withColumnRenamed("rev", "hash")
    with pytest.raises(SchemaMismatch):
        source_snapshot(src.with_table("scmlog", renamed))
    retyped = src.scmlog().withColumn("author_date", F.col("author_date").cast(T.StringType()))
    with pytest.raises(SchemaMismatch):
        source_snapshot(src.with_table("scmlog", retyped))
    rows = {r.table: (r.rows, r.filled_nulls) for r in source_snapshot(src).collect()}
    assert len(rows) == 12 and all(n == 0 for _, n in rows.values())
