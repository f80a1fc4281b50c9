"""Scalar expressions: offsets, wall-time arithmetic and encodings, in several session zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgelens.functions import (
    days_open,
    epoch_seconds,
    is_opening,
    iso_datetime,
    short_message,
    to_utc,
    tz_hour,
    week_start,
)

ZONES = ["UTC", "America/Los_Angeles", "Asia/Kolkata", "Pacific/Chatham"]


@pytest.fixture(params=ZONES)
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "offset,hour,utc",
    [
        (0, 0, "2015-03-01 02:00:00"),
        (19800, 5, "2015-02-28 20:30:00"),
        (-12600, -3, "2015-03-01 05:30:00"),
        (-43200, -12, "2015-03-01 14:00:00"),
        (43200, -12, "2015-02-28 14:00:00"),
        (46800, -11, "2015-02-28 13:00:00"),
        (50400, -10, "2015-02-28 12:00:00"),
        (None, None, None),
    ],
)
def test_offsets(zoned, offset, hour, utc):
    df = zoned.sql("SELECT TIMESTAMP_NTZ '2015-03-01 02:00:00' AS t").withColumn(
        "o", F.lit(offset).cast("long")
    )
    row = df.select(tz_hour("o").alias("h"), to_utc("t", "o").cast("string").alias("u")).first()
    assert row.h == hour
    assert row.u == utc


def test_epoch_and_iso_ignore_the_session_zone(zoned):
    df = zoned.sql(
        "SELECT TIMESTAMP_NTZ '2015-07-01 00:00:00' AS a, TIMESTAMP_NTZ '2015-03-08 02:30:00' AS b,"
        " TIMESTAMP_NTZ '1969-12-31 23:59:59' AS c, TIMESTAMP_NTZ '2015-07-01 00:00:00.12' AS d"
    )
    row = df.select(
        epoch_seconds("a").alias("ea"), epoch_seconds("b").alias("eb"), epoch_seconds("c").alias("ec"),
        iso_datetime("b").alias("ib"), iso_datetime("d").alias("id"),
    ).first()
    assert row.ea == 1435708800
    assert row.eb == 1425781800
    assert row.ec == -1
    assert row.ib == "2015-03-08T02:30:00"
    assert row.id == "2015-07-01T00:00:00.120000"


def test_days_open_truncates_toward_zero(zoned):
    df = zoned.sql(
        "SELECT TIMESTAMP_NTZ '2015-01-03 12:00:00' AS o, TIMESTAMP_NTZ '2015-01-02 00:00:00' AS c,"
        " TIMESTAMP_NTZ '2015-03-07 12:00:00' AS o2, TIMESTAMP_NTZ '2015-03-09 11:00:00' AS c2"
    )
    row = df.select(days_open("o", "c").alias("a"), days_open("o2", "c2").alias("b")).first()
    assert row.a == -1
    assert row.b == 1


def test_short_message(spark):
    # Made-up commit messages for the test.
    rows = [("  fix\tthe build",), ("\t indented",), (None,), ("",), ("é" * 40,), ("  a\r\nb",)]
    df = spark.createDataFrame(rows, "m string").select(short_message("m").alias("s"))
    got = [r.s for r in df.collect()]
    assert got == ["fix\tthe build", "\t indented", None, "", "é" * 30, "a\r\nb"]


def test_opening_change_reads_the_patchset_as_a_number(spark):
    rows = [
        ("status", "1", "UPLOADED", True),
        ("status", " 1", "UPLOADED", True),
        ("status", "01", "UPLOADED", True),
        ("status", "1abc", "UPLOADED", False),
        ("status", "2", "UPLOADED", False),
        ("status", None, "UPLOADED", False),
        ("Upload", None, "x", True),
        ("upload", "1", "UPLOADED", False),
        (None, "1", "UPLOADED", False),
    ]
    df = spark.createDataFrame(rows, "field string, old_value string, new_value string, want boolean")
    for r in df.select(is_opening().alias("got"), "want").collect():
        assert r.got == r.want


def test_week_starts_on_monday(spark):
    df = spark.sql(
        "SELECT explode(array(TIMESTAMP_NTZ '2015-06-01 10:00:00', TIMESTAMP_NTZ '2015-06-07 23:59:59',"
        " TIMESTAMP_NTZ '2015-06-08 00:00:00')) AS t"
    )
    got = [r.w.isoformat() for r in df.select(week_start("t").alias("w")).collect()]
    assert got == ["2015-06-01", "2015-06-01", "2015-06-08"]
