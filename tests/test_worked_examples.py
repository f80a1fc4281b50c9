"""Small inputs with results worked out by hand."""

from __future__ import annotations

import pytest

from conftest import make_sources, ts
from forgelens.plans import activity as A
from forgelens.plans import reviews as R
from forgelens.sources import MissingTable
from forgelens.sources.tables import jdbc_database
from forgelens.streaming import table_stream
from forgelens.streaming.reviews import _state_lines

TRACKERS = [(1, "https://review", "gerrit", ts("2016-01-01"))]


def issue(id_, status):
    return (id_, str(id_ * 10), "summary", 1, ts("2015-01-01"), status, 1, None, None, None, None)


def test_open_votes_count_with_missing_values(spark):
    src = make_sources(
        spark, trackers=TRACKERS, issues=[issue(1, "NEW"), issue(2, "NEW"), issue(3, "MERGED")],
        people_uidentities=[(1, "scr", "u1"), (2, "scr", "u2"), (3, "scr", "u3")],
        identities=[("u1", "Ann", None, 0), ("u2", None, None, None)],
        changes=[
            (1, 1, "Code-Review", None, "2", 1, ts("2015-01-02")), (1, 1, "Code-Review", None, "2", 1, ts("2015-01-02")),
            (2, 1, "Code-Review", "1", "-1", 2, ts("2015-01-02")), (3, 2, "Code-Review", "1", "1", 1, ts("2015-01-03")),
            (4, 3, "Code-Review", "1", "1", 1, ts("2015-01-03")), (5, 1, "Verified", "1", "1", 3, ts("2015-01-03")),
            (6, 2, "Code-Review", "1", "1", 3, ts("2015-01-03")),
        ],
    )
    got = {tuple(r) for r in A.review_load_by_reviewer(src).collect()}
    assert got == {("u1", "Ann", 2, 2), ("u2", None, 1, 1), ("u3", None, 1, 1)}


@pytest.mark.parametrize("old, opens", [("1", True), (" 1", True), ("01", True), ("1.0", True), ("1d", False), ("1f", False), ("0x1p0", False), ("", False), (None, False), ("2", False)])
def test_only_patchset_one_opens_a_review(spark, old, opens):
    src = make_sources(spark, changes=[(1, 7, "status", old, "UPLOADED", 1, ts("2015-01-02"))])
    assert R.review_opened(src).count() == int(opens)


def test_review_state_keeps_microseconds(spark):
    state = spark.sql("SELECT 1L AS issue_id, '1' AS patchset, timestamp_ntz'2015-01-02 03:04:05.123456' AS opened, CAST(NULL AS timestamp_ntz) AS closed")
    assert "2015-01-02T03:04:05.123456" in _state_lines(state, "x").first().source


def test_stream_of_a_file_and_of_a_folder(spark, scratch):
    rows = make_sources(spark, trackers=TRACKERS).trackers()
    rows.write.parquet(f"{scratch}/folder/trackers.parquet")
    assert table_stream(spark, f"{scratch}/folder", "trackers").isStreaming
    assert table_stream(spark, f"file://{scratch}/folder", "trackers").isStreaming


def test_quiet_repositories(spark):
    src = make_sources(spark, trackers=TRACKERS, repositories=[(1, "a", "u", "git"), (2, "a", "v", "git")])
    docs = spark.createDataFrame(
        [(1, ts("2015-12-31")), (1, ts("2015-10-03")), (1, ts("2015-10-02 23:59:59")), (1, ts("2037-01-01")), (9, ts("2014-05-06"))],
        "repo_id long, author_date timestamp_ntz",
    )
    got = {(r.repo_id, r.repo_name, str(r.last_month), r.recent_commits) for r in A.repository_activity_decay(src, docs).collect()}
    assert got == {(1, "a", "2015-12-01", 2), (2, "a", "None", 0), (9, None, "2014-05-01", 0)}
    timeless = make_sources(spark, repositories=[(1, "a", "u", "git")])
    got = {(r.repo_id, str(r.last_month), r.recent_commits) for r in A.repository_activity_decay(timeless, docs).collect()}
    assert got == {(1, "2037-01-01", None), (9, "2014-05-01", None)}


@pytest.mark.parametrize("message, error", [('ERROR: relation "x" does not exist', MissingTable), ("Access denied", RuntimeError)])
def test_unknown_database_table(message, error):
    class Reader:
        def jdbc(self, url, name, properties, **_):
            assert properties["preferTimestampNTZ"] == "true"
            raise RuntimeError(message)

    class Session:
        read = Reader()

    with pytest.raises(error):
        jdbc_database("jdbc:x", {})(Session(), "project_repositories")
