"""Hand-built inputs for the edge semantics of the commit and review datasets.

All names, hashes and people below are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from conftest import make_sources, ts
from forgelens.functions import any_null
from forgelens.operators import commit_branch, dense_index, overlapping_pairs
from forgelens.plans import checks as K
from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.sources import Sources


def _commit(id_, rev="h1", author=10, repo=1, date="2015-06-01", author_date=None, added=1, removed=1):
    author_date = author_date or date
    return (id_, rev, author, repo, ts(author_date), 0, ts(date), 0, "msg", added, removed)


BASE = dict(
    branches=[(1, "master"), (2, "stable")],
    people_uidentities=[(10, "scm", "u1")],
    identities=[("u1", "Ann", None, 0)],
    organizations=[(1, "One"), (2, "Two")],
    repositories=[(1, "core", "git://x/core", "git")],
)


def _sources(spark, **over):
    tables = {**BASE, **over}
    tables.setdefault("scmlog", [_commit(1)])
    tables.setdefault("actions", [(1, "A", 1, 1, 1)])
    return make_sources(spark, **tables)


@pytest.mark.parametrize(
    "periods,expected",
    [
        ([], 0),
        ([(1, "2015-01-01", "2016-01-01")], 1),
        ([(1, "2014-01-01", "2015-01-01")], None),
        ([(1, "2014-01-01", "2015-06-01"), (2, "2015-06-01", "2016-01-01")], None),
        ([(1, "2014-01-01", "2016-01-01"), (2, "2015-01-01", "2016-01-01")], 2),
        ([(1, None, "2015-01-01")], 1),
        ([(1, "2015-01-01", None)], None),
    ],
)
def test_affiliation_at_commit_time(spark, periods, expected):
    enrollments = [(i, "u1", org, ts(s), ts(e)) for i, (org, s, e) in enumerate(periods)]
    src = _sources(spark, enrollments=enrollments)
    rows = C.commits(src).collect()
    if expected is None:
        assert rows == []
    else:
        assert [r.org_id for r in rows] == [expected]
        assert rows[0].org_name == {0: "Unknown", 1: "One", 2: "Two"}[expected]


def test_same_hash_on_two_branches(spark):
    src = _sources(
        spark,
        scmlog=[_commit(1), _commit(2)],
        actions=[(1, "A", 1, 1, 2), (2, "A", 1, 2, 1)],
    )
    assert [r.id for r in C.commits(src).collect()] == [2]
    all_rows = C.commits(src, C.ALL_BRANCHES).collect()
    assert [(r.id, r.branch_name) for r in all_rows] == [(1, "stable")]


def test_commit_without_action_is_absent_but_not_unmapped(spark):
    src = _sources(spark, actions=[])
    assert C.commits(src).count() == 0
    assert K.check_unmapped_commits(src).count() == 0


def test_since_is_inclusive(spark):
    src = _sources(spark, scmlog=[_commit(1, author_date="2014-01-01 00:00:00")])
    assert C.commits(src, C.Scope(since="2014-01-01 00:00:00")).count() == 1
    assert C.commits(src, C.Scope(since="2014-01-01 00:00:01")).count() == 0


def test_unbridged_author_is_lost_and_reported(spark):
    src = _sources(spark, people_uidentities=[])
    assert C.commits(src).count() == 0
    assert [(r.hash, r.copies) for r in K.check_unmapped_commits(src).collect()] == [("h1", 1)]


def test_unregistered_uuid_loses_commits_but_keeps_reviews(spark):
    src = _sources(
        spark,
        identities=[],
        people_uidentities=[(10, "scm", "u1"), (20, "scr", "u1")],
        trackers=[(1, "https://r", "gerrit", ts("2015-01-31"))],
        issues=[(5, "100", "s", 20, ts("2015-01-01"), "NEW", 1, "master", "u", "I1", "p")],
    )
    assert C.commits(src).count() == 0
    docs = R.review_documents(src).collect()
    assert len(docs) == 1 and docs[0].name is None and docs[0].bot is None


def test_author_in_enrollment_gap_is_an_author_without_commits(spark):
    src = _sources(spark, enrollments=[(1, "u1", 1, ts("2014-01-01"), ts("2015-01-01"))])
    assert C.commits(src).count() == 0
    assert [r.uuid for r in C.commit_authors(src).collect()] == ["u1"]
    assert [r.id for r in K.commits_lost_to_affiliation(src).collect()] == [1]


def test_dangling_organisation_is_named_unknown(spark):
    src = _sources(spark, enrollments=[(1, "u1", 99, ts("2015-01-01"), ts("2016-01-01"))])
    assert [(r.org_id, r.org_name) for r in C.commits(src).collect()] == [(99, "Unknown")]
    assert [r.org_id for r in C.commit_organizations(src).collect()] == [0]
    assert [r.organization_id for r in K.dangling_organizations(src).collect()] == [99]


def test_repository_projects(spark):
    src = _sources(
        spark,
        repositories=[(1, "core", "git://x/core", "git"), (2, "old", "svn://x/old", "svn"),
                      (3, "lib", "git://x/lib", "git")],
        project_repositories=[(3, "three", "scm", "git://x/core"), (2, "two", "scm", "git://x/core"),
                              (4, "four", "scm", "svn://x/old")],
    )
    got = {r.repo_id: (r.project_id, r.project_name) for r in C.repository_projects(src).collect()}
    assert got == {1: (2, "two"), 2: (0, "Unclassified"), 3: (0, "Unclassified")}
    rep = K.check_repeated_repositories(src).collect()
    assert [(r.repository_name, r.number, r.project_id) for r in rep] == [("git://x/core", 2, 2)]
    reasons = {r.repo_id: r.reason for r in K.unclassified_repositories(src).collect()}
    assert reasons == {2: "not_git", 3: "no_mapping"}


def test_without_project_map_every_repository_is_top_level(spark):
    full = _sources(spark)
    frames = {k: v for k, v in full.overrides.items() if k != "project_repositories"}
    src = Sources.of_frames(spark, frames)
    got = [(r.repo_id, r.project_id, r.project_name) for r in C.repository_dimension(src).collect()]
    assert got == [(1, 0, "Top level")]


# Review timing: changes as (field, old, new, day, hour) in January 2015, retrieval at 31 00:00.
TIMING = [
    ([("status", "1", "UPLOADED", 1, 12), ("status", "", "MERGED", 3, 11)], ("01 12", "03 11", 1, 1)),
    ([("status", "1", "UPLOADED", 1, 0), ("status", "2", "UPLOADED", 5, 0)], ("01 00", "31 00", 30, 2)),
    ([("Upload", "1", "x", 1, 0), ("Upload", "2", "x", 5, 0)], ("05 00", "31 00", 26, 2)),
    ([("status", "", "ABANDONED", 2, 0), ("Upload", "2", "x", 3, 12)], ("03 12", "02 00", -1, 1)),
    ([("status", "3", "MERGED", 4, 0)], (None, None, None, 1)),
    ([("Upload", "", "x", 30, 12)], ("30 12", "31 00", 0, None)),
]


def _jan(text):
    if text is None:
        return None
    day, hour = text.split()
    return ts(f"2015-01-{day} {hour}:00")


@pytest.mark.parametrize("changes,expected", TIMING)
def test_review_timing(spark, changes, expected):
    rows = [
        (i, 7, f, o, n, 20, ts(f"2015-01-{d:02d} {h:02d}:00"))
        for i, (f, o, n, d, h) in enumerate(changes)
    ]
    # Repeated delivery of every change must not change anything.
    rows = rows + rows
    src = make_sources(
        spark,
        changes=rows,
        trackers=[(1, "https://r", "gerrit", ts("2015-01-31 00:00")), (2, None, "gerrit", None)],
        issues=[(7, "700", "s", 20, ts("2015-01-01"), "NEW", 1, "master", "u", "I7", "p")],
        people_uidentities=[(20, "scr", "u2")],
    )
    doc = R.review_documents(src).collect()[0]
    opened, closed, timeopen, patchsets = expected
    assert (doc.opened, doc.closed, doc.timeopen, doc.patchsets) == (
        _jan(opened), _jan(closed), timeopen, patchsets,
    )


def test_incomplete_events_are_kept_apart(spark):
    src = make_sources(
        spark,
        changes=[
            (1, 7, "Upload", "1", "x", 20, ts("2015-01-01 00:00")),
            (2, 7, "Code-Review", None, "2", 20, ts("2015-01-02 00:00")),
            (3, 7, "Code-Review", "", "1", 20, ts("2015-01-02 00:00")),
            (4, 7, "Verified", "1", "1", 30, ts("2015-01-02 00:00")),
        ],
        trackers=[(1, "https://r", "gerrit", ts("2015-01-31 00:00"))],
        issues=[(7, "700", "s", 20, ts("2015-01-01"), "MERGED", 1, "master", "u", "I7", "p")],
        people_uidentities=[(20, "scr", "u2"), (30, "scr", "u3")],
        identities=[("u2", "Bo", None, 0), ("u3", None, None, None)],
    )
    assert sorted(r.id for r in R.review_events(src).collect()) == [2, 3, 4]
    assert sorted(r.id for r in R.incomplete_events(src).collect()) == [2, 4]
    assert [r.id for r in R.event_documents(src).collect()] == [3]


def test_dense_index_matches_sorted_order(spark):
    rnd = random.Random(7)
    alphabet = "abAB01é"
    keys = {"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(500)}
    df = spark.createDataFrame([(k,) for k in keys], "uuid string")
    got = {r.uuid: r.id for r in dense_index(df, "uuid", partitions=7).collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: i for i, k in enumerate(ordered)}


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        uuid = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        start = rnd.randint(0, 40 * 365)
        length = rnd.choice([0, rnd.randint(-30, 3 * 365), 200 * 365])
        s = ts("1980-01-01") + timedelta(days=start)
        e = s + timedelta(days=length)
        if rnd.random() < 0.05:
            e = None
        rows.append((i, uuid, rnd.randint(1, 4), s, e))
    df = spark.createDataFrame(rows, "id long, uuid string, organization_id long, start timestamp_ntz, `end` timestamp_ntz")
    got = {(r.uuid, r.first_id, r.second_id) for r in overlapping_pairs(df, "uuid", "id", "start", "end", 90).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0] and None not in (a[3], a[4], b[3], b[4]):
                if a[3] < b[4] and b[3] < a[4]:
                    want.add((a[1], a[0], b[0]))
    assert got == want


def test_commit_branch_prefers_master_then_smallest_name(spark):
    src = make_sources(
        spark,
        branches=[(1, "master"), (2, "Master"), (3, "alpha"), (4, "alpha")],
        actions=[(1, "A", 1, 1, 2), (2, "A", 1, 1, 1), (3, "A", 1, 2, 4), (4, "A", 1, 2, 3),
                 (5, "A", 1, 2, 2), (6, "A", 1, 3, 99)],
    )
    got = {r.id: (r.branch_id, r.branch_name, r.branches) for r in commit_branch(src).collect()}
    assert got == {1: (1, "master", 2), 2: (2, "Master", 3)}


def test_lost_commit_counts_match_the_law(spark, small_dir):
    src = Sources.at(spark, small_dir)
    checks = {r.check: r for r in K.scm_checks(src).collect()}
    unmapped = checks["unmapped_commits"]
    assert unmapped.before - unmapped.after == unmapped.offenders
    assert unmapped.passed == (unmapped.offenders == 0)
    events = R.review_events(src).count()
    enriched = R.enriched_events(src)
    assert enriched.count() == events
    complete = enriched.filter(~any_null(R.EVENT_DOCUMENT_COLUMNS)).count()
    assert R.incomplete_events(src).count() + complete == events
