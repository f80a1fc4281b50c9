"""Dashboard panels and integrity checks on a few invented rows with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from conftest import make_sources, ts
from forgelens.plans import activity as A
from forgelens.plans import checks as K

COMMITS = (
    "id long, org_id long, org_name string, author_date timestamp_ntz, author_uuid string, bot long, project_id long,"
    " project_name string, added long, removed long, tz long, branch_name string, utc_author timestamp_ntz"
)
REVIEWS = "id long, project string, status string, opened timestamp_ntz, closed timestamp_ntz, timeopen long, patchsets long"
JAN, FEB, LATER = date(2015, 1, 1), date(2015, 2, 1), date(2016, 1, 1)


@pytest.fixture(scope="module")
def commits(spark):
    def row(id_, day, who, org, project, added, removed, tz, branch="master"):
        names = {0: "Unknown", 1: "One"}, {0: "Unclassified", 7: "Seven"}
        return (id_, org, names[0][org], ts(day), who, int(who == "b"), project, names[1][project], added, removed, tz, branch, ts(day))

    return spark.createDataFrame([
        row(1, "2015-01-05", "a", 1, 7, 10, 2, 1), row(2, "2015-01-20", "a", 1, 7, None, None, 1),
        row(3, "2015-01-31 23:59:59", "b", 1, 7, 1, None, None), row(4, "2015-02-01", "a", 0, 0, 5, 5, -3, "dev"),
        row(5, "2016-01-01", "b", 1, 7, 0, 0, 1),
    ], COMMITS)


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame([
        (1, "p", "MERGED", ts("2015-03-02"), ts("2015-03-08 23:00"), 6, 1), (2, "p", "MERGED", ts("2015-03-01"), ts("2015-03-09"), 8, 1),
        (3, "p", "ABANDONED", ts("2015-03-06"), ts("2015-03-09"), 3, 2), (4, "p", "NEW", ts("2015-01-01"), None, 40, 1),
        (5, None, "NEW", ts("2015-03-01"), None, 30, 3), (6, "p", "NEW", None, None, None, 0),
    ], REVIEWS)


@pytest.mark.parametrize("panel, expected", [
    (A.monthly_commits_by_organization, {(1, JAN, "One", 3, 2), (0, FEB, "Unknown", 1, 1), (1, LATER, "One", 1, 1)}),
    (A.monthly_active_authors_by_project, {(7, JAN, "Seven", 2, 3, 1), (0, FEB, "Unclassified", 1, 1, 0), (7, LATER, "Seven", 1, 1, 1)}),
    (A.lines_by_organization_year, {(1, 2015, 11, 2, 3, 1), (0, 2015, 5, 5, 1, 0), (1, 2016, 0, 0, 1, 0)}),
    (A.commits_by_time_zone, {(1, 3, 2), (None, 1, 1), (-3, 1, 1)}),
    (A.commits_by_branch, {("master", 4, 2, ts("2015-01-05"), ts("2016-01-01")), ("dev", 1, 1, ts("2015-02-01"), ts("2015-02-01"))}),
    (A.newcomers_by_month, {(JAN, 2, 1)}),
    (A.contributor_retention, {(1, JAN, 2, 1, 0.5), (0, FEB, 1, 0, 0.0), (1, LATER, 1, 0, 0.0)}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_commit_panels(commits, panel, expected):
    assert {tuple(r) for r in panel(None, commits).collect()} == expected


@pytest.mark.parametrize("panel, expected", [
    (A.review_time_by_project, {("p", 5, 2, 4, 14.25, 40), (None, 1, 0, 1, 30.0, 30)}),
    (A.open_review_backlog, {("p", 1, ts("2015-01-01"), 1, 40.0), (None, 1, ts("2015-03-01"), 0, 30.0)}),
    (A.weekly_review_outcomes, {(date(2015, 3, 2), 1, 0), (date(2015, 3, 9), 1, 1)}),
    (A.time_to_merge_by_patchsets, {(1, 2, 7.0)}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_review_panels(reviews, panel, expected):
    assert {tuple(r) for r in panel(None, reviews).collect()} == expected


def test_event_panels(spark, commits, reviews):
    vote = "Code-Review"
    events = spark.createDataFrame(
        [("p", vote, "b", "B", 1), ("p", vote, "a", "A", None), ("p", vote, "b", "B", 1), ("p", vote, "c", "C", 0), ("p", "status", "c", "C", 0), (None, vote, "c", "C", 0)],
        "project string, field string, uuid string, name string, bot long",
    )
    assert {tuple(r) for r in A.top_reviewers_by_project(None, events, k=2).collect()} == {("p", 1, "b", "B", 2), ("p", 2, "a", "A", 1), (None, 1, "c", "C", 1)}
    assert {tuple(r) for r in A.bot_activity_share(None, commits, events).collect()} == {("commits", 5, 2, 0, 0.4), ("events", 6, 2, 1, 2 / 6)}
    src = make_sources(spark, changes=[(n, 1, vote, "1", "1", 1, ts(at)) for n, at in enumerate(["2015-03-01", "2015-03-03", "2015-03-02 12:00"])])
    found = {r.id: (r.first_vote, r.hours) for r in A.first_review_response(src, reviews).collect()}
    assert found == {1: (ts("2015-03-02 12:00"), 12.0), **{n: (None, None) for n in (2, 3, 4, 5)}}


@pytest.fixture(scope="module")
def faulty(spark):
    """A community with one fault of each kind."""
    commit = lambda id_, rev, author, repository: (id_, rev, author, repository, ts("2015-01-05"), 0, ts("2015-01-05"), 0, "m", 1, 1)
    review = lambda id_, number: (id_, number, "summary", 1, ts("2015-01-01"), "NEW", 1, None, None, None, None)
    mapped = (7, "Seven", "scm", "git://one")
    return make_sources(
        spark,
        scmlog=[commit(1, "r1", 1, 1), commit(2, "r2", 9, 1), commit(3, "r2", 9, 2), commit(4, "r3", 9, 1), commit(5, "r3", 1, 1)],
        repositories=[(1, "one", "git://one", "git"), (2, "two", "git://two", "svn"), (3, "x", "git://x", "git"), (4, "y", "git://y", "git")],
        project_repositories=[mapped, mapped, (None, None, "scm", "git://x"), (8, "Eight", "its", "git://one")],
        people_uidentities=[(1, "scm", "u1"), (1, "scm", "u1"), (2, "scm", "u2"), (2, "scm", "u3"), (1, "scr", "u2"), (3, None, "u1")],
        identities=[("u1", "Ann", None, 0)], organizations=[(4, "Four")],
        enrollments=[(1, "u1", 4, None, None), (2, "u1", 99, None, None), (3, "u4", 99, None, None), (4, "u4", 99, None, None)],
        issues=[review(1, "10"), review(5, "10"), review(6, "60")],
        changes=[(1, 77, "Upload", None, "", 1, ts("2015-01-03")), (2, 77, "Verified", None, "1", 8, ts("2015-01-02")), (3, 1, "Upload", None, "", None, ts("2015-01-02"))],
    )


@pytest.mark.parametrize("check, expected", [
    (K.check_unmapped_commits, {("r2", 2)}),
    (K.check_repeated_repositories, {("git://one", 2, 7)}),
    (K.scm_checks, {("repeated_repositories", 1, None, None, False), ("unmapped_commits", 1, 3, 2, False)}),
    (K.unmapped_people, {("scm", 9, 3), ("scr", 8, 1)}),
    (K.unregistered_identities, {("u2", 1, 1), ("u3", 1, 0)}),
    (K.dangling_organizations, {(99, 3, 2)}),
    (K.unclassified_repositories, {(2, "git://two", "not_git"), (3, "git://x", "unknown_project"), (4, "git://y", "no_mapping")}),
    (K.repeated_review_numbers, {("10", 2, 1)}),
    (K.repeated_commit_hashes, {("r2", 2, 2, 2), ("r3", 2, 1, 4)}),
    (K.bridge_conflicts, {("scm", 2, 2)}),
    (K.orphan_review_changes, {(77, 2, ts("2015-01-02"), ts("2015-01-03"))}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_checks_find_the_fault(faulty, check, expected):
    assert {tuple(r) for r in check(faulty).collect()} == expected
