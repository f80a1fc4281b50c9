"""People, projects, reviews over time and the ledger on small invented communities with known answers."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from conftest import make_sources, ts
from forgelens.operators import with_next_time
from forgelens.plans import courses, ledger, people, projects

TRACKERS = [(1, "https://review", "gerrit", ts("2015-04-10"))]


def commit(id_, author, repository=1, day="2015-01-05", message="m"):
    return (id_, f"{id_:040x}", author, repository, ts(day), 0, ts(day), 0, message, 1, 1)


def community(spark, commits, **tables):
    """Commits on master of persons 1, 2, ... with uuids u1, u2, ..., in repositories 1 (project 7) and 2 (none)."""
    authors = sorted({c[2] for c in commits})
    base = {
        "scmlog": commits, "actions": [(c[0], "A", c[0], c[0], 1) for c in commits], "branches": [(1, "master")],
        "repositories": [(1, "one", "git://one", "git"), (2, "two", "git://two", "git")],
        "project_repositories": [(7, "Seven", "scm", "git://one")],
        "people_uidentities": [(a, "scm", f"u{a}") for a in authors], "identities": [(f"u{a}", f"P{a}", None, 0) for a in authors],
        "trackers": TRACKERS,
    }
    return make_sources(spark, **{**base, **tables})


def review(id_, day="2015-01-01", status="NEW", project="p", submitter=1, branch="master", change=None):
    return (id_, str(id_ * 10), "summary", submitter, ts(day), status, 1, branch, None, change, project)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_proposals_chain_over_accounts_and_addresses(spark):
    src = make_sources(
        spark,
        people_uidentities=[(1, "scm", "c"), (1, "scm", "b"), (1, "scm", "b"), (1, "scr", "z"), (2, None, "b"), (2, None, "y")],
        identities=[("b", "B", " Ann@x.org\t", None), ("a", None, "ann@X.org", 1), ("x", "X", "", 0), ("y", "X", "  ", 0), ("w", "X", None, 0)],
        enrollments=[(1, "c", 5, ts("2015-01-01"), ts("2016-01-01"))],
    )
    proposals = people.identity_merge_proposals(src)
    assert rows(proposals) == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}
    merged = people.merged_sources(src, proposals)
    assert people.identity_merge_proposals(merged).count() == 0
    assert {(r.uuid, r.name, r.is_bot) for r in merged.identities().collect()} == {("a", "B", 1), ("x", "X", 0), ("y", "X", 0), ("w", "X", 0)}
    assert [r.uuid for r in merged.enrollments().collect()] == ["a"]
    assert people.identity_merge_proposals(make_sources(spark)).count() == 0


def test_one_employer_at_a_time(spark):
    period = lambda id_, org, start, end, uuid="u": (id_, uuid, org, ts(start), ts(end))
    src = make_sources(spark, organizations=[(1, "One"), (2, None), (3, "Three")], enrollments=[
        period(1, 1, "2010-01-01", "2014-01-01"), period(2, 2, "2011-01-01", "2012-01-01"), period(3, 2, "2012-01-01", "2013-01-01"),
        period(4, 3, "2011-01-01", "2011-06-01"), period(5, 1, "2010-01-01", "2014-01-01"), period(6, 3, "2015-01-01", "2016-01-01"),
        period(7, 3, "2013-05-01", None), period(8, 3, None, "2001-01-01", "v"), period(9, 1, "2010-01-01", "2011-01-01", "v"),
    ])
    got = {(u, f and f.year, t and t.year, o, n) for u, f, t, o, n in rows(people.employer_timeline(src))}
    assert got == {
        ("u", 2010, 2011, 1, "One"), ("u", 2011, 2013, 2, "Unknown"), ("u", 2013, 2014, 1, "One"), ("u", 2015, 2016, 3, "Three"),
        ("v", None, 2010, 3, "Three"), ("v", 2010, 2011, 1, "One"), ("v", 2011, None, 3, "Three"),
    }


def test_suggested_employer(spark):
    named = lambda uuid, email: (uuid, None, email, 0)
    far = (ts("2010-01-01"), ts("2011-01-01"))
    src = community(
        spark, [commit(1, 1), commit(2, 1)], organizations=[(1, "One"), (2, "Two")],
        identities=[named("u1", "me@A.org "), named("a", "x@a.org"), named("b", "y@z@a.org"), named("c", "c@a.org"), named("d", "nobody"), named("e", "e@b.org")],
        enrollments=[(1, "a", 2, *far), (2, "a", 2, *far), (3, "b", 1, *far), (4, "b", 2, *far), (5, "c", 99, *far)],
    )
    assert rows(people.employer_suggestions(src)) == {
        ("u1", "a.org", 2, 2, "Two", 2, 2 / 3), ("d", None, 0, None, None, 0, None), ("e", "b.org", 0, None, None, 0, None)
    }


def test_ledger_keeps_people_without_employer_and_replaces_itself(spark, scratch):
    vote = (5, 1, "Code-Review", "1", "1", 2, ts("2015-02-01"))
    src = community(
        spark, [commit(1, 1)], issues=[review(1, submitter=1)], changes=[vote, vote], organizations=[(4, "Four")],
        people_uidentities=[(1, "scm", "u1"), (1, "scr", "u1"), (2, "scr", "q"), (2, "scr", "p")],
        enrollments=[(1, "u1", 4, ts("2015-01-02"), ts("2016-01-01")), (2, "p", 9, None, None)],
    )
    for _ in range(2):
        ledger.write_ledger(src, f"{scratch}/ledger")
    stored = ledger.read_ledger(spark, f"{scratch}/ledger")
    assert {(r.kind, r.id, r.uuid, r.org_id, r.org_name, r.review, r.field) for r in stored.collect()} == {
        ("commit", 1, "u1", 4, "Four", None, None), ("review", 1, "u1", 0, "Unknown", "10", None), ("event", 5, "p", 9, "Unknown", "10", "Code-Review"),
    }
    assert stored.count() == 3
    assert rows(ledger.reviews_between_organizations(stored)) == {(0, 9, 1, 1, 1)}
    assert {(r.org_id, r.month.month, r.commits, r.reviews, r.votes, r.people) for r in ledger.organization_activity(stored).collect()} == {
        (4, 1, 1, 0, 0, 1), (0, 1, 0, 1, 0, 1), (9, 2, 0, 0, 1, 1)
    }


def test_next_time_across_months(spark):
    times = [ts("2015-01-01"), ts("2015-01-01"), ts("2015-01-20"), ts("2015-04-02"), ts("2015-04-03")]
    found = with_next_time(spark.createDataFrame([("k", t, i) for i, t in enumerate(times)] + [("other", times[0], 9)], "k string, at timestamp_ntz, id long"), "k", "at", "id")
    assert {(r.id, r.next_at) for r in found.collect()} == {(0, times[1]), (1, times[2]), (2, times[3]), (3, times[4]), (4, None), (9, None)}


def test_waiting_turns(spark):
    at = lambda hour, day=2: datetime(2015, 1, day, hour)
    change = lambda id_, field, new, when, issue=1, old="1": (id_, issue, field, old, new, 1, when)
    src = make_sources(
        spark, trackers=TRACKERS, people_uidentities=[(1, "scr", "u")], issues=[review(1), review(2), review(3)],
        changes=[
            change(1, "Code-Review", "-1", at(0)), change(2, "Upload", "", at(1)), change(2, "Upload", "", at(1)), change(3, "Code-Review", "-1d", at(2)),
            change(4, "Code-Review", "-2", at(3)), change(5, "Code-Review", "-1", at(5)), change(7, "Code-Review", "-1", at(8)), change(8, "Upload", "", at(8)),
            change(9, "status", "MERGED", at(10)), change(10, "Code-Review", "-1", at(12)),
            change(11, "Upload", "", at(9), 2), change(12, "status", "ABANDONED", at(7), 2), change(13, "status", "MERGED", at(7), 3),
        ],
    )
    assert rows(courses.review_waiting_time(src)) == {(1, "p", 4.0, 5.0), (2, "p", 0.0, 0.0)}


def test_backlog_counts_restored_reviews_again(spark):
    status = lambda id_, new, day, issue=1, field="status": (id_, issue, field, None, new, 1, ts(day))
    src = make_sources(
        spark, trackers=TRACKERS, people_uidentities=[(1, "scr", "u")], issues=[review(1, "2015-01-10"), review(2, "2015-04-01", "MERGED", None), review(3, "2015-04-10")],
        changes=[status(1, "ABANDONED", "2015-02-10"), status(2, "NEW", "2015-03-20"), status(3, "merged", "2015-04-01"), status(4, "MERGED", "2015-03-01", field="Status"),
                 status(5, "MERGED", "2015-04-20", 2)],
    )
    got = {(p, m.month, n, round(a, 6)) for p, m, n, a in rows(courses.review_backlog_by_month(src))}
    assert got == {("p", 1, 1, 22.0), ("p", 3, 1, 81.0), ("p", 4, 1, 90.0), (None, 4, 1, 9.0)}
    assert courses.review_backlog_by_month(make_sources(spark, issues=[review(1)])).count() == 0


def test_history_sorts_patchsets_as_text(spark):
    event = lambda id_, patchset, day: (id_, 1, "Verified", patchset, "1", 1, ts(day))
    src = make_sources(
        spark, issues=[review(1)], people_uidentities=[(1, "scr", "b"), (1, "scr", "a")],
        changes=[event(1, "2", "2015-01-01"), event(2, "10", "2015-01-03"), event(3, "", "2015-01-05"), event(4, None, "2015-01-06"), event(2, "10", "2015-01-03")],
    )
    (found,) = courses.review_histories(src).collect()
    assert [(e.id, e.uuid) for e in found.history] == [(i, u) for i in (4, 3, 2, 1) for u in "ab"]
    assert (found.review, found.events, found.first_event, found.last_event) == ("10", 8, ts("2015-01-01"), ts("2015-01-06"))


def test_survival_counts_open_reviews_until_last_seen(spark):
    took = lambda id_, days: [(id_ * 10, id_, "Upload", None, "", 1, ts("2015-04-01")), (id_ * 10 + 1, id_, "status", None, "MERGED", 1, ts(f"2015-04-0{1 + days}"))]
    trackers = [(1, "https://review", "gerrit", ts("2015-04-03"))]
    src = make_sources(
        spark, trackers=trackers, people_uidentities=[(1, "scr", "u")], issues=[review(1, status="MERGED"), review(2, status="MERGED"), review(3)],
        changes=[*took(1, 1), *took(2, 3), (30, 3, "Upload", None, "", 1, ts("2015-04-01"))],
    )
    got = {(p, d, r, n, round(s, 9)) for p, d, r, n, s in rows(courses.review_survival_by_project(src))}
    assert got == {("p", 1, 3, 1, round(2 / 3, 9)), ("p", 3, 1, 1, 0.0)}


@pytest.mark.parametrize("made, half", [((5, 3, 2), 1), ((4, 3, 3), 2), ((1, 1, 1, 1, 1), 3), ((2, 2), 1)])
def test_smallest_group_with_half_of_the_commits(spark, made, half):
    authors = [a for a, n in enumerate(made, 1) for _ in range(n)]
    src = community(spark, [commit(i, a) for i, a in enumerate(authors, 1)], enrollments=[(1, "u1", 3, ts("2010-01-01"), ts("2020-01-01"))])
    assert rows(projects.contribution_concentration(src)) == {(7, "Seven", len(authors), len(made), half, 1, 1)}


def test_commits_find_their_reviews(spark):
    one, two = "I" + "a" * 40, "I" + "b" * 40
    messages = [f"x\r\n change-id : {two}\n\tCHANGE-ID:  {one.upper()} \r\nSigned", f"Change-Id: {two}\nChange-Id: {one}", f"Change-Id: {two}", f"see Change-Id: {one}", None, f"Change-Id: {one}0"]
    src = community(
        spark, [commit(i, 1, message=m) for i, m in enumerate(messages, 1)], people_uidentities=[(1, "scm", "u1"), (1, "scr", "u1")],
        issues=[review(1, status="MERGED", branch="other", change=one), review(2, change=one), review(3, status="MERGED", change=one.lower())],
    )
    assert {(r.id, r.change_id, r.review_id, r.link) for r in projects.commit_review_links(src).collect()} == {
        (1, one, 3, "reviewed"), (2, one, 3, "reviewed"), (3, two, None, "unknown_change"), *((i, None, None, "no_change_id") for i in (4, 5, 6))
    }


def test_files_of_people_who_left(spark):
    commits = [commit(1, 1, day="2014-01-01"), commit(2, 2, day="2015-03-01"), commit(3, 3, 2, "2015-03-02"), commit(4, 1, day="2014-02-01")]
    touch = lambda id_, file, by, kind="M", branch=1: (id_, kind, file, by, branch)
    src = community(
        spark, commits, branches=[(1, "master"), (2, "old")],
        actions=[touch(1, 1, 1), touch(2, 2, 1), touch(3, 2, 2), touch(4, 3, 2), touch(5, 3, 3), touch(6, 4, 1), touch(7, 4, 4, "D"), touch(8, 5, 3, branch=2), touch(9, 6, 3)],
    )
    assert rows(projects.orphaned_files_by_project(src)) == {(7, "Seven", 2, 1, 1), (0, "Unclassified", 2, 0, 1)}


def test_suggested_project(spark):
    commits = [commit(1, 1), commit(2, 2), commit(3, 3), commit(4, 2, 2), commit(5, 3, 2), commit(6, 4, 2)]
    assert rows(projects.project_suggestions(community(spark, commits))) == {(2, "two", 3, 7, "Seven", 2, 0.5)}
    assert rows(projects.project_suggestions(community(spark, commits[:3]))) == {(2, "two", 0, None, None, None, None)}


def test_longest_pause_and_what_ended_it(spark):
    src = community(
        spark, [commit(1, 1, day="1970-01-01"), commit(2, 1, day="2014-01-01"), commit(3, 1, day="2014-01-11"), commit(4, 1, day="2037-01-01"), commit(5, 2, repository=2)],
        people_uidentities=[(1, "scm", "u1"), (2, "scm", "u2"), (1, "scr", "u1"), (3, "scr", "u3")],
        issues=[review(1, day="2014-01-21"), review(2, day="2014-01-25", submitter=3)],
        changes=[(1, 2, "Code-Review", "1", "1", 1, ts("2014-03-01 12:00")), (2, 1, "Verified", "1", "1", 3, ts("2014-01-25"))],
    )
    assert rows(ledger.identity_activity_gaps(src)) == {("u1", "P1", ts("2014-01-21"), ts("2014-03-01 12:00"), 39, "event", "p")}
    once_more = community(spark, [commit(1, 1, day="2014-01-01"), commit(2, 1, day="2014-01-11"), commit(3, 1, repository=2, day="2014-01-21")], trackers=[])
    assert rows(ledger.identity_activity_gaps(once_more)) == {("u1", "P1", ts("2014-01-01"), ts("2014-01-11"), 10, "commit", "Seven")}
