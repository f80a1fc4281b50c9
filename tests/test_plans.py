"""Plan properties: built-in expressions only, no pairing of all rows, filters at the scan."""

from __future__ import annotations

import pytest

from forgelens import jobs
from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.schemas import SCMLOG
from forgelens.sources import Sources
from forgelens.streaming import LandedTable

# Datasets built from DataFrame operators only (jobs that write or stream are left out).
DATASETS = [
    "commits", "commits_all_branches", "commits_since", "commit_time_zones", "commit_branch",
    "commit_affiliations", "commit_lines", "commit_organizations", "repository_projects",
    "commit_messages", "reviews", "review_times", "review_patchsets", "incomplete_events", "check_unmapped_commits",
    "scm_checks", "unmapped_people", "commits_lost_to_affiliation", "overlapping_enrollments",
    "monthly_commits_by_organization", "top_reviewers_by_project", "first_review_response",
    "bulk_index_lines", "packed_commit_values", "distinct_authors_approx",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DATASETS)
def test_no_python_and_no_pairing_of_all_rows(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name} plans {marker}"


def test_branch_and_source_filters_reach_the_scans(spark, tiny_dir):
    plan = _plan(jobs.commits(spark, tiny_dir))
    assert "EqualTo(name,master)" in plan
    assert "EqualTo(source,scm)" in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(jobs.review_patchsets(spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "changes" in line]
    # The unused opening and closing maxima are pruned away with their columns.
    assert scan and "ReadSchema: struct<issue_id:bigint,old_value:string>" in scan[0]


def test_one_row_per_key_keeps_a_partial_limit_before_the_shuffle(spark, tiny_dir):
    plan = _plan(jobs.commits(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("build, table, column, scans", [
    (C.commit_documents, "identities", "is_bot", 1),
    (C.commit_documents, "scmlog", "added", 1),
    (R.event_documents, "changes", "changed_on", 2),
    (R.review_documents, "changes", "changed_on", 1),
])
def test_documents_read_large_tables_rarely(spark, tiny_dir, build, table, column, scans):
    plan = _plan(build(Sources.at(spark, tiny_dir)))
    for marker in FORBIDDEN:
        assert marker not in plan
    found = [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]
    assert len(found) == scans and column in found[0]


def test_landed_rows_are_looked_up_in_their_buckets_only(spark, tiny_dir, scratch):
    log = Sources.at(spark, tiny_dir).scmlog()
    landed = LandedTable(spark, scratch, SCMLOG, "rev")
    assert landed.rows_for(log.select("rev")).count() == 0
    landed.append(log)
    landed.append(log)  # a replayed batch counts once
    assert landed.rows_for(log.select("rev")).count() == log.count()
    one = landed.rows_for(log.select("rev").limit(1))
    assert one.count() >= 1
    assert "PartitionFilters: [isnotnull(bucket" in _plan(one)
