"""One function per dataset or report, taking a session and the folder of source tables.

These are the entry points a scheduler calls: each reads the Parquet source
tables under ``source_dir`` (``<source_dir>/<table>.parquet``) and returns the
lazy result DataFrame. Jobs that write files or load indexes put their output
under :func:`forgelens.runtime.output_root` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans import activity as A
from forgelens.plans import bots as B
from forgelens.plans import checks as K
from forgelens.plans import commits as C
from forgelens.plans import courses as T
from forgelens.plans import dashboard as D
from forgelens.plans import influence as I
from forgelens.plans import inventory as V
from forgelens.plans import ledger as L
from forgelens.plans import people as P
from forgelens.plans import projects as J
from forgelens.plans import reviews as R
from forgelens.runtime import ensure_checkpoint_dir, new_run_dir
from forgelens.sinks import TableIndex, bulk_lines, json_array
from forgelens.sources import Sources
from forgelens.streaming import (
    CommitDocumentsJob,
    EventDocumentsJob,
    event_documents_in_index,
    review_times_from_state,
    start_review_state,
    table_stream,
)

# Parameters of the scheduled datasets: a refresh window and the default community.
SINCE_DEFAULT = "2014-01-01 00:00:00"
REFRESH_SINCE = "2016-01-01 00:00:00"
COMMUNITIES = ("Alpha", "Beta")


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.at(spark, source_dir)


# Commits.


def commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master commits with resolved author and employer, one row per hash."""
    return C.commits(_src(spark, source_dir))


def commits_all_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits of every branch, one row per hash."""
    return C.commits(_src(spark, source_dir), C.ALL_BRANCHES)


def commits_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master commits authored from 2014-01-01 on (local time)."""
    return C.commits(_src(spark, source_dir), C.Scope(since=SINCE_DEFAULT))


def commit_time_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised time zone hour and UTC times of every commit row."""
    return C.commit_time_zones(_src(spark, source_dir))


def commit_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The branch each commit is reported under."""
    from forgelens.operators import commit_branch as reduce_branches

    return reduce_branches(_src(spark, source_dir))


def commit_affiliations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employer of each commit's author on the commit date."""
    return C.commit_affiliations(_src(spark, source_dir))


def commit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts per master commit hash."""
    return C.commit_lines(_src(spark, source_dir))


def commit_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered master authors with profile and dense id."""
    return C.commit_authors(_src(spark, source_dir))


def commit_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisations with an affiliated commit, plus Unknown."""
    return C.commit_organizations(_src(spark, source_dir))


def repository_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repository with its project, or Unclassified."""
    return C.repository_projects(_src(spark, source_dir))


def repositories_top_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repository under the single top-level project."""
    return C.repositories_top_level(_src(spark, source_dir))


def commits_packed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrow commit facts with dense author ids."""
    return C.commits_packed(_src(spark, source_dir))


def commit_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortened message and hash per commit."""
    return C.commit_messages(_src(spark, source_dir))


def commit_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide commit documents of the default community, loaded into its index with the repositories."""
    run = new_run_dir(spark, "commit_documents")
    return D.publish_commits(_src(spark, source_dir), TableIndex(spark, f"{run}/index"))


# Reviews.


def retrieval_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot time of the review data."""
    return R.retrieval_time(_src(spark, source_dir))


def review_opened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest opening time per review."""
    return R.review_opened(_src(spark, source_dir))


def review_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest closing time per review."""
    return R.review_closed(_src(spark, source_dir))


def review_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening, closing and whole days open per review."""
    return R.review_times(_src(spark, source_dir))


def review_patchsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patchsets per review."""
    return R.review_patchsets(_src(spark, source_dir))


def reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of known trackers with a bridged submitter, one per number."""
    return R.reviews(_src(spark, source_dir))


def review_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gerrit attributes per review."""
    return R.review_details(_src(spark, source_dir))


def review_submitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered review submitters."""
    return R.review_submitters(_src(spark, source_dir))


def review_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered people with any review change."""
    return R.review_participants(_src(spark, source_dir))


def review_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review changes other than uploads with the resolved person."""
    return R.review_events(_src(spark, source_dir))


def review_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide review documents of the default community, loaded into its index and written as a report."""
    run = new_run_dir(spark, "review_documents")
    return D.publish_reviews(_src(spark, source_dir), TableIndex(spark, f"{run}/index"), f"{run}/reports")


def event_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete review event documents, loaded into the index; incomplete events are kept beside it."""
    run = new_run_dir(spark, "event_documents")
    return D.publish_events(_src(spark, source_dir), TableIndex(spark, f"{run}/index"), f"{run}/incomplete_events")


def incomplete_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review documents with a missing value."""
    return R.incomplete_reviews(_src(spark, source_dir))


def incomplete_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched events dropped for a missing value."""
    return R.incomplete_events(_src(spark, source_dir))


# Checks and data quality.


def check_unmapped_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashes the identity bridge loses entirely."""
    return K.check_unmapped_commits(_src(spark, source_dir))


def check_repeated_repositories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories mapped more than once for version control."""
    return K.check_repeated_repositories(_src(spark, source_dir))


def scm_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both source checks with verdicts."""
    return K.scm_checks(_src(spark, source_dir))


def unmapped_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person ids in use without a bridge row."""
    return K.unmapped_people(_src(spark, source_dir))


def unregistered_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridged uuids that are not registered."""
    return K.unregistered_identities(_src(spark, source_dir))


def dangling_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled organisation ids without an organisation row."""
    return K.dangling_organizations(_src(spark, source_dir))


def unclassified_repositories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories under no project, with the reason."""
    return K.unclassified_repositories(_src(spark, source_dir))


def commits_lost_to_affiliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits lost because every enrollment misses the commit date."""
    return K.commits_lost_to_affiliation(_src(spark, source_dir))


def repeated_review_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review numbers imported more than once."""
    return K.repeated_review_numbers(_src(spark, source_dir))


def repeated_commit_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashes imported more than once."""
    return K.repeated_commit_hashes(_src(spark, source_dir))


def bridge_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person ids bridged to several uuids."""
    return K.bridge_conflicts(_src(spark, source_dir))


def orphan_review_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review changes of missing reviews."""
    return K.orphan_review_changes(_src(spark, source_dir))


def overlapping_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping employment periods of one person."""
    return K.overlapping_enrollments(_src(spark, source_dir))


# Dashboard panels.


def monthly_commits_by_organization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits and authors per organisation and month."""
    return A.monthly_commits_by_organization(_src(spark, source_dir))


def monthly_active_authors_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authors and commits per project and month."""
    return A.monthly_active_authors_by_project(_src(spark, source_dir))


def lines_by_organization_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines added and removed per organisation and year."""
    return A.lines_by_organization_year(_src(spark, source_dir))


def commits_by_time_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits and authors per time zone hour."""
    return A.commits_by_time_zone(_src(spark, source_dir))


def commits_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits and authors per branch over all branches."""
    return A.commits_by_branch(_src(spark, source_dir))


def newcomers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authors per month of their first commit."""
    return A.newcomers_by_month(_src(spark, source_dir))


def review_time_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review volume, merges and days open per project."""
    return A.review_time_by_project(_src(spark, source_dir))


def open_review_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open reviews per project with their age."""
    return A.open_review_backlog(_src(spark, source_dir))


def weekly_review_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews merged and abandoned per week."""
    return A.weekly_review_outcomes(_src(spark, source_dir))


def top_reviewers_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most active code reviewers per project."""
    return A.top_reviewers_by_project(_src(spark, source_dir))


def bot_activity_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of commits and events made by bots."""
    return A.bot_activity_share(_src(spark, source_dir))


def first_review_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from opening to the first code-review vote."""
    return A.first_review_response(_src(spark, source_dir))


def review_time_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days open per project."""
    return A.review_time_percentiles_approx(_src(spark, source_dir))


def distinct_authors_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct authors per repository."""
    return A.distinct_authors_approx(_src(spark, source_dir))


def contributor_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authors per organisation and month who commit again within three months."""
    return A.contributor_retention(_src(spark, source_dir))


def repository_activity_decay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month of the last commit and recent commits per repository."""
    return A.repository_activity_decay(_src(spark, source_dir))


def review_load_by_reviewer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open reviews each person has voted on."""
    return A.review_load_by_reviewer(_src(spark, source_dir))


def time_to_merge_by_patchsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days open of merged reviews by number of patchsets."""
    return A.time_to_merge_by_patchsets(_src(spark, source_dir))


def first_commit_to_first_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each person's first reported commit to their first submitted review."""
    return A.first_commit_to_first_review(_src(spark, source_dir))


def bot_account_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted bot flag of identities without one, learnt from those with one."""
    return B.bot_account_classifier(_src(spark, source_dir))


# People, projects and the course of reviews.


def identity_merge_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identities that share an account or an email address and should be one person."""
    return P.identity_merge_proposals(_src(spark, source_dir))


def merged_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the people tables with proposed merges applied; the merged identities."""
    return P.merged_people(_src(spark, source_dir), new_run_dir(spark, "merged_people"))


def employer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """One employer at a time per person, from overlapping and repeated enrollments."""
    return P.employer_timeline(_src(spark, source_dir))


def employer_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """An employer for each person without any, from people with the same email domain."""
    return P.employer_suggestions(_src(spark, source_dir))


def contribution_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores everything people did in both sources with their employer at the time; the ledger."""
    path = f"{new_run_dir(spark, 'contribution_ledger')}/ledger"
    L.write_ledger(_src(spark, source_dir), path)
    return L.read_ledger(spark, path)


def organization_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits, reviews, votes and active people per organisation and month."""
    return L.organization_activity(L.contribution_ledger(_src(spark, source_dir)))


def reviews_between_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes of each organisation's people on the reviews of each organisation."""
    ledger = L.contribution_ledger(_src(spark, source_dir))
    return L.reviews_between_organizations(ledger)


def reviewer_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each person by how much influential people rely on their reviews."""
    return I.reviewer_influence(_src(spark, source_dir))


def reviewer_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to three people to ask for each open review, from those who know its project and submitter."""
    return I.reviewer_suggestions(_src(spark, source_dir))


def identity_activity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's longest pause between two contributions and the project they came back to."""
    return L.identity_activity_gaps(_src(spark, source_dir))


def review_waiting_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours each review waited for reviewers and for its submitter."""
    return T.review_waiting_time(_src(spark, source_dir))


def review_backlog_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews open at each month's end per project, with their mean age."""
    return T.review_backlog_by_month(_src(spark, source_dir))


def review_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """All events of each review in order, as one nested record."""
    return T.review_histories(_src(spark, source_dir))


def review_survival_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each project's reviews still undecided after so many days."""
    return T.review_survival_by_project(_src(spark, source_dir))


def contribution_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest authors and organisations that made half of each project's commits."""
    return J.contribution_concentration(_src(spark, source_dir))


def commit_review_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review that each reported commit came through."""
    return J.commit_review_links(_src(spark, source_dir))


def orphaned_files_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files per project whose authors have all left, or all but one."""
    return J.orphaned_files_by_project(_src(spark, source_dir))


def project_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each repository under no project, the project with the most similar contributors."""
    return J.project_suggestions(_src(spark, source_dir))


# Full runs, reports and index loads. Each run writes into a new folder under the
# shared output root and returns what it wrote, read back.


def bulk_index_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk request lines of every document of the default community."""
    return D.document_lines(_src(spark, source_dir))


def packed_commit_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value rows of the packed commit report, as compact JSON arrays with epoch dates."""
    packed = C.commits_packed(_src(spark, source_dir))
    return packed.select("id", json_array(packed, "utime").alias("values"))


def scm_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the five commit report files of the default community; rows per file."""
    run = new_run_dir(spark, "scm_report")
    return D.scm_report_files(_src(spark, source_dir), f"{run}/{C.DEFAULT_DASHBOARD}")


def scr_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the review report file of the default community; rows in it."""
    run = new_run_dir(spark, "scr_report")
    return D.scr_report_files(_src(spark, source_dir), f"{run}/{R.DEFAULT_DASHBOARD}")


def dashboard_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all four document types of the default community into its indexes."""
    run = new_run_dir(spark, "dashboard_index")
    sink = TableIndex(spark, f"{run}/index")
    return D.load_dashboard(_src(spark, source_dir), sink, replace=True, report_dir=f"{run}/reports")


def dashboards_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs two communities bound to the same sources, each with its own indexes and reports."""
    run = new_run_dir(spark, "dashboards_all")
    src = _src(spark, source_dir)
    communities = [D.Community(name, src) for name in COMMUNITIES]
    sink = TableIndex(spark, f"{run}/index")
    return D.load_dashboards(communities, sink, replace=True, report_root=f"{run}/reports")


def _refreshed_index(src: Sources, run: str) -> TableIndex:
    """An index of all commit documents, refreshed with those authored from 2016-01-01 on."""
    sink = TableIndex(src.spark, f"{run}/index")
    index = "dashboard-scm"
    sink.load(index, bulk_lines(C.commit_documents(src), index, "commit", "id"))
    D.refresh_commits(src, sink, REFRESH_SINCE)
    return sink


def commit_refresh_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes a commit index with commits authored from 2016-01-01 on; the index read back."""
    sink = _refreshed_index(_src(spark, source_dir), new_run_dir(spark, "commit_refresh_since"))
    docs = D.commit_documents_in_index(sink, "dashboard-scm")
    return docs.select("id", "author_date", "hash", "author_uuid", "org_id", "added", "removed",
                       "repo_id", "dashboard")


def index_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces an index, loads the commit and repository documents twice; the index read back."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "index_upsert")
    src = _src(spark, source_dir)
    sink = TableIndex(spark, f"{run}/index")
    index = "dashboard-scm"
    sink.reset(index, D.SCM_TYPES)
    lines = D.scm_lines(src, C.DEFAULT_DASHBOARD, C.MASTER_ONLY).checkpoint()
    sink.load(index, lines)
    sink.load(index, lines)
    return sink.read(index)


def index_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrects the documents that refreshes left outdated in a commit index; the corrections."""
    src = _src(spark, source_dir)
    return D.reconcile_commits(src, _refreshed_index(src, new_run_dir(spark, "index_reconcile")))


def index_field_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all documents; the declared type of each field and how many documents fill it."""
    sink = TableIndex(spark, f"{new_run_dir(spark, 'index_field_coverage')}/index")
    D.load_dashboard(_src(spark, source_dir), sink, replace=True)
    return D.field_coverage(sink, D.type_indexes(C.DEFAULT_DASHBOARD))


def index_load_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every request that loads all documents into a server with one type per index; the requests."""
    return D.load_requests(_src(spark, source_dir), f"{new_run_dir(spark, 'index_load_requests')}/requests")


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every dataset of one full run."""
    return V.stage_row_counts(_src(spark, source_dir))


def source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per source table and NULLs where none are promised."""
    return V.source_snapshot(_src(spark, source_dir))


# Streams. Each job reads its stream tables from ``source_dir`` until no input is
# left, with progress checkpointed in its run folder, and returns the sink content.


def review_times_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review times and patchsets maintained from a stream of changes."""
    run = new_run_dir(spark, "review_times_stream")
    src = _src(spark, source_dir)
    sink = TableIndex(spark, f"{run}/index")
    query = start_review_state(
        table_stream(spark, source_dir, "changes"), sink, "review-state", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return review_times_from_state(sink, "review-state", src.trackers())


def event_documents_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event documents kept current from a stream of changes."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "event_documents_stream")
    sink = TableIndex(spark, f"{run}/index")
    job = EventDocumentsJob(_src(spark, source_dir), sink, "dashboard-scr", f"{run}/state")
    job.start(table_stream(spark, source_dir, "changes"), f"{run}/checkpoint").awaitTermination()
    return event_documents_in_index(sink, "dashboard-scr")


def commit_documents_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit documents kept current while commits and actions arrive as streams."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "commit_documents_stream")
    sink = TableIndex(spark, f"{run}/index")
    job = CommitDocumentsJob(_src(spark, source_dir), sink, "dashboard-scm", f"{run}/state")
    queries = job.start(
        table_stream(spark, source_dir, "scmlog"), table_stream(spark, source_dir, "actions"),
        f"{run}/checkpoint",
    )
    for query in queries:
        query.awaitTermination()
    return D.commit_documents_in_index(sink, "dashboard-scm")
