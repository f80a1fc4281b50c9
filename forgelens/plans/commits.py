"""Commit datasets of one community.

Every dataset is a lazy DataFrame built from the source tables. The order of the
steps matters for the results: branch, date and enrollment conditions are applied
to every candidate row *before* one row per hash is kept, so a hash keeps a
qualifying copy even when another copy fails a condition, and an author whose
enrollments all miss the commit date loses the commit.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions import author_label, short_message, to_utc, tz_hour
from forgelens.operators import (
    commit_branch_name,
    commits_on_any_branch,
    commits_on_master,
    dense_index,
    enrollment_candidates,
    fill_defaults,
    first_per_key,
    in_period,
    profiled_bridge,
    profiles,
    registered_bridge,
)
from forgelens.sources import Sources

DEFAULT_DASHBOARD = "Dashboard"
UNKNOWN_ORG = "Unknown"
UNCLASSIFIED = "Unclassified"
TOP_LEVEL = "Top level"


@dataclass(frozen=True)
class Scope:
    """Which commits a run covers: master only unless ``all_branches``, and author
    dates from ``since`` on (local wall time, inclusive) when given."""

    all_branches: bool = False
    since: datetime | str | None = None

    def since_literal(self):
        if self.since is None:
            return None
        text = self.since if isinstance(self.since, str) else self.since.isoformat(sep=" ")
        return F.lit(text).cast("timestamp_ntz")


MASTER_ONLY = Scope()
ALL_BRANCHES = Scope(all_branches=True)


def _commit_log(src: Sources, scope: Scope) -> DataFrame:
    log = src.scmlog()
    since = scope.since_literal()
    if since is not None:
        log = log.filter(F.col("author_date") >= since)
    return log


def _branch_of_commits(src: Sources, scope: Scope) -> DataFrame:
    """``(id, branch_name)`` of the commits in the branch scope, one row per commit."""
    if scope.all_branches:
        return commit_branch_name(src)
    return commits_on_master(src).withColumn("branch_name", F.lit("master"))


def _affiliation_candidates(log: DataFrame, src: Sources) -> DataFrame:
    """Commit rows paired with each registered bridge row of the author and each
    enrollment of that uuid, kept when the enrollment covers the commit date.

    The author's profile comes along, so identities are read once."""
    people = profiled_bridge(src, "scm").withColumnsRenamed({"people_id": "author_id", "name": "author_name"})
    paired = log.join(people, "author_id", "inner")
    return enrollment_candidates(paired, src).filter(in_period("date"))


def _affiliation_order() -> list:
    return [
        F.col("start").desc_nulls_last(),
        F.coalesce(F.col("organization_id"), F.lit(0)).asc(),
    ]


def _with_org_names(df: DataFrame, src: Sources) -> DataFrame:
    orgs = src.organizations().select(
        F.col("id").alias("organization_id"), F.col("name").alias("_org_name")
    )
    named = df.join(orgs, "organization_id", "left").withColumns(
        {"org_id": F.col("organization_id").cast("long"), "org_name": F.col("_org_name")}
    )
    return fill_defaults(named, {"org_id": 0, "org_name": UNKNOWN_ORG})


def commits(src: Sources, scope: Scope = MASTER_ONLY, dashboard: str = DEFAULT_DASHBOARD) -> DataFrame:
    """One row per commit hash in scope with its resolved author and employer.

    The copy kept per hash is the candidate with the lowest id, then the latest
    enrollment start (NULL last), the lowest organisation id, the branch
    ``master`` before others, the branch name and the uuid.
    """
    return profiled_commits(src, scope, dashboard).drop("bot")


def profiled_commits(src: Sources, scope: Scope = MASTER_ONLY, dashboard: str = DEFAULT_DASHBOARD) -> DataFrame:
    """:func:`commits` with the bot flag of the author."""
    # Messages can be many kilobytes; only their first characters are reported,
    # so they are cut before the rows travel through any shuffle.
    log = _commit_log(src, scope).select(
        "id", "rev", "author_id", "repository_id", "author_date", "author_date_tz",
        "date", "date_tz", short_message("message").alias("message"),
    )
    on_branch = log.join(_branch_of_commits(src, scope), "id", "inner")
    cands = _affiliation_candidates(on_branch, src)
    picked = first_per_key(
        cands,
        ["rev"],
        [F.col("id").asc(), *_affiliation_order(),
         (F.col("branch_name") != F.lit("master")).asc(), F.col("branch_name").asc(),
         F.col("uuid").asc()],
    )
    return _with_org_names(picked, src).select(
        F.col("id"),
        F.col("author_date").alias("date"),
        F.col("date").alias("commit_date"),
        F.col("uuid").alias("author_uuid"),
        author_label("author_name", "org_name").alias("name"),
        F.col("org_id"),
        F.col("repository_id").alias("repo_id"),
        F.col("message"),
        F.col("rev").alias("hash"),
        tz_hour("author_date_tz").alias("tz"),
        F.col("author_date_tz").alias("tz_orig"),
        to_utc("author_date", "author_date_tz").alias("utc_author"),
        to_utc("date", "date_tz").alias("utc_commit"),
        F.col("org_name"),
        F.col("branch_name"),
        F.col("author_name"),
        F.lit(dashboard).alias("dashboard"),
        F.col("bot"),
    )


def commit_time_zones(src: Sources) -> DataFrame:
    """Normalised time zone hour and UTC author and commit times of every commit row."""
    log = src.scmlog()
    return log.select(
        "id",
        tz_hour("author_date_tz").alias("tz"),
        F.col("author_date_tz").alias("tz_orig"),
        to_utc("author_date", "author_date_tz").alias("utc_author"),
        to_utc("date", "date_tz").alias("utc_commit"),
    )


def commit_affiliations(src: Sources) -> DataFrame:
    """The employer of each commit's author on the commit date, one row per commit row.

    No branch condition applies. Commits whose candidate pairs all fail the period
    test are absent.
    """
    log = src.scmlog().select("id", "author_id", "date")
    cands = _affiliation_candidates(log, src)
    picked = first_per_key(cands, ["id"], [*_affiliation_order(), F.col("uuid").asc()])
    return _with_org_names(picked, src).select("id", "uuid", "org_id", "org_name")


def commit_lines(src: Sources, scope: Scope = MASTER_ONLY) -> DataFrame:
    """``(id, added, removed)`` per hash in scope, from the lowest qualifying id.

    No identity condition. A copy qualifies only if at least one count is known;
    counts are never summed over copies, actions or branches.
    """
    log = _commit_log(src, scope).select("id", "rev", "added", "removed").filter(
        F.col("added").isNotNull() | F.col("removed").isNotNull()
    )
    scoped = log.join(_branch_of_commits(src, scope).select("id"), "id", "left_semi")
    return first_per_key(scoped, ["rev"], [F.col("id").asc()]).select("id", "added", "removed")


def _author_uuids(src: Sources, scope: Scope) -> DataFrame:
    log = _commit_log(src, scope).select("id", "author_id")
    if scope.all_branches:
        # With every branch in scope, an author needs a file action, whatever its branch row.
        on_branch = log.join(
            src.actions().select(F.col("commit_id").alias("id")), "id", "left_semi"
        )
    else:
        on_branch = log.join(commits_on_master(src), "id", "left_semi")
    people = registered_bridge(src, "scm").withColumnRenamed("people_id", "author_id")
    return on_branch.join(people, "author_id", "inner").select("uuid").distinct()


def commit_authors(src: Sources, scope: Scope = MASTER_ONLY) -> DataFrame:
    """Registered authors in scope with profile name, bot flag and a dense id.

    No enrollment test, so some authors have no row in :func:`commits`. The id is
    the rank of the uuid in binary order, 0..n-1, and is valid within one run.
    """
    authors = _author_uuids(src, scope).join(profiles(src), "uuid", "inner")
    return dense_index(authors, "uuid", "id").select("uuid", "name", "bot", "id")


def commit_organizations(src: Sources) -> DataFrame:
    """Organisations that employed an author at the time of one of their commits,
    plus ``(0, 'Unknown')``.

    Branch names and ``since`` do not apply, but the commit needs an action on an
    existing branch row. Overlapping periods let several organisations qualify.
    Organisation ids without a row in organizations do not appear.
    """
    log = src.scmlog().select("id", "author_id", "date")
    scoped = log.join(commits_on_any_branch(src), "id", "left_semi")
    people = registered_bridge(src, "scm").withColumnRenamed("people_id", "author_id")
    periods = src.enrollments().select("uuid", "organization_id", "start", "end")
    hits = scoped.join(people, "author_id", "inner").join(periods, "uuid", "inner").filter(
        in_period("date")
    )
    orgs = src.organizations().select(F.col("id").alias("org_id"), F.col("name").alias("org_name"))
    used = hits.select(F.col("organization_id").alias("org_id")).distinct()
    found = orgs.join(used, "org_id", "left_semi")
    unknown = src.spark.range(1).select(
        F.lit(0).cast("long").alias("org_id"), F.lit(UNKNOWN_ORG).alias("org_name")
    )
    return unknown.unionByName(found)


def repository_projects(src: Sources) -> DataFrame:
    """Every repository with the one project it belongs to, or ``(0, 'Unclassified')``.

    A mapping matches a git repository whose uri equals its repository name
    exactly; the lowest named project id wins.
    """
    repos = src.repositories().select("id", "name", "uri", "type")
    maps = (
        src.project_repositories()
        .filter(F.col("project_id").isNotNull() & F.col("project_name").isNotNull())
        .select(F.col("repository_name").alias("uri"), "project_id", "project_name")
    )
    matched = (
        repos.filter(F.col("type") == F.lit("git"))
        .select("id", "uri")
        .join(maps, "uri", "inner")
        .groupBy("id")
        .agg(F.min(F.struct("project_id", "project_name")).alias("p"))
    )
    joined = repos.join(matched, "id", "left").select(
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        F.col("p.project_id").alias("project_id"),
        F.col("p.project_name").alias("project_name"),
    )
    return fill_defaults(joined, {"project_id": 0, "project_name": UNCLASSIFIED})


def repositories_top_level(src: Sources) -> DataFrame:
    """Every repository under project ``(0, 'Top level')``, for communities without a project map."""
    return src.repositories().select(
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        F.lit(0).cast("long").alias("project_id"),
        F.lit(TOP_LEVEL).alias("project_name"),
    )


def repository_dimension(src: Sources) -> DataFrame:
    """Repository projects from the project map, or the single top level when there is none."""
    if src.has_table("project_repositories"):
        return repository_projects(src)
    return repositories_top_level(src)


def commits_packed(src: Sources, scope: Scope = MASTER_ONLY, dashboard: str = DEFAULT_DASHBOARD,
                   commit_rows: DataFrame | None = None, authors: DataFrame | None = None) -> DataFrame:
    """Narrow commit facts whose ``author`` is the dense author id of :func:`commit_authors`."""
    c = commit_rows if commit_rows is not None else commits(src, scope, dashboard)
    a = authors if authors is not None else commit_authors(src, scope)
    ids = a.select(F.col("uuid").alias("author_uuid"), F.col("id").alias("author"))
    return c.join(ids, "author_uuid", "left").select(
        "id", "date", "author", F.col("org_id").alias("org"), F.col("repo_id").alias("repo"), "tz"
    )


def commit_messages(src: Sources, scope: Scope = MASTER_ONLY, dashboard: str = DEFAULT_DASHBOARD,
                    commit_rows: DataFrame | None = None) -> DataFrame:
    """Shortened message and hash per commit."""
    c = commit_rows if commit_rows is not None else commits(src, scope, dashboard)
    return c.select("id", "message", "hash")


COMMIT_DOCUMENT_COLUMNS = [
    "id", "author_date", "commit_date", "utc_author", "utc_commit", "message", "hash", "tz",
    "author_uuid", "author_name", "bot", "added", "removed", "org_id", "org_name", "repo_id",
    "repo_name", "project_id", "project_name", "branch_name", "dashboard",
]


def author_affiliations(src: Sources) -> DataFrame:
    """Each registered author's profile with every enrollment, or with none."""
    people = profiled_bridge(src, "scm").withColumnsRenamed({"people_id": "author_id", "name": "author_name"})
    return enrollment_candidates(people, src)


def commit_documents(src: Sources, scope: Scope = MASTER_ONLY, dashboard: str = DEFAULT_DASHBOARD,
                     affiliations: DataFrame | None = None, repositories: DataFrame | None = None) -> DataFrame:
    """Wide commit documents: commits with line counts, repository project and bot flag.

    The rows are those of :func:`commits`. Line counts are those of :func:`commit_lines`,
    so they are NULL when another copy of the hash has them. Both are decided for a hash at
    once, so the commits travel to their hash a single time. ``affiliations`` and
    ``repositories`` are the rows of :func:`author_affiliations` and :func:`repository_dimension`.
    """
    people = affiliations if affiliations is not None else author_affiliations(src)
    repos = repositories if repositories is not None else repository_dimension(src)
    log = _commit_log(src, scope).select(
        "id", "rev", "author_id", "repository_id", "author_date", "author_date_tz",
        "date", "date_tz", short_message("message").alias("message"), "added", "removed",
    )
    on_branch = log.join(_branch_of_commits(src, scope), "id", "inner")
    reported = F.col("uuid").isNotNull() & in_period("date")
    counted = F.col("added").isNotNull() | F.col("removed").isNotNull()
    # The least of these rows is the one that commits() keeps: latest start first, NULL last.
    row = F.struct(
        "id", F.col("start").isNull().alias("_open"),
        (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("start")).alias("_age"),
        F.coalesce("organization_id", F.lit(0)).alias("_org"),
        (F.col("branch_name") != F.lit("master")).alias("_side"), "branch_name", "uuid",
        "organization_id", "author_name", "bot", "repository_id", "author_date", "author_date_tz",
        "date", "date_tz", "message", "added", "removed",
    )
    picked = on_branch.join(people, "author_id", "left").filter(reported | counted).groupBy("rev").agg(
        F.min(F.when(reported, row)).alias("row"), F.min(F.when(counted, F.col("id"))).alias("lines_id"),
    ).filter(F.col("row").isNotNull()).select("rev", "lines_id", "row.*")
    own_lines = F.col("id") == F.col("lines_id")
    wide = _with_org_names(picked, src).withColumnsRenamed(
        {"repository_id": "repo_id", "uuid": "author_uuid", "rev": "hash", "date": "commit_date"}
    ).join(repos, "repo_id", "left").withColumns({
        "utc_author": to_utc("author_date", "author_date_tz"),
        "utc_commit": to_utc("commit_date", "date_tz"),
        "tz": tz_hour("author_date_tz"),
        "added": F.when(own_lines, F.col("added")),
        "removed": F.when(own_lines, F.col("removed")),
        "dashboard": F.lit(dashboard),
    })
    return wide.select(*COMMIT_DOCUMENT_COLUMNS)


def commit_document_columns(src: Sources, columns: list[str], scope: Scope = MASTER_ONLY,
                            dashboard: str = DEFAULT_DASHBOARD) -> DataFrame:
    """Only ``columns`` of :func:`commit_documents`, joining only the dimensions they need.

    Each dimension is unique on its key (one line-count row per id, one
    repository per id, one identity per uuid), so leaving a join out never changes
    the rows; it only spares the shuffle.
    """
    wide = profiled_commits(src, scope, dashboard).withColumnRenamed("date", "author_date")
    wanted = set(columns)
    if wanted & {"added", "removed"}:
        wide = wide.join(commit_lines(src, scope), "id", "left")
    if wanted & {"repo_name", "project_id", "project_name"}:
        wide = wide.join(repository_dimension(src), "repo_id", "left")
    return wide.select(*columns)
