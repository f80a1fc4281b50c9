"""Report files of one community: five commit files and one review file.

Every file is one names/values object in shards (:mod:`forgelens.sinks.report`) in
the community's own report directory. The commit rows and the author ids feed
two files each, so they are stored once and both files read the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.runtime import stored
from forgelens.sinks import count_names_values, write_names_values
from forgelens.sources import Sources

SCM_FILES = ("scm-commits.json", "scm-messages.json", "scm-orgs.json", "scm-repos.json", "scm-persons.json")
SCR_FILES = ("scr-reviews.json",)


def write_scm_report(src: Sources, folder: str, scope: C.Scope = C.MASTER_ONLY,
                     dashboard: str = C.DEFAULT_DASHBOARD, dateformat: str = "utime",
                     commit_rows: DataFrame | None = None, authors: DataFrame | None = None,
                     organizations: DataFrame | None = None, repositories: DataFrame | None = None) -> dict[str, str]:
    """Writes the five commit files under ``folder``; returns file name to path.

    Commits are ordered by author date and id, repositories by id. Wide commit
    documents get no file. Rows that are given are read several times.
    """
    rows = commit_rows if commit_rows is not None else stored(C.commits(src, scope, dashboard))
    authors = authors if authors is not None else stored(C.commit_authors(src, scope))
    organizations = organizations if organizations is not None else stored(C.commit_organizations(src))
    repositories = repositories if repositories is not None else stored(C.repository_dimension(src))
    commits = rows.count()
    datasets = {
        "scm-commits.json": (C.commits_packed(src, scope, dashboard, rows, authors), ["date", "id"]),
        "scm-messages.json": (C.commit_messages(src, scope, dashboard, rows), ["id"]),
        "scm-orgs.json": (organizations, ["org_id"]),
        "scm-repos.json": (repositories, ["repo_id"]),
        "scm-persons.json": (authors, ["id"]),
    }
    out = {}
    for name, (df, order) in datasets.items():
        known = commits if name in ("scm-commits.json", "scm-messages.json") else None
        out[name] = write_names_values(df, f"{folder}/{name}", dateformat, order_by=order, rows=known)
    return out


def write_scr_report(src: Sources, folder: str, dashboard: str = R.DEFAULT_DASHBOARD,
                     dateformat: str = "utime", review_docs: DataFrame | None = None) -> dict[str, str]:
    """Writes the review file under ``folder``; events get no file."""
    docs = review_docs if review_docs is not None else stored(R.review_documents(src, dashboard))
    name = SCR_FILES[0]
    return {name: write_names_values(docs, f"{folder}/{name}", dateformat, order_by=["id"])}


def report_row_counts(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """``(file, rows)``: the number of value rows read back from each written file."""
    parts = [
        count_names_values(spark, path)
        .select(F.lit(name).alias("file"), F.col("rows").cast("long"))
        for name, path in files.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
