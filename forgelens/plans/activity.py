"""Dashboard panels computed from the commit, review and event documents.

All of them are grouped aggregations with partial aggregation before the shuffle.
Distinct counts are exact unless the function name says otherwise; the
approximate ones use HyperLogLog++ sketches and the Greenwald-Khanna quantile
summary, whose state per group is bounded whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions import days_open, hours_between, month_start, week_start
from forgelens.operators import bridge, first_per_key, top_per_key, with_profile
from forgelens.plans.commits import ALL_BRANCHES, commit_document_columns, commits
from forgelens.plans.reviews import (
    event_documents,
    retrieval_time_value,
    review_document_columns,
    review_events,
    reviews,
)
from forgelens.sources import Sources


def _reviews(src: Sources, docs: DataFrame | None, columns: list[str]) -> DataFrame:
    """The review documents' ``columns``, from ``docs`` or built with only the joins they need."""
    return docs.select(*columns) if docs is not None else review_document_columns(src, columns)


def _docs(src: Sources, docs: DataFrame | None, columns: list[str]) -> DataFrame:
    """The commit documents' ``columns``, from ``docs`` or built with only the joins they need."""
    return docs.select(*columns) if docs is not None else commit_document_columns(src, columns)


def monthly_commits_by_organization(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Commits and distinct authors per organisation and calendar month."""
    d = _docs(src, docs, ["org_id", "org_name", "author_date", "author_uuid"]).withColumn(
        "month", month_start("author_date")
    )
    return d.groupBy("org_id", "month").agg(
        F.min("org_name").alias("org_name"),
        F.count(F.lit(1)).cast("long").alias("commits"),
        F.count_distinct("author_uuid").cast("long").alias("authors"),
    )


def monthly_active_authors_by_project(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Distinct authors, commits and distinct bot authors per project and month."""
    d = _docs(src, docs, ["project_id", "project_name", "author_date", "author_uuid", "bot"]).withColumn(
        "month", month_start("author_date")
    )
    return d.groupBy("project_id", "month").agg(
        F.min("project_name").alias("project_name"),
        F.count_distinct("author_uuid").cast("long").alias("authors"),
        F.count(F.lit(1)).cast("long").alias("commits"),
        F.count_distinct(F.when(F.col("bot") == 1, F.col("author_uuid"))).cast("long").alias("bots"),
    )


def lines_by_organization_year(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Lines added and removed per organisation and year of the author date."""
    d = _docs(src, docs, ["org_id", "author_date", "added", "removed"]).withColumn(
        "year", F.year("author_date")
    )
    return d.groupBy("org_id", "year").agg(
        F.sum("added").cast("long").alias("added"),
        F.sum("removed").cast("long").alias("removed"),
        F.count(F.lit(1)).cast("long").alias("commits"),
        F.count(F.when(F.col("added").isNull() & F.col("removed").isNull(), 1))
        .cast("long").alias("without_lines"),
    )


def commits_by_time_zone(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Commits and distinct authors per normalised time zone hour (NULL its own group)."""
    return _docs(src, docs, ["tz", "author_uuid"]).groupBy("tz").agg(
        F.count(F.lit(1)).cast("long").alias("commits"),
        F.count_distinct("author_uuid").cast("long").alias("authors"),
    )


def commits_by_branch(src: Sources, rows: DataFrame | None = None) -> DataFrame:
    """Commits, authors and first and last UTC author time per reported branch,
    over the commits of every branch."""
    c = rows if rows is not None else commits(src, ALL_BRANCHES)
    return c.groupBy("branch_name").agg(
        F.count(F.lit(1)).cast("long").alias("commits"),
        F.count_distinct("author_uuid").cast("long").alias("authors"),
        F.min("utc_author").alias("first"),
        F.max("utc_author").alias("last"),
    )


def newcomers_by_month(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Authors per month of their first reported commit, and how many of them are bots."""
    first = _docs(src, docs, ["author_uuid", "author_date", "bot"]).groupBy("author_uuid").agg(
        F.min("author_date").alias("first"), F.max("bot").alias("bot")
    )
    return first.groupBy(month_start("first").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("newcomers"),
        F.count(F.when(F.col("bot") == 1, 1)).cast("long").alias("bots"),
    )


def review_time_by_project(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Reviews, merges and days open per review-side project."""
    d = _reviews(src, docs, ["project", "status", "timeopen"])
    return d.groupBy("project").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.count(F.when(F.col("status") == "MERGED", 1)).cast("long").alias("merged"),
        F.count("timeopen").cast("long").alias("timed"),
        F.avg("timeopen").alias("mean_days"),
        F.max("timeopen").alias("max_days"),
    )


def open_review_backlog(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Open reviews per project at the retrieval time, with their age."""
    d = _reviews(src, docs, ["project", "status", "opened", "timeopen"])
    open_ = d.filter((F.col("status") == "NEW") & F.col("opened").isNotNull())
    return open_.groupBy("project").agg(
        F.count(F.lit(1)).cast("long").alias("open_reviews"),
        F.min("opened").alias("oldest_opened"),
        F.count(F.when(F.col("timeopen") > 30, 1)).cast("long").alias("over_30_days"),
        F.avg("timeopen").alias("mean_age_days"),
    )


def weekly_review_outcomes(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Reviews merged and abandoned per week (weeks start on Monday)."""
    d = _reviews(src, docs, ["status", "closed"])
    done = d.filter(F.col("status").isin("MERGED", "ABANDONED") & F.col("closed").isNotNull())
    return done.groupBy(week_start("closed").alias("week")).agg(
        F.count(F.when(F.col("status") == "MERGED", 1)).cast("long").alias("merged"),
        F.count(F.when(F.col("status") == "ABANDONED", 1)).cast("long").alias("abandoned"),
    )


def top_reviewers_by_project(src: Sources, events: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` people with most code-review votes per project, ties by uuid."""
    e = events if events is not None else event_documents(src)
    votes = e.filter(F.col("field") == "Code-Review").groupBy("project", "uuid").agg(
        F.count(F.lit(1)).cast("long").alias("votes"), F.max("name").alias("name")
    )
    top = top_per_key(votes, ["project"], [F.col("votes").desc(), F.col("uuid").asc()], k)
    return top.select("project", "rank", "uuid", "name", "votes")


def bot_activity_share(src: Sources, docs: DataFrame | None = None,
                       events: DataFrame | None = None) -> DataFrame:
    """Share of commits and of review events made by bot accounts."""
    def share(df: DataFrame, kind: str) -> DataFrame:
        g = df.agg(
            F.count(F.lit(1)).cast("long").alias("total"),
            F.count(F.when(F.col("bot") == 1, 1)).cast("long").alias("by_bots"),
            F.count(F.when(F.col("bot").isNull(), 1)).cast("long").alias("unknown"),
        )
        return g.select(
            F.lit(kind).alias("kind"), "total", "by_bots", "unknown",
            F.when(F.col("total") > 0, F.col("by_bots") / F.col("total")).alias("share"),
        )

    d = _docs(src, docs, ["bot"])
    e = events if events is not None else event_documents(src)
    return share(d, "commits").unionByName(share(e, "events"))


def first_review_response(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Time from a review's opening to the first code-review vote at or after it."""
    d = _reviews(src, docs, ["id", "opened"])
    opened = d.filter(F.col("opened").isNotNull()).select("id", "opened")
    votes = src.changes().filter(F.col("field") == "Code-Review").select(
        F.col("issue_id").alias("id"), "changed_on"
    )
    first = (
        votes.join(opened, "id", "inner")
        .filter(F.col("changed_on") >= F.col("opened"))
        .groupBy("id").agg(F.min("changed_on").alias("first_vote"))
    )
    out = opened.join(first, "id", "left")
    return out.select("id", "opened", "first_vote", hours_between("opened", "first_vote").alias("hours"))


def review_time_percentiles_approx(src: Sources, docs: DataFrame | None = None,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days open per project.

    The rank error is at most ``1 / accuracy`` of the group size; returned values
    occur in the group.
    """
    d = _reviews(src, docs, ["project", "timeopen"])
    timed = d.filter(F.col("timeopen").isNotNull())
    q = timed.groupBy("project").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.percentile_approx("timeopen", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "project", "reviews", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def distinct_authors_approx(src: Sources, docs: DataFrame | None = None,
                            relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct authors per repository, kept between 1 and the commit count."""
    d = _docs(src, docs, ["repo_id", "repo_name", "author_uuid"]).filter(F.col("repo_id").isNotNull())
    g = d.groupBy("repo_id").agg(
        F.min("repo_name").alias("repo_name"),
        F.count(F.lit(1)).cast("long").alias("commits"),
        F.approx_count_distinct("author_uuid", relative_error).alias("_est"),
    )
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("commits")).cast("double")
    return g.select("repo_id", "repo_name", "commits", est.alias("authors"))


def contributor_retention(src: Sources, docs: DataFrame | None = None, months: int = 3) -> DataFrame:
    """Per organisation and month: active authors, and how many of them commit again
    (under any organisation) within the next ``months`` months.

    Each active month of an author vouches for the ``months`` months before it, so
    the test is an equi-join on (author, month) with a fixed fan-out, not a pairing
    of all of an author's months.
    """
    d = _docs(src, docs, ["org_id", "author_uuid", "author_date"]).select(
        "org_id", "author_uuid", month_start("author_date").alias("month")
    )
    active = d.distinct()
    later = (
        d.select("author_uuid", "month").distinct()
        .select("author_uuid", F.explode(F.array(*[F.add_months("month", -k) for k in range(1, months + 1)]))
                .alias("month"))
        .distinct()
        .withColumn("_again", F.lit(True))
    )
    flagged = active.join(later, ["author_uuid", "month"], "left")
    counted = flagged.groupBy("org_id", "month").agg(
        F.count(F.lit(1)).cast("long").alias("authors"),
        F.count("_again").cast("long").alias("retained"),
    )
    return counted.withColumn("retention", F.col("retained") / F.col("authors"))


def review_load_by_reviewer(src: Sources) -> DataFrame:
    """Open reviews each person has cast a code-review vote on, at the retrieval time.

    A vote counts whatever else is missing about it: its old value, the reviewer's name
    or the review's branch. Repeated deliveries are one vote, and a voter bridged to two
    identities votes under the lower one.
    """
    votes = first_per_key(review_events(src).filter(F.col("field") == "Code-Review"), ["id"], [F.col("uuid").asc()])
    open_reviews = reviews(src).filter(F.col("status") == "NEW").select("review")
    load = votes.join(open_reviews, "review", "left_semi").groupBy("uuid").agg(
        F.count_distinct("review").cast("long").alias("open_reviews"),
        F.count(F.lit(1)).cast("long").alias("votes"),
    )
    return with_profile(load, src).select("uuid", "name", "open_reviews", "votes")


def repository_activity_decay(src: Sources, docs: DataFrame | None = None, days: int = 90) -> DataFrame:
    """Per repository, the month of its last commit and its commits in the ``days`` days
    before the retrieval time, to spot repositories going quiet.

    Commits dated after the retrieval time do not count. Without a retrieval time all
    commits count for the month, and the recent commits are NULL.
    """
    retrieved = retrieval_time_value(src)
    dated = _docs(src, docs, ["repo_id", "author_date"]).filter(F.col("repo_id").isNotNull()).withColumn("now", retrieved)
    active = dated.filter(F.col("now").isNull() | (F.col("author_date") <= F.col("now"))).groupBy("repo_id").agg(
        month_start(F.max("author_date")).alias("last_month"),
        F.count(F.when(F.col("author_date") >= F.timestamp_add("DAY", F.lit(-days), F.col("now")), 1)).alias("recent"),
    )
    repos = src.repositories().select(F.col("id").alias("repo_id"), F.col("name").alias("repo_name"))
    known = repos.join(active, "repo_id", "full").withColumn("now", retrieved)
    return known.select(
        "repo_id", "repo_name", "last_month",
        F.when(F.col("now").isNotNull(), F.coalesce("recent", F.lit(0))).cast("long").alias("recent_commits"),
    )


def time_to_merge_by_patchsets(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Merged reviews and their median whole days open, by number of patchsets.

    The median is exact; its state per group is one counter per distinct day value.
    """
    d = _reviews(src, docs, ["patchsets", "status", "timeopen"])
    merged = d.filter((F.col("status") == "MERGED") & F.col("timeopen").isNotNull())
    return merged.groupBy("patchsets").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.median("timeopen").alias("median_days"),
    )


def first_commit_to_first_review(src: Sources, docs: DataFrame | None = None) -> DataFrame:
    """Per person with a reported commit and a submitted review: the organisation and
    time of their first commit, their first review submission, and the whole days
    between them (negative when the review came first)."""
    d = _docs(src, docs, ["id", "author_uuid", "author_date", "org_id"])
    first = first_per_key(d, ["author_uuid"], [F.col("author_date").asc(), F.col("id").asc()]).select(
        F.col("author_uuid").alias("uuid"), "org_id", F.col("author_date").alias("first_commit")
    )
    submitters = bridge(src, "scr").withColumnRenamed("people_id", "submitted_by")
    reviews = (
        src.issues().select("submitted_by", "submitted_on").join(submitters, "submitted_by", "inner")
        .groupBy("uuid").agg(F.min("submitted_on").alias("first_review"))
    )
    both = first.join(reviews, "uuid", "inner")
    return both.select(
        "uuid", "org_id", "first_commit", "first_review",
        days_open(F.col("first_commit"), F.col("first_review")).alias("days"),
    )
