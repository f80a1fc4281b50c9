"""Everything people did, from version control and code review, in one ledger."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions import days_open, epoch_micros, month_start
from forgelens.operators import first_per_key, in_period, profiles, with_next_time
from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.runtime import ensure_checkpoint_dir
from forgelens.sources import Sources

LEDGER_COLUMNS = ["kind", "id", "uuid", "done_at", "org_id", "org_name", "review", "field"]
VOTE = "Code-Review"


def with_employer(entries: DataFrame, src: Sources) -> DataFrame:
    """Adds ``org_id`` and ``org_name``, the employer of ``uuid`` at ``done_at``, to entries keyed by kind and id.

    Of several periods the latest start counts, then the lowest organisation id. Without
    one the entry stays, under ``(0, 'Unknown')``.
    """
    periods = src.enrollments().select(F.col("uuid").alias("_uuid"), "organization_id", "start", "end")
    paired = entries.join(periods, (F.col("uuid") == F.col("_uuid")) & in_period("done_at"), "left")
    picked = first_per_key(paired, ["kind", "id"], [F.col("start").desc_nulls_last(), F.col("organization_id").asc()])
    names = src.organizations().select(F.col("id").alias("organization_id"), F.col("name").alias("org_name"))
    return picked.join(names, "organization_id", "left").withColumns({
        "org_id": F.coalesce("organization_id", F.lit(0)), "org_name": F.coalesce("org_name", F.lit(C.UNKNOWN_ORG)),
    })


def contribution_ledger(src: Sources) -> DataFrame:
    """One row per commit, submitted review and review event, with the person and their employer then.

    Commits are those of the commit documents with the employer given there. An event that
    was delivered several times, or by an account with several identities, counts once.
    """
    commits = C.commit_document_columns(src, ["id", "author_uuid", "author_date", "org_id", "org_name"]).select(
        F.lit("commit").alias("kind"), "id", F.col("author_uuid").alias("uuid"), F.col("author_date").alias("done_at"),
        "org_id", "org_name", F.lit(None).cast("string").alias("review"), F.lit(None).cast("string").alias("field"),
    )
    reviews = R.kept_reviews(src, ("submitted_on",)).select(
        F.lit("review").alias("kind"), "id", "uuid", F.col("submitted_on").alias("done_at"), F.col("issue").alias("review"),
        F.lit(None).cast("string").alias("field"),
    )
    events = first_per_key(R.review_events(src), ["id"], [F.col("uuid").asc()]).select(
        F.lit("event").alias("kind"), "id", "uuid", F.col("event_date").alias("done_at"), "review", "field"
    )
    employed = with_employer(reviews.unionByName(events), src)
    return commits.unionByName(employed.select(*commits.columns)).select(*LEDGER_COLUMNS)


def write_ledger(src: Sources, path: str) -> None:
    """Stores the ledger under ``path`` as a new version that replaces the earlier ones for readers."""
    stamped = contribution_ledger(src).withColumn("version", F.lit(time.time_ns()))
    stamped.write.mode("append").partitionBy("version").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored ledger."""
    stored = spark.read.parquet(path)
    latest = stored.agg(F.max("version")).first()[0]
    return stored.filter(F.col("version") == latest).select(*LEDGER_COLUMNS)


def organization_activity(ledger: DataFrame) -> DataFrame:
    """Commits, reviews, votes and active people per organisation and month."""
    of_kind = lambda test: F.count_if(F.coalesce(test, F.lit(False)))
    return ledger.groupBy("org_id", month_start("done_at").alias("month")).agg(
        F.min("org_name").alias("org_name"),
        of_kind(F.col("kind") == "commit").alias("commits"),
        of_kind(F.col("kind") == "review").alias("reviews"),
        of_kind((F.col("kind") == "event") & (F.col("field") == VOTE)).alias("votes"),
        F.count_distinct("uuid").alias("people"),
    )


def reviews_between_organizations(ledger: DataFrame) -> DataFrame:
    """Votes of each organisation's people on each organisation's reviews."""
    submitted = ledger.filter(F.col("kind") == "review").select("review", F.col("org_id").alias("submitter_org"))
    votes = ledger.filter((F.col("kind") == "event") & (F.col("field") == VOTE)).select("review", "uuid", F.col("org_id").alias("reviewer_org"))
    return votes.join(submitted, "review").groupBy("submitter_org", "reviewer_org").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("review").alias("reviews"), F.count_distinct("uuid").alias("reviewers")
    )


def identity_activity_gaps(src: Sources) -> DataFrame:
    """Each person's longest pause between two contributions, and what they came back to.

    Contributions are those of the ledger. ``kind`` and ``project`` are those of the first one
    after the pause; a commit has the project of its repository, anything else that of its
    review. Of equal pauses the earliest counts. Times after the retrieval time or up to
    1970-01-01, where unset clocks stand, are left out. People seen only once have no row.
    """
    ensure_checkpoint_dir(src.spark)
    commits = C.commit_document_columns(src, ["id", "author_uuid", "author_date", "project_name"]).select(
        F.lit("commit").alias("kind"), "id", F.col("author_uuid").alias("uuid"), F.col("author_date").alias("done_at"), F.col("project_name").alias("project")
    )
    kept = R.kept_reviews(src, ("submitted_on", "project"))
    reviews = kept.select(F.lit("review").alias("kind"), "id", "uuid", F.col("submitted_on").alias("done_at"), "project")
    events = first_per_key(R.review_events(src), ["id"], [F.col("uuid").asc()]).join(kept.select(F.col("issue").alias("review"), "project"), "review", "left")
    entries = commits.unionByName(reviews).unionByName(
        events.select(F.lit("event").alias("kind"), "id", "uuid", F.col("event_date").alias("done_at"), "project")
    )
    timely = (F.col("done_at") >= F.lit("1970-01-02").cast("timestamp_ntz")) & F.coalesce(F.col("done_at") <= R.retrieval_time_value(src), F.lit(True))
    times = entries.filter(timely).groupBy("uuid", "done_at").agg(F.min(F.struct("kind", "id", "project")).alias("first")).checkpoint()
    pauses = with_next_time(times.select("uuid", "done_at"), "uuid", "done_at", "done_at", "back_at").filter("back_at IS NOT NULL")
    length = epoch_micros("back_at") - epoch_micros("done_at")
    longest = pauses.groupBy("uuid").agg(F.max(F.struct(length.alias("length"), (-epoch_micros("done_at")).alias("early"), "done_at", "back_at")).alias("pause"))
    back = times.select("uuid", F.col("done_at").alias("back_at"), "first")
    return longest.select("uuid", F.col("pause.done_at").alias("left_at"), "pause.back_at").join(back, ["uuid", "back_at"]).join(profiles(src), "uuid", "left").select(
        "uuid", "name", "left_at", "back_at", days_open("left_at", "back_at").alias("days"), "first.kind", "first.project"
    )
