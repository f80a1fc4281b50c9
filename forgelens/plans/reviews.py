"""Code review datasets of one community.

Review changes are the largest input. They are reduced to one row per review in a
single aggregation pass (latest opening, latest closing, distinct patchsets)
before any join, so the per-review attributes cost one shuffle of partial
aggregates instead of one scan per attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions import days_open, is_closing, is_event, is_opening, patchset_value
from forgelens.operators import (
    bridge,
    complete_rows,
    first_per_key,
    incomplete_rows,
    profiled_bridge,
    profiles,
    registered_bridge,
    with_profile,
)
from forgelens.sources import Sources

DEFAULT_DASHBOARD = "Dashboard"

REVIEW_DOCUMENT_COLUMNS = [
    "id", "review", "summary", "submitter", "status", "uuid", "branch", "url", "githash",
    "project", "opened", "closed", "timeopen", "patchsets", "name", "bot", "dashboard",
]
EVENT_COLUMNS = ["id", "review", "uuid", "field", "patchset", "tag", "event_date"]
EVENT_DOCUMENT_COLUMNS = [
    "id", "review", "uuid", "field", "patchset", "tag", "event_date", "name", "bot", "opened",
    "closed", "branch", "project", "patchsets", "status", "timeopen", "dashboard",
]


def retrieval_time(src: Sources) -> DataFrame:
    """One row: the latest non-NULL retrieval time over all trackers (NULL if none)."""
    return src.trackers().agg(F.max("retrieved_on").alias("retrieval_time"))


def retrieval_time_value(src: Sources) -> Column:
    """The retrieval time as a scalar subquery, evaluated once per query."""
    return retrieval_time(src).scalar()


def change_summary(src: Sources) -> DataFrame:
    """Per issue id: latest opening change, latest closing change, distinct patchsets.

    Repeated change rows change nothing, since only maxima and distinct values are kept.
    """
    return src.changes().groupBy("issue_id").agg(
        F.max(F.when(is_opening(), F.col("changed_on"))).alias("opened"),
        F.max(F.when(is_closing(), F.col("changed_on"))).alias("last_closing"),
        F.count_distinct(patchset_value()).alias("patchset_count"),
    )


def review_opened(src: Sources) -> DataFrame:
    """``(id, opened)``: the latest opening change of each review that has one."""
    s = change_summary(src).filter(F.col("opened").isNotNull())
    return s.select(F.col("issue_id").alias("id"), "opened")


def review_closed(src: Sources) -> DataFrame:
    """``(id, closed)``: the latest merge or abandonment of each review that has one."""
    s = change_summary(src).filter(F.col("last_closing").isNotNull())
    return s.select(F.col("issue_id").alias("id"), F.col("last_closing").alias("closed"))


def _timing(summary: DataFrame, retrieved: Column) -> DataFrame:
    # The retrieval time is a scalar subquery: bind it to a column once, so the
    # day arithmetic below refers to the column instead of repeating the subquery.
    closed = summary.select(
        F.col("issue_id").alias("id"),
        "opened",
        F.when(F.col("opened").isNotNull(), F.coalesce(F.col("last_closing"), retrieved)).alias("closed"),
        F.when(F.col("patchset_count") > 0, F.col("patchset_count")).cast("long").alias("patchsets"),
    )
    return closed.select(
        "id", "opened", "closed", days_open(F.col("opened"), F.col("closed")).alias("timeopen"), "patchsets"
    )


def review_times(src: Sources) -> DataFrame:
    """``(id, opened, closed, timeopen)`` for every issue id with an opening change.

    Open reviews run to the retrieval time; ``timeopen`` is whole days, truncated
    toward zero, and negative when the closing change precedes the opening one.
    """
    t = _timing(change_summary(src), retrieval_time_value(src))
    return t.filter(F.col("opened").isNotNull()).select("id", "opened", "closed", "timeopen")


def review_patchsets(src: Sources) -> DataFrame:
    """``(id, patchsets)``: distinct non-empty old values over changes of every field."""
    s = change_summary(src).filter(F.col("patchset_count") > 0)
    return s.select(F.col("issue_id").alias("id"), F.col("patchset_count").cast("long").alias("patchsets"))


def kept_reviews(src: Sources, extra: tuple[str, ...] = ()) -> DataFrame:
    """The issue kept per review number, with its bridged submitter's uuid.

    ``extra`` issue columns travel along with the pick, which spares joining the
    issues back to themselves by id for attributes of the kept row.
    """
    issues = src.issues().select("id", "issue", "summary", "submitted_by", "status", "tracker_id", *extra)
    known = issues.join(
        src.trackers().select(F.col("id").alias("tracker_id")), "tracker_id", "left_semi"
    )
    people = bridge(src, "scr").withColumnRenamed("people_id", "submitted_by")
    pairs = known.join(people, "submitted_by", "inner")
    return first_per_key(pairs, ["issue"], [F.col("id").asc(), F.col("uuid").asc()])


def reviews(src: Sources) -> DataFrame:
    """One row per review number among issues of a known tracker whose submitter is bridged.

    The kept pair is the one with the lowest id, then the lowest uuid; the uuid
    need not be registered.
    """
    return kept_reviews(src).select(
        "id", F.col("issue").alias("review"), "summary",
        F.col("submitted_by").alias("submitter"), "status", "uuid",
    )


def review_details(src: Sources) -> DataFrame:
    """Gerrit attributes of every imported review, values as stored."""
    return src.issues().select(
        "branch", "url", F.col("change_id").alias("githash"), "project", "id"
    )


def review_submitters(src: Sources) -> DataFrame:
    """Registered people who submitted at least one review, with name and bot flag."""
    people = registered_bridge(src, "scr").withColumnRenamed("people_id", "submitted_by")
    used = src.issues().select("submitted_by").join(people, "submitted_by", "inner")
    return with_profile(used.select("uuid").distinct(), src)


def review_participants(src: Sources) -> DataFrame:
    """Registered people with at least one review change of any field, uploads included."""
    people = registered_bridge(src, "scr").withColumnRenamed("people_id", "changed_by")
    used = src.changes().select("changed_by").join(people, "changed_by", "inner")
    return with_profile(used.select("uuid").distinct(), src)


def review_events(src: Sources) -> DataFrame:
    """Review changes other than uploads, with review number and resolved person.

    One row per qualifying change row and bridge row, so repeated deliveries and
    people with two bridge rows give several rows; the uuid need not be registered.
    """
    ch = src.changes().filter(is_event())
    issues = src.issues().select(F.col("id").alias("issue_id"), F.col("issue").alias("review"))
    people = bridge(src, "scr").withColumnRenamed("people_id", "changed_by")
    ev = ch.join(issues, "issue_id", "inner").join(people, "changed_by", "inner")
    return ev.select(
        "id", "review", "uuid", "field",
        F.col("old_value").alias("patchset"), F.col("new_value").alias("tag"),
        F.col("changed_on").alias("event_date"),
    )


def review_documents(src: Sources, dashboard: str = DEFAULT_DASHBOARD) -> DataFrame:
    """Wide review documents: attributes, timing, patchsets and submitter.

    Rows with gaps stay: a review without opening change has NULL timing even when
    merged, one without patchsets has NULL, never 0. The Gerrit attributes are
    those of the kept issue (one issue row per id).
    """
    timing = _timing(change_summary(src), retrieval_time_value(src))
    kept = kept_reviews(src, ("branch", "url", "change_id", "project")).select(
        "id", F.col("issue").alias("review"), "summary", F.col("submitted_by").alias("submitter"),
        "status", "uuid", "branch", "url", F.col("change_id").alias("githash"), "project",
    )
    wide = (
        kept.join(timing, "id", "left")
        .join(profiles(src), "uuid", "left")  # the kept uuid is that of a submitter
        .withColumn("dashboard", F.lit(dashboard))
    )
    return wide.select(*REVIEW_DOCUMENT_COLUMNS)


def review_document_columns(src: Sources, columns: list[str],
                            dashboard: str = DEFAULT_DASHBOARD) -> DataFrame:
    """Only ``columns`` of :func:`review_documents`, joining only what they need.

    Timing joins one row per issue id and submitters one row per uuid, so leaving
    either out never changes the rows.
    """
    wanted = set(columns)
    extra = tuple(c for c in ("branch", "url", "change_id", "project")
                  if c in wanted or (c == "change_id" and "githash" in wanted))
    wide = kept_reviews(src, extra).withColumnsRenamed(
        {"issue": "review", "submitted_by": "submitter"}
    )
    if "change_id" in extra:
        wide = wide.withColumnRenamed("change_id", "githash")
    if wanted & {"opened", "closed", "timeopen", "patchsets"}:
        wide = wide.join(_timing(change_summary(src), retrieval_time_value(src)), "id", "left")
    if wanted & {"name", "bot"}:
        wide = wide.join(profiles(src), "uuid", "left")
    return wide.withColumn("dashboard", F.lit(dashboard)).select(*columns)


def review_attributes(src: Sources) -> DataFrame:
    """What an event takes from its review, per review number: timing, patchsets,
    status, branch and project of the kept review."""
    timing = _timing(change_summary(src), retrieval_time_value(src))
    kept = kept_reviews(src, ("branch", "project")).select(
        "id", F.col("issue").alias("review"), "status", "branch", "project"
    )
    return kept.join(timing, "id", "left").select(
        "review", "opened", "closed", "branch", "project", "patchsets", "status", "timeopen"
    )


def _event_attributes(src: Sources, review_docs: DataFrame | None) -> DataFrame:
    """:func:`review_attributes`, taken from the review documents when they are at hand."""
    if review_docs is None:
        return review_attributes(src)
    return review_docs.select("review", "opened", "closed", "branch", "project", "patchsets", "status", "timeopen")


def enriched_events(src: Sources, dashboard: str = DEFAULT_DASHBOARD,
                    review_docs: DataFrame | None = None) -> DataFrame:
    """Review events with the participant's profile and their review's attributes.

    The review attributes join on the review number, so every event of a number
    carries the kept review's attributes.
    """
    attrs = _event_attributes(src, review_docs)
    wide = (
        review_events(src)
        .join(profiles(src), "uuid", "left")  # whoever made an event is a participant
        .join(attrs, "review", "left")
        .withColumn("dashboard", F.lit(dashboard))
    )
    return wide.select(*EVENT_DOCUMENT_COLUMNS)


def complete_events(enriched: DataFrame) -> DataFrame:
    """Event documents: complete enriched rows, one per change id (lowest uuid)."""
    complete = complete_rows(enriched, EVENT_DOCUMENT_COLUMNS)
    return first_per_key(complete, ["id"], [F.col("uuid").asc()])


def event_people(src: Sources) -> DataFrame:
    """The profile that the event documents show per person: the complete one with the lowest uuid."""
    known = complete_rows(profiled_bridge(src, "scr"))
    return first_per_key(known, ["people_id"], [F.col("uuid").asc()]).withColumnRenamed("people_id", "changed_by")


def event_documents(src: Sources, dashboard: str = DEFAULT_DASHBOARD,
                    review_docs: DataFrame | None = None, people: DataFrame | None = None) -> DataFrame:
    """Complete review event documents keyed by change id.

    The rows are those of :func:`complete_events`. Changes with a gap are left out first;
    the others meet at their review, where repeated deliveries of a change, which name the
    same review, become one and take the review's attributes. ``people`` are the rows of
    :func:`event_people`.
    """
    people = people if people is not None else event_people(src)
    attrs = _event_attributes(src, review_docs)
    issues = src.issues().select(F.col("id").alias("issue_id"), F.col("issue").alias("review"))
    changes = complete_rows(src.changes().filter(is_event()).select(
        "id", "issue_id", "changed_by", "field", F.col("old_value").alias("patchset"),
        F.col("new_value").alias("tag"), F.col("changed_on").alias("event_date"),
    ))
    met = changes.join(people, "changed_by", "inner").drop("changed_by").repartition("issue_id")
    events = first_per_key(met, ["issue_id", "id"], [F.col("uuid").asc()])
    wide = events.join(issues.join(complete_rows(attrs), "review", "inner"), "issue_id", "inner")
    return wide.withColumn("dashboard", F.lit(dashboard)).select(*EVENT_DOCUMENT_COLUMNS)


def incomplete_events(src: Sources, dashboard: str = DEFAULT_DASHBOARD,
                      review_docs: DataFrame | None = None) -> DataFrame:
    """Enriched events dropped from the documents because a value is missing (a multiset)."""
    return incomplete_rows(enriched_events(src, dashboard, review_docs), EVENT_DOCUMENT_COLUMNS)


def incomplete_reviews(src: Sources, dashboard: str = DEFAULT_DASHBOARD,
                       review_docs: DataFrame | None = None) -> DataFrame:
    """Review documents with at least one NULL among their columns."""
    docs = review_docs if review_docs is not None else review_documents(src, dashboard)
    return incomplete_rows(docs, REVIEW_DOCUMENT_COLUMNS)
