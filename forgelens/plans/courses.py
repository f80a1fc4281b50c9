"""How reviews run over time: waiting, open at each month's end, full histories, survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions import epoch_micros, is_closing, month_start
from forgelens.operators import with_next_time
from forgelens.plans import reviews as R
from forgelens.sources import Sources

_HOUR = 3600.0 * 1_000_000
_DAY = 24 * _HOUR


def _is_upload() -> Column:
    return F.coalesce((F.col("field") == "Upload") | ((F.col("field") == "status") & (F.col("new_value") == "UPLOADED")), F.lit(False))


def _is_rejection() -> Column:
    # Plain numbers only: the cast alone would also read text such as -1d or -Infinity.
    number = F.col("new_value").rlike(r"^\s*-(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.coalesce((F.col("field") == "Code-Review") & number & (F.col("new_value").try_cast("double") < 0), F.lit(False))


def review_waiting_time(src: Sources) -> DataFrame:
    """``(id, project, reviewer_hours, submitter_hours)`` of every review that was opened.

    From its earliest upload to its end a review waits for reviewers after each upload and
    for its submitter after each negative vote. Both are 0 if it ended before the upload.
    """
    docs = R.review_document_columns(src, ["id", "project", "opened", "closed"]).filter("opened IS NOT NULL").drop("opened")
    turns = (
        src.changes().filter(_is_upload() | _is_rejection())
        .select(F.col("issue_id").alias("id"), F.col("id").alias("change"), F.col("changed_on").alias("at"), _is_upload().alias("uploaded"))
        .distinct()
    )
    begun = turns.filter("uploaded").groupBy("id").agg(F.min("at").alias("begun"))
    timed = with_next_time(turns, "id", "at", "change").join(docs, "id").join(begun, "id").filter(F.col("at") >= F.col("begun"))
    until = F.least(F.coalesce("next_at", "closed"), F.col("closed"))
    lasted = F.greatest(epoch_micros(until) - epoch_micros("at"), F.lit(0))
    waited = timed.groupBy("id").agg(
        F.sum(F.when(F.col("uploaded"), lasted).otherwise(0)).alias("reviewers"),
        F.sum(F.when(~F.col("uploaded"), lasted).otherwise(0)).alias("submitter"),
    )
    hours = lambda c: F.when(F.col("closed").isNotNull(), F.col(c) / _HOUR)
    return docs.join(waited, "id", "left").select(
        "id", "project", hours("reviewers").alias("reviewer_hours"), hours("submitter").alias("submitter_hours")
    )


def review_backlog_by_month(src: Sources) -> DataFrame:
    """``(project, month, open_reviews, mean_age_days)``: reviews open at each month's end.

    A review is open from its submission, except while its latest status change is a merge or
    an abandonment. The last month ends at the retrieval time. Each open period is counted in
    at its start and out at its end, and running totals give the months in between.
    """
    retrieved = R.retrieval_time(src).first()[0]
    empty = src.spark.createDataFrame([], "project string, month date, open_reviews long, mean_age_days double")
    if retrieved is None:
        return empty
    end = F.lit(retrieved).cast("timestamp_ntz")
    kept = R.kept_reviews(src, ("submitted_on", "project")).select("id", "submitted_on", "project")
    changes = src.changes().filter(F.col("field") == "status").select(
        F.col("issue_id").alias("id"), F.col("id").alias("change"), F.col("changed_on").alias("at"), is_closing().alias("closing")
    ).distinct()
    after = with_next_time(changes, "id", "at", "change").filter("NOT closing").select("id", F.col("at").alias("since"), F.col("next_at").alias("until"))
    before = changes.groupBy("id").agg(F.min("at").alias("until"))
    first = kept.join(before, "id", "left").select("id", "project", "submitted_on", F.lit(None).cast("timestamp_ntz").alias("since"), "until")
    periods = first.unionByName(kept.join(after, "id")).withColumn("since", F.greatest("since", "submitted_on"))
    periods = periods.filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    # The first month whose end comes after a time; NULL if none does.
    counted = lambda c: F.when(F.col(c) < end, month_start(c))
    booked = periods.select("project", epoch_micros("submitted_on").cast("decimal(38,0)").alias("micros"), F.explode(F.array(
        F.struct(counted("since").alias("month"), F.lit(1).alias("change")), F.struct(counted("until").alias("month"), F.lit(-1).alias("change"))
    )).alias("b")).filter("b.month IS NOT NULL")
    months = booked.groupBy("project", "b.month").agg(F.sum("b.change").alias("change"), F.sum(F.col("micros") * F.col("b.change")).alias("micros"))
    by_month = Window.partitionBy("project").orderBy("month")
    last = month_start(end)
    held = months.select(
        "project", "month", F.sum("change").over(by_month).alias("open_reviews"), F.sum("micros").over(by_month).alias("micros"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("held_to"),
    ).filter("open_reviews > 0")
    each = held.withColumn("month", F.explode(F.sequence("month", "held_to", F.expr("INTERVAL 1 MONTH"))))
    at = F.when(F.col("month") == last, end).otherwise(F.add_months("month", 1).cast("timestamp_ntz"))
    age = (epoch_micros(at) - F.col("micros") / F.col("open_reviews")).cast("double") / _DAY
    return each.select("project", "month", "open_reviews", age.alias("mean_age_days"))


def review_histories(src: Sources) -> DataFrame:
    """Every review number with all its events in order of patchset (as text), date, id and person."""
    events = R.review_events(src).dropDuplicates(["review", "id", "uuid"])
    ordered = F.array_sort(F.collect_list(F.struct(F.col("patchset").isNotNull().alias("known"), "patchset", "event_date", "id", "uuid", "field", "tag")))
    entry = lambda e: F.struct(*[e[c].alias(c) for c in ("id", "uuid", "field", "patchset", "tag", "event_date")])
    return events.groupBy("review").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_date").alias("first_event"), F.max("event_date").alias("last_event"), ordered.alias("history")
    ).withColumn("history", F.transform("history", entry))


def review_survival_by_project(src: Sources) -> DataFrame:
    """Share of a project's reviews still undecided after so many days (product-limit estimate).

    Undecided reviews count as at risk until they were last seen. One row per project and
    day on which a review was decided.
    """
    docs = R.review_document_columns(src, ["project", "status", "timeopen"]).filter("timeopen >= 0")
    decided = F.coalesce(F.col("status").isin("MERGED", "ABANDONED"), F.lit(False))
    days = docs.groupBy("project", F.col("timeopen").alias("day")).agg(F.count(F.lit(1)).alias("seen"), F.count_if(decided).alias("decided"))
    rising = Window.partitionBy("project").orderBy("day")
    at_risk = F.sum("seen").over(Window.partitionBy("project").orderBy(F.desc("day")))
    risky = days.withColumn("at_risk", at_risk).filter("decided > 0")
    share = F.product(1 - F.col("decided") / F.col("at_risk")).over(rising)
    return risky.select("project", "day", "at_risk", "decided", share.alias("undecided_share"))
