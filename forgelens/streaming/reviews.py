"""Review data kept current from a stream of review changes.

Two continuous jobs:

* :func:`start_review_state` keeps per ``(review, patchset)`` the latest opening
  and closing change in Spark's state store (partial aggregation before the
  shuffle, so a very busy review stays cheap) and upserts the updated state rows
  into an index. :func:`review_times_from_state` turns them into review times.
* :class:`EventDocumentsJob` lands each micro-batch of changes and rebuilds the
  event documents of the reviews the batch touches, upserting new documents and
  deleting those that became incomplete or were superseded.

Both survive a stop: the checkpoint records progress, and every sink write is a
keyed upsert that a replayed batch repeats identically.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelens.functions import days_open, is_closing, is_opening, patchset_value
from forgelens.plans import reviews as R
from forgelens.schemas import CHANGES
from forgelens.sinks import TableIndex, bulk_lines, json_object
from forgelens.sources import Sources
from forgelens.streaming.landing import LandedTable

STATE_TYPE = "review_state"
_STATE_SCHEMA = "issue_id long, patchset string, opened timestamp_ntz, closed timestamp_ntz"


def review_state(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: latest opening and closing change per review and patchset label."""
    return changes.groupBy(
        F.col("issue_id"), patchset_value().alias("patchset")
    ).agg(
        F.max(F.when(is_opening(), F.col("changed_on"))).alias("opened"),
        F.max(F.when(is_closing(), F.col("changed_on"))).alias("closed"),
    )


def _state_lines(state: DataFrame, index: str) -> DataFrame:
    key = F.concat_ws("|", F.col("issue_id").cast("string"), F.coalesce(F.col("patchset"), F.lit("")),
                      F.when(F.col("patchset").isNull(), F.lit("null")).otherwise(F.lit("value")))
    return state.select(
        F.lit(STATE_TYPE).alias("doc_type"),
        key.alias("key"),
        F.lit(json.dumps({"index": {"_index": index}})).alias("action"),
        json_object(state.select("issue_id", "patchset", "opened", "closed"), "iso").alias("source"),
    )


def start_review_state(changes: DataFrame, sink: TableIndex, index: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Starts the review state job over a stream of changes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.load(index, _state_lines(batch, index))

    writer = (
        review_state(changes).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def review_times_from_state(sink: TableIndex, index: str, trackers: DataFrame) -> DataFrame:
    """``(id, opened, closed, timeopen, patchsets)`` from the kept review state."""
    rows = sink.read(index).filter(F.col("doc_type") == STATE_TYPE).select(
        F.from_json("source", _STATE_SCHEMA, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("s")
    ).select("s.*")
    per_review = rows.groupBy("issue_id").agg(
        F.max("opened").alias("opened"),
        F.max("closed").alias("last_closing"),
        F.count("patchset").alias("patchsets"),
    )
    retrieved = trackers.agg(F.max("retrieved_on")).scalar()
    closed = F.coalesce(F.col("last_closing"), retrieved)
    return per_review.filter(F.col("opened").isNotNull()).select(
        F.col("issue_id").alias("id"),
        "opened",
        closed.alias("closed"),
        days_open(F.col("opened"), closed).alias("timeopen"),
        F.when(F.col("patchsets") > 0, F.col("patchsets")).cast("long").alias("patchsets"),
    )


class EventDocumentsJob:
    """Keeps the event documents of one community current from a stream of changes.

    Static tables come from ``src``; changes come from the stream and are landed
    under ``state_dir``. Each micro-batch finds the review numbers it touches,
    rebuilds all their event documents from the landed changes, upserts them and
    deletes the earlier documents of those reviews that are no longer produced.
    """

    def __init__(self, src: Sources, sink: TableIndex, index: str, state_dir: str,
                 dashboard: str = R.DEFAULT_DASHBOARD):
        self.src = src
        self.sink = sink
        self.index = index
        self.dashboard = dashboard
        self.landed = LandedTable(src.spark, f"{state_dir}/changes", CHANGES, "issue_id")
        self._lock = threading.Lock()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self.landed.append(batch)
            issues = self.src.issues().select(F.col("id").alias("issue_id"), "issue")
            touched_numbers = batch.select("issue_id").distinct().join(issues, "issue_id").select("issue").distinct()
            touched_issues = issues.join(touched_numbers, "issue", "left_semi").select("issue_id")
            changes = self.landed.rows_for(touched_issues)
            scoped = self.src.with_table("changes", changes).with_table(
                "issues", self.src.issues().join(touched_numbers, "issue", "left_semi")
            )
            docs = R.event_documents(scoped, self.dashboard)
            keys = changes.select(F.col("id").cast("string"))
            self.sink.sync(self.index, "event", keys, bulk_lines(docs, self.index, "event", "id", typed=False))

    def start(self, changes: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


EVENT_ROW_SCHEMA = (
    "id long, review string, uuid string, field string, patchset string, tag string, "
    "event_date timestamp_ntz, name string, bot long, opened timestamp_ntz, closed timestamp_ntz, "
    "branch string, project string, patchsets long, status string, timeopen long, dashboard string"
)


def event_documents_in_index(sink: TableIndex, index: str) -> DataFrame:
    """The event documents held by ``index``, parsed back into the dataset's columns."""
    docs = sink.read(index).filter(F.col("doc_type") == "event")
    parsed = docs.select(
        F.from_json("source", EVENT_ROW_SCHEMA, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("d")
    )
    return parsed.select("d.*")
