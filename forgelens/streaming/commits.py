"""Commit documents kept current while commits and file actions arrive as streams.

Commits (``scmlog``) and actions arrive as two streams in any order; the other
tables are static. Each micro-batch is landed, then the commit documents of every
hash it touches are rebuilt from all landed rows of that hash: a new commit
touches its own hash, a new action touches the hash of its commit if that commit
has arrived. A hash's document can move to a lower id when an earlier copy
arrives late, so the documents of every landed copy of a touched hash that are no
longer produced are deleted. Both streams share one lock, so a commit and its
late action are never rebuilt from a view that lacks the other.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forgelens.plans import commits as C
from forgelens.schemas import ACTIONS, SCMLOG
from forgelens.sinks import TableIndex, bulk_lines
from forgelens.sources import Sources
from forgelens.streaming.landing import LandedTable

# Commit id to hash, landed by id, so a new action finds its hash without a scan.
_COMMIT_IDS = T.StructType([T.StructField("id", T.LongType()), T.StructField("rev", T.StringType())])


class CommitDocumentsJob:
    """Keeps one community's commit documents current in ``sink`` under ``index``."""

    def __init__(self, src: Sources, sink: TableIndex, index: str, state_dir: str,
                 scope: C.Scope = C.MASTER_ONLY, dashboard: str = C.DEFAULT_DASHBOARD):
        self.src = src
        self.sink = sink
        self.index = index
        self.scope = scope
        self.dashboard = dashboard
        self.commits = LandedTable(src.spark, f"{state_dir}/scmlog", SCMLOG, "rev")
        self.commit_ids = LandedTable(src.spark, f"{state_dir}/commit_ids", _COMMIT_IDS, "id")
        self.actions = LandedTable(src.spark, f"{state_dir}/actions", ACTIONS, "commit_id")
        self._lock = threading.Lock()

    def _rebuild(self, touched_revs: DataFrame) -> None:
        copies = self.commits.rows_for(touched_revs)
        actions = self.actions.rows_for(copies.select("id"))
        scoped = self.src.with_table("scmlog", copies).with_table("actions", actions)
        docs = C.commit_documents(scoped, self.scope, self.dashboard)
        keys = copies.select(F.col("id").cast("string"))
        self.sink.sync(self.index, "commit", keys, bulk_lines(docs, self.index, "commit", "id"))

    def process_commits(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self.commits.append(batch)
            self.commit_ids.append(batch)
            self._rebuild(batch.select("rev"))

    def process_actions(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self.actions.append(batch)
            self._rebuild(self.commit_ids.rows_for(batch.select("commit_id")).select("rev"))

    def start(self, commits: DataFrame, actions: DataFrame, checkpoint: str,
              available_now: bool = True) -> list[StreamingQuery]:
        """Starts one streaming query per input; both write through this job."""
        queries = []
        for name, stream, handler in (
            ("scmlog", commits, self.process_commits),
            ("actions", actions, self.process_actions),
        ):
            writer = stream.writeStream.option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(handler)
            if available_now:
                writer = writer.trigger(availableNow=True)
            queries.append(writer.start())
        return queries
