"""What a run read and produced: source table sizes and per-stage row counts.

Both are single Spark jobs over a union of per-table (or per-dataset) counts, so
no count is a separate round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions import any_null
from forgelens.operators import incomplete_rows
from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.runtime import ensure_checkpoint_dir
from forgelens.schemas import NOT_NULL, SOURCE_SCHEMAS
from forgelens.sources import Sources


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_snapshot(src: Sources) -> DataFrame:
    """Per source table: rows read and rows with a NULL where the table promises none.

    Reading checks every table against its declared schema and fails on a missing
    column or an unreadable type.
    """
    parts = []
    for name in SOURCE_SCHEMAS:
        df = src.table(name)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(any_null(list(NOT_NULL[name])), 1)).alias("filled_nulls"),
            ).select(F.lit(name).alias("table"), F.col("rows").cast("long"), F.col("filled_nulls").cast("long"))
        )
    return _union(parts)


def stage_row_counts(src: Sources, scope: C.Scope = C.MASTER_ONLY,
                     dashboard: str = C.DEFAULT_DASHBOARD) -> DataFrame:
    """Row count of every intermediate and final dataset of one full run.

    The review documents and the enriched events feed several stages; they are
    checkpointed once so their joins run once.
    """
    ensure_checkpoint_dir(src.spark)
    review_docs = R.review_documents(src, dashboard).checkpoint()
    enriched = R.enriched_events(src, dashboard, review_docs).checkpoint()
    stages = {
        "commit_lines": C.commit_lines(src, scope),
        "commits": C.commits(src, scope, dashboard),
        "commit_authors": C.commit_authors(src, scope),
        "commit_organizations": C.commit_organizations(src),
        "repository_projects": C.repository_dimension(src),
        "reviews": R.reviews(src),
        "review_details": R.review_details(src),
        "review_times": R.review_times(src),
        "review_patchsets": R.review_patchsets(src),
        "review_submitters": R.review_submitters(src),
        "review_events": R.review_events(src),
        "review_participants": R.review_participants(src),
        "review_documents": review_docs,
        "event_documents": R.complete_events(enriched),
        "incomplete_reviews": R.incomplete_reviews(src, dashboard, review_docs),
        "incomplete_events": incomplete_rows(enriched, R.EVENT_DOCUMENT_COLUMNS),
    }
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(stage).alias("stage"), "rows")
        for stage, df in stages.items()
    ])
