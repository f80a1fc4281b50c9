"""Structured Streaming jobs that keep documents and review state current."""

from forgelens.streaming.commits import CommitDocumentsJob
from forgelens.streaming.landing import LandedTable, table_stream
from forgelens.streaming.reviews import (
    EventDocumentsJob,
    event_documents_in_index,
    review_state,
    review_times_from_state,
    start_review_state,
)

__all__ = [
    "CommitDocumentsJob",
    "EventDocumentsJob",
    "event_documents_in_index",
    "LandedTable",
    "review_state",
    "review_times_from_state",
    "start_review_state",
    "table_stream",
]
