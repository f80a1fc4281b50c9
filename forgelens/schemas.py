"""Declared schemas of the source tables and of the search documents.

Every source table is read against the schema below: column names and types are
checked, never guessed. Times are local wall times without a zone
(``TIMESTAMP_NTZ``); offsets are seconds east of UTC in separate columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Version control: one row per imported commit, with its line counts.
SCMLOG = _schema(
    ("id", L), ("rev", S), ("author_id", L), ("repository_id", L),
    ("author_date", TS), ("author_date_tz", L), ("date", TS), ("date_tz", L),
    ("message", S), ("added", L), ("removed", L),
)
# One row per file touched by a commit on a branch.
ACTIONS = _schema(("id", L), ("type", S), ("file_id", L), ("commit_id", L), ("branch_id", L))
BRANCHES = _schema(("id", L), ("name", S))
REPOSITORIES = _schema(("id", L), ("name", S), ("uri", S), ("type", S))
# Repository-to-project map, shared by every data source.
PROJECT_REPOSITORIES = _schema(
    ("project_id", L), ("project_name", S), ("data_source", S), ("repository_name", S),
)
# Bridge from a source-local person id (source 'scm' or 'scr') to a merged identity.
PEOPLE_UIDENTITIES = _schema(("people_id", L), ("source", S), ("uuid", S))
# Registered merged identities with their profile.
IDENTITIES = _schema(("uuid", S), ("name", S), ("email", S), ("is_bot", L))
ENROLLMENTS = _schema(
    ("id", L), ("uuid", S), ("organization_id", L), ("start", TS), ("end", TS),
)
ORGANIZATIONS = _schema(("id", L), ("name", S))
# Code review: one row per imported review with its Gerrit attributes.
ISSUES = _schema(
    ("id", L), ("issue", S), ("summary", S), ("submitted_by", L), ("submitted_on", TS),
    ("status", S), ("tracker_id", L), ("branch", S), ("url", S), ("change_id", S),
    ("project", S),
)
CHANGES = _schema(
    ("id", L), ("issue_id", L), ("field", S), ("old_value", S), ("new_value", S),
    ("changed_by", L), ("changed_on", TS),
)
TRACKERS = _schema(("id", L), ("url", S), ("type", S), ("retrieved_on", TS))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "scmlog": SCMLOG,
    "actions": ACTIONS,
    "branches": BRANCHES,
    "repositories": REPOSITORIES,
    "project_repositories": PROJECT_REPOSITORIES,
    "people_uidentities": PEOPLE_UIDENTITIES,
    "identities": IDENTITIES,
    "enrollments": ENROLLMENTS,
    "organizations": ORGANIZATIONS,
    "issues": ISSUES,
    "changes": CHANGES,
    "trackers": TRACKERS,
}

# Columns each source guarantees to be filled; a NULL there is a defect of the input.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "scmlog": ("author_date", "author_id", "date", "id", "repository_id", "rev"),
    "actions": ("branch_id", "commit_id", "file_id", "id", "type"),
    "branches": ("id", "name"),
    "repositories": ("id", "name", "uri"),
    "project_repositories": ("data_source", "repository_name"),
    "people_uidentities": ("people_id", "uuid"),
    "identities": ("uuid",),
    "enrollments": ("id", "organization_id", "uuid"),
    "organizations": ("id",),
    "issues": ("id", "issue", "submitted_on", "tracker_id"),
    "changes": ("changed_on", "id", "issue_id", "new_value"),
    "trackers": ("id", "type"),
}

# Search document field kinds: 'keyword' strings match exactly, 'text' strings are analysed.
KEYWORD = "keyword"
TEXT = "text"


def _doc(*fields: tuple[str, T.DataType, str | None]) -> T.StructType:
    out = []
    for name, dtype, kind in fields:
        meta = {"index_type": kind} if kind else {}
        out.append(T.StructField(name, dtype, True, metadata=meta))
    return T.StructType(out)


I = T.IntegerType()

COMMIT_DOCUMENT = _doc(
    ("id", L, None), ("author_date", TS, None), ("commit_date", TS, None),
    ("utc_author", TS, None), ("utc_commit", TS, None), ("message", S, TEXT),
    ("hash", S, KEYWORD), ("tz", L, None), ("author_uuid", S, KEYWORD),
    ("author_name", S, KEYWORD), ("bot", L, None), ("added", L, None), ("removed", L, None),
    ("org_id", L, None), ("org_name", S, KEYWORD), ("repo_id", L, None),
    ("repo_name", S, KEYWORD), ("project_id", L, None), ("project_name", S, KEYWORD),
    ("branch_name", S, KEYWORD), ("dashboard", S, KEYWORD),
)
REPO_DOCUMENT = _doc(
    ("repo_id", L, None), ("repo_name", S, KEYWORD), ("project_id", L, None),
    ("project_name", S, KEYWORD),
)
REVIEW_DOCUMENT = _doc(
    ("id", L, None), ("review", S, KEYWORD), ("summary", S, TEXT), ("submitter", L, None),
    ("status", S, KEYWORD), ("uuid", S, KEYWORD), ("branch", S, KEYWORD), ("url", S, KEYWORD),
    ("githash", S, KEYWORD), ("project", S, KEYWORD), ("opened", TS, None),
    ("closed", TS, None), ("timeopen", L, None), ("patchsets", L, None), ("name", S, KEYWORD),
    ("bot", L, None), ("dashboard", S, KEYWORD),
)
# The patchset travels as text in the event rows; the index holds it as an integer.
EVENT_DOCUMENT = _doc(
    ("id", L, None), ("review", S, KEYWORD), ("uuid", S, KEYWORD), ("field", S, KEYWORD),
    ("patchset", I, None), ("tag", S, KEYWORD), ("event_date", TS, None), ("name", S, KEYWORD),
    ("bot", L, None), ("opened", TS, None), ("closed", TS, None), ("branch", S, KEYWORD),
    ("project", S, KEYWORD), ("patchsets", L, None), ("status", S, KEYWORD),
    ("timeopen", L, None), ("dashboard", S, KEYWORD),
)

DOCUMENT_SCHEMAS: dict[str, T.StructType] = {
    "commit": COMMIT_DOCUMENT,
    "repo": REPO_DOCUMENT,
    "review": REVIEW_DOCUMENT,
    "event": EVENT_DOCUMENT,
}
