"""Full runs: all documents of one community, or of many, into their indexes.

A run builds the four document types (commit, repo, review, event), loads commit
and repository documents into ``<name>-scm`` and review and event documents into
``<name>-scr``, and optionally writes the report files. Loads are keyed upserts,
so running again, or again after a stop at any point, leaves the same documents.
Branch and date scope apply to the commit half only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions import index_name
from forgelens.operators import incomplete_rows
from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.plans.reports import report_row_counts, write_scm_report, write_scr_report
from forgelens.runtime import ensure_checkpoint_dir, stored
from forgelens.schemas import COMMIT_DOCUMENT, DOCUMENT_SCHEMAS, KEYWORD
from forgelens.sinks import TableIndex, bulk_lines, index_mapping, read_load_requests, write_load_requests
from forgelens.sources import Sources

SCM_TYPES = ["commit", "repo"]
SCR_TYPES = ["review", "event"]


@dataclass(frozen=True)
class Community:
    """One analysed community: its name and its source tables."""

    name: str
    sources: Sources


class CommunitiesFailed(RuntimeError):
    """Some communities of a run failed; ``failures`` has the error of each by name."""

    def __init__(self, failures: dict[str, BaseException]):
        super().__init__("; ".join(f"{name}: {error}" for name, error in failures.items()))
        self.failures = failures


class StoredRows:
    """What a run derives from one set of source tables, built on first use and stored.

    Communities bound to the same tables share these rows; each puts its own name in.
    """

    def __init__(self, src: Sources, scope: C.Scope):
        self.src, self.scope = src, scope
        self._held: dict[str, DataFrame] = {}
        self._lock = RLock()

    def _once(self, kind: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if kind not in self._held:
                self._held[kind] = stored(build(), kind)
            return self._held[kind]

    def repositories(self) -> DataFrame:
        return self._once("repositories", lambda: C.repository_dimension(self.src))

    def commits(self, dashboard: str) -> DataFrame:
        def build() -> DataFrame:
            people = self._once("affiliations", lambda: C.author_affiliations(self.src))
            return C.commit_documents(self.src, self.scope, dashboard, people, self.repositories())

        return self._once("commits", build).withColumn("dashboard", F.lit(dashboard))

    def authors(self) -> DataFrame:
        return self._once("authors", lambda: C.commit_authors(self.src, self.scope))

    def organizations(self) -> DataFrame:
        return self._once("organizations", lambda: C.commit_organizations(self.src))

    def reviews(self, dashboard: str) -> DataFrame:
        docs = self._once("reviews", lambda: R.review_documents(self.src, dashboard))
        return docs.withColumn("dashboard", F.lit(dashboard))

    def events(self, dashboard: str) -> DataFrame:
        def build() -> DataFrame:
            people = self._once("participants", lambda: R.event_people(self.src))
            return R.event_documents(self.src, dashboard, self.reviews(dashboard), people)

        return self._once("events", build).withColumn("dashboard", F.lit(dashboard))


def scm_lines(src: Sources, dashboard: str, scope: C.Scope, commit_docs: DataFrame | None = None,
              repositories: DataFrame | None = None) -> DataFrame:
    """Bulk lines of the commit and repository documents of one community."""
    index = index_name(dashboard, "scm")
    docs = commit_docs if commit_docs is not None else C.commit_documents(src, scope, dashboard)
    repos = repositories if repositories is not None else C.repository_dimension(src)
    return bulk_lines(docs, index, "commit", "id").unionByName(bulk_lines(repos, index, "repo", "repo_id"))


def scr_lines(src: Sources, dashboard: str, review_docs: DataFrame | None = None,
              event_docs: DataFrame | None = None) -> DataFrame:
    """Bulk lines of the review and event documents of one community."""
    index = index_name(dashboard, "scr")
    docs = review_docs if review_docs is not None else R.review_documents(src, dashboard)
    events = event_docs if event_docs is not None else R.event_documents(src, dashboard, docs)
    return bulk_lines(docs, index, "review", "id").unionByName(bulk_lines(events, index, "event", "id"))


def document_lines(src: Sources, dashboard: str = C.DEFAULT_DASHBOARD,
                   scope: C.Scope = C.MASTER_ONLY) -> DataFrame:
    """Bulk lines of all four document types of one community."""
    ensure_checkpoint_dir(src.spark)
    # The review documents are lines themselves and enrich the events: built once.
    reviews = R.review_documents(src, dashboard).checkpoint()
    return scm_lines(src, dashboard, scope).unionByName(scr_lines(src, dashboard, reviews))


def publish_commits(src: Sources, sink, dashboard: str = C.DEFAULT_DASHBOARD,
                    scope: C.Scope = C.MASTER_ONLY) -> DataFrame:
    """Loads the commit and repository documents; returns the commit documents."""
    ensure_checkpoint_dir(src.spark)
    index = index_name(dashboard, "scm")
    docs = C.commit_documents(src, scope, dashboard).checkpoint()
    sink.declare(index, SCM_TYPES)
    sink.load(index, scm_lines(src, dashboard, scope, docs))
    return docs


def publish_reviews(src: Sources, sink, report_dir: str, dashboard: str = C.DEFAULT_DASHBOARD) -> DataFrame:
    """Loads the review documents and writes their report file; returns the documents."""
    ensure_checkpoint_dir(src.spark)
    index = index_name(dashboard, "scr")
    docs = R.review_documents(src, dashboard).checkpoint()
    sink.declare(index, ["review"])
    sink.load(index, bulk_lines(docs, index, "review", "id"))
    write_scr_report(src, f"{report_dir}/{dashboard}", dashboard, review_docs=docs)
    return docs


def publish_events(src: Sources, sink, incomplete_path: str, dashboard: str = C.DEFAULT_DASHBOARD) -> DataFrame:
    """Loads the event documents and records the incomplete events; returns the documents."""
    ensure_checkpoint_dir(src.spark)
    index = index_name(dashboard, "scr")
    enriched = R.enriched_events(src, dashboard).checkpoint()
    incomplete_rows(enriched, R.EVENT_DOCUMENT_COLUMNS).write.parquet(incomplete_path)
    docs = R.complete_events(enriched)
    sink.declare(index, ["event"])
    sink.load(index, bulk_lines(docs, index, "event", "id"))
    return docs


def load_dashboard(src: Sources, sink, dashboard: str = C.DEFAULT_DASHBOARD,
                   scope: C.Scope = C.MASTER_ONLY, replace: bool = False,
                   report_dir: str | None = None, dateformat: str = "utime",
                   scm: bool = True, scr: bool = True, rows: StoredRows | None = None) -> DataFrame:
    """Loads the documents of one community; returns ``(dashboard, doc_type, documents)``.

    ``sink`` is a :class:`forgelens.sinks.TableIndex`, a
    :class:`forgelens.sinks.BulkIndexWriter`, or None to write report files only.
    ``scm`` and ``scr`` choose the commit half, the review half or both. With
    ``replace`` each index is emptied once before loading. The fields of the document
    types are declared in any case. With ``report_dir`` the report files go to ``<report_dir>/<dashboard>``.
    Branch and date scope never reach the review half. ``rows`` are those of ``src`` and
    ``scope`` that other communities use too.
    """
    if sink is None and report_dir is None:
        raise ValueError("give an index sink, a report directory or both")
    ensure_checkpoint_dir(src.spark)
    rows = rows if rows is not None else StoredRows(src, scope)
    folder = f"{report_dir.rstrip('/')}/{dashboard}" if report_dir is not None else None
    counts: list[DataFrame] = []
    files: dict[str, str] = {}
    if scm:
        index = index_name(dashboard, "scm")
        commit_docs = rows.commits(dashboard)
        if sink is not None:
            (sink.reset if replace else sink.declare)(index, SCM_TYPES)
            counts.append(sink.load(index, scm_lines(src, dashboard, scope, commit_docs, rows.repositories())))
        if folder is not None:
            commit_rows = commit_docs.withColumnsRenamed({"author_date": "date"})
            files.update(write_scm_report(src, folder, scope, dashboard, dateformat, commit_rows,
                                          rows.authors(), rows.organizations(), rows.repositories()))
    if scr:
        index = index_name(dashboard, "scr")
        review_docs = rows.reviews(dashboard)
        if sink is not None:
            (sink.reset if replace else sink.declare)(index, SCR_TYPES)
            counts.append(sink.load(index, scr_lines(src, dashboard, review_docs, rows.events(dashboard))))
        if folder is not None:
            files.update(write_scr_report(src, folder, dashboard, dateformat, review_docs))
    if sink is None:
        counted = report_row_counts(src.spark, files)
        return counted.select(F.lit(dashboard).alias("dashboard"), F.col("file").alias("doc_type"),
                              F.col("rows").alias("documents"))
    return reduce(DataFrame.unionByName, counts).select(F.lit(dashboard).alias("dashboard"), "doc_type", "documents")


def load_dashboards(communities: Sequence[Community], sink, names: Sequence[str] | None = None,
                    since: str | None = None, replace: bool = False,
                    report_root: str | None = None, dateformat: str = "utime",
                    at_once: int = 4) -> DataFrame:
    """Runs :func:`load_dashboard` for many communities, always over all branches.

    Each community has its own indexes and report directory, so equal ids in two
    communities never overwrite each other. Names not configured are skipped. Up to
    ``at_once`` communities share the cluster, and those bound to the same source tables
    share the rows derived from them. If some fail, the others still finish;
    then :class:`CommunitiesFailed` names those that did not.
    """
    by_name = {c.name: c for c in communities}
    chosen = [by_name[n] for n in names if n in by_name] if names is not None else list(communities)
    scope = C.Scope(all_branches=True, since=since)
    rows = {id(c.sources): StoredRows(c.sources, scope) for c in chosen}
    with ThreadPoolExecutor(at_once) as pool:
        runs = {
            c.name: pool.submit(load_dashboard, c.sources, sink, c.name, scope, replace, report_root, dateformat,
                                rows=rows[id(c.sources)])
            for c in chosen
        }
    failures = {name: run.exception() for name, run in runs.items() if run.exception()}
    if failures:
        raise CommunitiesFailed(failures)
    results = [run.result() for run in runs.values()]
    if not results:
        spark = communities[0].sources.spark if communities else None
        if spark is None:
            raise ValueError("no community to run")
        return spark.createDataFrame([], "dashboard string, doc_type string, documents long")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def refresh_commits(src: Sources, sink, since: str, dashboard: str = C.DEFAULT_DASHBOARD,
                    scope: C.Scope = C.MASTER_ONLY) -> None:
    """Upserts the commit documents authored from ``since`` on; never deletes.

    An earlier document stays even when its hash now resolves to another id.
    """
    recent = C.Scope(all_branches=scope.all_branches, since=since)
    index = index_name(dashboard, "scm")
    docs = C.commit_documents(src, recent, dashboard)
    sink.load(index, bulk_lines(docs, index, "commit", "id"))


def commit_documents_in_index(sink: TableIndex, index: str) -> DataFrame:
    """The commit documents held by ``index``, parsed back into columns."""
    docs = sink.read(index).filter(F.col("doc_type") == "commit")
    parsed = docs.select(
        F.from_json(
            "source", COMMIT_DOCUMENT, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
        ).alias("d")
    )
    return parsed.select("d.*")


def reconcile_documents(sink: TableIndex, index: str, doc_type: str, lines: DataFrame) -> DataFrame:
    """Makes ``lines`` the documents of their type in ``index`` by applying only what differs.

    Returns ``(key, source, change)`` per difference: ``insert``, ``update`` or ``delete``,
    with the new document, or the old one of a deletion.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    held = sink.read(index).filter(F.col("doc_type") == doc_type).select("key", F.col("source").alias("held"))
    change = F.when(F.col("held").isNull(), "insert").when(F.col("source").isNull(), "delete").otherwise("update")
    differing = lines.join(held, "key", "full").filter(~F.col("held").eqNullSafe(F.col("source"))).withColumn("change", change).checkpoint()
    sink.delete(index, doc_type, differing.filter("change = 'delete'").select("key"))
    sink.load(index, differing.filter("change != 'delete'").select(*lines.columns))
    return differing.select("key", F.coalesce("source", "held").alias("source"), "change")


def reconcile_commits(src: Sources, sink: TableIndex, dashboard: str = C.DEFAULT_DASHBOARD,
                      scope: C.Scope = C.MASTER_ONLY) -> DataFrame:
    """Brings a commit index in line with the sources; returns ``(id, hash, action)`` per changed document.

    Refreshes leave outdated documents behind, for instance when a hash now belongs to an
    earlier copy of the commit.
    """
    index = index_name(dashboard, "scm")
    changed = reconcile_documents(sink, index, "commit", bulk_lines(C.commit_documents(src, scope, dashboard), index, "commit", "id"))
    return changed.select(F.col("key").cast("long").alias("id"), F.get_json_object("source", "$.hash").alias("hash"), F.col("change").alias("action"))


def field_coverage(sink: TableIndex, indexes: dict[str, str]) -> DataFrame:
    """Declared type of each field, and how many documents of its type fill it.

    ``indexes`` names the index of each document type. Types without documents count zero.
    """
    parts = []
    for doc_type, index in indexes.items():
        schema, kinds = DOCUMENT_SCHEMAS[doc_type], index_mapping(doc_type)["properties"]
        docs = sink.read(index).filter(F.col("doc_type") == doc_type)
        parsed = docs.select(F.from_json("source", schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("d"))
        counted = parsed.agg(F.count(F.lit(1)).alias("documents"), *[F.count(f"d.{f.name}").alias(f.name) for f in schema])
        rows = []
        for f in schema:
            text = kinds[f.name]["type"] in ("keyword", "text")
            rows.append(F.struct(
                F.lit(f.name).alias("field"), F.lit("string" if text else kinds[f.name]["type"]).alias("field_type"),
                F.lit(f.metadata["index_type"] == KEYWORD if text else None).cast("boolean").alias("exact"),
                "documents", F.col(f.name).alias("filled"),
            ))
        parts.append(counted.select(F.lit(index).alias("index"), F.lit(doc_type).alias("doc_type"), F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def type_indexes(dashboard: str) -> dict[str, str]:
    """The index of each document type of a community."""
    return {t: index_name(dashboard, kind) for kind, types in (("scm", SCM_TYPES), ("scr", SCR_TYPES)) for t in types}


def load_requests(src: Sources, folder: str, dashboard: str = C.DEFAULT_DASHBOARD, scope: C.Scope = C.MASTER_ONLY,
                  batch_size: int = 10_000) -> DataFrame:
    """Writes the requests that load all documents into a server with one type per index; returns them.

    The index of a type is named ``<community index>-<type>``.
    """
    indexes = {t: f"{index}-{t}" for t, index in type_indexes(dashboard).items()}
    write_load_requests(document_lines(src, dashboard, scope), indexes, folder, batch_size)
    return read_load_requests(src.spark, folder)


def scm_report_files(src: Sources, folder: str, dateformat: str = "utime") -> DataFrame:
    """Writes the commit report files and returns ``(file, rows)`` read back."""
    files = write_scm_report(src, folder, dateformat=dateformat)
    return report_row_counts(src.spark, files)


def scr_report_files(src: Sources, folder: str, dateformat: str = "utime") -> DataFrame:
    """Writes the review report file and returns ``(file, rows)`` read back."""
    files = write_scr_report(src, folder, dateformat=dateformat)
    return report_row_counts(src.spark, files)
