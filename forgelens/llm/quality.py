"""Document quality from the text itself and from the sites it comes from.

A logistic classifier on the shape of a text gives the evidence of the document. The
mean evidence of the other documents of a host, and of a path within it, gives its
prior: hierarchical empirical Bayes draws a path with few documents towards its host
and a host with few documents towards the whole corpus. The classifier's overall prior
is then replaced by that of the document's path.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.logistic import fit_logistic, hashed_sample, logistic
from forgelens.llm.rows import attach, stored, text_hash

TRAINING_ROWS = 50_000
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
SPACES = b" \t\n\r\v\f"
FEATURES = 9


def text_features(text: bytes) -> list[float]:
    """Shape of a text: shares of its bytes and words, and its length."""
    words = text.split()
    size, many = max(len(text), 1), max(len(words), 1)
    letters = size - len(text.translate(None, LETTERS))
    digits = size - len(text.translate(None, DIGITS))
    marks = len(text.translate(None, LETTERS + DIGITS + SPACES))
    new, again = len(set(words)), sum(map(eq, words, words[1:]))
    return [
        (size - len(text.translate(None, UPPER))) / max(letters, 1), marks / size, digits / size,
        new / many, again / many, np.log1p(new) / np.log1p(many), min(letters / many, 30.0) / 30, np.log1p(many),
        sum(len(w) == 1 for w in words) / many,
    ]


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """Documents that a parent's rate counts for when it is the prior of its groups.

    By moments: how much documents differ within a group, over how much the groups' own
    rates differ. The differences that small groups show by chance are taken off first, so
    groups that differ by no more than chance are drawn to their parent entirely.
    """
    inside, between, documents, many = groups.agg(
        F.sum(F.col("squares") - F.col("good") ** 2 / F.col("n")), F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("parent")) ** 2),
        F.sum("n"), F.count(F.lit(1)),
    ).first()
    if not documents or documents == many:  # one document each says nothing about its group
        return 1e6
    noise = max(inside, 0.0) / (documents - many)
    real = (between - many * noise) / documents
    return min(1e6, max(1e-3, noise / real)) if real > 0 else 1e6


def quality_scores(
    docs: DataFrame, labels: DataFrame, host: Column | None = None, path: Column | None = None,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """The chance that each document is good, one row per input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values and unknown
    documents are ignored. The classifier is fitted on at most ``training_rows`` labelled
    documents, chosen by hash; all documents count for the priors. ``host`` and ``path``
    say where a document is from (default: ``source``, and ``lang`` within it); NULL is a
    place of its own. Returns ``doc_id``, ``text_hash``, ``evidence`` (the text's own
    score), ``host_prior``, ``path_prior`` and ``score``. Without labels of both kinds all
    scores are 0.5. NULL and empty texts are scored like any other.
    """
    host = F.col("source") if host is None else host
    path = F.col("lang") if path is None else path

    def shapes(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            found = pa.array([text_features(t or b"") for t in texts], pa.list_(pa.float64()))
            columns = [batch[c] for c in ("doc_id", "text_hash", "host", "path")]
            yield pa.RecordBatch.from_arrays([*columns, found], ["doc_id", "text_hash", "host", "path", "shape"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id", text_hash().alias("text_hash"), host.cast("string").alias("host"), path.cast("string").alias("path"), "text"
    )
    shaped = stored(texts.mapInArrow(shapes, f"doc_id {id_type}, text_hash long, host string, path string, shape array<double>"))
    known = labels.select("doc_id", F.col("quality").alias("good")).filter("good IN (0, 1)")
    sample = hashed_sample(shaped.join(known, "doc_id"), F.xxhash64("doc_id", "text_hash"), training_rows, "good").select("shape", "good").toPandas()
    weights = np.zeros(FEATURES + 1)
    if sample["good"].nunique() == 2:
        weights = fit_logistic(np.array(sample["shape"].tolist()), sample["good"].to_numpy(float))
    scored = shaped.select("doc_id", "text_hash", "host", "path", logistic("shape", weights).alias("evidence"))

    sums = lambda df, *keys: df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("good", "squares", "n")])
    units = scored.select("host", "path", F.col("evidence").alias("good"), (F.col("evidence") ** 2).alias("squares"), F.lit(1).alias("n"))
    paths = stored(sums(units, "host", "path"))
    hosts = stored(sums(paths, "host"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else overall
    host_strength = _strength(hosts.withColumn("parent", F.lit(overall)))
    sites = stored(paths.join(
        hosts.select(F.col("host").alias("_host"), F.col("good").alias("host_good"), F.col("n").alias("host_n")), F.col("host").eqNullSafe(F.col("_host"))
    ))
    shrunk = lambda good, n, strength, parent: (good + strength * parent) / (n + strength)
    path_strength = _strength(sites.withColumn("parent", shrunk(F.col("host_good"), F.col("host_n"), host_strength, F.lit(overall))))
    sites = sites.select("_host", F.col("path").alias("_path"), "good", "n", "host_good", "host_n")
    here = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    # A document's own evidence is left out of its priors, or it would count more than once.
    others = lambda c: F.col(c) - F.col("evidence")
    placed = scored.join(sites, here)
    placed = placed.withColumn("host_prior", shrunk(others("host_good"), F.col("host_n") - 1, host_strength, F.lit(overall)))
    placed = placed.withColumn("path_prior", shrunk(others("good"), F.col("n") - 1, path_strength, F.col("host_prior")))
    logit = _logit(F.col("evidence")) + _logit(F.col("path_prior")) - _logit(F.lit(overall))
    return placed.select("doc_id", "text_hash", "evidence", "host_prior", "path_prior", (1 / (1 + F.exp(-logit))).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """Documents with a quality score of at least ``least``, all columns unchanged."""
    scores = quality_scores(docs, labels, **options).select("doc_id", "text_hash", "score").filter(F.col("score") >= least)
    return attach(docs, scores.dropDuplicates(["doc_id", "text_hash"]), "inner").select("row.*")
