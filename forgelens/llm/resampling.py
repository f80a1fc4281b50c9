"""Sampling documents so that their words are distributed like those of a target set.

Every feature (a run of words) falls into one of a fixed number of buckets. A bucket's gain
is the logarithm of how much more common it is in the target than in the documents. A
document's weight is its mean gain, and adding Gumbel noise to the weights before taking
the highest scores draws documents in proportion to their importance, without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.radix_sort import radix_ranked
from forgelens.llm.rows import stored, utf8

# Letters, digits and everything beyond ASCII belong to words; A-Z become a-z, the rest separates.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_STRETCH = 1 << 20
_REMEMBERED = 1 << 20


class Buckets(dict):
    """Remembers the bucket of each feature that it has met, up to a bounded number."""

    def __init__(self, many: int):
        super().__init__()
        self.many = many

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.many
        return bucket


def features(text: bytes, buckets: Buckets, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Words of a text and the buckets of all its runs of 1 to ``longest`` words, a stretch at a time."""
    text = text.translate(_LETTERS)
    at, carried = 0, []
    while at < len(text):
        end = text.find(b" ", at + _STRETCH)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        words = carried + new
        runs = list(map(buckets.__getitem__, new))
        for length in range(2, longest + 1):
            first = max(0, len(carried) - length + 1)
            runs += [buckets[b" ".join(words[i : i + length])] for i in range(first, len(words) - length + 1)]
        yield len(new), np.array(runs, np.int64)
        carried = words[-(longest - 1) :] if longest > 1 else []
        at = end


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, starts = utf8(batch.column("text"))
    return (data[a:b].tobytes() for a, b in zip(starts, starts[1:]))


def bucket_counts(texts: DataFrame, many: int, longest: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, seen = Buckets(many), np.zeros(many, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, runs in features(text, buckets, longest):
                    seen += np.bincount(runs, minlength=many)
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], ["bucket", "many"])

    counts = np.zeros(many, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket long, many long")
    for bucket, total in found.groupBy("bucket").agg(F.sum("many")).collect():  # ``many`` rows at most
        counts[bucket] = total
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the documents."""
    all_, wanted, many = int(counts.sum()), int(target.sum()), len(counts)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_ + many) / ((s + 1) * (wanted + many)))) for s, t in zip(counts.tolist(), target.tolist())],
        np.int64,
    )


def gumbel(doc_id: int | None, seed: int) -> int:
    """Thousandths of Gumbel noise, the same for the same seed and document."""
    draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, many: int = 10_000,
              longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` words so that they resemble ``target``.

    Both tables have a column ``text``, ``docs`` also a whole-number ``doc_id``. Returns
    every row's ``doc_id``, ``n_features`` (runs of 1 to ``longest`` words), ``weight``,
    ``score`` (weight plus noise) and ``rank``: 1, 2, ... from the highest score, equal
    scores by the smaller ``doc_id`` (NULL last), NULL for rows that are not drawn. NULL and
    empty texts have weight 0. Rows with the same ``doc_id`` share their noise. An empty
    target makes common words count less; an empty table of documents gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, many, longest), bucket_counts(target, many, longest))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(many)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                words = found = gain = 0
                for new, runs in features(text, buckets, longest):
                    words, found, gain = words + new, found + len(runs), gain + int(gains[runs].sum())
                weight = gain // found if found else 0
                rows.append((doc_id, words, found, weight, weight + gumbel(doc_id, seed)))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "words", "n_features", "weight", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, words long, n_features long, weight long, score long"
    )
    scored = stored(scored)
    keyed = scored.filter(F.col("words") >= least_words).select(
        "*", (-F.col("score")).alias("falling"), F.col("doc_id").isNull().cast("long").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id")
    )
    ranked = radix_ranked(keyed, ["falling", "unnamed", "id"])
    drawn = percent * keyed.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    short = scored.filter(F.col("words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(short)
