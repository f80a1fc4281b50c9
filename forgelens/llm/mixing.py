"""Mixes sources to target weights by pivotal dependent rounding.

Each document should be copied ``target / source size`` times, a number with a
fraction. Pairs of documents trade their fractions at random until one of the two is
whole. The trade keeps the expected copies of every document and the words of the
pair, so a source misses its target by less than one document. Documents meet in
hashed buckets first; what is left of each bucket meets in a tree of ever fewer ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.rows import attach, stored, text_hash
from forgelens.operators.ranking import dense_index

WEIGHTS = (3, 1, 2)
BUCKET = 20_000
FAN_IN = 1_000


def source_targets(units: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_words``, ``buckets``, ``target``.

    Sources by code point, NULL last, take turns at the ``weights`` and share ``share``
    times all words by them. No target passes ``most`` times its source's words; what
    lies above is shared out again by weight until none is above.
    """
    sizes = stored(units.groupBy("source").agg(
        F.sum("words").alias("source_words"), F.ceil(F.count(F.lit(1)) / BUCKET).alias("buckets")
    ))
    named = dense_index(sizes.filter("source IS NOT NULL"), "source", "place")
    unnamed = sizes.filter("source IS NULL").withColumn("place", F.lit(sizes.filter("source IS NOT NULL").count()))
    turn = F.array(*map(F.lit, weights))[(F.col("place") % len(weights)).cast("int")]
    sources = stored(named.unionByName(unnamed).select("source", "source_words", "buckets", turn.alias("weight")))
    top = most * F.col("source_words")
    per_weight, known = 0.0, None
    while True:
        full = top < per_weight * F.col("weight")
        words, capped, weight, n = sources.agg(
            F.sum("source_words"), F.sum(F.when(full, top)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))
        ).first()
        if n == known or not weight:
            return sources.select(
                "source", "source_words", "buckets",
                F.when(full, top).otherwise(per_weight * F.col("weight")).cast("double").alias("target"),
            )
        per_weight, known = (share * words - (capped or 0.0)) / weight, n


def pivot(copies: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Rounds fractional ``copies`` so that the sum of ``copies * sizes`` stays; at most one stays fractional."""
    whole = np.floor(copies + 1e-12)
    part = np.maximum(copies - whole, 0.0)
    open_, out = -1, part.tolist()
    weight = sizes.tolist()
    for i, draw in zip(np.flatnonzero(part > 1e-12).tolist(), draws[part > 1e-12].tolist()):
        if open_ < 0:
            open_ = i
            continue
        p, q, v, w = out[open_], out[i], weight[open_], weight[i]
        up = min((1 - p) * v, q * w)  # words that the open one can gain from i
        down = min(p * v, (1 - q) * w)
        moved = up if draw * (up + down) < down else -down
        p, q = p + moved / v, q - moved / w
        out[open_], out[i] = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
        if out[open_] in (0, 1):
            open_ = i if out[i] not in (0, 1) else -1
    return whole + np.array(out)


def _round(group: pa.Table) -> pa.Table:
    group = group.sort_by([("draw", "ascending"), ("words", "ascending"), ("copies", "ascending")])
    copies, sizes, draws = (group[c].to_numpy().astype(float) for c in ("copies", "words", "draw"))
    at = group.schema.get_field_index("copies")
    return group.set_column(at, "copies", pa.array(pivot(copies, sizes, draws)))


def mixed_copies(units: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``units`` (``doc_id``, ``text_hash``, ``source``, ``words``).

    Adds ``source_words``, ``target`` and ``copies`` (whole, 0 to ``most``). Draws come
    from hashes of the row, so reruns agree on any cluster. Each source's taken words
    miss its target by less than its last document. Rows without words cannot move a
    target and are taken once.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", "words", F.lit(seed)), 11) / float(1 << 53)
    bucket = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed + 1)), F.col("buckets"))
    sources = source_targets(units, weights, share, most)
    largest = sources.agg(F.max("buckets")).first()[0] or 1
    named = units.join(
        sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    start = named.select(
        "doc_id", "text_hash", "source", "words", "source_words", "target", draw.alias("draw"), bucket.alias("bucket"),
        F.when(F.col("words") > 0, F.col("target") / F.col("source_words")).otherwise(1.0).alias("copies"),
    )
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in start.schema.fields)
    is_whole = F.col("copies") == F.floor("copies")
    done, now = [], stored(start.groupBy("source", "bucket").applyInArrow(_round, ddl))
    while largest > 1:
        done.append(now.filter(is_whole))
        largest = -(-largest // FAN_IN)
        left = now.filter(~is_whole).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        now = stored(left.groupBy("source", "bucket").applyInArrow(_round, ddl))
    for part in done:
        now = now.unionByName(part)
    last = F.floor("copies") + F.when(F.col("draw") < F.col("copies") - F.floor("copies"), 1).otherwise(0)
    return now.select(
        "doc_id", "text_hash", "source", "words", "source_words", "target", last.cast("int").alias("copies")
    )


def word_count(text: str = "text"):
    """Number of words of a text, split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def units_of(docs: DataFrame) -> DataFrame:
    """The columns of documents that :func:`mixed_copies` reads."""
    return docs.select("doc_id", text_hash().alias("text_hash"), F.col("source").cast("string"), word_count().alias("words"))


def mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed documents: each input row as often as :func:`mixed_copies` takes it.

    Repeated rows are weighed together and taken equally often. All columns stay.
    """
    units = units_of(docs).groupBy("doc_id", "text_hash", "source").agg(F.sum("words").alias("words"))
    copies = mixed_copies(units, weights, share, most).filter("copies > 0")
    taken = attach(docs, copies, "inner").filter(F.col("row.source").cast("string").eqNullSafe(F.col("facts.source")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("facts.copies")))).select("row.*")
