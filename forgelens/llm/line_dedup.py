"""Removes passages that an earlier document already has, line by line.

Every passage leads from a later document to its first holder. The passages that a pair of
documents shares are aligned in the way of a patience diff, in rising order on both sides,
and the aligned blocks are cut from the later document; what stands in another order or
again makes a further alignment. Looking for the first holder of every passage finds all
overlapping documents that rare lines would, and those that share only common lines.
"Earlier" means the smaller ``doc_id`` (NULL last), then the smaller text hash.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.rows import attach, stored, text_hash

BASE = 0x9E3779B97F4A7C15
# Scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]"


def alignments(places: list[int]) -> list[list[int]]:
    """Deals matches into alignments of two documents.

    ``places`` says where the earlier document has each passage of the later one, in the
    later one's order. Returned are lists of positions in ``places``: within each, places
    rise. As in patience sorting, a match continues the alignment that ends nearest before it.
    """
    ends: list[int] = []  # minus the last place of each alignment, rising
    runs: list[list[int]] = []
    for match, place in enumerate(places):
        at = bisect_left(ends, 1 - place)
        if at == len(ends):
            ends.append(-place)
            runs.append([match])
        else:
            ends[at] = -place
            runs[at].append(match)
    return runs


def aligned_blocks(matches: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Lines ``(start, end)`` of the later document in blocks that run along with the earlier one.

    A match has the ``start`` and ``end`` of a passage in the later document and where the
    earlier one has it.
    """
    blocks: list[tuple[int, int]] = []
    matches = sorted(matches)
    for run in alignments([place for *_, place in matches]):
        shift, start, end = None, 0, 0
        for match in run:
            first, last, place = matches[match]
            if shift == place - first and first <= end:
                end = max(end, last)
                continue
            if shift is not None:
                blocks.append((start, end))
            shift, start, end = place - first, first, last
        blocks.append((start, end))
    return blocks


def passages(words: np.ndarray, edges: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of lines with ``min_words``, from each line on and up to each line.

    Texts lie one after another, parted at ``edges``. Any longer run is made up of such
    runs (but for blank lines at its ends), and equal lines are always cut up in the same way.
    """
    total = np.r_[0, np.cumsum(words, dtype=np.int64)]
    filled = np.flatnonzero(words)
    text_end = np.repeat(edges[1:], np.diff(edges))
    text_start = np.repeat(edges[:-1], np.diff(edges))
    ends = np.searchsorted(total, total[filled] + max(min_words, 1))
    inside = ends <= text_end[filled]
    starts = np.searchsorted(total, total[filled + 1] - max(min_words, 1), "right") - 1
    back = starts >= text_start[filled]
    runs = np.unique(np.r_[np.c_[filled, ends][inside], np.c_[starts, filled + 1][back]], axis=0)
    return runs[:, 0], runs[:, 1]


def _passages_of(lines: DataFrame, min_words: int) -> DataFrame:
    """``doc``, its number of lines ``n``, and of each of its :func:`passages` a hash, the first line's hash and its place."""
    def add(batches):
        for batch in batches:
            hashes, words = batch["hashes"], batch["words"]
            edges = hashes.offsets.to_numpy().astype(np.int64)
            values = hashes.values.to_numpy()[edges[0] : edges[-1]].view(np.uint64)
            sizes = words.values.to_numpy()[words.offsets[0].as_py() : words.offsets[-1].as_py()]
            edges = edges - edges[0]
            starts, ends = passages(sizes, edges, min_words)
            up, down = (np.cumprod(np.r_[1, np.full(len(values), r, np.uint64)].astype(np.uint64)) for r in (BASE, pow(BASE, -1, 1 << 64)))
            total = np.r_[np.uint64(0), np.cumsum(values * up[:-1])]
            found = ((total[ends] - total[starts]) * down[starts]).view(np.int64)
            text_start = edges[np.searchsorted(edges, starts, "right") - 1]
            fields = [found, values[starts].view(np.int64), (starts - text_start).astype(np.int32), (ends - text_start).astype(np.int32)]
            held = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["passage", "head", "start", "end"])
            offsets = pa.array(np.searchsorted(starts, edges), pa.int32())
            sizes = pa.array(np.diff(edges).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc"], sizes, pa.ListArray.from_arrays(offsets, held)], ["doc", "n", "held"])

    doc_type = lines.schema["doc"].dataType.simpleString()
    return lines.mapInArrow(add, f"doc {doc_type}, n int, held array<struct<passage: long, head: long, start: int, end: int>>")


def word_count(line: Column) -> Column:
    """Words of a line; in scripts without spaces every letter counts."""
    return F.regexp_count(line, F.lit(r"\S+")) + F.regexp_count(line, F.lit(UNSPACED))


def repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Per document that repeats an earlier one: ``doc_id``, ``text_hash``, ``keep``, ``removed``.

    ``keep`` has a flag for each line of the text (split at line feeds) and ``removed``
    counts the lines to cut: those in aligned blocks of at least ``min_words`` words.
    Lines are compared without outer spaces. The first holder of a passage keeps it.
    Repeated rows are one document. NULL and empty texts have nothing to cut.
    """
    line = F.split(F.coalesce("text", F.lit("")), "\n")
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"), text_hash().alias("text_hash"))
    lines = stored(_passages_of(
        docs.select(
            key.alias("doc"), F.transform(line, lambda x: F.xxhash64(F.trim(x))).alias("hashes"), F.transform(line, word_count).alias("words")
        ).dropDuplicates(["doc"]), min_words
    ))
    held = lines.select("doc", "n", F.inline("held"))
    # The first place of every passage; one that a single document holds leads nowhere.
    first = held.groupBy("passage", "head").agg(F.min(F.struct("doc", "start")).alias("first"), F.max("doc").alias("last")).filter("first.doc != last")
    matches = (
        held.join(first.drop("last"), ["passage", "head"]).filter(F.col("doc") != F.col("first.doc"))
        .groupBy("doc", "n").agg(F.collect_list(F.struct(F.xxhash64("first.doc").alias("earlier"), "start", "end", F.col("first.start").alias("place"))).alias("matches"))
    )

    def flags(batches):
        for batch in batches:
            keeps, found = [], batch["matches"]
            fields = [found.values.field(c).to_numpy() for c in ("earlier", "start", "end", "place")]
            edges = found.offsets.to_numpy()
            for n, a, b in zip(batch["n"].to_pylist(), edges, edges[1:]):
                keep = np.ones(n, bool)
                rows = sorted(zip(*(f[a:b].tolist() for f in fields)))
                for _, shared in groupby(rows, lambda row: row[0]):
                    for start, end in aligned_blocks([row[1:] for row in shared]):
                        keep[start:end] = False
                keeps.append(keep)
            removed = pa.array([int(n - k.sum()) for n, k in zip(batch["n"].to_pylist(), keeps)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(keeps, pa.list_(pa.bool_())), removed], ["doc", "keep", "removed"])

    doc_type = lines.schema["doc"].dataType.simpleString()
    return matches.mapInArrow(flags, f"doc {doc_type}, keep array<boolean>, removed long").select("doc.doc_id", "doc.text_hash", "keep", "removed")


def without_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``row`` (the input row), ``text`` without its repeated lines, and ``removed``, their number.

    See :func:`repeated_lines`. Every input row is returned, also when nothing of its text is left.
    """
    joined = attach(docs, repeated_lines(docs, min_words))
    lines = F.filter(F.split("row.text", "\n"), lambda x, i: F.col("facts.keep")[i])
    text = F.when(F.col("facts").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return joined.select("row", text.alias("text"), F.coalesce("facts.removed", F.lit(0).cast("long")).alias("removed"))
