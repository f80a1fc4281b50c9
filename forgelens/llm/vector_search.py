"""Nearest vectors by largest inner product, with a vantage-point tree per shard.

One more component gives all vectors of a shard the same length, so that the largest
inner product is the smallest distance and the triangle inequality holds. A query skips
a branch of a tree when no point there can be nearer than what it has found.

Each vector travels once, to its shard. The queries follow it there and stream through the
shard's tree, which is built once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.llm.rows import stored
from forgelens.llm.vectors import matrix, usable

SHARD = 16_384
LEAF = 1_024
SPARE = 8
BLOCK = 512  # queries that go through a tree together; more would need large arrays
_SCAN = 1 << 20  # scores held at once when a shard is searched without its tree


def vantage_tree(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF):
    """A leaf (its rows), or vantage row, the largest distance inside, the smallest outside, and both halves."""
    if len(rows) <= leaf:
        return rows
    far = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    order = np.argsort(far, kind="stable")
    half = len(rows) // 2
    inside, outside = rows[order[:half]], rows[order[half:]]
    return rows[0], far[order[half - 1]], far[order[half]], vantage_tree(points, inside, leaf), vantage_tree(points, outside, leaf)


class Shard:
    """The vectors of one shard: equal ones as one, with their smallest ids, and a tree over them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.points, copy_of = np.unique(vectors[order], axis=0, return_inverse=True)
        by_vector = np.argsort(copy_of, kind="stable")
        self.ids, self.first = ids[order][by_vector], np.searchsorted(copy_of[by_vector], np.arange(len(self.points) + 1))
        self.k = k
        lengths = np.einsum("ij,ij->i", self.points, self.points)
        self.longest = lengths.max()
        self.raised = np.c_[self.points, np.sqrt(np.maximum(self.longest - lengths, 0))]
        self.tree = vantage_tree(self.raised, np.arange(len(self.points)))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, vector id and score of the best ``k`` for each query, its own id left out."""
        wanted = self.k + 1  # one of them can be the query itself
        found = Search(self, queries, min(wanted + SPARE, len(self.points)), factor).row
        query, at = np.nonzero(found >= 0)
        vector = found[query, at]
        score = np.einsum("ij,ij->i", queries[query], self.points[vector])
        if found.shape[1] < len(self.points):
            # Where even the spare rows tie with the last place, the tree may have left out equals.
            ranked = np.full(found.shape, -np.inf)
            ranked[query, at] = score
            ranked.sort(axis=1)
            slack = 1e-12 * np.sqrt(self.longest * np.einsum("ij,ij->i", queries, queries))
            tied = ranked[:, -wanted] <= ranked[:, 0] + slack
            kept = ~tied[query]
            parts = [(query[kept], vector[kept], score[kept]), *self._scan(np.flatnonzero(tied), queries, ranked[:, -wanted] - slack)]
            query, vector, score = (np.concatenate(p) for p in zip(*parts))
        times = np.minimum(np.diff(self.first)[vector], wanted)
        inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        query, score = np.repeat(query, times), np.repeat(score, times)
        ids = self.ids[np.repeat(self.first[vector], times) + inner]
        other = ids != query_ids[query]
        query, score, ids = query[other], score[other], ids[other]
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query_ids[query[top]], ids[top], score[top]

    def _scan(self, asking: np.ndarray, queries: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each query all vectors that reach its ``least`` score, cut to the best by score, then id."""
        block = max(1, _SCAN // len(self.points))
        for start in range(0, len(asking), block):
            some = asking[start : start + block]
            query, vector = np.nonzero(queries[some] @ self.points.T >= least[some, None])
            query = some[query]
            score = np.einsum("ij,ij->i", queries[query], self.points[vector])
            order = np.lexsort((self.ids[self.first[vector]], -score, query))
            query, vector, score = query[order], vector[order], score[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) <= self.k
            yield query[top], vector[top], score[top]


class Search:
    """The best rows of one shard's tree for a block of queries."""

    def __init__(self, shard: Shard, queries: np.ndarray, keep: int, factor: float):
        self.reach = shard.longest + np.einsum("ij,ij->i", queries, queries)  # squared distance + twice the product
        self.points, self.queries = shard.raised, np.c_[queries, np.zeros(len(queries))]
        self.factor, self.score = factor, np.full((len(queries), keep), -np.inf)
        self.row = np.full((len(queries), keep), -1)
        self.visit(shard.tree, np.arange(len(queries)))

    def radius(self, asking: np.ndarray) -> np.ndarray:
        """Distance of the worst row kept; pruning trusts ``factor`` of it."""
        return self.factor * np.sqrt(np.maximum(self.reach[asking] - 2 * self.score[asking].min(axis=1), 0)) + 1e-9

    def visit(self, tree, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(tree, np.ndarray):
            new = self.queries[asking] @ self.points[tree].T
            better = new.max(axis=1) > self.score[asking].min(axis=1)
            asking, new = asking[better], new[better]
            score = np.c_[self.score[asking], new]
            row = np.c_[self.row[asking], np.broadcast_to(tree, (len(asking), len(tree)))]
            best = np.argpartition(-score, self.score.shape[1] - 1, axis=1)[:, : self.score.shape[1]]
            self.score[asking], self.row[asking] = np.take_along_axis(score, best, 1), np.take_along_axis(row, best, 1)
            return
        vantage, inner, outer, inside, outside = tree
        far = np.linalg.norm(self.queries[asking] - self.points[vantage], axis=1)
        near_first = far <= (inner + outer) / 2
        self.visit(inside, asking[near_first])
        self.visit(outside, asking[~near_first])
        reach = self.radius(asking)
        self.visit(outside, asking[near_first & (far + reach >= outer)])
        self.visit(inside, asking[~near_first & (far - reach <= inner)])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The stretches of a sorted batch with the same width, shard and side."""
    keys = list(zip(*(batch.column(c).to_pylist() for c in ("width", "shard", "asking"))))
    start = 0
    for end in range(1, len(keys) + 1):
        if end == len(keys) or keys[end] != keys[start]:
            yield keys[start], batch.slice(start, end - start)
            start = end


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both sides have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the product in double precision; equal scores rank by the
    smaller ``vec_id``, and a query never finds its own id. With ``factor`` 1 the search is
    exact; less prunes more and may miss some. Vectors that are NULL, zero or hold NULL or
    non-finite components take no part, nor do rows without an id; only vectors of the
    query's length are compared. A task holds one shard and a batch of queries at a time.
    """
    def side(df: DataFrame) -> DataFrame:
        return df.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("width")
        )

    points, asked = side(vectors), side(queries).distinct()
    shards = points.count() // SHARD + 1
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = points.withColumns({"shard": home, "asking": F.lit(False)}).unionByName(asked.withColumns({"shard": everywhere, "asking": F.lit(True)}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts, shard = None, [], [], None
        for batch in batches:
            for (*key, asking), rows in _runs(batch):
                if key != current:
                    current, ids, parts, shard = key, [], [], None
                row_ids, embeddings = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"))
                if not asking:
                    ids.append(row_ids)
                    parts.append(embeddings)
                elif ids:
                    shard = shard or Shard(np.concatenate(ids), np.concatenate(parts), k)
                    for start in range(0, len(row_ids), BLOCK):
                        found = shard.nearest(row_ids[start : start + BLOCK], embeddings[start : start + BLOCK], factor)
                        yield pa.record_batch([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    sorted_ = both.repartition("width", "shard").sortWithinPartitions("width", "shard", "asking")
    found = stored(sorted_.mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
