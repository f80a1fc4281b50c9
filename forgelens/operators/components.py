"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.runtime import ensure_checkpoint_dir


def _stored(edges: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(edges.sparkSession)
    return edges.checkpoint()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component.

    ``edges`` has two comparable columns. Large-star and small-star steps hang each
    node under the smallest neighbour known so far until nothing moves, which takes
    a logarithmic number of rounds. A node's neighbours are never gathered: their
    minimum is an aggregate and the edges follow it by a join, so a hub with a third
    of all edges is spread like any other rows. NULL ends and loops are ignored.
    """
    a, b = edges.columns
    now = _stored(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    mark = _fingerprint(now)
    for _ in range(max_rounds):
        if not mark[0]:
            return now
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node")
            .filter(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(least, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("e"))
            .select(F.col("e.node").alias("node"), F.col("e.least").alias("root"))
            .filter(F.col("node") != F.col("root"))
            .distinct()
        )
        now, before = _stored(small), mark
        mark = _fingerprint(now)
        if mark == before:
            return now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
