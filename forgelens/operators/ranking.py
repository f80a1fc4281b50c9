"""Keeping one row per key, dense ids and top-k.

``first_per_key`` filters ``row_number() == 1``; Spark plans it with a
``WindowGroupLimit`` on the map side, so a hot key reaches the final window with
one row per map partition instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.runtime import ensure_checkpoint_dir


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under a total ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def dense_index(df: DataFrame, key: str, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Numbers the distinct values of ``key`` 0..n-1 in ascending binary order.

    A global window would move every row into one task. Instead the rows are
    range-partitioned on the key (Spark samples the bounds, so a common prefix
    does not make a hot bucket), each row takes its position inside its partition,
    and each partition adds the number of rows in all partitions before it. Only
    one count per partition meets in one place, and that table is broadcast.
    ``df`` must hold each key once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample; the numbered rows are checkpointed once so
    # that the partition sizes and the rows themselves come from the same ranges,
    # also when an executor is lost and a stage has to be recomputed.
    ranged = (
        df.repartitionByRange(n, F.col(key).cast("binary"))
        .sortWithinPartitions(F.col(key).cast("binary"))
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_pos"), 33))
        .withColumn("_row", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint()
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    # ``offsets`` has one row per range partition: its size is bounded by ``n``.
    numbered = ranged.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_row")).cast("long")).drop(
        "_pos", "_part", "_row", "_offset"
    )
