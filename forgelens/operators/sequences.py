"""What comes next within a key, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_time(df: DataFrame, key: str, at: str, tie: str, name: str = "next_at") -> DataFrame:
    """Adds the time ``at`` of the row that follows within ``key``, ordered by ``at``, then ``tie``.

    NULL for the last row of a key. Rows are ordered month by month, and only the first
    time of each month is looked up across months, so a key with very many rows is spread
    over as many tasks as it has months.
    """
    months = df.withColumn("_month", F.trunc(F.col(at).cast("date"), "MM"))
    firsts = months.groupBy(key, "_month").agg(F.min(at).alias("_first"))
    later = firsts.select(
        F.col(key).alias("_key"), F.col("_month").alias("_in"), F.lead("_first").over(Window.partitionBy(key).orderBy("_month")).alias("_later")
    )
    inside = F.lead(at).over(Window.partitionBy(key, "_month").orderBy(at, tie))
    joined = months.withColumn(name, inside).join(later, (F.col(key) == F.col("_key")) & (F.col("_month") == F.col("_in")))
    return joined.withColumn(name, F.coalesce(name, "_later")).drop("_month", "_key", "_in", "_later")
