"""Where jobs keep what they write: the shared folder the cluster names.

Output that must survive a lost executor or a restarted job goes under the
session's ``spark.checkpoint.dir`` (a shared file system on a cluster), unless
``spark.forgelens.outputDir`` names another shared folder. Each run takes a new
sub-folder, so nothing written by an earlier run is ever overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.forgelens.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; jobs that need one fail without it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def output_root(spark: SparkSession) -> str:
    """The shared folder for report files and local document indexes."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/forgelens"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job: ``<output_root>/<kind>/<time>-<token>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{kind}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, kind: str = "rows") -> DataFrame:
    """``df`` written once under the output root and read back, for rows that several outputs need.

    The files are compressed columns, a fraction of a checkpoint, and their size tells
    Spark which tables are small enough to send to the other side of a join.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` use the configured shared folder."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder
