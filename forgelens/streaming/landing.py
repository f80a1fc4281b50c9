"""Landing micro-batches of a stream in a Parquet table partitioned by a hash of its key.

Looking up the rows of a few keys reads only their buckets. Equal rows count once, so a
batch that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelens.schemas import SOURCE_SCHEMAS


BUCKETS = 64


def bucket_of(key: Column) -> Column:
    """The landing bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Source table ``name`` under ``root`` read as a stream of Parquet files.

    A table stored as one file is watched through its folder with a file-name
    filter; a table stored as a folder of parts is watched directly.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(file) and store.getFileStatus(file).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


class LandedTable:
    """An append-only table of landed stream rows under ``root``, bucketed by ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def append(self, rows: DataFrame) -> None:
        """Lands one micro-batch."""
        bucketed = rows.select(*self.schema.fieldNames(), bucket_of(F.col(self.key)).alias("bucket"))
        # Rows of a bucket meet in few files; a very large bucket is split again.
        bucketed.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(self.root)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """The different landed rows whose ``key`` is in the one-column frame ``keys``.

        Only the buckets of these keys are read; at most ``BUCKETS`` numbers are collected.
        """
        wanted = keys.select(F.col(keys.columns[0]).alias(self.key)).distinct()
        touched = [r.b for r in wanted.select(bucket_of(F.col(self.key)).alias("b")).distinct().collect()]
        schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        try:
            landed = self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            landed = self.spark.createDataFrame([], schema)
        near = landed.filter(F.col("bucket").isin(touched)).drop("bucket")
        return near.join(wanted, self.key, "left_semi").select(*self.schema.fieldNames()).distinct()
