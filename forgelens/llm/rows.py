"""How the text operators name rows, and how tasks see a column of texts as bytes.

A document is known by its ``doc_id`` together with a hash of its text. Rows that
agree in both are the same document and always get the same decision, so no
operator depends on the order in which rows happen to be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.runtime import ensure_checkpoint_dir


def text_hash(text: str = "text") -> Column:
    """64-bit hash of a text; NULL counts as a text of its own."""
    return F.xxhash64(F.col(text), F.col(text).isNull())


def identified(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text_hash``, ``text`` and the columns in ``others``; nothing else is read."""
    return docs.select("doc_id", text_hash().alias("text_hash"), "text", *others)


def attach(docs: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """Joins per-document ``facts`` (keyed ``doc_id``, ``text_hash``) to whole rows.

    The input row arrives as the struct ``row`` and the facts as the struct
    ``facts``, so columns of any name can exist on either side.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), text_hash().alias("_text"))
    keyed = facts.select(
        F.col("doc_id").alias("_fact_id"), F.col("text_hash").alias("_fact_text"), F.struct("*").alias("facts")
    )
    same = F.col("_id").eqNullSafe(F.col("_fact_id")) & (F.col("_text") == F.col("_fact_text"))
    return rows.join(keyed, same, how)


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder once and reads it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (NULL is empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def each_list(column: pa.ListArray) -> Iterator[list]:
    """The lists of a column one at a time, so that a batch never lies in memory as Python objects."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b].tolist() for a, b in zip(offsets, offsets[1:]))
