"""Ranks of all rows of a table under several whole-number keys, by a distributed radix sort.

The keys together are one long number. Each pass takes a digit of it, the least important
first, and is a stable counting sort: rows per digit and block are counted, their running
totals over digits and blocks say where each block's rows with a digit begin, and every
row goes to its place. No task compares rows across blocks or holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.llm.rows import stored

BLOCK = 1 << 16
DIGIT_BITS = 12
_LEAST = -(2**63)


def _digits(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """The digits of the composite key, least important first, at least one."""
    bounds = df.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    numbers: list[tuple[Column, int]] = []
    for key in reversed(keys):
        low, high = bounds[f"min_{key}"], bounds[f"max_{key}"]
        bits = 0 if low is None else (high - low).bit_length()
        # A range that does not fit in a positive long keeps all 64 bits, moved to start at zero.
        above = F.col(key) - F.lit(low) if bits < 64 else F.col(key).bitwiseXOR(F.lit(_LEAST))
        if numbers and numbers[-1][1] + bits < 64:
            lower, used = numbers.pop()
            numbers.append((lower.bitwiseOR(F.shiftleft(above, used)), used + bits))
        else:
            numbers.append((above, bits))
    digits = []
    for number, bits in numbers:
        passes = max(1, -(-bits // DIGIT_BITS))
        width = -(-bits // passes)
        digits += [F.shiftrightunsigned(number, i * width).bitwiseAND(F.lit((1 << width) - 1)).cast("int") for i in range(passes)]
    return digits


def _begins(rows: DataFrame) -> DataFrame:
    """Where the rows of each ``value`` of the digit and each block, ``home``, begin when values, then blocks, follow each other."""
    counts = rows.groupBy(F.col("digit").alias("value"), F.col("block").alias("home")).agg(F.count(F.lit(1)).alias("many"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("value").agg(F.sum("many").alias("total"))
    # One row per value meets in one task: 2 ** DIGIT_BITS at most.
    bases = totals.select("value", F.coalesce(F.sum("total").over(before(Window.orderBy("value"))), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("many").over(before(Window.partitionBy("value").orderBy("home"))), F.lit(0))
    return counts.withColumn("inside", inside).join(bases, "value").select("home", "value", (F.col("base") + F.col("inside")).alias("begin"))


def radix_ranked(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with ``place``, the position of each row (from 0) in ascending order of ``keys``.

    The keys are columns of type long without NULLs. Rows that agree in all of them get
    places next to each other. ``df`` should have few, narrow columns, since they travel with
    every pass, and none named ``place``, ``block``, ``slot`` or ``digit``.
    """
    number = F.monotonically_increasing_id()
    rows = stored(df.select("*", F.shiftright(number, 33).alias("block"), number.bitwiseAND(F.lit((1 << 33) - 1)).alias("slot")))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)

    def place(block: pa.Table, begins: pa.Table) -> pa.Table:
        slot = block["slot"].to_numpy()
        order = np.empty(len(slot), np.int64)
        order[slot] = np.arange(len(slot))
        digit = block["digit"].to_numpy()[order]
        # numpy sorts 16-bit numbers by counting them, not by comparing.
        order = order[np.argsort(digit.astype(np.uint16), kind="stable")]
        digit = block["digit"].to_numpy()[order]
        begin = np.zeros(1 << DIGIT_BITS, np.int64)
        begin[begins["value"].to_numpy()] = begins["begin"].to_numpy()
        to = begin[digit] + np.arange(len(digit)) - np.searchsorted(digit, digit)
        moved = block.drop_columns(["digit"]).take(pa.array(order))
        for name, values in (("block", to // BLOCK), ("slot", to % BLOCK)):
            moved = moved.set_column(moved.column_names.index(name), name, pa.array(values))
        return moved

    for digit in _digits(rows, keys):
        marked = rows.withColumn("digit", digit)
        rows = stored(marked.groupBy("block").cogroup(_begins(marked).groupBy("home")).applyInArrow(place, fields))
    return rows.withColumn("place", F.col("block") * BLOCK + F.col("slot")).drop("block", "slot")
