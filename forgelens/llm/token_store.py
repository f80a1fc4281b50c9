"""Token ids of a corpus in compressed files that can be read from any position.

The ids lie in ascending ``doc_id`` order, NULL ids last, in blocks of a bounded
number of tokens. Each block is compressed by a Re-Pair grammar: pairs of neighbouring
ids that occur often are replaced by a new symbol, again and again. A block is one
Parquet row:

``block``       place in the corpus order
``doc_id``      documents of the block, in order
``doc_start``   first symbol of each document; pairs never cross documents
``symbols``     what is left after all replacements
``left``, ``right``  the two symbols that symbol ``base + i`` stands for
``length``      the number of ids that symbol ``base + i`` expands to
``base``        the first symbol that is no token id
``tokens``      number of ids in the block
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.llm.rows import text_hash
from forgelens.llm.tokens import encoder

BLOCK_TOKENS = 1 << 20
OFTEN = 16
SLOT_BITS = 18


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def compress(ids: np.ndarray, doc_start: np.ndarray, often: int = OFTEN) -> dict:
    """Re-Pair over one block: rounds replace all pairs seen ``often`` times or more until none is left.

    Where replaced pairs would overlap, every second one of the run is taken.
    """
    symbols, base = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    last = np.zeros(len(ids) + 1, bool)  # a pair does not start at the end of a document
    last[doc_start[1:] - 1] = True
    last = last[:-1]
    left, right, lengths, count = [], [], [np.ones(base, np.int64)], 0
    newest, waiting = 0, np.empty(0, np.uint64)
    while True:
        # Only pairs with a symbol of the last round can have become frequent, besides those that had to wait.
        fresh = symbols >= newest
        wanted = fresh[:-1] | fresh[1:]
        if len(waiting):
            marked = np.zeros(1 << SLOT_BITS, bool)
            marked[_slots(waiting)] = True
            wanted |= marked[_slots(symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:])]
        at = np.flatnonzero(wanted & ~last[:-1])
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        # Pairs in a slot with few pairs are rare themselves; the others are counted exactly.
        slots = _slots(pairs)
        busy = (np.bincount(slots, minlength=1 << SLOT_BITS) >= often)[slots]
        at, pairs, slots = at[busy], pairs[busy], slots[busy]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True]) if len(ordered) else np.zeros(1, int)
        frequent = ordered[edges[:-1][np.diff(edges) >= often]]
        if not len(frequent):
            break
        # Two frequent pairs in one slot: the earlier one waits.
        table, number = np.full(1 << SLOT_BITS, ~np.uint64(0)), np.zeros(1 << SLOT_BITS, np.uint32)
        table[_slots(frequent)] = frequent
        placed = table[_slots(frequent)] == frequent
        frequent, waiting = frequent[placed], frequent[~placed]
        newest = base + count
        number[_slots(frequent)] = newest + np.arange(len(frequent), dtype=np.uint32)
        found = np.flatnonzero(table[slots] == pairs)
        hit = at[found]
        run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) != 1], np.arange(len(hit)), 0))
        taken = (np.arange(len(hit)) - run) % 2 == 0
        hit, found = hit[taken], found[taken]
        symbols[hit] = number[slots[found]]
        last[hit] |= last[hit + 1]
        stay = np.ones(len(symbols), bool)
        stay[hit + 1] = False
        symbols, last = symbols[stay], last[stay]
        left.append((frequent >> np.uint64(32)).astype(np.uint32))
        right.append(frequent.astype(np.uint32))
        count += len(frequent)
        known = np.concatenate(lengths)
        lengths.append(known[left[-1]] + known[right[-1]])
    left, right = (np.concatenate([np.empty(0, np.uint32), *x]) for x in (left, right))
    return {
        "base": base, "symbols": symbols, "left": left, "right": right, "length": np.concatenate([np.empty(0, np.int64), *lengths[1:]]),
        "doc_start": np.r_[0, np.flatnonzero(last) + 1][: len(doc_start) - 1],
    }


def expand(symbols: np.ndarray, base: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The token ids that a stretch of symbols stands for, level by level."""
    while (rule := symbols >= base).any():
        at = np.arange(len(symbols)) + np.cumsum(rule) - rule
        out = np.empty(len(symbols) + int(rule.sum()), symbols.dtype)
        inner = symbols[rule] - base
        out[at] = symbols
        out[at[rule]], out[at[rule] + 1] = left[inner], right[inner]
        symbols = out
    return symbols


def expand_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block, and where each symbol's ids start. Every rule is expanded once and then copied."""
    symbols, base, length = (np.asarray(block[n]) for n in ("symbols", "base", "length"))
    rules = expand(np.arange(base, base + len(length), dtype=symbols.dtype), int(base), block["left"], block["right"])
    rule = np.flatnonzero(symbols >= base)
    inner = symbols[rule] - base
    many = np.ones(len(symbols), np.int64)
    many[rule] = length[inner]
    starts = np.r_[0, np.cumsum(many)]
    ids = np.repeat(symbols, many)
    size = many[rule]
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    first = np.cumsum(length, dtype=np.int64) - length
    ids[np.repeat(starts[rule], size) + step] = rules[np.repeat(first[inner], size) + step]
    return ids, starts


def read_tokens(block: dict, document: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one document of a block, without expanding the rest of it."""
    base, left, right = block["base"], np.asarray(block["left"]), np.asarray(block["right"])
    edges = [*block["doc_start"], len(block["symbols"])]
    symbols = np.asarray(block["symbols"][edges[document] : edges[document + 1]])
    lengths = np.r_[np.asarray(block["length"]), 1][np.where(symbols >= base, symbols - base, len(left))]
    ends = np.cumsum(lengths)
    stop = int(lengths.sum()) if stop is None else stop
    first, final = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first:final], base, left, right)[start - skipped : stop - skipped]


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_tokens: int = BLOCK_TOKENS) -> None:
    """Writes the ids of all texts, each closed by ``end_id``, to a new folder.

    NULL and empty texts are their end id alone. Repeated rows are written as often as they come.
    """
    names = ["doc_id", "doc_start", "symbols", "left", "right", "length", "base", "tokens"]

    def block(ids: list, doc_ids: list) -> pa.RecordBatch:
        starts = np.r_[0, np.cumsum([len(x) for x in ids])]
        made = compress(np.concatenate(ids), starts) | {"doc_id": doc_ids}
        columns = [pa.array([doc_ids], pa.list_(id_arrow))]
        for name in names[1:-2]:
            values = pa.array(np.asarray(made[name], np.int32))
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        columns += [pa.array([made["base"]], pa.int32()), pa.array([starts[-1]], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names)

    def blocks(batches):
        ids, doc_ids, size = [], [], 0
        for batch in batches:
            tokens, starts = encoder(tokenizer).encode(batch["text"])
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), starts.tolist(), starts[1:].tolist()):
                if size and size + b - a + 1 > block_tokens:
                    yield block(ids, doc_ids)
                    ids, doc_ids, size = [], [], 0
                ids.append(np.append(tokens[a:b], np.uint32(end_id)))
                doc_ids.append(doc_id)
                size += b - a + 1
        if ids:
            yield block(ids, doc_ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    id_arrow = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    order = [F.col("doc_id").isNull(), F.col("doc_id"), text_hash()]
    ddl = f"doc_id array<{id_type}>, doc_start array<int>, symbols array<int>, left array<int>, right array<int>, length array<int>, base int, tokens long"
    (
        docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(blocks, ddl).withColumn("block", F.monotonically_increasing_id())
        .write.parquet(path)
    )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store, read back from its files.

    Rows have ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def documents(batches):
        for batch in batches:
            for row in range(len(batch)):
                block = {n: batch[n][row].values.to_numpy() for n in ("doc_start", "symbols", "left", "right", "length")}
                block["base"], doc_ids = batch["base"][row].as_py(), batch["doc_id"][row].values
                ids, starts = expand_block(block)
                ids, edges = ids.astype("<u4"), starts[np.r_[block["doc_start"], len(block["symbols"])]]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
                at = pa.array(np.full(len(doc_ids), batch["block"][row].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, at, pa.array(edges[:-1]), pa.array(np.diff(edges)), pa.array(crc, pa.int64())],
                    ["doc_id", "block", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.parquet(path)
    id_type = files.schema["doc_id"].dataType.elementType.simpleString()
    found = files.mapInArrow(documents, f"doc_id {id_type}, block long, start long, n_tokens long, ids_crc32 long")
    # Block numbers hold the writing task above bit 33, so the sums run per task and then over tasks.
    blocks = files.select("block", "tokens", F.shiftright("block", 33).alias("task"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    tasks = blocks.groupBy("task").agg(F.sum("tokens").alias("all")).select(
        "task", F.coalesce(F.sum("all").over(earlier.orderBy("task")), F.lit(0)).alias("task_start")
    )
    starts = blocks.join(tasks, "task").select(
        "block", (F.col("task_start") + F.coalesce(F.sum("tokens").over(earlier.partitionBy("task").orderBy("block")), F.lit(0))).alias("first")
    )
    return found.join(starts, "block").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
