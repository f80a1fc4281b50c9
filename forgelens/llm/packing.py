"""Packs tokenised documents into sequences of fixed length by minimum bin slack.

For each sequence, a subset-sum over the lengths still available finds the fullest
combination that fits, and that combination is taken out. Sums are bits of one
integer, so adding a length to all of them is a shift. Documents are packed in shards
of bounded size; only the last sequence of a shard may be left with much room.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.rows import stored
from forgelens.llm.tokens import encoder

SHARD = 50_000


def fullest(counts: list[int], lengths: list[int], room: int) -> list[int]:
    """A combination of available lengths with the greatest sum up to ``room``.

    ``counts[n]`` items have length ``n``; ``lengths`` lists those in use, longest first.
    """
    sums, steps, everything, full = 1, [], (1 << (room + 1)) - 1, 1 << room
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & everything
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
            if sums & full:
                break
        if sums & full:
            break
    at, taken = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> at & 1:
            taken.append(length)
            at -= length
    return taken


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each item and its place there, gapless from 0."""
    counts = np.bincount(lengths, minlength=capacity + 1).tolist()
    queues = np.split(np.argsort(lengths, kind="stable"), np.cumsum(counts)[:-1])
    queues = [q.tolist() for q in queues]
    left = [n for n in range(capacity, 0, -1) if counts[n]]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while left:
        longest = left[0]
        counts[longest] -= 1
        taken = [longest, *fullest(counts, left, capacity - longest)] if capacity > longest else [longest]
        counts[longest] += 1
        need = {n: taken.count(n) for n in set(taken)}
        for _ in range(min(counts[n] // k for n, k in need.items())):
            at = 0
            for n in taken:
                item = queues[n].pop()
                sequence[item], offset[item] = number, at
                at += n
            number += 1
        for n, k in need.items():
            counts[n] = len(queues[n])
        left = [n for n in left if counts[n]]
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Documents as token ids closed by ``end_id``, cut into pieces of at most ``capacity``.

    Only longer documents are cut; then every piece but the first is full. Rows have
    ``doc_id``, ``row`` (a number for each input row), ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids``. A NULL text is empty: its end id alone.
    """
    def cut(batches):
        for batch in batches:
            ids, starts = encoder(tokenizer).encode(batch["text"])
            source, rows = [], []
            for i, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for piece, (x, y) in enumerate(zip(edges, edges[1:])):
                    source.append(i)
                    rows.append((piece, x, y - x, zlib.crc32(own[x:y]), own[x:y] if with_ids else None))
            piece, start, length, crc, tokens = zip(*rows) if rows else ([],) * 5
            columns = [
                batch["doc_id"].take(pa.array(source, pa.int64())), batch["row"].take(pa.array(source, pa.int64())),
                pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ]
            names = ["doc_id", "row", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array([t.astype(np.int32) for t in tokens], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {id_type}, row long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(cut, ddl)


def packed(pieces: DataFrame, documents: int, capacity: int = 2048, shard: int = SHARD) -> DataFrame:
    """Gives each row of ``pieces`` (with ``row``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    ``documents`` is the number of documents; it sets the number of shards.
    """
    shards = max(1, -(-documents // shard))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("row", "ascending"), ("piece", "ascending")])
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        sequence += group["shard"][0].as_py() << 40
        return group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    return (
        dealt.groupBy("shard").applyInArrow(place, f"{ddl}, shard long, sequence_id long, offset long").drop("shard")
    )


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of all documents with their ids and their place in the packed sequences.

    The ids are written once; only the lengths travel through the packing.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, with_ids=True))
    placed = packed(pieces.select("row", "piece", "length"), docs.count(), capacity).drop("length")
    return pieces.join(placed, ["row", "piece"]).drop("row")
