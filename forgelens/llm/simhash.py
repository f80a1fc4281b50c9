"""Near-duplicate documents by SimHash, found through Golay codewords.

Two fingerprints that differ in at most two of 64 bits are cut into three segments.
One segment must then be equal, and the segment after it (in a ring) differs in at
most two bits. Any two 23-bit words at most two bits apart lie within four bits of a
common codeword of the binary Golay code, so each fingerprint is filed under the
exact value of a segment joined to the codewords near the next segment: one or six
keys per segment. Equal keys are compared bit by bit.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgelens.operators import connected_components
from forgelens.llm.rows import attach, identified, stored

GOLAY_POLYNOMIAL = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    many = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if many > 1 else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    for start in range(0, many, CHUNK):
        n = min(CHUNK, many - start)
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > many).view("<u8")[0])


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Parity bits of every 12-bit message, and per syndrome the error patterns of up to four bits."""
    def parity(message: int) -> int:
        value = message << 11
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY_POLYNOMIAL << (bit - 11)
        return value

    parities = np.array([parity(m) for m in range(1 << 12)], np.int64)
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            near[int(parities[error >> 11]) ^ (error & 0x7FF)].append(error)
    table = np.full((1 << 11, 6), -1, np.int64)
    for syndrome, errors in enumerate(near):
        table[syndrome, : len(errors)] = errors
    return parities, table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Six columns: indices of the Golay codewords within four bits of 23-bit words, -1 where fewer."""
    parities, near = _golay()
    errors = near[parities[words >> 11] ^ (words & 0x7FF)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def _keys(batches):
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        part = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        for i in range(3):
            codes = nearby_codewords(part[(i + 1) % 3])
            row, column = np.nonzero(codes >= 0)
            keys = (part[i][row] << 12 | codes[row, column]) << 2 | i
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints.view(np.int64)[row])], ["key", "fingerprint"])


def close_fingerprints(prints: DataFrame, max_bits: int = 2, bucket: int = 64) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most ``max_bits`` (0 to 2) apart.

    Keys with up to ``bucket`` fingerprints are compared pair by pair. Fuller ones
    would cost the square of their size; their fingerprints are instead filed under
    every value within one bit, where all that meet are at most two bits apart and
    one edge to the smallest is enough. Nothing is left out either way.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    keyed = prints.select("fingerprint").mapInArrow(_keys, "key long, fingerprint long")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(keyed.join(sizes, "key"))
    few = shared.filter(F.col("n") <= bucket)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .filter((F.col("a") < F.col("b")) & (apart <= max_bits))
        .select("a", "b")
    )
    crowded = shared.filter(F.col("n") > bucket).select(F.col("fingerprint").alias("a")).distinct()
    if max_bits == 0:
        return pairs
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    within = crowded.select("a", F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("middle"))
    if max_bits == 1:
        others = crowded.select(F.col("a").alias("b"))
        stars = within.join(others, (F.col("middle") == F.col("b")) & (F.col("a") > F.col("b"))).select("a", "b")
    else:
        first = within.groupBy("middle").agg(F.min("a").alias("b"))
        stars = within.join(first, "middle").filter(F.col("a") != F.col("b")).select("a", "b")
    return pairs.unionByName(stars)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked by at most ``max_bits`` bits.

    Letters A-Z are lower-cased, words are split at ASCII white space, and a text with
    fewer words than a shingle is one shingle. Returns a row per input row: ``doc_id``,
    ``text_hash``, ``fingerprint`` (long) and ``first``, the smallest (``doc_id``,
    ``text_hash``) of its group, NULL ids last. Texts without words, NULL included,
    have fingerprint 0 and are linked like any other. Other columns are ignored.
    """
    def prints(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            values = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(values)], ["doc_id", "text_hash", "fingerprint"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stored(identified(docs).mapInArrow(prints, f"doc_id {id_type}, text_hash long, fingerprint long"))
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    nodes = found.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(close_fingerprints(nodes, max_bits))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("group_first"))
    groups = rooted.join(firsts, "root").select("fingerprint", "group_first")
    return found.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint",
        F.struct("group_first.doc_id", "group_first.text_hash").alias("first"),
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keeps the first document of each group of :func:`simhash_groups`, all columns unchanged."""
    firsts = simhash_groups(docs, shingle_words, max_bits).select("first.doc_id", "first.text_hash").distinct()
    kept = attach(docs, firsts, "inner")
    return kept.dropDuplicates(["_id", "_text"]).select("row.*")
