"""Near-duplicate vectors by hashing to the E8 lattice.

A few random projections bring the unit vectors to eight dimensions, where each is
filed under its nearest lattice point and under neighbouring ones. Vectors that share
a point in any projection are compared by cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators import connected_components
from forgelens.llm.rows import stored
from forgelens.llm.vectors import matrix, usable

TABLES = 7
PROBES = 4
SCALE = 1.25
CROWD = 1_000
TASK_ROWS = 40_000
PAIRS = 200_000


def lattice_points(x: np.ndarray) -> np.ndarray:
    """Four near points of E8 for each row, nearest first, in halves (so as integers).

    E8 is the integer points with an even sum, and the same shifted by a half. Of each
    of the two sets come the nearest point and the one after it by rounding the least
    certain coordinates the other way.
    """
    rows, found = np.arange(len(x)), []
    for shift in (0.0, 0.5):
        whole = np.rint(x - shift)
        rest = x - shift - whole
        unsure = np.argsort(-np.abs(rest), axis=1)
        other = np.where(rest >= 0, 1.0, -1.0)
        odd = whole.sum(axis=1) % 2 != 0
        near, next_ = whole.copy(), whole.copy()
        near[rows[odd], unsure[odd, 0]] += other[rows[odd], unsure[odd, 0]]
        next_[rows, unsure[:, 1]] += other[rows, unsure[:, 1]]
        next_[rows[~odd], unsure[~odd, 0]] += other[rows[~odd], unsure[~odd, 0]]
        found += [near + shift, next_ + shift]
    points = np.stack(found, axis=1)
    order = np.argsort(((points - x[:, None]) ** 2).sum(axis=2), axis=1, kind="stable")
    return np.rint(2 * np.take_along_axis(points, order[:, :, None], axis=1)).astype(np.int64)


def cells(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE, seed: int = 8) -> np.ndarray:
    """The ``tables * PROBES`` lattice cells of each vector; a cell modulo ``tables`` is its table."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    draw = np.random.default_rng(seed)
    mix = draw.integers(1 << 62, size=8, dtype=np.int64) * 2 + 1
    out = []
    for table in range(tables):
        points = lattice_points(unit @ draw.normal(size=(vectors.shape[1], 8)) / scale)
        number = (points * mix).sum(axis=2)
        number ^= number >> 29
        out.append(number - number % tables + table)
    return np.concatenate(out, axis=1)


def _linked(group: pa.Table, threshold: float):
    """Row numbers of pairs within ``threshold`` that meet in the same cell, and that cell, some at a time."""
    names = ("label", "width", "cell", "low", "high")
    keys = np.stack([group[c].to_numpy() for c in names])
    edges = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(group)]
    _, width, cell, low, high = keys
    block, starts = group["block"].to_numpy(), np.r_[0, np.cumsum(width)]
    flat = group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    left, right, waiting = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        unit = flat[starts[a] : starts[b]].astype(np.float64).reshape(b - a, -1)
        unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
        near = np.triu(unit @ unit.T >= threshold, 1)
        if low[a] != high[a]:  # within a block, others compare
            near &= block[a:b, None] != block[None, a:b]
        i, j = np.nonzero(near)
        left.append(i + a)
        right.append(j + a)
        waiting += len(i)
        if waiting > PAIRS or b == len(group):
            i, j = np.concatenate(left), np.concatenate(right)
            yield i, j, cell[i]
            left, right, waiting = [], [], 0


def _first_meeting(filed: np.ndarray, left: np.ndarray, right: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether the cell is the first that the two vectors of a pair share, so that a pair counts once."""
    first = np.zeros(len(left), bool)
    filed = np.ascontiguousarray(filed.reshape(len(filed), TABLES, PROBES).transpose(1, 0, 2))
    table, open_ = cell % TABLES, np.arange(len(left))
    for number in range(TABLES):
        a, b = filed[number, left[open_]], filed[number, right[open_]]
        shared = a == b[:, :1]
        for probe in range(1, PROBES):
            shared |= a == b[:, probe, None]
        here = table[open_] == number
        lowest = np.where(shared[here], a[here], np.iinfo(np.int64).max).min(axis=1)
        first[open_[here]] = lowest == cell[open_[here]]
        open_ = open_[~here & ~shared.any(axis=1)]
    return first


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links vectors of the same ``label`` whose cosine is at least ``threshold``.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept`` (whether that is
    its own). Equal vectors are compared as one. Vectors that are NULL, zero or hold NULL
    or non-finite components, and rows without a label or id, link with nothing, and so do
    vectors of different lengths. A cell with many vectors is compared in blocks, spread
    over tasks; pairs themselves never leave a task, only their counts.
    """
    usable_row = usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = stored(
        vectors.filter(usable_row).groupBy("label", "embedding")
        .agg(F.min("vec_id").cast("long").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .select("vec_id", F.col("label").cast("long").alias("label"), "embedding", "copies")
    )

    def file(batches):
        for batch in batches:
            width = batch["width"].to_numpy()
            for own in (np.flatnonzero(width == w) for w in np.unique(width)):
                rows = batch.take(pa.array(own))
                found = cells(matrix(rows["embedding"]))
                each = pa.array(np.repeat(np.arange(len(own)), found.shape[1]))
                columns = [rows[c].take(each) for c in ("vec_id", "label", "width")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found.ravel())], ["vec_id", "label", "width", "cell"])

    place = ["label", "width", "cell"]
    sized = classes.withColumn("width", F.size("embedding").cast("long"))
    filed = sized.mapInArrow(file, "vec_id long, label long, width long, cell long").distinct()
    crowds = filed.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / CROWD).alias("blocks"), F.count(F.lit(1)).alias("n"))
    members = stored(
        filed.join(crowds.filter("n > 1"), place)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("vec_id", *place, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    tasks = members.count() // TASK_ROWS + 1

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("label", "width", "cell", "low", "high")])
        ids, one, row = np.unique(group["vec_id"].to_numpy(), return_index=True, return_inverse=True)
        width, filed = group["width"].to_numpy()[one], np.empty((len(ids), TABLES * PROBES), np.int64)
        for own in (np.flatnonzero(width == w) for w in np.unique(width)):
            filed[own] = cells(matrix(group["embedding"].take(pa.array(one[own]))))
        copies, pairs = group["copies"].to_numpy()[one], []
        for left, right, cell in _linked(group, threshold):
            once = _first_meeting(filed, row[left], row[right], cell)
            pairs.append((row[left[once]], row[right[once]]))
        a, b = map(np.concatenate, zip(*pairs))
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        before = None
        while before is None or (before != root).any():
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
        own = links > 0
        return pa.table({"vec_id": ids[own], "links": links[own], "root": ids[root[own]]})

    found = stored(
        members.join(classes.select("vec_id", "embedding", "copies"), "vec_id")
        .withColumn("task", F.pmod(F.xxhash64(*place, "low", "high"), F.lit(tasks)))
        .groupBy("task").applyInArrow(compare, "vec_id long, links long, root long")
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("vec_id", "root")).select(F.col("node").alias("vec_id"), "root")
    facts = (
        classes.join(links, "vec_id", "left").join(roots, "vec_id", "left")
        .select(
            F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), F.lit(True).alias("_usable"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("_links"), F.coalesce("root", "vec_id").alias("_root"),
        )
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", usable_row.alias("usable"))
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")) & (F.col("usable") == F.col("_usable"))
    component = F.coalesce("_root", "vec_id")
    return rows.join(facts, same, "left").select(
        "vec_id", F.coalesce("_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
