"""A Merkle tree over a table of documents, and the climb that checks each document.

Leaves are grouped by source and ordered by ``doc_id``; every three neighbours become the
hash of the three, level by level, up to one subroot per source, and the subroots
likewise give the root. The built levels are stored as nodes that point to their parents.
A recursive query then takes every leaf from node to node up to the root: it appends the
siblings on its way and folds what the document's text hashes to now. If that ends in the
root, the document is what it was when the tree was built.

A stored node leads up to ``levels`` levels higher, so that the climb takes few steps and
copies its rows few times. A task holds ``3 ** levels`` neighbours at most.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.rows import stored
from forgelens.operators import dense_index

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
LEVELS = 9
_STEPS = "array<struct<before: binary, after: binary>>"


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document's fields, each written as its length in bytes, a colon and its value, or ``-`` if NULL."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent_of(children: list[bytes]) -> bytes:
    """The hash over the hexadecimal digests of up to three neighbours."""
    return sha256("".join(c.hex() for c in children).encode()).digest()


def climb_block(hashes: list[bytes], last: bool, levels: int) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """The hash above a block and each child's siblings, before and after it, on every level.

    A ``last`` block is all that its tree has left and ends at a single hash; any other
    block goes up all ``levels``.
    """
    steps: list[list[tuple[bytes, bytes]]] = [[] for _ in hashes]
    level, span = hashes, 1
    while len(level) > 1 if last else span < RUN**levels:
        for i, run in enumerate(steps):
            at = i // span
            first = at - at % RUN
            run.append((b"".join(level[first:at]), b"".join(level[at + 1 : first + RUN])))
        level = [parent_of(level[i : i + RUN]) for i in range(0, len(level), RUN)]
        span *= RUN
    return level[0], steps


def _storey(nodes: DataFrame, levels: int) -> DataFrame:
    """Adds ``top`` and ``steps`` to nodes with ``tree``, ``position``, ``width`` (nodes of the tree) and ``hash``."""
    size = RUN**levels

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        top, steps = climb_block(block["hash"].to_pylist(), block["width"][0].as_py() <= size, levels)
        steps = [[{"before": b, "after": a} for b, a in run] for run in steps]
        kind = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
        block = block.drop_columns(["block"]).append_column("top", pa.array([top] * len(steps), pa.binary()))
        return block.append_column("steps", pa.array(steps, kind))

    blocks = nodes.withColumn("block", F.floor(F.col("position") / size))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return blocks.groupBy("tree", "block").applyInArrow(climb, f"{fields}, top binary, steps {_STEPS}")


def _linked(storey: DataFrame, number: int, size: int) -> DataFrame:
    """The stored nodes of a storey with their own and their parents' names.

    Trees are numbered from 0 and meet in tree -1; a name has tree, storey and position.
    """
    name = lambda *parts: F.concat_ws("/", *parts)
    ended = F.col("width") <= size
    parent = (
        F.when(~ended, name("tree", F.lit(number + 1), F.floor(F.col("position") / size)))
        .when(F.col("tree") >= 0, name(F.lit(-1), F.lit(0), "tree"))
    )
    return storey.withColumns({"node": name("tree", F.lit(number), "position"), "parent": parent, "ends_tree": ended & (F.col("tree") >= 0)})


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """All storeys of the trees that start from ``nodes``, lowest first, each stored.

    Only the lowest storey keeps further columns of ``nodes``.
    """
    size, storeys = RUN**levels, []
    while not storeys or not nodes.isEmpty():
        storeys.append(_linked(stored(_storey(nodes, levels)), len(storeys), size))
        higher = storeys[-1].filter((F.col("width") > size) & (F.col("position") % size == 0))
        nodes = higher.select(
            "tree", F.floor(F.col("position") / size).alias("position"), F.ceil(F.col("width") / size).alias("width"),
            F.col("top").alias("hash"),
        )
    return storeys


# From a node upwards: ``steps`` take the folded hash to the node's top, which ``parent`` goes on from.
_FOLD = "AGGREGATE(n.steps, {0}, (h, s) -> UNHEX(SHA2(LOWER(HEX(CONCAT(s.before, h, s.after))), 256)))"
_SIBLINGS = "AGGREGATE(n.steps, {0}, (all, s) -> CONCAT(all, s.before, s.after))"
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT n.doc_id, n.hash AS leaf, n.parent, n.top, IF(n.ends_tree, n.top, NULL) AS subroot,
         {_FOLD.format("n.now")} AS folded, {_SIBLINGS.format("X''")} AS siblings
  FROM {{leaves}} AS n
  UNION ALL
  SELECT c.doc_id, c.leaf, n.parent, n.top, COALESCE(c.subroot, IF(n.ends_tree, n.top, NULL)),
         {_FOLD.format("c.folded")}, {_SIBLINGS.format("c.siblings")}
  FROM climb AS c JOIN {{nodes}} AS n ON n.node = c.parent
)
SELECT * FROM climb LIMIT ALL
"""


def verified_documents(docs: DataFrame, current: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Builds the tree over ``docs`` and climbs it from every document.

    ``current`` is the text that a document has now (default: the text it had when the tree
    was built). Returns per row ``doc_id``, the hexadecimal digests ``leaf``, ``subroot``,
    ``root`` and ``folded_root`` (where the climb from the current text ends), ``siblings``
    (all sibling digests on the way, from the leaf to the root and from left to right) and
    ``verified``. Rows with the same ``doc_id`` are ordered by their hashes; a NULL
    ``doc_id`` comes first, and so does the NULL source. An empty table gives no rows.
    """
    text = F.col("text") if current is None else current
    leaves = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf_hash().alias("leaf"), leaf_hash(text=text).alias("now")))
    # Texts that sort like (source, doc_id, leaf): hexadecimal digits keep the order of bytes.
    source = F.coalesce(F.concat(F.lit("1"), F.hex(F.col("source").cast("binary"))), F.lit("0"))
    unsigned = F.lpad(F.hex(F.col("doc_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    ordered = leaves.withColumn("source", source).withColumn("order", F.concat_ws(" ", "source", F.coalesce(unsigned, F.lit("")), F.hex("leaf")))
    ordered = dense_index(ordered, "order", "place").drop("order")
    sources = ordered.groupBy("source").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("width"))
    sources = dense_index(sources, "source", "tree")
    placed = ordered.join(sources, "source").select(
        "tree", (F.col("place") - F.col("start")).alias("position"), "width", F.col("leaf").alias("hash"), "doc_id", "now"
    )
    leaves, *upper = _grown(placed, levels)
    ends = [s.filter("ends_tree AND position = 0").select("tree", "top") for s in (leaves, *upper)]
    subroots = reduce(DataFrame.unionByName, ends).select(
        F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("position"),
        F.lit(sources.count()).cast("long").alias("width"), F.col("top").alias("hash"),
    )
    columns = ["node", "parent", "ends_tree", "top", "steps"]
    nodes = reduce(DataFrame.unionByName, [s.select(*columns) for s in (*upper, *_grown(subroots, levels))])
    climbed = docs.sparkSession.sql(CLIMB, leaves=leaves, nodes=nodes).filter("parent IS NULL")
    text = lambda c: F.lower(F.hex(c))
    return climbed.select(
        "doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("top").alias("root"),
        text("folded").alias("folded_root"), text("siblings").alias("siblings"), (F.col("folded") == F.col("top")).alias("verified"),
    )
