"""Toxicity by comparing two Kneser-Ney models, one of toxic and one of ordinary texts.

The models predict each letter from the three before it. Letters are UTF-16 units in
lower case, so those of every script stay distinct. All sequences are counted in a
distributed table, and all of them make up the models. What a class has rarely seen backs
off to continuation counts that both classes share; there the two models agree and say
nothing about toxicity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.llm.letters import BITS, ORDER, STRETCH, letter_grams, letter_kinds
from forgelens.llm.logistic import fit_logistic, hashed_sample, logistic
from forgelens.llm.rows import attach, identified, stored, utf8

CELL_BITS = 23
DISCOUNT = 0.75
WINDOW = 12
TRAINING_ROWS = 50_000
MODEL_GRAMS = 2_000_000
BROADCAST_ROWS = 4_000_000


def cells(grams: np.ndarray) -> np.ndarray:
    """The place of each gram or context in a hashed table."""
    mixed = (grams ^ grams >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def sought(keys: np.ndarray, values: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The value of each gram by its place in the sorted ``keys``, NaN if it has none."""
    if not len(keys):
        return np.full(len(grams), np.nan, np.float32)
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    return np.where(keys[at] == grams, values[at], np.float32(np.nan))


class Table:
    """Values by gram. Of grams that fall into one cell the last one stays there, so the most frequent should come last.

    The others are kept in order beside the cells and found by search.
    """

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        self.keys, self.values = np.zeros(1 << CELL_BITS, np.uint64), np.full(1 << CELL_BITS, np.nan, np.float32)
        self.keys[cells(grams)], self.values[cells(grams)] = grams, values
        beside = np.flatnonzero(self.keys[cells(grams)] != grams)
        beside = beside[np.argsort(grams[beside])]
        self.beside = grams[beside], values[beside]

    def get(self, grams: np.ndarray) -> np.ndarray:
        """The value of each gram, NaN if it has none."""
        at = cells(grams)
        found, other = self.values[at], np.flatnonzero(self.keys[at] != grams)
        found[other] = sought(*self.beside, grams[other])
        return found


def log_ratios(counts: DataFrame) -> DataFrame:
    """How much likelier a last letter is under the toxic model, as a log: per gram, and per context for other grams.

    ``counts`` has each ``gram`` once with its count in ``ordinary`` and ``toxic`` texts. A row of the
    result is a ``whole`` gram or a context of the letters before the last, with its count ``n``.
    """
    ending = lambda letters: F.col("gram").bitwiseAND(F.lit((1 << BITS * letters) - 1))
    context = F.shiftrightunsigned("gram", BITS)
    # A context has at most as many rows as there are letters.
    of_context = Window.partitionBy(context)
    # Continuation counts: how many different letters precede each shorter gram.
    shorter = [counts]
    for letters in range(ORDER - 1, 0, -1):
        shorter.append(shorter[-1].groupBy(ending(letters).alias("gram")).agg(F.count(F.lit(1)).alias("count")))
    kinds, total = F.count(F.lit(1)).over(of_context), F.sum("count").over(of_context)
    shared = shorter[-1].withColumn("shared", 1 / kinds)
    for letters in range(1, ORDER):
        mixed = (F.greatest(F.col("count") - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * F.col("shared")) / total
        known = shared.select(F.col("gram").alias("_end"), mixed.alias("shared"))
        shared = shorter[-letters - 1].join(known, ending(letters) == F.col("_end")).drop("_end")
    ratio, backoff = F.lit(0.0), F.lit(0.0)
    for name, sign in (("toxic", 1), ("ordinary", -1)):
        shared = shared.withColumns({f"{name}_total": F.sum(name).over(of_context), f"{name}_kinds": F.count_if(F.col(name) > 0).over(of_context)})
        some = F.greatest(f"{name}_total", F.lit(1))
        spread = F.when(F.col(f"{name}_total") > 0, DISCOUNT * F.col(f"{name}_kinds") / some).otherwise(1.0)
        ratio = ratio + sign * F.log(F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / some + spread * F.col("shared"))
        backoff = backoff + sign * F.log(spread)
    found = stored(shared.select(
        "gram", ratio.cast("float").alias("ratio"), (F.col("ordinary") + F.col("toxic")).alias("n"), context.alias("context"),
        backoff.cast("float").alias("backoff"),
    ))
    contexts = found.groupBy(F.col("context").alias("gram")).agg(F.first("backoff").alias("ratio"), F.sum("n").alias("n"))
    return stored(found.select("gram", "ratio", "n", F.lit(True).alias("whole")).unionByName(contexts.withColumn("whole", F.lit(False))))


def frequent(ratios: DataFrame, many: int) -> Column:
    """Whether a row is among those with the largest ``n``, at most ``many``; of equal ones all or none.

    Only how many rows there are of each small ``n`` is collected.
    """
    n = F.least("n", F.lit(100_000))
    sizes = ratios.groupBy(n.alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("n")).collect()
    least, rows = 100_001, 0
    for size in sizes:
        rows += size["rows"]
        if rows > many:
            break
        least = size["n"]
    return n >= least


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a text is toxic, one row per input row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values are ignored. All texts
    with a label are counted. A text's log-likelihoods under both models are compared per
    letter, over the whole text and over its most toxic stretch of ``WINDOW`` letters. How
    the two comparisons make a score is fitted on at most ``training_rows`` labelled texts.
    Every task holds the ``MODEL_GRAMS`` most frequent sequences of four letters; if there are
    more, each text gets those of its own by a join. NULL and empty texts compare as equal. Without labels of both kinds all scores are 0.5.
    """
    labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").alias("label"))
    kinds = letter_kinds()

    def count(batches):
        def counted(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
            grams, which = np.unique(np.concatenate([*parts[0], *parts[1]]), return_inverse=True)
            first = sum(map(len, parts[0]))
            columns = [np.bincount(x, minlength=len(grams)) for x in (which[:first], which[first:])]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (grams.view(np.int64), *columns)], ["gram", "ordinary", "toxic"])

        parts, size = [[], []], 0
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for label, a, b in zip(batch["label"].to_pylist(), offsets, offsets[1:]):
                for grams in letter_grams(data[a:b], kinds):
                    parts[label].append(grams)
                    size += len(grams)
                    if size >= STRETCH:
                        yield counted(parts)
                        parts, size = [[], []], 0
        if size:
            yield counted(parts)

    # A label is two numbers: up to the limit they go to the texts, beyond it both sides are shuffled.
    few = labels.count() <= BROADCAST_ROWS
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels) if few else labels, "doc_id").select("text", "label")
    counts = (
        labelled.mapInArrow(count, "gram long, ordinary long, toxic long")
        .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    ratios = log_ratios(stored(counts))
    whole, context = ratios.filter("whole"), ratios.filter("NOT whole")
    often = F.when(F.col("whole"), frequent(whole, MODEL_GRAMS)).otherwise(frequent(context, MODEL_GRAMS))

    def arrays(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        held = rows.filter(often).select("gram", "ratio", "n").toPandas().sort_values(["n", "gram"])
        return held["gram"].to_numpy(np.int64).view(np.uint64), held["ratio"].to_numpy(np.float32)

    held = docs.sparkSession.sparkContext.broadcast([arrays(whole), arrays(context)])
    rare = ratios.filter(~often)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def look_up(batches):
        """The grams and contexts of each text that tasks do not hold."""
        seen, unseen = (Table(*side) for side in held.value)
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
                for grams in letter_grams(data[a:b], kinds):
                    grams = np.unique(grams[np.isnan(seen.get(grams))])
                    contexts = np.unique(grams >> np.uint64(BITS))
                    contexts = contexts[np.isnan(unseen.get(contexts))]
                    sides, size = np.repeat([True, False], [len(grams), len(contexts)]), len(grams) + len(contexts)
                    same = pa.array(np.full(size, row))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(same), batch["text_hash"].take(same), pa.array(np.concatenate([grams, contexts]).view(np.int64)), pa.array(sides)],
                        ["doc_id", "text_hash", "gram", "whole"],
                    )

    texts = docs.select("doc_id", "text", F.lit(None).cast("array<struct<gram:bigint,whole:boolean,ratio:float>>").alias("own"))
    if not rare.isEmpty():
        wanted = identified(docs).mapInArrow(look_up, f"doc_id {id_type}, text_hash long, gram long, whole boolean").distinct()
        own = wanted.join(rare, ["gram", "whole"]).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("gram", "whole", "ratio")).alias("own"))
        texts = attach(docs.select("doc_id", "text"), own).select("row.doc_id", "row.text", "facts.own")

    def compare(batches):
        seen, unseen = (Table(*side) for side in held.value)

        def compared(text: np.ndarray, own: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
            total, size, peak, last = 0.0, 0, -np.inf, np.zeros(0)
            for grams in letter_grams(text, kinds):
                ratio = seen.get(grams)
                for values, shift in ((lambda x: sought(*own[0], x), 0), (unseen.get, BITS), (lambda x: sought(*own[1], x), BITS)):
                    new = np.flatnonzero(np.isnan(ratio))
                    ratio[new] = values(grams[new] >> np.uint64(shift))
                ratio = np.nan_to_num(ratio)
                total, size = total + float(ratio.sum(dtype=float)), size + len(ratio)
                last = np.concatenate([last, ratio])
                sums = np.concatenate([[0.0], np.cumsum(last, dtype=float)])
                if len(last) >= WINDOW:
                    peak = max(peak, float((sums[WINDOW:] - sums[:-WINDOW]).max()))
                last = last[-(WINDOW - 1) :]
            return [total / max(size, 1), (peak if size >= WINDOW else total) / WINDOW]

        for batch in batches:
            data, offsets = utf8(batch["text"])
            gram, whole, ratio = (x.to_numpy(zero_copy_only=False) for x in batch["own"].values.flatten())
            gram, starts = gram.astype(np.int64).view(np.uint64), batch["own"].offsets.to_numpy()

            def own(start: int, end: int) -> list[tuple[np.ndarray, np.ndarray]]:
                order = start + np.argsort(gram[start:end])
                sides = order[whole[order].astype(bool)], order[~whole[order].astype(bool)]
                return [(gram[side], ratio[side]) for side in sides]

            found = [compared(data[a:b], own(*at)) for a, b, at in zip(offsets, offsets[1:], zip(starts, starts[1:]))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "ratios"])

    compared = stored(texts.mapInArrow(compare, f"doc_id {id_type}, ratios array<double>"))
    sample = hashed_sample(compared.join(labels, "doc_id"), F.xxhash64("doc_id"), training_rows, "label", "ratios").select("ratios", "label").toPandas()
    weights = np.zeros(3)
    if sample["label"].nunique() == 2:
        weights = fit_logistic(np.array(sample["ratios"].tolist()), sample["label"].to_numpy(float))
    return compared.select("doc_id", logistic("ratios", weights).alias("score"))
