"""Language of a text by n-gram filters whose slots hold a bit per language.

One Bloom filter per language would be asked for every n-gram. Here their bits lie side
by side, so looking up a slot answers for all languages at once, and the AND of an
n-gram's slots is the set of languages that contain it. The hits of each language are
counted over the whole text and corrected for those that its filter reports by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.letters import STRETCH, letter_grams, letter_kinds
from forgelens.llm.rows import stored, utf8

LEAST_SHARE = 2e-5
LEAST_OF_BEST = 0.1
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class LanguageFilter:
    """Sliced Bloom filters over (language, gram) pairs."""

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray):
        self.languages = languages
        most = int(np.bincount(language, minlength=1).max())
        self.bits = max(10, int(8 * most).bit_length())
        self.slots = np.zeros((-(-len(languages) // 64) or 1, 1 << self.bits), np.uint64)
        for number in range(len(languages)):
            for slots in self._places(gram[language == number]):
                self.slots[number // 64, slots] |= np.uint64(1 << number % 64)
        fill = np.array([(self._bit(self.slots, n)).mean() for n in range(len(languages))])
        self.chance = fill ** len(HASHES)

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        wide = grams.astype(np.uint64)
        return [(wide * np.uint64(h) >> np.uint64(64 - self.bits)).astype(np.int64) for h in HASHES]

    @staticmethod
    def _bit(words: np.ndarray, number: int) -> np.ndarray:
        return words[number // 64] >> np.uint64(number % 64) & np.uint64(1)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of the grams each language contains."""
        first, *others = self._places(grams)
        held = self.slots[:, first]
        for slots in others:
            held &= self.slots[:, slots]
        return np.array([np.count_nonzero(self._bit(held, n)) for n in range(len(self.languages))], float)

    def guess(self, text: np.ndarray, kinds: np.ndarray) -> tuple[str, float]:
        """The language with the most hits, the first by name among equals, and its share of all hits."""
        hits, size = np.zeros(len(self.languages)), 0
        for grams in letter_grams(text, kinds):
            hits += self.hits(grams)
            size += len(grams)
        real = np.maximum((hits - size * self.chance) / np.maximum(1 - self.chance, 1e-9), 0)
        best = int(real.argmax())
        return self.languages[best], float(real[best] / real.sum()) if real.any() else 0.0


def has_letter(text: np.ndarray) -> bool:
    """Whether a UTF-8 text has a letter of any script."""
    plain = text | 32
    if ((plain > 96) & (plain < 123) & (text < 128)).any():
        return True
    return bool((text > 127).any()) and any(map(str.isalpha, text.tobytes().decode()))


def predicted_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1), one row per row of ``docs``.

    Learns from all rows of ``examples`` (``text``, ``lang``) where neither is NULL. A
    language contains an n-gram if it makes up ``LEAST_SHARE`` of its text, which bounds
    the filter to 50,000 n-grams a language, and a tenth of the share in the language
    where it is most frequent. A text that is NULL or has no letter is ``und``, as are all
    texts without examples.
    """
    kinds = letter_kinds(digits=False)

    def counted(lang: str, waiting: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    def count(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                waiting, size = [], 0
                own = np.flatnonzero(langs == lang)
                for i in own:
                    for grams in letter_grams(data[offsets[i] : offsets[i + 1]], kinds):
                        waiting.append(grams)
                        size += len(grams)
                        if size > STRETCH:
                            yield counted(lang, waiting)
                            waiting, size = [], 0
                if waiting:
                    yield counted(lang, waiting)

    known = examples.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    found = known.mapInArrow(count, "lang string, gram long, n long")
    counts = stored(found.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    frequent = shares.filter(F.col("share") >= LEAST_SHARE)
    best = frequent.groupBy("gram").agg(F.max("share").alias("best"))
    profile = frequent.join(best, "gram").filter(F.col("share") >= LEAST_OF_BEST * F.col("best")).select("lang", "gram").toPandas()
    names = sorted(profile["lang"].unique())
    numbers = profile["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int)
    model = docs.sparkSession.sparkContext.broadcast(LanguageFilter(names, numbers, profile["gram"].to_numpy(np.int64).view(np.uint64)))

    def predict(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            texts = (data[a:b] for a, b in zip(offsets, offsets[1:]))
            found = [
                model.value.guess(t, kinds) if model.value.languages and has_letter(t) else ("und", 0.0)
                for t in texts
            ]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
