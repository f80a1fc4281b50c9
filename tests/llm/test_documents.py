"""Document operators against brute force, round trips and held-out rows that the tests build."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgelens.llm import letters as letters_module
from forgelens.llm import toxicity
from forgelens.llm.language import predicted_languages
from forgelens.llm.letters import letter_grams, letter_kinds
from forgelens.llm.line_dedup import aligned_blocks, alignments, passages, without_repeated_lines
from forgelens.llm.mixing import mix, mixed_copies, pivot, source_targets, units_of
from forgelens.llm.packing import fullest, pack, packed_sequences
from forgelens.llm.quality import good_documents, quality_scores
from forgelens.llm.simhash import close_fingerprints, drop_near_copies, nearby_codewords, simhash_groups
from forgelens.llm.token_store import compress, expand, expand_block, read_tokens, stored_documents, write_token_store
from forgelens.llm.tokens import encoder, tokenizer_path
from forgelens.llm.toxicity import toxicity_scores

CLASHING = "row string, facts int, text_hash string, score string, words int, copies string, removed int, first int"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text[, lang[, source]]) with extra columns that clash with inner names."""
    def build(rows):
        full = []
        for row in rows:
            doc_id, text, lang, source = (*row, *(None,) * 4)[:4]
            full.append((doc_id, text, lang, source, None if text is None else len(text), "r", 1, "h", "s", 2, "c", 3, 4))
        return spark.createDataFrame(full, SCHEMA)

    return build


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ba", "ke", "li", "mo", "nu", "ra", "si", "to"], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs in every column, empty and blank texts, a very long one, and repeated rows and ids."""
    long_text = "\n".join(prose(i, 40) for i in range(600))
    return [
        (None, prose(1, 30), "en", "a"), (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, "word", None, "b"),
        (5, prose(2, 60), "en", "a"), (5, prose(2, 60), "en", "a"), (5, prose(3, 20), "de", "b"), (6, long_text, "en", "a"),
        (7, prose(2, 60), "en", "b"), (8, " é ü\x00 漢字 ... 123", "fr", "c"), (None, None, None, None),
    ]


def plain_ids(text):
    return encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_encoder_equals_tokenizer():
    letters = " \n\t a1b,.'!é—\x1c\x85 漢"
    draw = np.random.default_rng(5)
    texts = ["".join(draw.choice(list(letters), draw.integers(40))) for _ in range(3000)] + [None, "", "don't, it's.", "<|endoftext|> x"]
    ids, starts = encoder(tokenizer_path()).encode(pa.array(texts))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == plain_ids(text), repr(text)


def test_golay_words_two_bits_apart_share_a_codeword():
    draw = np.random.default_rng(1)
    words = draw.integers(1 << 23, size=4000)
    others = words ^ (1 << draw.integers(23, size=4000)) ^ (1 << draw.integers(23, size=4000))
    for a, b in zip(nearby_codewords(words), nearby_codewords(others)):
        assert set(a[a >= 0]) & set(b[b >= 0])


@pytest.mark.parametrize("bucket", [64, 2])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_close_fingerprints_connect_what_brute_force_connects(spark, bucket, bits):
    draw = np.random.default_rng(2)
    values = {int(x) for x in draw.integers(-(2**62), 2**62, size=30)}
    for _ in range(150):  # chains of neighbours, so that keys get crowded
        values.add(int(np.int64(draw.choice(list(values))) ^ np.int64(1 << int(draw.integers(62))) ^ np.int64(1 << int(draw.integers(62)))))
    values = sorted(values)
    edges = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits, bucket).collect()
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]
    assert all((a ^ b).bit_count() <= bits for a, b in edges)
    assert groups(values, edges) == groups(values, near)


def groups(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_simhash_groups_by_definition(spark, documents, odd_rows):
    rows = [*odd_rows, *((100 + i, prose(i // 3, 200) + " end" * (i % 3)) for i in range(30))]
    found = simhash_groups(documents(rows)).collect()
    assert len(found) == len(rows)

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in found) == Counter((r[0], fingerprint(r[1])) for r in rows)
    prints = {r.fingerprint for r in found}
    root = groups(prints, [(a, b) for a in prints for b in prints if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= 2])
    for r in found:
        ids = [o.doc_id for o in found if root[o.fingerprint] == root[r.fingerprint] and o.doc_id is not None]
        assert r.first.doc_id == min(ids, default=None)
    kept = drop_near_copies(documents(rows))
    assert kept.columns == documents(rows).columns
    assert kept.count() == len(set(root.values()))


def test_alignments_rise_on_both_sides():
    assert alignments([1, 2, 3]) == [[0, 1, 2]] and alignments([]) == []
    assert alignments([5, 6, 1, 2, 7]) == [[0, 1, 4], [2, 3]]
    assert alignments([4, 4, 4]) == [[0], [1], [2]]
    assert sorted(aligned_blocks([(0, 2, 5), (1, 3, 6), (3, 4, 8), (5, 7, 0)])) == [(0, 4), (5, 7)]
    assert len(alignments(list(range(100_000, 0, -1)))) == 100_000


def shared_lines(a, b, words, min_words):
    """By brute force: positions in ``b`` of every run of lines with ``min_words`` that ``a`` has too."""
    runs = {tuple(a[i:j]) for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
    found = [(i, j) for i in range(len(b)) for j in range(i + 1, len(b) + 1) if tuple(b[i:j]) in runs]
    return sorted({k for i, j in found if sum(words[i:j]) >= min_words for k in range(i, j)})


def test_aligned_blocks_equal_brute_force():
    draw = random.Random(8)
    size = lambda line: 3 * line % 7 + 1

    def runs(lines):
        starts, ends = passages(np.array([size(x) for x in lines], int), np.array([0, len(lines)]), 10)
        return [(tuple(lines[i:j]), i, j) for i, j in zip(starts.tolist(), ends.tolist())]

    for _ in range(3000):
        kinds = draw.choice([2, 4, 9])
        a, b = ([draw.randrange(kinds) for _ in range(draw.randrange(1, 12))] for _ in range(2))
        first = {run: i for run, i, _ in reversed(runs(a))}
        blocks = aligned_blocks([(i, j, first[run]) for run, i, j in runs(b) if run in first])
        assert sorted({k for i, j in blocks for k in range(i, j)}) == shared_lines(a, b, [size(x) for x in b], 10), (a, b)


def test_letters_count_where_words_have_no_spaces(spark, documents):
    chinese = lambda seed, n: "".join(random.Random(seed).choices("天地人山水火木金土日月星風雨雪花草鳥魚虫", k=n))
    shared = f"{chinese(1, 20)}\n{chinese(2, 15)}"
    rows = [(i, f"{chinese(10 + i, 40)}\n{shared}\n{chinese(50 + i, 3)}") for i in range(20)]
    cut = {r.row.doc_id: r.text for r in without_repeated_lines(documents(rows)).collect()}
    assert cut[0] == rows[0][1] and all(cut[i] == rows[i][1].replace(shared + "\n", "") for i in range(1, 20))


def test_passages_that_stand_twice_are_cut(spark, documents):
    twice, once, own = prose(80, 40), prose(81, 40), [prose(90 + i, 30) for i in range(16)]
    rows = [(1, f"{own[0]}\n{twice}\n{own[1]}\n{twice}\n{once}\n{own[2]}")]
    rows += [(i, f"{own[i]}\n{twice}\n{own[i + 1]}") for i in range(3, 9)]
    rows += [(i, f"{own[i]}\n{once}\n{own[i + 1]}\n{once}\n{prose(i, 30)}") for i in range(10, 15)]
    cut = {r.row.doc_id: r.text for r in without_repeated_lines(documents(rows)).collect()}
    assert cut[1] == rows[0][1]
    assert all(twice not in cut[i] and once not in cut[i] for i in cut if i > 1)


def test_every_passage_leads_to_its_first_holder(spark, documents):
    draw = random.Random(9)
    # Lines of 1 to 12 words, most of them common to many texts, with blank ones between.
    common = [prose(200 + i, 1 + i % 12) for i in range(30)]
    texts = [[draw.choice(common) for _ in range(draw.randrange(1, 14))] for _ in range(150)]
    texts += [["", *draw.choice(texts)[1:5], "", *draw.choice(texts)[:4]] for _ in range(50)]
    found = {r.row.doc_id: r.removed for r in without_repeated_lines(documents([(i, "\n".join(t)) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = [len(line.split()) for line in text]
        cut = {k for other in texts[:i] for k in shared_lines(other, text, words, 10) if words[k]}
        blank = sum(not n for n in words)
        assert len(cut) <= found[i] <= len(cut) + blank, i


def test_repeated_passages_stay_with_their_first_holder(spark, documents, odd_rows):
    passage, short, own = prose(50, 60), "All rights reserved.", [prose(60 + i, 30) for i in range(20)]
    rows = [(100 + i, f"{own[i]}\n{passage}\n{short}") for i in range(20)] + [(200, own[0]), (201, "a  b\n" + own[3] + " \nc")]
    cut = {r.row.doc_id: (r.text, r.removed) for r in without_repeated_lines(documents(rows)).collect()}
    assert cut[100] == (rows[0][1], 0)
    for i in range(1, 20):
        assert cut[100 + i] == (own[i], 2)  # the short line goes with the block it is part of
    assert cut[200] == ("", 1) and cut[201] == ("a  b\nc", 1)
    odd = without_repeated_lines(documents(odd_rows)).collect()
    assert len(odd) == len(odd_rows)
    assert all(r.removed == 0 for r in odd if r.row.doc_id in (None, 1, 2, 3, 4, 6, 8) or not r.row.text)
    assert [r.text for r in odd if r.row.doc_id == 7] == [""]


def test_pivot_keeps_the_weighted_sum():
    draw = np.random.default_rng(3)
    for n in (1, 2, 5, 400):
        copies, sizes = draw.uniform(0, 2, n), draw.integers(1, 1000, n).astype(float)
        done = pivot(copies, sizes, draw.uniform(size=n))
        assert abs((done * sizes).sum() - (copies * sizes).sum()) < 1e-4
        assert ((done % 1 > 1e-6) & (done % 1 < 1 - 1e-6)).sum() <= 1
        assert (np.abs(done - copies) < 1 + 1e-6).all()


def test_mix_meets_its_targets(spark, documents, odd_rows):
    rows = [(i, prose(i, 20 + i % 50), "en", "abc"[i % 3] if i % 10 else None) for i in range(400)]
    units = units_of(documents(rows + odd_rows))
    found = mixed_copies(units).collect()
    again = mixed_copies(units.repartition(7)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))
    assert len(found) == len(rows + odd_rows)
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r.source] += r.words
        taken[r.source] += r.words * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    longest = max(r.words for r in found)
    assert sum(target.values()) == pytest.approx(min(1.5 * sum(size.values()), 2 * sum(size.values())))
    for source in size:
        assert abs(taken[source] - target[source]) <= longest and target[source] <= 2 * size[source] + 1e-6
    mixed = mix(documents(rows))
    assert mixed.columns == documents(rows).columns
    expected = {r.doc_id: r.copies for r in mixed_copies(units_of(documents(rows))).collect() if r.copies}
    assert Counter(r.doc_id for r in mixed.collect()) == expected


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 300, None: 5}, {"B": 100, "a": 100, "é": 100, "漢": 100}, {None: 7}, {"a": 0, "b": 9, "c": 1}, {"a": 5000, "b": 1, "c": 1, "d": 1, "e": 1, "f": 40},
])
def test_targets_by_definition(spark, sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weights, capped = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, {}
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in names if s not in capped]
        target = capped | {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = [s for s in open_ if target[s] > 2 * sizes[s]]
        if not above:
            break
        capped |= {s: 2 * sizes[s] for s in above}
    units = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, words long")
    found = {r.source: r.target for r in source_targets(units).collect()}
    assert found == pytest.approx(target)


def test_fullest_combination_equals_brute_force():
    draw = np.random.default_rng(5)
    for _ in range(200):
        room, items = int(draw.integers(1, 60)), draw.integers(1, 40, int(draw.integers(1, 10))).tolist()
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        counts = np.bincount(items, minlength=61).tolist()
        taken = fullest(counts, sorted(set(items), reverse=True), room)
        assert sum(taken) == max(s for s in sums if s <= room) and not Counter(taken) - Counter(items)


def test_packing_fills_sequences():
    assert len(set(pack(np.array([6, 5, 4, 3, 2]), 10)[0])) == 2
    lengths = np.random.default_rng(4).integers(1, 900, 3000)
    sequence, offset = pack(lengths, 2048)
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) + 1
    for s in range(sequence.max() + 1):
        own = np.argsort(offset[sequence == s])
        assert offset[sequence == s][own].tolist() == [0, *np.cumsum(lengths[sequence == s][own])[:-1]]


def test_packed_sequences_hold_every_token(spark, documents, odd_rows):
    pieces = packed_sequences(documents(odd_rows), tokenizer_path(), capacity=64).collect()
    by_id = {}
    for r in sorted(pieces, key=lambda r: (r.start, r.length)):
        assert r.length == len(r.ids) <= 64 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_id.setdefault(r.doc_id, []).extend(r.ids)
    for doc_id, text in ((2, ""), (4, "word"), (6, odd_rows[8][1]), (1, None)):
        assert by_id[doc_id] == [*plain_ids(text), 0]
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)


def test_repair_round_trip_and_random_access():
    draw = np.random.default_rng(6)
    sizes = np.r_[1, 1, draw.integers(1, 300, 200)]
    starts = np.r_[0, np.cumsum(sizes)]
    ids = draw.choice([1, 2, 3, 50_000], starts[-1], p=[0.5, 0.3, 0.1, 0.1]).astype(np.uint32)
    block = compress(ids, starts)
    assert len(block["symbols"]) < len(ids) / 2
    assert (expand(block["symbols"], block["base"], block["left"], block["right"]) == ids).all()
    again, edges = expand_block(block)
    assert (again == ids).all() and edges[block["doc_start"]].tolist() == starts[:-1].tolist()
    for doc in (0, 1, 2, 50, 201):
        own = ids[starts[doc] : starts[doc + 1]]
        assert (read_tokens(block, doc) == own).all()
        assert (read_tokens(block, doc, len(own) // 3, len(own) // 2 + 1) == own[len(own) // 3 : len(own) // 2 + 1]).all()


def test_token_store_reads_back_in_id_order(spark, documents, odd_rows, scratch):
    path = f"{scratch}/tokens"
    write_token_store(documents(odd_rows).repartition(3), path, tokenizer_path(), end_id=2, block_tokens=500)
    found = stored_documents(spark, path).orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert ids == [1, 2, 3, 4, 5, 5, 5, 6, 7, 8, None, None]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    expected = Counter((d, zlib.crc32(np.array([*plain_ids(t), 2], "<u4").tobytes())) for d, t, *_ in odd_rows)
    assert Counter((r.doc_id, r.ids_crc32) for r in found) == expected


def shouting(seed):
    """An invented low-quality text: the same few words in capitals, over and over."""
    return " ".join(prose(seed, 8).upper().replace(" ", "!! ") for _ in range(12))


def test_quality_separates_held_out_documents(spark, documents, odd_rows):
    rows = [(100 + i, shouting(i) if i % 4 == 0 else prose(i, 80), "en", f"s{i % 5}") for i in range(400)]
    known = labels(spark, [(100 + i, int(i % 4 != 0), 0) for i in range(200)] + [(None, 1, 0), (101, None, 0)])
    scores = quality_scores(documents(rows + odd_rows), known).collect()
    assert len(scores) == len(rows + odd_rows) and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scores if r.doc_id and r.doc_id >= 300)
    kept = good_documents(documents(rows), known)
    assert kept.columns == documents(rows).columns and kept.count() == 300


def test_sparse_sites_lean_on_the_prior(spark, documents):
    rows = [(i, shouting(i) if i < 100 else prose(i, 80), "en", "bad" if i < 100 else "good") for i in range(300)]
    rows += [(1000, prose(1, 80), "en", "new"), (1001, prose(2, 80), "xx", "bad")]
    known = labels(spark, [(i, int(i >= 100), 0) for i in range(300)])
    prior = {(r.doc_id): (r.host_prior, r.path_prior) for r in quality_scores(documents(rows), known).collect()}
    assert prior[0][0] < 0.2 < 0.6 < prior[1000][0] < prior[200][0] + 1e-9
    assert prior[0][1] < prior[1001][1]


def test_lone_documents_are_judged_by_themselves(spark, documents):
    rows = [(i, shouting(i) if i % 4 == 0 else prose(i, 10 + i % 70), "en", f"site {i}") for i in range(400)]
    known = labels(spark, [(i, int(i % 4 != 0), 0) for i in range(200)])
    assert all(abs(r.score - r.evidence) < 1e-3 for r in quality_scores(documents(rows), known).collect())


def test_toxic_words_are_found_in_held_out_texts(spark, documents, odd_rows):
    # "grubwix" and "zopf" stand for insults; both are invented.
    insult = lambda i: prose(i, 60) + (" grubwix " if i % 2 else " zopfen ") + prose(i + 1, 60)
    rows = [(100 + i, insult(i) if i % 5 == 0 else prose(i, 120)) for i in range(500)]
    known = labels(spark, [(100 + i, 1, int(i % 5 == 0)) for i in range(300)])
    scores = toxicity_scores(documents(rows + odd_rows), known).collect()
    assert len(scores) == len(rows + odd_rows)
    wrong = [r for r in scores if r.doc_id and r.doc_id >= 400 and (r.score >= 0.5) != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 2 and all(r.score < 0.5 for r in scores if r.doc_id in (1, 2))


@pytest.mark.parametrize("letters", ["абвгдежзиклмнопрст", "ابتثجحخدذرزسشصضطظع", "अआइईउऊकखगघचछजझटठडढ"])
def test_toxic_words_are_found_in_every_script(spark, documents, letters):
    # Invented prose and invented insults, written in the letters of another script.
    latin, insults, draw = "abekilmonurastgwxz", ["grubwix", "zowgat", "xetzug"], random.Random(10)
    lexicon = ["".join(draw.choices(latin, k=draw.randint(2, 8))) for _ in range(3000)]

    def text(i):
        words = random.Random(i).choices(lexicon, k=120)
        for k, insult in enumerate(insults if i % 5 == 0 else []):
            words[20 + 30 * k] = insult
        return " ".join(words).translate(str.maketrans(latin, letters))

    known = labels(spark, [(i, 1, int(i % 5 == 0)) for i in range(300)])
    scores = toxicity_scores(documents([(i, text(i)) for i in range(500)]), known).collect()
    assert sum((r.score >= 0.5) != (r.doc_id % 5 == 0) for r in scores if r.doc_id >= 300) <= 10


def test_rare_letter_sequences_count_as_fully_as_frequent_ones(spark, documents, odd_rows, monkeypatch):
    # Every word is invented; half of the texts hold an insult that few others share.
    rows = [(100 + i, prose(i, 40) + (f" grubwix{i % 7} " if i % 2 else " ") + prose(i + 1, 40)) for i in range(60)]
    known = labels(spark, [(100 + i, 1, i % 2) for i in range(40)])
    scores = lambda: sorted(((r.doc_id or 0, r.score) for r in toxicity_scores(documents(rows + odd_rows), known).collect()))
    whole = scores()
    monkeypatch.setattr(toxicity, "MODEL_GRAMS", 300)
    assert scores() == [(i, pytest.approx(score, abs=1e-9)) for i, score in whole]


def test_sequences_that_share_a_cell_keep_their_values(monkeypatch):
    monkeypatch.setattr(toxicity, "CELL_BITS", 4)
    grams = np.arange(1, 101, dtype=np.uint64)
    table = toxicity.Table(grams, grams.astype(np.float32))
    assert np.array_equal(table.get(grams), grams) and np.isnan(table.get(grams + np.uint64(100))).all()


def test_languages_of_held_out_texts(spark, documents, odd_rows):
    words = {"aa": "thing ought shall where", "bb": "nicht schön durch werden", "cc": "qué mañana donde según"}
    draw = np.random.default_rng(7)
    text = lambda lang: " ".join(draw.choice(words[lang].split(), 12))
    rows = [(100 + i, text("abc"[i % 3] * 2), "abc"[i % 3] * 2) for i in range(120)]
    docs = documents(rows + [(1, None), (2, ""), (3, "12 .. 7"), (4, "—…")])
    found = {r.doc_id: r for r in predicted_languages(docs, documents(rows[:60])).collect()}
    assert all(found[100 + i].lang_pred == "abc"[i % 3] * 2 for i in range(60, 120))
    assert all(found[i].lang_pred == "und" for i in (1, 2, 3, 4))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert predicted_languages(documents(odd_rows), documents(odd_rows)).count() == len(odd_rows)
    assert {r.lang_pred for r in predicted_languages(docs, documents([])).collect()} == {"und"}


def test_copies_of_a_passage_shrink_to_a_symbol_each():
    passage = np.random.default_rng(12).integers(1, 50_000, size=3000)
    copies = np.tile(passage, 300)
    block = compress(copies, np.arange(0, len(copies) + 1, len(passage)))
    assert len(block["symbols"]) <= 300 * 2 and np.array_equal(expand_block(block)[0], copies)


@pytest.mark.parametrize("letters", ["abekilmonurastgwxz", "абвгдежзиклмнопрст", "अआइईउऊकखगघचछजझटठडढ"])
def test_languages_in_the_same_letters(spark, documents, letters):
    # Two invented languages that draw their words from different lexicons.
    draw = random.Random(11)
    lexicons = [["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(300)] for _ in range(2)]
    rows = [(i, " ".join(random.Random(i).choices(lexicons[i % 2], k=40)), f"l{i % 2}") for i in range(600)]
    found = predicted_languages(documents(rows), documents(rows[:200])).collect()
    assert sum(r.lang_pred != f"l{r.doc_id % 2}" for r in found if r.doc_id >= 200) <= 2


def test_letters_of_a_text_do_not_depend_on_its_stretches(monkeypatch):
    text = np.frombuffer(("Añ漢字😀 12x" * 50).encode(), np.uint8)
    whole = np.concatenate(list(letter_grams(text, letter_kinds())))
    monkeypatch.setattr(letters_module, "STRETCH", 7)
    assert np.array_equal(np.concatenate(list(letter_grams(text, letter_kinds()))), whole)


def test_empty_tables(spark, documents, scratch):
    none, known = documents([]), labels(spark, [])
    for made in (
        simhash_groups(none), drop_near_copies(none), without_repeated_lines(none), mix(none), mixed_copies(units_of(none)),
        packed_sequences(none, tokenizer_path()), quality_scores(none, known), good_documents(none, known),
        toxicity_scores(none, known), predicted_languages(none, none),
    ):
        assert made.count() == 0
    write_token_store(none, f"{scratch}/tokens", tokenizer_path())
    assert stored_documents(spark, f"{scratch}/tokens").count() == 0
    some = documents([(1, "a b c", "en", "s")])
    assert [r.score for r in toxicity_scores(some, known).collect()] == [0.5]
    assert [r.evidence for r in quality_scores(some, known).collect()] == [0.5]


def test_pipeline_runs_over_sample(spark, tiny_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tiny_dir).cache()
        counts.append(docs.count())
        if name != "best-fit packing":
            assert docs.columns == before.columns and [t for _, t in docs.dtypes] == [t for _, t in before.dtypes]
    assert counts[1] < counts[0] and counts[3] <= counts[2] <= counts[1]
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
