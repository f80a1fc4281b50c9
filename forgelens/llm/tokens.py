"""Token ids of whole columns of texts, with each different word encoded once.

A byte-level BPE never merges across the start of a white space run, nor between a
letter or digit and the punctuation after it. Texts are cut there, and the pieces
seen before are looked up by hash, so only new ones go through the tokenizer.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from forgelens.llm.rows import utf8

TOKENIZER_FILE = "byte_bpe_50k.json"
SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS
POOL = 1 << 24
STRETCH = 1 << 20
SPACE, WORD, MARK = 1, 2, 4


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = np.zeros(256, np.uint8)
    kind[[9, 10, 11, 12, 13, 32]] = SPACE
    for low, high in ((48, 58), (65, 91), (97, 123)):
        kind[low:high] = WORD
    kind[[ord(c) for c in ",.;:!?"]] = MARK
    base = 0x9E3779B97F4A7C15
    up, down = (np.cumprod(np.r_[1, np.full(STRETCH, r, np.uint64)].astype(np.uint64)) for r in (base, pow(base, -1, 1 << 64)))
    return kind, up, down


class Encoder:
    """Encodes batches of texts and remembers the ids of up to ``SLOTS`` pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.start = np.zeros(SLOTS, np.int32)
        self.length = np.zeros(SLOTS, np.int32)
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.pool = np.empty(POOL, np.uint16 if small else np.uint32)
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (NULL is empty)."""
        data, offsets = utf8(texts)
        ids, counts, at = [], [], 0
        while at < len(offsets) - 1:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STRETCH, "right")) - 1)
            part, cuts = data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            if len(part) > STRETCH:
                found = [self._plain(part[i:j].tobytes()) for i, j in zip(cuts, cuts[1:])]
                ids += found
                counts += map(len, found)
            elif len(part):
                found, many = self._pieces(part, cuts)
                ids.append(found)
                counts += many.tolist()
            else:
                counts += [0] * (end - at)
            at = end
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.r_[0, np.cumsum(counts, dtype=np.int64)]

    def _plain(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    def _pieces(self, part: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind, up, down = _tables()
        kinds = kind[part]
        begins = np.zeros(len(part) + 1, bool)
        begins[1:-1] = (kinds[1:] == MARK) & (kinds[:-1] == WORD)
        runs = np.flatnonzero((kinds[1:] == SPACE) & (kinds[:-1] != SPACE)) + 1
        # Wide spaces end in these bytes; a run that may follow one stays with what is before it.
        wide = (part[runs - 2] == 0xC2) | ((part[runs - 3] >= 0xE1) & (part[runs - 3] <= 0xE3))
        begins[runs[~wide]] = True
        begins[cuts] = True
        edges = np.flatnonzero(begins)
        start, end = edges[:-1], edges[1:]

        total = np.r_[np.uint64(0), np.cumsum((part + np.uint64(1)) * up[: len(part)])]
        hashes = (total[end] - total[start]) * down[start]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        if self.used + STRETCH > POOL:
            self._forget()
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, many = self.start[slot], self.length[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            _, first, again = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            texts = [part[i:j].tobytes().decode() for i, j in zip(start[first].tolist(), end[first].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            length = np.fromiter(map(len, found), np.int64, len(found))
            where = self.used + np.cumsum(length) - length
            self.pool[self.used : self.used + length.sum()] = np.fromiter(chain.from_iterable(found), np.uint32, length.sum())
            self.used += int(length.sum())
            for table, values in ((self.keys, hashes[first]), (self.start, where), (self.length, length)):
                table[slot[first]] = values
            at[new], many[new] = where[again], length[again]
        before = np.r_[0, np.cumsum(many)]
        ids = self.pool[np.repeat(at - before[:-1], many) + np.arange(before[-1])].astype(np.uint32)
        return ids, np.diff(before[np.searchsorted(edges, cuts)])


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this process, kept from one batch and task to the next."""
    return Encoder(path)
