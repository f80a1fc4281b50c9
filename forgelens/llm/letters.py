"""Runs of letters of any script, taken from a text a stretch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ORDER = 4
BITS = 16
STRETCH = 1 << 20


def letter_kinds(digits: bool = True) -> np.ndarray:
    """What each UTF-16 unit counts as: lower case, 0 for spaces and ASCII marks, and one for all ``digits`` or 0 too."""
    kind = np.arange(1 << BITS, dtype=np.uint64)
    for unit in range(1 << BITS):
        lower = chr(unit).lower()
        if len(lower) == 1:
            kind[unit] = ord(lower)
    kind[[unit for unit in range(128) if not chr(unit).isalnum()]] = 0
    kind[48:58] = 48 if digits else 0
    return kind


def letter_grams(text: np.ndarray, kinds: np.ndarray) -> Iterator[np.ndarray]:
    """For each letter of a text, given as UTF-8 bytes, the four letters that end there as one number.

    The numbers come in stretches, so that a very long text takes little memory.
    """
    before, start = np.zeros(ORDER - 1, np.uint64), 0
    while start < len(text):
        end = min(start + STRETCH, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:  # inside a letter
            end += 1
        units = np.frombuffer(text[start:end].tobytes().decode("utf-8", "replace").encode("utf-16-le"), np.uint16)
        letters = np.concatenate([before, kinds[units]])
        grams = letters[: len(units)]
        for i in range(1, ORDER):
            grams = grams << np.uint64(BITS) | letters[i : i + len(units)]
        yield grams
        before, start = letters[-(ORDER - 1) :], end
