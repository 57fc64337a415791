"""Words, word runs and their 64-bit hashes, for many texts at once in numpy.

A word is a maximal run of bytes other than ASCII white space (space, tab to carriage return).
Texts are UTF-8; no multi-byte character contains such a byte.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: The longest tables of powers so far, of ``BASE`` and of its inverse; shorter ones are their beginnings.
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse for ``i < n``, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        tables = [np.full(1 << max(10, int(n).bit_length()), base) for base in (BASE, BASE_INVERSE)]
        for table in tables:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
        _powers[:] = tables
    return _powers[0][:n], _powers[1][:n]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, up[: len(values)], out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts, in order: hash, number of the text, byte range in ``data``."""

    data: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: ``first[t]:first[t + 1]`` are the words of text ``t``.
    first: np.ndarray


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return LOWER[data]


def words_of(
    texts: pa.Array, fold: Callable[[np.ndarray], np.ndarray] | None = lower_ascii, breaks: np.ndarray = SPACE
) -> Words:
    """Find and hash the words of all texts; a NULL text has none.

    Words are hashed as ``fold`` gives their bytes; ``breaks`` says which bytes part words.
    """
    raw = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in texts.cast(pa.large_binary())]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    inside = np.concatenate([[False], ~breaks[data]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    begins = np.cumsum([0, *(len(x) + 1 for x in raw)])
    first = np.searchsorted(start, begins)
    text = np.repeat(np.arange(len(raw)), np.diff(first))
    values = (fold(data) if fold else data).astype(np.uint64)
    values += np.uint64(1)
    return Words(data, run_hashes(values, start, end), text, start, end, first)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words gives its whole sequence as one run; without words, none.
    """
    n = np.diff(words.first)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(n)), runs)
    start = words.first[text] + np.arange(first[-1]) - first[text]
    return run_hashes(words.hash, start, np.minimum(start + size, words.first[text + 1])), first
