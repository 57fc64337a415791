"""Repetition within a text, found with a suffix array over its words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brewlake.llm.shared import map_slices, read_table
from brewlake.llm.words import SPACE, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repeat_lengths(tokens: np.ndarray) -> np.ndarray:
    """For each position, how many words from there on also occur from some other position on.

    Sorts the suffixes by prefix doubling and keeps the ranks of every round; going back through
    them gives the longest common prefix of neighbouring suffixes. The larger of a suffix's two
    is the length of the longest repeated substring that begins there.
    """
    n = len(tokens)
    if n < 2:
        return np.zeros(n, np.int64)
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    ranks, width = [rank], 1
    while rank.max() < n - 1:
        then = np.zeros(n, np.int64)
        then[: max(0, n - width)] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + then, return_inverse=True)[1]
        ranks.append(rank)
        width *= 2
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        same = inside & (ranks[k][np.minimum(x, n - 1)] == ranks[k][np.minimum(y, n - 1)])
        common += np.where(same, 1 << k, 0)
    common = np.minimum(common, n - np.maximum(a, b))
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Flags the words inside the union of all repeated substrings of at least ``least`` words."""
    edge = np.zeros(len(longest) + 1, np.int64)
    start = np.flatnonzero(longest >= least)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + longest[start], -1)
    return np.cumsum(edge[:-1]) > 0


def _later_equal_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.split()]
    return len(lines) - len(set(lines))


def repetition_report(
    docs: DataFrame, least_words: int = 20, window: int = 8, base_percent: int = 30,
    repeat_words: int = 5, most_covered: float = 0.4, longest_repeat: int = 200,
) -> DataFrame:
    """Word counts and repetition figures of each text, and whether it is kept.

    A text fails the base rules if it has fewer than ``least_words`` words or more than
    ``base_percent`` % of them lie in runs of ``window`` words found more than once. It is then
    also dropped if repeated substrings of ``repeat_words`` words or more cover more than the
    share ``most_covered`` of it, or if one has more than ``longest_repeat`` words.
    Words are parted by ASCII white space. A NULL or empty text has none and fails. Repeated rows
    each get their own result; other columns are ignored.
    """

    def report(part: pa.RecordBatch) -> pa.Table:
        words = words_of(part["text"], fold=None)
        rows = []
        for i, text in enumerate(part["text"].to_pylist()):
            raw = (text or "").encode("utf-8", "surrogatepass")
            data = np.frombuffer(raw, np.uint8)
            n = int(words.first[i + 1] - words.first[i])
            longest = repeat_lengths(words.hash[words.first[i] : words.first[i + 1]])
            repeated = int(covered(longest, window).sum())
            failed = n < least_words or 100 * repeated > base_percent * n
            share = float(covered(longest, repeat_words).mean()) if n else 0.0
            most = int(longest.max(initial=0))
            rows.append((
                n, int((~SPACE[data] & (data & 0xC0 != 0x80)).sum()), int(SYMBOLS[data].sum()), _later_equal_lines(raw),
                repeated, failed, not failed and share <= most_covered and most <= longest_repeat, share, most,
            ))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                 "covered_share", "longest_repeat"]
        return pa.table({"doc_id": part["doc_id"], **dict(zip(names, map(list, zip(*rows))))})

    return map_slices(
        docs.selectExpr("CAST(doc_id AS long) doc_id", "text"), report,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, covered_share double, longest_repeat long",
    )


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict for every document."""
    return repetition_report(read_table(spark, folder, "documents"))
