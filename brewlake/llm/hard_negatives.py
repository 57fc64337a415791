"""Hard negatives: rows of another label that score nearly as high as an anchor's nearest rows of its own.

Each vector is rotated and reduced to one bit a component, its sign. The vector's alignment with that code is
kept beside it; what the code leaves over is rotated and coded again, ``CODES`` times. Counting the bits
that differ from an anchor's estimates their score, and the length of what is left over bounds the error
for certain (Cauchy-Schwarz). Only rows whose interval allows them into the result are scored exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.shared import stored
from brewlake.llm.vectors import Best, compare_in_cells, integers, one_of_each, products, usable

#: One-bit codes for each vector. Each leaves about 0.6 of the length that the one before it left.
CODES = 4
#: Bits to which an anchor's components are rounded before bits are counted.
ANCHOR_BITS = 6
#: Anchors, and at most rows, whose bits are counted at once. The first rows are few: they set the score to beat.
BLOCK = 1024
FIRST_BLOCK = 64


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]


def padded(values: np.ndarray) -> np.ndarray:
    """Add zeros so that each vector fills whole words of 64 bits."""
    words = max(1, -(-values.shape[1] // 64))
    return np.pad(values.astype(np.float64), ((0, 0), (0, 64 * words - values.shape[1])))


def packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


class CodedRows:
    """One-bit codes of vectors, each vector's alignment with its codes, and the length they leave over."""

    def __init__(self, values: np.ndarray) -> None:
        left = padded(values)
        self.codes, self.alignment = [], []
        for _ in range(CODES):
            left = left @ rotation(left.shape[1])
            positive = left >= 0
            alignment = np.abs(left).mean(axis=1)
            left -= np.where(positive, 1.0, -1.0) * alignment[:, None]
            self.codes.append(packed(positive))
            self.alignment.append(alignment)
        self.left = np.sqrt((left**2).sum(axis=1))


class CodedAnchors:
    """Anchors turned as the rows are, with components rounded to ``unit * (+-1 +-2 +-4 ...)``.

    A plane holds one of these signs for every component.
    """

    def __init__(self, values: np.ndarray) -> None:
        turned = padded(values)
        self.bits = turned.shape[1]
        self.length = np.sqrt((turned**2).sum(axis=1))
        self.turns = []
        most = 2**ANCHOR_BITS - 1
        for _ in range(CODES):
            turned = turned @ rotation(self.bits)
            unit = np.maximum(np.abs(turned).max(axis=1), 1e-9) / most
            level = np.clip(np.rint((turned / unit[:, None] + most) / 2), 0, most).astype(np.int64)
            error = turned - unit[:, None] * (2 * level - most)
            planes = [packed(level >> bit & 1 == 1) for bit in range(ANCHOR_BITS)]
            self.turns.append((planes, unit, np.sqrt(self.bits * (error**2).sum(axis=1))))

    def score_bounds(self, rows: CodedRows) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with each anchor."""
        estimate = np.zeros((len(self.length), len(rows.left)))
        slack = self.length[:, None] * rows.left * (1 + 1e-9) + 1e-3
        for (planes, unit, error), codes, alignment in zip(self.turns, rows.codes, rows.alignment):
            differ = np.zeros(estimate.shape, np.int32)
            for bit, plane in enumerate(planes):
                for word in range(codes.shape[1]):
                    differ += np.left_shift(np.bitwise_count(plane[:, None, word] ^ codes[:, word]), bit, dtype=np.int32)
            estimate += unit[:, None] * (self.bits * (2**ANCHOR_BITS - 1) - 2 * differ) * alignment
            slack += error[:, None] * alignment
        return np.ceil(estimate - slack), np.floor(estimate + slack)


def first_within(anchors: pa.Table, rows: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> Best:
    """The first ``k`` rows of the anchor's label (``same``), or of others, in each range of scores.

    ``low`` and ``high`` have a row for each anchor and a column for each range; NaN stands for no range.
    Query ``i`` of the result is range ``i % ranges`` of anchor ``i // ranges``.
    """
    rows = rows.sort_by("vec_id")
    ids, groups, values = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), integers(rows)
    names, labels, wanted = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), integers(anchors)
    edges = [0, *range(FIRST_BLOCK, len(ids), BLOCK), len(ids)]
    blocks = [(slice(s, e), CodedRows(values[s:e])) for s, e in zip(edges, edges[1:]) if s < e]
    best, ranges = Best(low.size, k), low.shape[1]
    for first in range(0, len(names), BLOCK):
        part = slice(first, min(first + BLOCK, len(names)))
        coded = CodedAnchors(wanted[part])
        for place, block in blocks:
            least, most = coded.score_bounds(block)
            beat = best.beat.reshape(low.shape)[part]
            able = np.zeros(least.shape, bool)
            for r in range(ranges):
                able |= (most >= low[part, r, None]) & (most > beat[:, r, None]) & (least <= high[part, r, None])
            a, row = np.nonzero(able & ((labels[part, None] == groups[place]) == same))
            a, row = a + first, row + place.start
            other = ids[row] != names[a]
            a, row = a[other], row[other]
            score = products(wanted, values, a, row)
            for r in range(ranges):
                within = (score >= low[a, r]) & (score <= high[a, r])
                best.add(a[within] * ranges + r, ids[row[within]], score[within])
    return best


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """For each anchor and each of its positives, the first rows of another label with a similar score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label`` (a whole number); other columns are ignored.
    ``anchors`` says which rows are anchors. Scores are integer inner products of components
    ``floor(256 * x)`` and must fit into 64 bits; higher scores come first, ties by smaller id. An anchor's
    positives are its first ``positives`` other rows of its label. A negative scores from ``least`` % to
    ``most`` % of the positive's score, so a positive that scores below 0 has none. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if id, label or vector is NULL or a component is NULL or not finite. Vectors of
    different lengths don't meet. Rows that repeat an id all count; of anchors that do, one is used.
    """

    def find_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        whole = np.full((anchors.num_rows, 1), np.inf)
        best = first_within(anchors, rows, -whole, whole, True, positives)
        return pa.table({"anchor_id": anchors["vec_id"].to_numpy()[best.query], "id": best.id, "score": best.score})

    def find_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        score = np.full((anchors.num_rows, positives), np.nan)
        for i, scores in enumerate(anchors["scores"].to_pylist()):
            score[i, : len(scores)] = scores
        best = first_within(anchors, rows, np.ceil(least * score / 100), np.floor(most * score / 100), False, negatives)
        owner, place = np.divmod(best.query, positives)
        return pa.table({"anchor_id": anchors["vec_id"].to_numpy()[owner], "place": place + 1, "id": best.id, "score": best.score})

    def first(found: DataFrame, k: int, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    rows = usable(vectors).filter("label IS NOT NULL")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", anchors.alias("is_anchor"))
    chosen = one_of_each(rows.filter("is_anchor").drop("is_anchor"))
    rows = rows.drop("is_anchor")
    near = compare_in_cells(chosen, rows, find_positives, "anchor_id long, id long, score long")
    near = stored(first(near, positives, "anchor_id"), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.reverse(F.sort_array(F.collect_list("score"))).alias("scores"))
    hard = compare_in_cells(chosen.join(scores, "vec_id"), rows, find_negatives, "anchor_id long, place long, id long, score long")
    hard = first(hard, negatives, "anchor_id", "place")
    near = near.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
