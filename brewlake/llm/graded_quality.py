"""Graded quality of texts by ordinal regression on hashed words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.shared import map_slices, read_table
from brewlake.llm.template_leaks import BREAKS, fold_case
from brewlake.llm.words import mix, words_of

BUCKET_BITS = 18
PUNCTUATION = ~np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text, and where each text's begin.

    They are its words (letters and digits, in lower case), its runs of punctuation, and for each
    such run that makes up a thirty-second, sixteenth, eighth ... of all tokens one for that share.
    """
    words, marks = words_of(texts, fold_case, BREAKS), words_of(texts, None, PUNCTUATION)
    total = np.diff(words.first) + np.diff(marks.first)
    pair, count = np.unique(np.stack([marks.text.astype(np.uint64), marks.hash]), axis=1, return_counts=True)
    whose = pair[0].astype(np.int64)
    share = np.floor(np.log2(np.maximum(count / np.maximum(total[whose], 1), 2**-6))).astype(np.int64)
    value = np.concatenate([words.hash, marks.hash, mix(pair[1] + (7 - share).astype(np.uint64))])
    text = np.concatenate([words.text, marks.text, whose])
    key = np.unique((text << BUCKET_BITS) | (value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return key & ((1 << BUCKET_BITS) - 1), np.searchsorted(key >> BUCKET_BITS, np.arange(len(texts) + 1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """``P(grade > k) = sigmoid(score - thresholds[k])``, with one weight for each bucket."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, bucket: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[bucket], dtype=np.float64)])
        return sigmoid((total[first[1:]] - total[first[:-1]])[:, None] - self.thresholds)


def fit(bucket: np.ndarray, first: np.ndarray, grade: np.ndarray, grades: int, rounds: int = 300, penalty: float = 1e-3, least_share: float = 0.004, pace: float = 0.3) -> OrdinalModel:
    """Maximise the cumulative-link likelihood by gradient steps of adaptive size.

    Texts count by the inverse root of their grade's frequency. Buckets in less than ``least_share`` of the
    texts keep weight 0: they tell single texts apart, not grades. The thresholds are the first one plus
    positive gaps, so they stay in order.
    """
    n = max(1, len(grade))
    size = np.bincount(grade, minlength=grades)
    weight = 1 / np.sqrt(np.maximum(size, 1))[grade]
    weight /= max(weight.sum(), 1e-9)
    owner = np.repeat(np.arange(len(grade)), np.diff(first))
    common = np.bincount(bucket, minlength=1 << BUCKET_BITS)[bucket] >= max(2, least_share * n)
    bucket, owner = bucket[common], owner[common]
    w, lowest, gaps = np.zeros(1 << BUCKET_BITS), 0.0, np.zeros(grades - 2)
    scale_w, scale_t = np.full(len(w), 1e-8), np.full(grades - 1, 1e-8)
    for _ in range(rounds):
        thresholds = lowest + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        score = np.bincount(owner, w[bucket], len(grade))
        edge = np.concatenate([np.ones((len(grade), 1)), sigmoid(score[:, None] - thresholds), np.zeros((len(grade), 1))], axis=1)
        rows = np.arange(len(grade))
        upper, lower = edge[rows, grade], edge[rows, grade + 1]
        density = edge * (1 - edge)
        chance = np.maximum(upper - lower, 1e-9)
        by_upper, by_lower = weight * density[rows, grade] / chance, weight * density[rows, grade + 1] / chance
        slope = np.bincount(bucket, (by_lower - by_upper)[owner], len(w))
        slope_t = np.bincount(grade, by_upper, grades)[1:] - np.bincount(grade, by_lower, grades)[:-1]
        scale_w += slope**2
        w -= pace * slope / np.sqrt(scale_w)
        w = np.sign(w) * np.maximum(np.abs(w) - pace * penalty / np.sqrt(scale_w), 0)
        through = np.cumsum(slope_t[::-1])[::-1]
        through[1:] *= np.exp(gaps)
        scale_t += through**2
        step = 0.1 * through / np.sqrt(scale_t)
        lowest, gaps = lowest - step[0], gaps - step[1:]
    return OrdinalModel(w.astype(np.float32), lowest + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def learn(docs: DataFrame, ratings: DataFrame, grades: int, most_texts: int = 8000) -> OrdinalModel:
    """Fit on the texts of about ``most_texts`` rows of ``ratings`` (``doc_id``, ``grade`` from 0), drawn by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``. Rows with a NULL in any of these are not used. Only the drawn ratings
    are sent to the texts, which become feature buckets on the executors.
    """
    rows = ratings.select("doc_id", F.col("grade").cast("long")).dropna()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("ratings")), F.lit(1_000_000)) / 1e6
    drawn = rows.filter(draw < most_texts / max(1, rows.count()))
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(drawn), "doc_id")

    def bucketed(part: pa.RecordBatch) -> pa.Table:
        bucket, first = features(part["text"])
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(bucket, pa.int32()))
        return pa.table({"doc_id": part["doc_id"], "grade": part["grade"], "bucket": lists})

    found = map_slices(sample, bucketed, "doc_id long, grade long, bucket array<int>").toPandas().sort_values(["doc_id", "grade"])
    first = np.cumsum([0, *map(len, found["bucket"])])
    bucket = np.concatenate([np.zeros(0, np.int64), *found["bucket"]]).astype(np.int64)
    return fit(bucket, first, found["grade"].to_numpy(np.int64), grades)


def grade_texts(docs: DataFrame, model: OrdinalModel, least: int) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` of a grade of ``least`` or more, and ``selected``.

    A text is selected if that probability is at least one half. A NULL text counts as empty, and is
    judged by the thresholds alone. Each row gives one row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(part: pa.RecordBatch) -> pa.Table:
        tails = shared.value.tails(*features(part["text"]))
        return pa.table({
            "doc_id": part["doc_id"], "expected_grade": tails.sum(axis=1), "tail_probability": tails[:, least - 1],
            "selected": tails[:, least - 1] >= 0.5,
        })

    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"), judge,
        "doc_id long, expected_grade double, tail_probability double, selected boolean",
    )


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; selected are those likely good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    return grade_texts(docs, learn(docs, labels.select("doc_id", grade.alias("grade")), grades=3), least=2)
