"""Exact search and hard negatives against plain loops over all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlake.llm import hard_negatives, impact_index

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors(spark):
    """Clusters, copies, ties, small and large numbers, and rows that take no part."""
    draw = np.random.default_rng(5)
    centre = draw.standard_normal((6, 20))
    rows = []
    for i in range(700):
        v = centre[i % 6] * (0.2 if i % 5 else 3) + 0.3 * draw.standard_normal(20)
        if i % 9 == 0:
            v = centre[0]
        rows.append((i, [float(x) for x in v], None if i == 50 else (i // 3) % 4, "x"))
    rows += [(900, None, 1, "x"), (950, [math.nan] * 20, 1, "x"), (951, [1.0] * 19 + [None], 1, "x"), (None, [1.0] * 20, 1, "x")]
    rows += [(1000, [1.0, 2.0], 1, "x"), (1001, [0.5, -1.0], 2, "x"), (1050, [], 1, "x"), (1100, [0.0] * 20, 1, "x"), (1101, [math.inf] * 20, 1, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def plain(rows):
    ok = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda v: [math.floor(256 * float(np.float32(x))) for x in v]
    return [(i, whole(v), label) for i, v, label, _ in rows if i is not None and ok(v)]


def ranked(query, rows):
    found = [(-sum(a * b for a, b in zip(query[1], r[1])), r[0]) for r in rows if r[0] != query[0] and len(r[1]) == len(query[1])]
    return [(i, -s) for s, i in sorted(found)]


@pytest.mark.parametrize("cell", [4_000_000, 1000])
def test_search_equals_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr("brewlake.llm.vectors.CELL_VALUES", cell)
    df, rows = vectors(spark)
    got = impact_index.top_products(df, df.filter("vec_id % 50 = 0")).collect()
    want = [
        (q[0], n + 1, *found)
        for q in plain(rows) if q[0] % 50 == 0 for n, found in enumerate(ranked(q, plain(rows))[:5])
    ]
    assert sorted(map(tuple, got)) == sorted(want)
    assert impact_index.top_products(df.limit(0), df.limit(0)).count() == 0


def test_index_leaves_out_only_what_cannot_win():
    draw = np.random.default_rng(2)
    values = draw.integers(-200, 200, (500, 16))
    queries = draw.integers(-200, 200, (30, 16)).astype(float)
    scores = queries @ values.T
    beat = np.sort(scores, axis=1)[:, -4]
    q, row = impact_index.ImpactIndex(values).possible(queries, beat)
    assert set(zip(*np.nonzero(scores > beat[:, None]))) <= set(zip(q, row)) and len(q) < 0.1 * scores.size


@pytest.mark.parametrize("cell", [4_000_000, 1000])
def test_negatives_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr("brewlake.llm.vectors.CELL_VALUES", cell)
    df, rows = vectors(spark)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
    labelled = [r for r in plain(rows) if r[2] is not None]
    label = {r[0]: r[2] for r in labelled}
    want = []
    for q in labelled:
        if q[0] % 20 == 0:
            near = ranked(q, labelled)
            for positive, p in [x for x in near if label[x[0]] == q[2]][:5]:
                hard = [x for x in near if label[x[0]] != q[2] and 80 * p <= 100 * x[1] <= 100 * p][:5]
                want += [(q[0], positive, n + 1, i, p, s) for n, (i, s) in enumerate(hard)]
    assert len(want) > 100 and sorted(map(tuple, got)) == sorted(want)
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [1, 64, 100])
def test_score_bounds_hold(size):
    draw = np.random.default_rng(3)
    rows, anchors = draw.integers(-300, 300, (400, size)), draw.integers(-300, 300, (20, size))
    least, most = hard_negatives.CodedAnchors(anchors).score_bounds(hard_negatives.CodedRows(rows))
    score = anchors @ rows.T
    assert (least <= score).all() and (score <= most).all()
    assert (most - least).mean() < 0.6 * np.linalg.norm(rows, axis=1).mean() * np.linalg.norm(anchors, axis=1).mean()
