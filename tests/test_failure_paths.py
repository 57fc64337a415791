"""Failure paths of the feed rules and checks, on small made-up pages and tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from brewlake.operators import quality
from brewlake.sources import feed_pages as fp

D = dt.date(2024, 5, 1)


def _pages(spark, bodies, statuses=None):
    # Made-up page responses for one feed run: (page number, body).
    t0 = dt.datetime(2024, 5, 1, 0, 30)
    rows = []
    for i, body in enumerate(bodies):
        status = (statuses or {}).get(i + 1, 200)
        rows.append((1000 + i, 7, D, i + 1, t0 + dt.timedelta(seconds=i), status, body))
    return spark.createDataFrame(rows, fp.PAGE_SCHEMA)


def _records(n, start=0):
    return json.dumps([{"id": f"r{start + k}", "name": f"Brewery {start + k}"} for k in range(n)])


def test_short_page_does_not_end_a_run(spark):
    pages = _pages(spark, [_records(200), _records(3, 200), _records(200, 203), "[]", _records(200, 403)])
    assert fp.records(pages).count() == 403


def test_empty_first_page_gives_an_empty_good_run(spark):
    pages = _pages(spark, ["[ ]"])
    status = fp.run_status(fp.classified_effective(pages)).collect()[0]
    assert status["good"] and status["end_page"] == 1
    assert fp.records(pages).count() == 0


@pytest.mark.parametrize("body,status,reason", [
    ('{"message": "x"}', 200, "not_array"),
    ("<html>error</html>", 200, "not_json"),
    ('[{"id": "a"}, 5]', 200, "bad_element"),
    (None, 200, "null_body"),
    (_records(2), 503, "http_error"),
])
def test_bad_page_fails_the_run_and_is_quarantined(spark, body, status, reason):
    pages = _pages(spark, [_records(2), body, "[]"], statuses={2: status})
    assert fp.records(pages).count() == 0
    q = [(r["page"], r["reason"]) for r in fp.quarantine(pages).collect()]
    assert q == [(2, reason)]


def test_retry_supersedes_a_failed_fetch(spark):
    pages = _pages(spark, [_records(2), _records(2, 2), "[]"], statuses={2: 500})
    retry = spark.createDataFrame(
        [(2000, 7, D, 2, dt.datetime(2024, 5, 1, 1, 0), 200, _records(2, 2))], fp.PAGE_SCHEMA)
    assert fp.records(pages.unionByName(retry)).count() == 4


def test_run_without_end_is_bad(spark):
    pages = _pages(spark, [_records(2), _records(2, 2)])
    assert fp.records(pages).count() == 0
    assert [r["reason"] for r in fp.quarantine(pages).collect()] == ["no_end"]


@pytest.mark.parametrize("rows,ok", [(6999, False), (7000, True), (15000, True), (15001, False)])
def test_row_count_bounds_are_inclusive(spark, rows, ok):
    suite = [{"expectation_type": quality.ROW_COUNT, "kwargs": {"min_value": 7000, "max_value": 15000}}]
    r = quality.evaluate_suite(spark.range(rows), suite).collect()[0]
    assert r["success"] is ok and r["observed_value"] == rows


def test_one_failure_in_four_gives_75_percent(spark):
    df = spark.createDataFrame([("a", "b"), ("c", None)], "x string, y string")
    suite = [{"expectation_type": quality.NOT_NULL, "kwargs": {"column": c}} for c in ("x", "y")] + [
        {"expectation_type": quality.ROW_COUNT, "kwargs": {"min_value": 1}},
        {"expectation_type": quality.IN_SET, "kwargs": {"column": "x", "value_set": ["a", "c", None]}},
    ]
    s = quality.summarise(quality.evaluate_suite(df, suite), "s", "r", "t").collect()[0]
    assert (s["success"], s["successful_expectations"], s["success_percent"]) == (False, 3, 75.0)
