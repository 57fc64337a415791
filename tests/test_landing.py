"""Landing and loading follow what a rerun delivers, and only objects count as records."""

from __future__ import annotations

import datetime as dt

import pytest

from brewlake.plans import checks
from brewlake.sources import feed_pages as fp

DAY = dt.date(2024, 3, 1)


def pages(spark, *bodies):
    at = dt.datetime(2024, 3, 1, 5)
    return spark.createDataFrame([(i, 1, DAY, i + 1, at, 200, b) for i, b in enumerate(bodies)], fp.PAGE_SCHEMA)


def test_text_that_reads_like_an_object_is_no_record(spark):
    bodies = ['["{\\"id\\":1}"]', '[{"id":"{x"}]', '[{"id":1}]', '["\\u007b\\"id\\":1}"]', "[1]"]
    got = {r.page: r.reason for r in fp.classify(pages(spark, *bodies)).collect()}
    assert got == {1: "bad_element", 2: None, 3: None, 4: "bad_element", 5: "bad_element"}


def test_drift_compares_with_the_feeds_previous_good_run(spark):
    at, body = dt.datetime(2024, 3, 1), '[{"id":"a","name":"x"},{"id":"b","name":null}]'
    runs = [(1, 1, body), (1, 2, '[{"id":"a"}'), (1, 3, '[{"id":"a","name":""}]'), (1, 4, None), (2, 3, body)]
    rows = [(i, f, dt.date(2024, 3, d), p, at, 200, b) for i, (f, d, first) in enumerate(runs)
            for p, b in ([(1, first), (2, "[]")] if first else [(1, "[]")])]
    got = {(r.feed_id, r.run_date.day): r for r in fp.coverage_drift(spark.createDataFrame(rows, fp.PAGE_SCHEMA)).filter("key_name = 'name'").collect()}
    assert set(got) == {(1, 1), (1, 3), (1, 4), (2, 3)}
    third, fourth = got[1, 3], got[1, 4]
    assert (third.previous_run_date.day, third.records_change, third.coverage_pct, third.coverage_change) == (1, -1, 100.0, 50.0)
    assert (fourth.records, fourth.coverage_pct, fourth.coverage_change, got[2, 3].previous_records) == (0, None, None, None)


def test_query_tests_count_rows_and_survive_broken_queries(spark):
    numbers = spark.createDataFrame([(1,), (1,), (2,)], "n int")
    tests = {"some": "select n from numbers where n = 1", "none": "select n from numbers where n > 2", "bad": "select x from numbers"}
    got = [tuple(r) for r in checks.run_query_tests({"numbers": numbers}, tests).collect()]
    assert got == [("some", 2, "fail"), ("none", 0, "pass"), ("bad", None, "error")]
