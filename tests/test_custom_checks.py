"""Expectation types added by callers, query tests and the page fetcher's errors."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from brewlake.operators import quality
from brewlake.plans import checks
from brewlake.sources import paged_api


def test_own_rules_judge_rows_and_groups(spark):
    rows = [("a", "12345", 1), ("a", "1234", 1), ("a", None, 2), ("b", "12345678901", 1), (None, " 123 ", 1), (None, "12345", 1)]
    raw = spark.createDataFrame(rows, "id string, postal_code string, ingestion_timestamp int")
    got = checks.run_suite(raw, checks.DIRECTORY_SUITE, checks.DIRECTORY_RULES).collect()
    assert [tuple(r)[2:] for r in got] == [
        ("id", False, 6, 2, 100 * (2 / 6), None), ("postal_code", False, 6, 2, 40.0, None), ("id", False, 6, 2, 50.0, None),
    ]
    per_load = quality.evaluate_suite(raw, checks.DIRECTORY_SUITE["expectations"], ["ingestion_timestamp"], checks.DIRECTORY_RULES)
    assert {(r.ingestion_timestamp, r.check_index): r.unexpected_count for r in per_load.collect()} == {
        (1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 0): 0, (2, 1): 0, (2, 2): 0,
    }
    empty = checks.run_suite(raw.limit(0), checks.DIRECTORY_SUITE, checks.DIRECTORY_RULES).collect()
    assert all(r.success and r.unexpected_count == 0 and r.unexpected_percent is None for r in empty)


def test_type_without_rule_fails_before_reading(spark):
    unreadable = spark.range(1).select(F.raise_error(F.lit("read")).cast("string").alias("postal_code"))
    for expectation in ({"expectation_type": "expect_magic"}, {"expectation_type": quality.NOT_NULL, "kwargs": {}}):
        with pytest.raises(quality.SuiteError):
            checks.run_suite(unreadable, {"expectations": [expectation]}, checks.DIRECTORY_RULES)


def test_query_tests_compute_every_column(spark):
    raw = spark.createDataFrame([("x",), ("1",)], "name string")
    queries = {"cast": "select cast(name as int) from raw", "rows": "select name, name from raw", "none": "select * from raw where name = 'z'"}
    got = {r.test_name: (r.failures, r.status) for r in checks.run_query_tests({"raw": raw}, queries).collect()}
    assert got == {"cast": (None, "error"), "rows": (2, "fail"), "none": (0, "pass")}


@pytest.mark.parametrize("page_20, ends", [("[]", True), ('{"message": "closed for maintenance"}', False), ("<html>", False), (None, False)])
def test_fetch_ends_at_an_empty_page_or_an_error(spark, tmp_path, page_20, ends):
    """A made-up feed: pages 1 to 19 hold records, and from 20 on every page is the same."""

    def transport(base_url, page, per_page):
        return 200, json.dumps([{"id": page}]) if page < 20 else page_20, None

    feeds = spark.createDataFrame([(1, "feed", 50)], "feed_id long, base_url string, per_page int")
    if ends:
        got = paged_api.fetch_pages(spark, feeds, transport, str(tmp_path / "r"))
        assert got.filter("page < 20 AND error IS NULL").count() == 19
    else:
        with pytest.raises(paged_api.FeedError, match="1"):
            paged_api.fetch_pages(spark, feeds, transport, str(tmp_path / "r"))
        got = paged_api.fetch_pages(spark, feeds, transport, str(tmp_path / "s"), keep_errors=True)
        assert got.filter("error = 'not a JSON array'").agg(F.min("page")).first()[0] == 20
