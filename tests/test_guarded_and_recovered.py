"""Guarded publishing, rows set aside by checks, and recovered states."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewlake.functions.text import is_non_blank, std_lower
from brewlake.operators import quality
from brewlake.plans import checks, guarded, layers, models, state_model
from brewlake.schema import RAW_COLUMNS, RAW_PAYLOAD_COLUMNS
from brewlake.sources import feed_pages as fp
from brewlake.sources.tables import raw_breweries

DAY = [dt.date(2024, 3, d) for d in range(1, 9)]


def feed(loads):
    """Pages of one made-up feed: a full page of records and the empty one that ends it, for each day."""
    pages = []
    for day, ids in loads.items():
        records = [{"id": x, "name": "Mill", "country": "United States", "state_province": "Ohio"} for x in ids or []]
        bodies = ["<html>", "[]"] if ids is None else [json.dumps(records), "[]"] if ids else ["[]"]
        pages += [(100 * day + n, 1, DAY[day], n + 1, dt.datetime(2024, 3, day + 1, n), 200, b) for n, b in enumerate(bodies)]
    return pages


def test_only_loads_that_pass_are_served(spark, tmp_path):
    ids = [f"b{i}" for i in range(100)]
    loads = {
        0: None, 1: ids, 2: ids[:89], 3: ids[:90], 4: [*ids[:79], None, None], 5: [],
        6: [*ids[:80], ids[0], None], 7: None,
    }
    want = [
        (DAY[0], 0, 0, False, None, 0), (DAY[1], 100, 0, True, DAY[1], 100), (DAY[2], 89, 0, False, DAY[1], 100),
        (DAY[3], 90, 0, True, DAY[3], 90), (DAY[4], 81, 2, False, DAY[3], 90), (DAY[5], 0, 0, False, DAY[3], 90),
        (DAY[6], 82, 1, False, DAY[3], 90), (DAY[7], 0, 0, False, DAY[3], 90),
    ]
    pages = spark.createDataFrame(feed(loads), fp.PAGE_SCHEMA)
    for _ in range(2):
        got = guarded.guarded_publish(spark, pages, str(tmp_path / "a"))
        assert [tuple(r) for r in got.orderBy("run_date").collect()] == want
        assert spark.table(layers.RAW).count() == spark.table(layers.CLEANED).count() == 90
        assert spark.table(layers.RAW).columns == list(RAW_COLUMNS)
        assert [tuple(r)[:2] for r in spark.table(layers.MART).collect()] == [("Ohio", 90)]
    looser = guarded.guarded_publish(spark, pages, str(tmp_path / "b"), guarded.Limits(most_null_ids=3, least_rows=80))
    assert [r.served_breweries for r in looser.orderBy("run_date").collect()] == [0, 100, 89, 90, 80, 80, 81, 81]
    # No load passes: readers keep what they have.
    nothing = guarded.guarded_publish(spark, spark.createDataFrame(feed({0: None}), fp.PAGE_SCHEMA), str(tmp_path / "c"))
    assert [tuple(r) for r in nothing.collect()] == [want[0]] and spark.table(layers.RAW).count() == 82


def test_served_breweries_are_those_of_the_cleaned_layer(spark, sf001):
    got = guarded.guarded_publish_job(spark, sf001).orderBy("run_date").collect()
    assert any(r.passed for r in got) and got[-1].served_breweries == spark.table(layers.CLEANED).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failing_rows_are_set_aside(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw = raw_breweries(spark, folder)
    failing = checks.split_failing_rows_job(spark, folder)
    passing = spark.table(checks.PASSING_ROWS)
    both = Counter(map(tuple, failing.drop("failed_checks").collect())) + Counter(map(tuple, passing.collect()))
    assert both == Counter(map(tuple, raw.select(*RAW_COLUMNS).collect())) and failing.count()
    suite = checks.load_suite(spark.read.parquet(f"{folder}/expectation_suites.parquet"), checks.ROW_SUITE_ID)
    listed = Counter(i for r in failing.collect() for i in r.failed_checks)
    counted = {r.check_index: r.unexpected_count for r in checks.run_suite(raw, suite).collect() if r.column_name}
    assert {i: listed[i] for i in counted} == counted
    assert checks.run_suite(passing, suite).filter("unexpected_count > 0").count() == 0


def test_rows_when_none_or_all_fail(spark, tmp_path):
    row = dict.fromkeys(RAW_PAYLOAD_COLUMNS) | {"id": "a"}
    raw = spark.createDataFrame([(*row.values(), dt.datetime(2024, 3, 1))] * 2, ", ".join(f"{c} string" for c in RAW_PAYLOAD_COLUMNS) + ", ingestion_timestamp timestamp")
    suite = lambda *columns: {"expectations": [{"expectation_type": quality.ROW_COUNT, "kwargs": {"min_value": 9}}] + [
        {"expectation_type": quality.NOT_NULL, "kwargs": {"column": c}} for c in columns]}
    split = lambda s: checks.split_failing_rows(spark, raw, s, str(tmp_path))
    assert [r.failed_checks for r in split(suite("name", "id", "city")).collect()] == [[1, 3]] * 2
    assert spark.table(checks.PASSING_ROWS).count() == 0
    assert split(suite("id")).count() == 0 and spark.table(checks.PASSING_ROWS).count() == 2
    assert split(suite()).count() == 0 and spark.table(checks.PASSING_ROWS).count() == 2
    with pytest.raises(quality.SuiteError):
        split({"expectations": [{"expectation_type": "no_such_type"}]})


def test_states_are_recovered_from_other_fields(spark, sf001):
    cleaned = models.cleaned_model(models.staging_model(raw_breweries(spark, sf001))).cache()
    known = cleaned.filter(is_non_blank("state_province"))
    held = F.coalesce(F.col("brewery_id").rlike("[ef]$"), F.lit(False))
    train, test = known.filter(~held), known.filter(held)
    guesses = state_model.infer_states(state_model.learn_states(train), test).join(test, "brewery_id")
    right, n = guesses.select(F.count_if(std_lower("inferred_state") == std_lower("state_province")), F.count("*")).first()
    most = train.groupBy(std_lower("state_province").alias("s")).count().orderBy(F.desc("count"), "s").first().s
    usual = test.filter(std_lower("state_province") == most).count()
    assert n == test.count() and (right - usual) / n > 0.3

    got = state_model.recover_missing_states(cleaned).collect()
    missing = [r.brewery_id for r in cleaned.filter(~is_non_blank("state_province")).collect()]
    assert Counter(r.brewery_id for r in got) == Counter(missing)
    assert all(r.inferred_state and 0 <= r.confidence <= 1 for r in got)
    assert state_model.recover_missing_states(cleaned.filter(~is_non_blank("state_province"))).count() == 0
    cleaned.unpersist()
