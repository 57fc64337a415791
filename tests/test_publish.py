"""Publishing, the daily run, the current-state merge and the incremental mart."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brewlake.plans import checks, ingest, models, publish
from brewlake.sources import feed_pages as fp
from brewlake.sources.store import VersionedTable
from tests.compare import assert_same, duck, rows_of_spark


def test_publish_layers_matches_mart_sql(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    root = str(tmp_path)
    mart = publish.publish_layers(spark, raw, root)
    assert_same(mart, duck(odd), models.STATS_MART_SQL)
    assert spark.table("marts.stats_mart").count() == mart.count()
    assert spark.table("cleaned").count() == models.cleaned_model(models.staging_model(raw)).count()
    again = publish.publish_layers(spark, raw, root)
    assert rows_of_spark(again) == rows_of_spark(mart)


def test_failed_build_keeps_mart(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    root = str(tmp_path)
    mart = rows_of_spark(publish.publish_layers(spark, raw, root))
    bad = raw.withColumn("state_province", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        publish.publish_layers(spark, bad, root)
    assert rows_of_spark(VersionedTable(spark, f"{root}/marts/stats_mart").read()) == mart


def test_incremental_merge_equals_full_build(spark, odd):
    assert_same(publish.incremental_mart_merge_job(spark, odd), duck(odd), models.STATS_MART_SQL)


def test_upsert_matches_sql_and_resumes(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    table = VersionedTable(spark, str(tmp_path / "cur"))
    cutoff = sorted(r[0] for r in raw.select("ingestion_timestamp").distinct().collect())[5]
    publish.upsert_current(spark, raw.filter(F.col("ingestion_timestamp") <= cutoff), table)
    assert list(json.loads(table.current_meta()))[-1] == cutoff.isoformat()
    out = publish.upsert_current(spark, raw, table)
    assert_same(out, duck(odd), publish.UPSERT_CURRENT_BREWERIES_SQL)
    version = table.current_version()
    publish.upsert_current(spark, raw, table)
    assert table.current_version() == version


def test_upsert_applies_late_rows_of_merged_loads(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    first, second, third = sorted(r[0] for r in raw.select("ingestion_timestamp").distinct().collect())[:3]
    raw = raw.filter(F.col("ingestion_timestamp") <= third)
    late = raw.limit(1).withColumn("id", F.lit("late")).withColumn("ingestion_timestamp", F.lit(second))
    table = VersionedTable(spark, str(tmp_path / "cur"))
    assert publish.upsert_current(spark, raw, table).filter("id = 'late'").count() == 0
    row = publish.upsert_current(spark, raw.unionByName(late), table).filter("id = 'late'").collect()
    assert [(r.first_seen, r.last_seen, r.is_active) for r in row] == [(second, second, False)]
    older = publish.upsert_current(spark, raw.filter(F.col("ingestion_timestamp") > first), table)
    assert older.agg(F.min("first_seen")).first()[0] == second


def test_daily_run_publishes_then_fails(spark, sf001, tmp_path):
    pages = fp.read_pages(spark, sf001)
    d = ingest.latest_good_run_date(pages)
    t = dt.datetime(2025, 1, 1, 0, 0, 0)
    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    tests = spark.read.parquet(f"{sf001}/model_tests.parquet")
    root = str(tmp_path)
    with pytest.raises(publish.RunFailed) as failed:
        publish.daily_elt_run(spark, pages, suites, tests, d, t, checks.default_suite_id(suites), root)
    raw = VersionedTable(spark, f"{root}/raw/breweries").read()
    assert raw.count() == fp.records(pages).filter(F.col("run_date") == F.lit(d)).count()
    assert rows_of_spark(failed.value.mart) == rows_of_spark(models.stats_mart(models.cleaned_model(models.staging_model(raw))))
    assert checks.results_store(spark, f"{root}/quality/suite_results").read().count() > 0
    assert checks.results_store(spark, f"{root}/quality/model_test_results").read().count() == 12
    # Resuming at the test task reuses the stored raw table and mart; nothing earlier reruns.
    raw_version = VersionedTable(spark, f"{root}/raw/breweries").current_version()
    mart_version = VersionedTable(spark, f"{root}/marts/stats_mart").current_version()
    with pytest.raises(publish.RunFailed) as resumed:
        publish.daily_elt_run(spark, pages, suites, tests, d, t, checks.default_suite_id(suites), root, start_task="test")
    assert VersionedTable(spark, f"{root}/raw/breweries").current_version() == raw_version
    assert VersionedTable(spark, f"{root}/marts/stats_mart").current_version() == mart_version
    assert rows_of_spark(resumed.value.mart) == rows_of_spark(failed.value.mart)


def test_merging_a_load_twice_changes_nothing(spark, odd, tmp_path):
    from brewlake.plans.mart_state import MartState

    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    newest = raw.agg(F.max("ingestion_timestamp")).collect()[0][0]
    state = MartState(spark, str(tmp_path / "state"))
    before = publish.merge_mart_load(state, raw.filter(F.col("ingestion_timestamp") < newest),
                                     newest - dt.timedelta(seconds=1))
    first = rows_of_spark(publish.merge_mart_load(state, raw.filter(F.col("ingestion_timestamp") == newest), newest))
    again = rows_of_spark(publish.merge_mart_load(state, raw.filter(F.col("ingestion_timestamp") == newest), newest))
    assert first == again
    untouched = set(rows_of_spark(before)) & set(first)
    assert untouched, "states whose breweries did not change keep their stored rows"
