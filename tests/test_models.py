"""The three layers against their reference SQL, and plan-shape checks."""

from __future__ import annotations

from brewlake.plans import models
from brewlake.schema import CLEANED_COLUMNS, MART_COLUMNS, STAGING_COLUMNS
from tests.compare import assert_same, duck


def test_staging_matches_sql(spark, sf001):
    df = models.staging_model_job(spark, sf001)
    assert tuple(df.columns) == STAGING_COLUMNS
    cols = [c for c in STAGING_COLUMNS if c != "loaded_at"]
    assert_same(df, duck(sf001), models.STAGING_SQL, cols)
    assert df.select("loaded_at").distinct().count() == 1


def test_cleaned_matches_sql(spark, sf001):
    df = models.cleaned_model_job(spark, sf001)
    assert tuple(df.columns) == CLEANED_COLUMNS
    cols = [c for c in CLEANED_COLUMNS if c != "loaded_at"]
    assert_same(df, duck(sf001), models.CLEANED_SQL, cols)


def test_mart_matches_sql(spark, sf001):
    df = models.stats_mart_job(spark, sf001)
    assert tuple(df.columns) == MART_COLUMNS
    assert_same(df, duck(sf001), models.STATS_MART_SQL)


def test_mart_on_odd_rows(spark, odd):
    assert_same(models.stats_mart_job(spark, odd), duck(odd), models.STATS_MART_SQL)


def test_mart_plan_has_two_exchanges_and_group_limit(spark, sf001):
    df = models.stats_mart_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_mart_scan_reads_only_needed_columns(spark, sf001):
    plan = models.stats_mart_job(spark, sf001)._jdf.queryExecution().sparkPlan()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    names = set()
    for scan in scans:
        fields = scan.requiredSchema().fieldNames()
        names |= {fields[i] for i in range(len(fields))}
    assert names == {"id", "name", "brewery_type", "state_province", "country", "longitude", "latitude",
                     "website_url", "ingestion_timestamp"}


def test_pruned_mart_equals_full_cleaned_mart(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    full = models.stats_mart(models.cleaned_model(models.staging_model(raw)))
    from tests.compare import rows_of_spark

    assert rows_of_spark(models.stats_mart_job(spark, odd)) == rows_of_spark(full)


def test_reference_sql_breaks_ties_in_the_same_order():
    from brewlake.plans import sqltext

    assert [c.strip() for c in sqltext._TIE.split(",")] == models.TIE_BREAK
    assert models.TIE_BREAK[: len(models.MART_TIE_BREAK)] == models.MART_TIE_BREAK
    assert models.TIE_BREAK[: len(models.COUNTRY_MART_TIE_BREAK)] == models.COUNTRY_MART_TIE_BREAK
