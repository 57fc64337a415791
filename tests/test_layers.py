"""Named tables and views, read from another session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brewlake.plans import layers, models
from brewlake.schema import LOAD_TIME, RAW_COLUMNS
from tests.compare import rows_of_spark


def without_build_time(df):
    return rows_of_spark(df.drop("loaded_at"))


def test_layers_outlast_their_session(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    staging = models.staging_model(raw)
    assert layers.cleaned_view_job(spark, odd).columns == models.cleaned_model(staging).columns
    layers.stats_mart_table_job(spark, odd)
    later = spark.newSession()
    assert rows_of_spark(later.table("raw.breweries")) == rows_of_spark(raw)
    assert without_build_time(later.table("staging.staging")) == without_build_time(staging)
    assert without_build_time(later.table("intermediate.cleaned")) == without_build_time(models.cleaned_model(staging))
    assert rows_of_spark(later.table("marts.stats_mart")) == rows_of_spark(models.stats_mart(models.cleaned_model(staging)))
    required = {r.col_name: r for r in later.sql("DESCRIBE TABLE raw.breweries").collect()}
    assert list(required)[: len(RAW_COLUMNS)] == list(RAW_COLUMNS)


def test_views_follow_the_raw_table_and_the_mart_does_not(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    root = str(tmp_path)
    layers.stats_mart_table_job(spark, odd)
    layers.create_views(spark, root)
    assert not any(r.is_stale for r in layers.stale_states(spark.newSession()).collect())
    raw.filter(F.col("state_province") == "Ohio").limit(40).write.parquet(f"{root}/few")
    kept = layers.name_raw_table(spark, f"{root}/few", root)
    now = {r.state: r for r in layers.stale_states(spark.newSession()).collect()}
    assert kept.count() == 40 and len(now) > 5 and all(r.is_stale for r in now.values())
    assert all((r.current_breweries > 0) == (s == "Ohio") and r.mart_breweries > 0 for s, r in now.items())


def test_failed_build_keeps_the_stored_mart(spark, odd, tmp_path):
    mart = rows_of_spark(layers.stats_mart_table_job(spark, odd))
    bad = spark.table("marts.stats_mart").withColumn("state", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception, match="boom"):
        layers.store_mart(spark, bad, str(tmp_path))
    assert rows_of_spark(spark.newSession().table("marts.stats_mart")) == mart


def test_load_needs_its_instant(spark, tmp_path):
    from brewlake.plans import ingest
    from brewlake.sources.store import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "raw"))
    one = spark.range(1).select(*(F.lit("x").alias(c) for c in RAW_COLUMNS if c != LOAD_TIME))
    import datetime as dt

    ingest.load_raw(spark, one, dt.datetime(2024, 1, 7), table, str(tmp_path))
    assert spark.newSession().table("raw.breweries").count() == 1
    with pytest.raises(Exception):
        ingest.load_raw(spark, one, None, table, str(tmp_path))
    assert spark.newSession().table("raw.breweries").count() == 1
