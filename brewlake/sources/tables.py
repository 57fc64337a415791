"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan, so callers select and filter
    freely; nothing is read until an action runs.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_breweries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_breweries")


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feeds")


def job_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_runs")


def expectation_suites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "expectation_suites")


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_tests")
