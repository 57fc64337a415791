"""The directory's quality checks: declared model tests and stored expectation suites."""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators import quality
from brewlake.plans import models
from brewlake.plans.layers import name_table
from brewlake.schema import RAW_SCHEMA
from brewlake.session import work_path
from brewlake.sources.store import PartitionedTable, VersionedTable, create_namespace
from brewlake.sources.tables import expectation_suites, model_tests, raw_breweries

TARGET = "raw_breweries"


class ValidationFailed(RuntimeError):
    """The suite failed; raised after its report was stored. ``report`` holds the stored rows."""

    def __init__(self, message: str, report: DataFrame, summary: DataFrame):
        super().__init__(message)
        self.report = report
        self.summary = summary


def layer_relations(raw: DataFrame) -> dict[str, DataFrame]:
    """The four relations the declared tests refer to, built from one raw table."""
    stg, cln, mart = models.build_layers(raw)
    return {"raw": raw, "staging": stg, "cleaned": cln, "mart": mart}


def run_model_tests(raw: DataFrame, tests: DataFrame) -> DataFrame:
    return quality.run_model_tests(layer_relations(raw), tests)


def results_store(spark: SparkSession, root: str) -> PartitionedTable:
    """A results table keyed by run id: earlier runs stay, a rerun replaces its own run."""
    return PartitionedTable(spark, root, "run_id")


def store_model_test_results(spark: SparkSession, results: DataFrame, run_id: str, root: str | None = None) -> DataFrame:
    """Store one run's test results (replacing that run only) and return them read back."""
    store = results_store(spark, root or work_path(spark, "quality", "model_test_results"))
    store.replace_partition(run_id, results.withColumn("run_id", F.lit(run_id)))
    return store.read([run_id]).drop("run_id")


# --------------------------------------------------------------------------- suites

def suite_documents(suites: DataFrame) -> DataFrame:
    """Every stored suite with its validity and first problem."""
    v = quality.validate_suite_documents(suites)
    return v.select("suite_id", "suite_name", "version", "expectations", "valid", "problem")


def default_suite_id(suites: DataFrame) -> int:
    """The newest valid version of the first valid suite name (by suite id)."""
    v = quality.validate_suite_documents(suites).filter("valid")
    first = v.orderBy("suite_id").select("suite_name").limit(1).collect()
    if not first:
        raise quality.SuiteError("no valid expectation suite is stored")
    name = first[0]["suite_name"]
    row = v.filter(F.col("suite_name") == name).orderBy(F.desc("version"), F.desc("suite_id")).limit(1).collect()
    return int(row[0]["suite_id"])


def load_suite(suites: DataFrame, suite_id: int) -> dict:
    """Fetch and validate one suite document; raises :class:`SuiteError` before any data is read."""
    rows = quality.validate_suite_documents(suites.filter(F.col("suite_id") == suite_id)).collect()
    if not rows:
        raise quality.SuiteError(f"no suite with id {suite_id}")
    r = rows[0]
    if not r["valid"]:
        raise quality.SuiteError(f"suite {suite_id} cannot run: {r['problem']}")
    doc = quality.parse_suite(r["suite_json"])
    doc.setdefault("expectation_suite_name", r["suite_name"])
    return doc


def run_suite(raw: DataFrame, suite: dict, rules: Mapping[str, quality.Rule] = quality.RULES) -> DataFrame:
    return quality.evaluate_suite(raw, suite["expectations"], rules=rules)


def suite_summary(results: DataFrame, suite: dict, run_id: str) -> DataFrame:
    return quality.summarise(results, suite["expectation_suite_name"], run_id, TARGET)


def suite_per_load(raw: DataFrame, suite: dict) -> DataFrame:
    """The suite evaluated separately on each load, all loads in one aggregation."""
    out = quality.evaluate_suite(raw, suite["expectations"], by=["ingestion_timestamp"])
    return out.withColumnRenamed("ingestion_timestamp", "load_time")


def quality_gate(spark: SparkSession, raw: DataFrame, suite: dict, run_id: str, root: str | None = None) -> DataFrame:
    """Evaluate once, store the report and summary, then raise if any expectation failed.

    The report carries the run's UTC time as ``run_time`` in storage. It is appended to a results table partitioned by ``run_id`` (a rerun replaces
    only its own run); the summary is computed from the stored rows, so the decision and
    the report cannot disagree. Returns the stored report rows of this run.
    """
    root = root or work_path(spark, "quality")
    report = run_suite(raw, suite).select(
        F.lit(run_id).alias("run_id"), F.lit(TARGET).alias("validation_target"), *quality.RESULT_COLUMNS
    ).withColumn("run_time", F.lit(_dt.datetime.now(_dt.timezone.utc)))
    reports = results_store(spark, f"{root}/suite_results")
    reports.replace_partition(run_id, report)
    stored = reports.read([run_id]).select("run_id", "validation_target", *quality.RESULT_COLUMNS)
    summary = suite_summary(stored, suite, run_id)
    summaries = results_store(spark, f"{root}/suite_summaries")
    summaries.replace_partition(run_id, summary)
    verdict = summaries.read([run_id]).select("success").collect()
    if not verdict or not verdict[0]["success"]:
        raise ValidationFailed(f"expectation suite failed for run {run_id}", stored, summary)
    return stored


#: Rows of the raw table that pass all checks on single rows, and those that fail one or more.
PASSING_ROWS, FAILING_ROWS = "quality.passing_rows", "quality.failing_rows"


def split_failing_rows(spark: SparkSession, raw: DataFrame, suite: dict, root: str,
                       rules: Mapping[str, quality.Rule] = quality.RULES) -> DataFrame:
    """Divide the raw table into clean rows and failing ones; returns the latter, with their ``failed_checks``.

    Every row is judged alone, in one scan, and written once, to one of two folders of a new version. Then
    ``quality.passing_rows`` (the raw columns) and ``quality.failing_rows`` are pointed at them. Repeated rows are kept.
    """
    judged = raw.withColumn("failed_checks", quality.failed_checks(suite["expectations"], rules))
    path = VersionedTable(spark, f"{root}/judged_rows").replace(
        judged.withColumn("failing", F.size("failed_checks") > 0), partition_by=["failing"]
    )
    create_namespace(spark, "quality", f"{root}/catalog/quality.db")
    name_table(spark, PASSING_ROWS, f"{path}/failing=false", RAW_SCHEMA)
    name_table(spark, FAILING_ROWS, f"{path}/failing=true", judged.schema)
    return spark.table(FAILING_ROWS)


# --------------------------------------------------------------------------- jobs

DEFAULT_RUN_ID = "adhoc"


def run_model_tests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 12 declared model tests over raw, staging, cleaned and mart; store and return the results."""
    results = run_model_tests(raw_breweries(spark, folder), model_tests(spark, folder))
    return store_model_test_results(spark, results, DEFAULT_RUN_ID)


def validate_suite_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored suite document with its validity and the first problem found."""
    return suite_documents(expectation_suites(spark, folder))


def _suite(spark: SparkSession, folder: str) -> dict:
    suites = expectation_suites(spark, folder)
    return load_suite(suites, default_suite_id(suites))


def run_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the default stored suite over the raw table: one result row per expectation."""
    return run_suite(raw_breweries(spark, folder), _suite(spark, folder))


#: The suite whose checks decide which raw rows are set aside.
ROW_SUITE_ID = 11


def split_failing_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that fail a check of the directory's row suite, with the checks; all others become a clean table."""
    suite = load_suite(expectation_suites(spark, folder), ROW_SUITE_ID)
    root = work_path(spark, "split_rows", hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12])
    return split_failing_rows(spark, raw_breweries(spark, folder), suite, root)


def suite_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overall verdict and counts of one evaluation of the default suite."""
    suite = _suite(spark, folder)
    return suite_summary(run_suite(raw_breweries(spark, folder), suite), suite, DEFAULT_RUN_ID)


def suite_per_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default suite evaluated separately on every load of the raw history."""
    return suite_per_load(raw_breweries(spark, folder), _suite(spark, folder))


def quality_gate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's stored report for the default suite, under an id of its own; also if the gate failed."""
    run_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    try:
        return quality_gate(spark, raw_breweries(spark, folder), _suite(spark, folder), run_id)
    except ValidationFailed as failed:
        return failed.report


#: Tests of the directory's layers; each returned row is a failure.
DIRECTORY_QUERY_TESTS = {
    "duplicate_ids": "select brewery_id, count(*) from cleaned group by brewery_id having count(*) > 1",
    "pct_range": "select state from mart where pct_with_websites not between 0 and 100",
    "empty_names": "select brewery_id from staging where brewery_name = ''",
    "broken": "select no_such_column from raw",
}


def run_query_tests(relations: Mapping[str, DataFrame], tests: Mapping[str, str]) -> DataFrame:
    """Run test queries given as text; every row that a query returns is a failure.

    The relations become temporary views of their session under their names. Returns ``test_name``,
    ``failures`` and ``status``: pass, fail, or error with NULL failures if a query cannot run. An
    error does not stop the other tests.
    """
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)
    spark = next(iter(relations.values())).sparkSession
    rows = []
    for name, query in tests.items():
        try:
            found = spark.sql(query)
            # Counting alone would skip the columns, and with them their errors.
            found = found.toDF(*(f"c{i}" for i in range(len(found.columns))))
            failures = found.agg(F.count("*"), F.max(F.length(F.to_json(F.struct("*"))))).first()[0]
            rows.append((name, failures, "fail" if failures else "pass"))
        except PySparkException:
            rows.append((name, None, "error"))
    return spark.createDataFrame(rows, "test_name string, failures long, status string")


def run_query_tests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The directory's query tests over raw, staging, cleaned and mart, in a session of their own."""
    return run_query_tests(layer_relations(raw_breweries(spark.newSession(), folder)), DIRECTORY_QUERY_TESTS)


# --------------------------------------------------------------------------- checks of one's own

def _length_outside(kw: Mapping[str, Any]) -> Column:
    length = F.length(F.col(kw["column"]))
    return (length < F.lit(kw["min_value"])) | (length > F.lit(kw["max_value"]))


def _repeated_rows(df: DataFrame, kw: Mapping[str, Any], by: Sequence[str]) -> DataFrame:
    """All rows that share their values in ``column_list`` with another; the first must not be NULL."""
    columns = kw["column_list"]
    groups = df.filter(F.col(columns[0]).isNotNull()).groupBy(*dict.fromkeys([*by, *columns])).agg(F.count("*").alias("n"))
    return groups.filter("n > 1").groupBy(*by).agg(F.sum("n").alias("unexpected_count"))


#: Rules for the directory's own expectation types, besides the built-in ones.
DIRECTORY_RULES = quality.RULES | {
    "expect_column_value_lengths_to_be_between": quality.RowRule(_length_outside),
    "expect_compound_columns_to_be_unique": quality.GroupRule(_repeated_rows),
}

#: Ids are there and unique within a load, and postal codes have a plausible length.
DIRECTORY_SUITE = {"expectations": [
    {"expectation_type": quality.NOT_NULL, "kwargs": {"column": "id"}},
    {"expectation_type": "expect_column_value_lengths_to_be_between", "kwargs": {"column": "postal_code", "min_value": 5, "max_value": 10}},
    {"expectation_type": "expect_compound_columns_to_be_unique", "kwargs": {"column_list": ["id", "ingestion_timestamp"]}},
]}


def run_custom_expectations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The directory's own suite over every raw row, with rules that this module adds."""
    return run_suite(raw_breweries(spark, folder), DIRECTORY_SUITE, DIRECTORY_RULES)
