"""Quality checks against brute-force Python versions, plus failure paths."""

from __future__ import annotations

import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from brewlake.operators import quality
from brewlake.plans import checks, models
from tests.compare import duck

KNOWN = set(quality.KNOWN_EXPECTATIONS)


def _problem(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return None, "not_json"
    exps = doc.get("expectations") if isinstance(doc, dict) else None
    if not isinstance(exps, list):
        return None, "no_expectations"
    if not exps:
        return 0, "no_expectations"
    for e in exps:
        if not isinstance(e, dict) or e.get("expectation_type") not in KNOWN:
            return len(exps), "unknown_type"
    for e in exps:
        kw = e.get("kwargs") or {}
        t = e["expectation_type"]
        if t != quality.ROW_COUNT and kw.get("column") is None:
            return len(exps), "missing_argument"
        if t == quality.ROW_COUNT and kw.get("min_value") is None and kw.get("max_value") is None:
            return len(exps), "missing_argument"
    return len(exps), None


def test_suite_documents_match_python(spark, sf001):
    got = {r["suite_id"]: (r["expectations"], r["problem"], r["valid"]) for r in checks.validate_suite_documents_job(spark, sf001).collect()}
    suites = pq.read_table(f"{sf001}/expectation_suites.parquet").to_pandas()
    for r in suites.itertuples():
        n, p = _problem(r.suite_json)
        assert got[r.suite_id] == (n, p, p is None), r.suite_id


def _brute_suite(raw: pd.DataFrame, suite: dict):
    out = []
    rows = len(raw)
    for i, e in enumerate(suite["expectations"]):
        t, kw = e["expectation_type"], e.get("kwargs") or {}
        if t == quality.ROW_COUNT:
            lo, hi = kw.get("min_value"), kw.get("max_value")
            ok = (lo is None or rows >= lo) and (hi is None or rows <= hi)
            out.append((i, t, None, ok, rows, None, None, rows))
        elif t == quality.NOT_NULL:
            u = int(raw[kw["column"]].isna().sum())
            out.append((i, t, kw["column"], u == 0, rows, u, 100.0 * u / rows if rows else None, None))
        else:
            vals = [v for v in kw["value_set"] if v is not None]
            col = raw[kw["column"]].dropna()
            u = int((~col.isin(vals)).sum())
            out.append((i, t, kw["column"], u == 0, rows, u, 100.0 * u / len(col) if len(col) else None, None))
    return out


def _norm(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("suite_id", [11, 12, 13, 17])
def test_run_suite_matches_pandas(spark, sf001, suite_id):
    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    suite = checks.load_suite(suites, suite_id)
    raw_df = spark.read.parquet(f"{sf001}/raw_breweries.parquet")
    got = [tuple(r) for r in checks.run_suite(raw_df, suite).collect()]
    raw = pq.read_table(f"{sf001}/raw_breweries.parquet").to_pandas()
    assert _norm(got) == _norm(_brute_suite(raw, suite))


@pytest.mark.parametrize("suite_id", [14, 15, 16, 18])
def test_invalid_suite_raises_before_reading(spark, sf001, suite_id):
    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    with pytest.raises(quality.SuiteError):
        checks.load_suite(suites, suite_id)


def test_empty_table_column_checks_pass(spark, sf001):
    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    suite = checks.load_suite(suites, 12)
    empty = spark.read.parquet(f"{sf001}/raw_breweries.parquet").limit(0)
    rows = {r["check_index"]: r for r in checks.run_suite(empty, suite).collect()}
    for r in rows.values():
        if r["check_type"] != quality.ROW_COUNT:
            assert r["success"] and r["unexpected_percent"] is None
        else:
            assert r["observed_value"] == 0


def test_summary_counts(spark, sf001):
    s = checks.suite_summary_job(spark, sf001).collect()[0]
    assert s["evaluated_expectations"] == s["successful_expectations"] + s["unsuccessful_expectations"]
    assert math.isclose(s["success_percent"], 100.0 * s["successful_expectations"] / s["evaluated_expectations"])
    assert s["validation_target"] == "raw_breweries"


def test_gate_writes_report_then_raises(spark, sf001, tmp_path):
    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    raw = spark.read.parquet(f"{sf001}/raw_breweries.parquet")
    root = str(tmp_path / "q")
    with pytest.raises(checks.ValidationFailed):
        checks.quality_gate(spark, raw, checks.load_suite(suites, 12), "run-a", root)
    stored = checks.results_store(spark, f"{root}/suite_results").read()
    assert stored.filter("run_id = 'run-a'").count() == 5
    passing = {"expectation_suite_name": "ok", "expectations": [
        {"expectation_type": quality.NOT_NULL, "kwargs": {"column": "ingestion_timestamp"}}]}
    out = checks.quality_gate(spark, raw, passing, "run-b", root)
    assert out.count() == 1
    # Earlier runs stay; a rerun of a run id replaces only that run.
    checks.quality_gate(spark, raw, passing, "run-b", root)
    stored = checks.results_store(spark, f"{root}/suite_results").read()
    assert stored.filter("run_id = 'run-a'").count() == 5
    assert stored.filter("run_id = 'run-b'").count() == 1


def test_model_tests_match_sql(spark, odd):
    got = {r["test_id"]: r["failures"] for r in checks.run_model_tests(
        spark.read.parquet(f"{odd}/raw_breweries.parquet"), spark.read.parquet(f"{odd}/model_tests.parquet")).collect()}
    con = duck(odd)
    con.execute(f"CREATE TEMP VIEW staging AS {models.STAGING_SQL}")
    con.execute(f"CREATE TEMP VIEW cleaned AS {models.CLEANED_SQL}")
    con.execute(f"CREATE TEMP VIEW mart AS {models.STATS_MART_SQL}")
    con.execute("CREATE TEMP VIEW raw AS SELECT * FROM raw_breweries")
    tests = pq.read_table(f"{odd}/model_tests.parquet").to_pylist()
    for t in tests:
        rel, c = t["relation"], t["column_name"]
        if t["test_type"] == "not_null":
            q = f"SELECT count(*) FROM {rel} WHERE {c} IS NULL"
        elif t["test_type"] == "unique":
            q = f"SELECT count(*) FROM (SELECT {c} FROM {rel} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
        elif t["test_type"] == "no_duplicate_keys":
            q = f"SELECT count(*) FROM (SELECT {c} FROM {rel} GROUP BY 1 HAVING count(*) > 1)"
        else:
            vals = ", ".join("'" + v + "'" for v in t["accepted_values"])
            q = f"SELECT count(DISTINCT {c}) FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})"
        assert got[t["test_id"]] == con.execute(q).fetchone()[0], t
