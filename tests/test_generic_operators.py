"""The generic operators on tables other than the directory, against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brewlake.operators.aggregates import category_counts, conform_schema, coverage_pct, duplicate_keys, row_count
from brewlake.operators.dedupe import latest_per_key
from tests.compare import assert_same


@pytest.fixture(scope="module")
def con(sf001):
    import duckdb

    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ("orders", "lineitem", "customer"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return c


def test_duplicate_keys_on_lineitem(spark, sf001, con):
    li = spark.read.parquet(f"{sf001}/lineitem.parquet")
    got = duplicate_keys(li, ["l_orderkey", "l_linenumber"], "n")
    assert_same(got, con, "SELECT l_orderkey, l_linenumber, count(*) AS n FROM lineitem GROUP BY ALL HAVING count(*) > 1")


def test_category_counts_and_coverage_on_customer(spark, sf001, con):
    cu = spark.read.parquet(f"{sf001}/customer.parquet")
    segs = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]
    got = cu.groupBy("c_nationkey").agg(
        row_count("n"), *category_counts("c_mktsegment", segs), coverage_pct(F.col("c_acctbal") > 0, "pct_positive")
    )
    counts = ", ".join(f"count(*) FILTER (WHERE c_mktsegment = '{s}') AS {s}" for s in segs)
    sql = (f"SELECT c_nationkey, count(*) AS n, {counts}, "
           "round(100.0::DOUBLE * (count(*) FILTER (WHERE c_acctbal > 0))::DOUBLE / count(*) * 100) / 100 AS pct_positive "
           "FROM customer GROUP BY 1")
    assert_same(got, con, sql)


def test_latest_order_per_customer(spark, sf001, con):
    o = spark.read.parquet(f"{sf001}/orders.parquet")
    got = latest_per_key(o, ["o_custkey"], ["o_orderdate"], ["o_orderkey"])
    sql = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, "
           "o_orderkey ASC) AS rn FROM orders) WHERE rn = 1")
    assert_same(got, con, sql)


def test_conform_schema(spark):
    # Made-up record with a case variant and an extra key.
    df = spark.createDataFrame([(7, "x", 1)], "id int, Name string, extra int")
    out = conform_schema(df, ["id", "name", "city"]).collect()[0]
    assert tuple(out) == ("7", None, None)
