"""Properties: the newest-row pick ignores partitioning and is idempotent; shares stay in range.

Plan shapes: a suite of any size reads the table once; the layers use no Python UDF.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewlake.operators import quality
from brewlake.operators.dedupe import latest_per_key
from brewlake.plans import checks, models

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.integers(min_value=0, max_value=3),
        st.sampled_from(["x", "y", "", None]),
        st.sampled_from(["micro", " Nano ", None]),
    ),
    min_size=1, max_size=30,
)


def _df(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, base + dt.timedelta(days=d), v, t) for k, d, v, t in rows]
    return spark.createDataFrame(data, "k string, ts timestamp, v string, t string")


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_dedupe_ignores_partitioning_and_is_idempotent(spark, rows, parts):
    df = _df(spark, rows)
    once = latest_per_key(df, ["k"], ["ts"])
    spread = latest_per_key(df.repartition(parts), ["k"], ["ts"])
    twice = latest_per_key(once, ["k"], ["ts"])
    def norm(d):
        return sorted(map(tuple, d.collect()), key=repr)

    assert norm(once) == norm(spread) == norm(twice)
    assert once.count() == len({r[0] for r in rows})


def test_mart_shares_in_range_and_types_bounded(spark, odd):
    mart = models.stats_mart_job(spark, odd)
    types = [c for c in mart.columns if c.endswith("_breweries") and c != "total_breweries"]
    bad = mart.filter(
        (F.col("pct_with_websites") < 0) | (F.col("pct_with_websites") > 100)
        | (F.col("pct_with_coordinates") < 0) | (F.col("pct_with_coordinates") > 100)
        | (sum(F.col(c) for c in types) > F.col("total_breweries"))
    )
    assert bad.count() == 0


def test_suite_reads_table_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_breweries.parquet")
    suite = {"expectations": [{"expectation_type": quality.NOT_NULL, "kwargs": {"column": c}} for c in ("id", "name", "city")]
             + [{"expectation_type": quality.ROW_COUNT, "kwargs": {"min_value": 1}}]}
    plan = checks.run_suite(raw, suite)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_layers_use_no_python(spark, sf001):
    plan = models.stats_mart_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
