"""Cleaned-directory reports against their reference SQL, and the sample's properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brewlake.plans import directory as d
from tests.compare import assert_same, duck

CASES = [
    (d.stats_mart_by_country_job, d.STATS_MART_BY_COUNTRY_SQL),
    (d.top_states_by_total_job, d.TOP_STATES_BY_TOTAL_SQL),
    (d.type_share_by_state_job, d.TYPE_SHARE_BY_STATE_SQL),
    (d.city_counts_job, d.CITY_COUNTS_SQL),
    (d.geo_grid_density_job, d.GEO_GRID_DENSITY_SQL),
    (d.name_token_counts_job, d.NAME_TOKEN_COUNTS_SQL),
    (d.postal_code_issues_job, d.POSTAL_CODE_ISSUES_SQL),
    (d.out_of_range_coordinates_job, d.OUT_OF_RANGE_COORDINATES_SQL),
    (d.empty_vs_null_report_job, d.EMPTY_VS_NULL_REPORT_SQL),
    (d.address_completeness_by_state_job, d.ADDRESS_COMPLETENESS_BY_STATE_SQL),
    (d.website_host_counts_job, d.WEBSITE_HOST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_directory_report(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_qa_sample_sizes_and_repeatability(spark, odd):
    cleaned = d._cleaned(spark, odd)
    sample = d.qa_sample_per_state(cleaned, k=3, seed=5)
    a = sorted(map(tuple, sample.collect()))
    assert a == sorted(map(tuple, d.qa_sample_per_state(cleaned, k=3, seed=5).collect()))
    sizes = {r["state"]: r["n"] for r in sample.groupBy("state").agg(F.count("*").alias("n")).collect()}
    avail = {
        r["state_province"]: r["n"]
        for r in cleaned.filter("brewery_id is not null and state_province is not null")
        .groupBy("state_province").agg(F.count("*").alias("n")).collect()
    }
    assert sizes == {s: min(3, n) for s, n in avail.items()}
    other = sorted(map(tuple, d.qa_sample_per_state(cleaned, k=3, seed=6).collect()))
    assert other != a
