"""A hand-worked 12-row fixture through every layer and check.

The rows are made up for this test; each one exercises one rule: recency wins, filters run
before ranking, empty is not NULL, NULL ids form one group, coordinates are checked only for
presence, and the three type checks see raw, lower-cased and trimmed values.
"""

from __future__ import annotations

import datetime as dt

import pytest

from brewlake.operators import quality
from brewlake.plans import checks, models
from brewlake.schema import ACCEPTED_TYPES, RAW_SCHEMA

T1 = dt.datetime(2024, 1, 1, 0, 0, 0)
T2 = dt.datetime(2024, 1, 2, 0, 0, 0)
US = "United States"

# id, name, brewery_type, state_province, country, longitude, latitude, website_url, load
ROWS = [
    ("a", "A old", "micro", "Ohio", US, "-82.5", "40.0", "http://a", T1),
    ("a", "A new", "NANO", "Ohio", US, "-82.5", "40.0", "http://a", T2),
    ("b", "B", " Brewpub ", "Ohio", " UNITED STATES ", "n/a", "41.0", "  ", T1),
    ("c", "C home", "taproom", "Ohio", US, None, None, "http://c", T1),
    ("c", "C moved", "micro", "Cork", "Ireland", "-8.5", "51.9", None, T2),
    ("d", None, "micro", "Utah", US, "-111.9", "40.8", None, T1),
    ("e", "E old", "large", "Utah", US, "-111.9", "40.8", None, T1),
    ("e", "E new", "large", None, US, "-111.9", "40.8", None, T2),
    (None, "N old", "bar", "Utah", US, None, None, None, T1),
    (None, "N new", "closed", "Utah", US, "999", "999", None, T2),
    ("f", "", None, "Utah", US, "-111.9", "", "http://f", T1),
    ("g", "G", "meadery", "Utah", None, None, None, None, T1),
]

TESTS = [
    (101, "raw", "id", "not_null", None), (102, "raw", "name", "not_null", None),
    (103, "staging", "brewery_id", "not_null", None), (104, "staging", "brewery_name", "not_null", None),
    (105, "staging", "brewery_type", "accepted_values", list(ACCEPTED_TYPES)),
    (106, "cleaned", "brewery_id", "not_null", None), (107, "cleaned", "brewery_id", "unique", None),
    (108, "cleaned", "brewery_name", "not_null", None),
    (109, "cleaned", "brewery_type", "accepted_values", list(ACCEPTED_TYPES)),
    (110, "cleaned", "brewery_id", "no_duplicate_keys", None),
    (111, "mart", "state", "not_null", None), (112, "mart", "total_breweries", "not_null", None),
]


@pytest.fixture(scope="module")
def raw(spark):
    full = []
    for i, n, t, sp, c, lon, lat, web, ts in ROWS:
        full.append((i, n, t, None, None, None, "Town", sp, None, c, lon, lat, None, web, "Legacy", None, ts))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_layers(raw):
    stg, cln, mart = models.build_layers(raw)
    assert stg.count() == 11
    got = {(r.brewery_id, r.brewery_name): r.has_coordinates for r in cln.collect()}
    assert got == {("a", "A new"): True, ("b", "B"): False, ("c", "C home"): False,
                   ("e", "E new"): True, (None, "N new"): True, ("f", ""): False}
    m = {r.state: r for r in mart.collect()}
    assert set(m) == {"Ohio", "Utah"}
    o, u = m["Ohio"], m["Utah"]
    assert (o.total_breweries, o.nano_breweries, o.brewpub_breweries, o.micro_breweries) == (3, 1, 1, 0)
    assert (o.pct_with_websites, o.pct_with_coordinates) == (66.67, 33.33)
    assert (u.total_breweries, u.closed_breweries, u.large_breweries) == (2, 1, 0)
    assert (u.pct_with_websites, u.pct_with_coordinates) == (50.0, 50.0)


def test_model_tests(spark, raw):
    tests = spark.createDataFrame(TESTS, "test_id long, relation string, column_name string, test_type string, accepted_values array<string>")
    got = {r.test_id: r.failures for r in checks.run_model_tests(raw, tests).collect()}
    assert got == {101: 2, 102: 1, 103: 2, 104: 0, 105: 2, 106: 1, 107: 0, 108: 0, 109: 0, 110: 0, 111: 0, 112: 0}


def test_suite(raw):
    suite = {"expectation_suite_name": "golden", "expectations": [
        {"expectation_type": quality.NOT_NULL, "kwargs": {"column": "id"}},
        {"expectation_type": quality.NOT_NULL, "kwargs": {"column": "name"}},
        {"expectation_type": quality.ROW_COUNT, "kwargs": {"min_value": 7000, "max_value": 15000}},
        {"expectation_type": quality.IN_SET, "kwargs": {"column": "brewery_type", "value_set": list(ACCEPTED_TYPES)}},
    ]}
    res = {r.check_index: r for r in checks.run_suite(raw, suite).collect()}
    assert [res[i].success for i in range(4)] == [False] * 4
    assert (res[0].unexpected_count, res[1].unexpected_count, res[2].observed_value, res[3].unexpected_count) == (2, 1, 12, 3)
    assert abs(res[3].unexpected_percent - 100 * 3 / 11) < 1e-9
    s = checks.suite_summary(checks.run_suite(raw, suite), suite, "r").collect()[0]
    assert (s.success, s.evaluated_expectations, s.success_percent) == (False, 4, 0.0)
