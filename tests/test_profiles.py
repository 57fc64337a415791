"""Profiles of the raw table and the layers against their reference SQL."""

from __future__ import annotations

import pytest

from brewlake.plans import profiles as p
from tests.compare import assert_same, duck

CASES = [
    (p.null_profile_job, p.NULL_PROFILE_SQL),
    (p.column_profile_job, p.COLUMN_PROFILE_SQL),
    (p.country_spellings_job, p.COUNTRY_SPELLINGS_SQL),
    (p.coordinate_parse_failures_job, p.COORDINATE_PARSE_FAILURES_SQL),
    (p.deprecated_state_mismatch_job, p.DEPRECATED_STATE_MISMATCH_SQL),
    (p.phone_format_profile_job, p.PHONE_FORMAT_PROFILE_SQL),
    (p.type_violations_per_layer_job, p.TYPE_VIOLATIONS_PER_LAYER_SQL),
    (p.layer_row_counts_job, p.LAYER_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
