"""Raw-history reports against their reference SQL."""

from __future__ import annotations

import pytest

from brewlake.plans import history as h
from tests.compare import assert_same, duck

CASES = [
    (h.duplicate_ids_per_load_job, h.DUPLICATE_IDS_PER_LOAD_SQL),
    (h.row_count_per_load_job, h.ROW_COUNT_PER_LOAD_SQL),
    (h.load_volume_anomalies_job, h.LOAD_VOLUME_ANOMALIES_SQL),
    (h.load_diff_job, h.LOAD_DIFF_SQL),
    (h.changed_fields_per_load_job, h.CHANGED_FIELDS_PER_LOAD_SQL),
    (h.first_last_seen_job, h.FIRST_LAST_SEEN_SQL),
    (h.brewery_churn_by_state_job, h.BREWERY_CHURN_BY_STATE_SQL),
    (h.brewery_scd2_history_job, h.BREWERY_SCD2_HISTORY_SQL),
    (h.type_transitions_job, h.TYPE_TRANSITIONS_SQL),
    (h.latest_per_brewery_job, h.LATEST_PER_BREWERY_SQL),
    (h.mart_per_load_job, h.MART_PER_LOAD_SQL),
    (h.mart_trend_by_state_job, h.MART_TREND_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_report(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
