"""Pages that arrive late or twice, on a made-up feed."""

from __future__ import annotations

import datetime as dt

from brewlake.sources import feed_pages as fp
from brewlake.streaming import ingest

DAY, NEXT = dt.date(2024, 1, 7), dt.date(2024, 1, 8)


def test_late_pages_complete_their_run(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")

    def arrive(*pages):
        spark.createDataFrame(pages, fp.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        ingest.start(spark, source, out, str(tmp_path / "progress"))
        return sorted((r.run_date, r.page, r.id) for r in ingest.read_records(spark, out).collect())

    at = lambda hours: dt.datetime(2024, 1, 7) + dt.timedelta(hours=hours)
    assert arrive((1, 1, DAY, 1, at(0), 500, None), (2, 1, DAY, 3, at(0), 200, "[]")) == []
    assert arrive((3, 1, NEXT, 1, at(24), 200, '[{"id": "b"}]'), (4, 1, NEXT, 2, at(24), 200, "[]")) == [(NEXT, 1, "b")]
    assert arrive((5, 1, DAY, 2, at(30), 200, '[{"id": "y"}]')) == [(NEXT, 1, "b")]
    done = [(DAY, 1, "x"), (DAY, 2, "y"), (NEXT, 1, "b")]
    assert arrive((6, 1, DAY, 1, at(100), 200, '[{"id": "x"}]')) == done
    ingest.land_batch(spark, spark.read.schema(fp.PAGE_SCHEMA).parquet(source).filter("page_id = 6"), 3, out)  # a replay
    assert sorted((r.run_date, r.page, r.id) for r in ingest.read_records(spark, out).collect()) == done
    assert arrive((7, 1, NEXT, 1, at(101), 200, '{"message": "moved"}')) == done[:2]  # the latest fetch counts
