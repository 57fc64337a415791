"""Extract and load: snapshots, the raw table's atomic replace and the partitioned history."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewlake.plans import ingest
from brewlake.schema import RAW_PAYLOAD_COLUMNS, RAW_SCHEMA
from brewlake.sources.store import PartitionedTable, VersionedTable
from tests import feed_reference as ref

T0 = dt.datetime(2025, 1, 2, 3, 4, 5)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_failed_load_keeps_old_table(spark, sf001, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "raw"))
    payload = spark.read.parquet(f"{sf001}/raw_breweries.parquet").select(*RAW_PAYLOAD_COLUMNS).limit(50)
    ingest.load_raw(spark, payload, T0, table)
    before = table.current_version()
    broken = payload.withColumn("id", F.when(F.col("name").isNotNull(), F.raise_error(F.lit("boom"))))
    with pytest.raises(Exception):
        ingest.load_raw(spark, broken, T0, table)
    assert table.current_version() == before
    assert table.read(RAW_SCHEMA).count() == 50


def test_empty_load_gives_empty_table(spark, sf001, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "raw"))
    payload = spark.read.parquet(f"{sf001}/raw_breweries.parquet").select(*RAW_PAYLOAD_COLUMNS).limit(0)
    assert ingest.load_raw(spark, payload, T0, table).count() == 0


def test_history_replaces_only_one_date(spark, sf001, tmp_path):
    h = PartitionedTable(spark, str(tmp_path / "h"), "run_date", ingest.HISTORY_SCHEMA)
    raw = spark.read.parquet(f"{sf001}/raw_breweries.parquet")
    from brewlake.functions.timefn import utc_date

    h.write_all(raw.withColumn("run_date", utc_date(F.col("ingestion_timestamp"))))
    before = {str(r["run_date"]): r["n"] for r in h.read().groupBy("run_date").agg(F.count("*").alias("n")).collect()}
    d = sorted(before)[-1]
    fresh = raw.limit(7).withColumn("ingestion_timestamp", F.lit(T0)).withColumn("run_date", F.lit(d).cast("date"))
    h.replace_partition(d, fresh)
    h.replace_partition(d, fresh)
    after = {str(r["run_date"]): r["n"] for r in h.read().groupBy("run_date").agg(F.count("*").alias("n")).collect()}
    assert after == {**before, d: 7}
    h.replace_partition(d, fresh.limit(0))
    assert d not in {str(r["run_date"]) for r in h.read().select("run_date").distinct().collect()}


def test_pages_vs_raw_matches_python(spark, odd):
    from collections import Counter, defaultdict

    import pyarrow.parquet as pq

    got = {r.run_date: tuple(r)[1:] for r in ingest.pages_vs_raw_reconciliation_job(spark, odd).collect()}
    recs = ref.records(ref.load(odd))
    raw = pq.read_table(f"{odd}/raw_breweries.parquet").to_pylist()
    dates = {p["run_date"] for p in ref.load(odd)}
    snap_rows, raw_rows = Counter(), Counter()
    snap_ids, raw_ids = defaultdict(set), defaultdict(set)
    for f, d, p, pos, e, i in recs:
        snap_rows[d] += 1
        if i is not None:
            snap_ids[d].add(i)
    for r in raw:
        d = r["ingestion_timestamp"].astimezone(dt.timezone.utc).date()
        if d in dates:
            raw_rows[d] += 1
            if r["id"] is not None:
                raw_ids[d].add(r["id"])
    want = {d: (snap_rows[d], len(snap_ids[d]), raw_rows[d], len(raw_ids[d]), len(snap_ids[d] - raw_ids[d]),
                len(raw_ids[d] - snap_ids[d])) for d in dates}
    assert got == want
