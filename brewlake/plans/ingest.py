"""Extract and load: feed pages to dated snapshots, snapshots to the raw table and its history."""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.timefn import utc_date
from brewlake.plans.layers import name_raw_table
from brewlake.schema import LOAD_TIME, RAW_COLUMNS, RAW_SCHEMA
from brewlake.session import ensure_checkpoint_dir, new_run_path, work_path
from brewlake.sources import feed_pages as fp
from brewlake.sources import snapshots as snap
from brewlake.sources.store import PartitionedTable, VersionedTable, enforce_nullability
from brewlake.sources.tables import feeds, raw_breweries

LOG = logging.getLogger(__name__)

HISTORY_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("run_date", T.DateType(), False)])


def _folder_key(folder: str) -> str:
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("feed_id", T.LongType()),
    T.StructField("run_date", T.DateType()), T.StructField("page", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("reason", T.StringType()),
])


def quarantine_store(spark: SparkSession, root: str) -> PartitionedTable:
    """The quarantine table: bad pages of every run date, replaced per run date."""
    return PartitionedTable(spark, root, "run_date", QUARANTINE_SCHEMA)


def extract(pages: DataFrame, snapshot_root: str, quarantine_root: str, run_date: _dt.date | None = None) -> DataFrame:
    """Quarantine bad runs, then land the records of good runs (one folder per run date).

    Bad runs are decided before anything is written, and only good runs' records are landed.
    Returns the landed records (of ``run_date`` only when given).
    """
    if run_date is not None:
        pages = pages.filter(F.col("run_date") == F.lit(run_date))
    ensure_checkpoint_dir(pages.sparkSession)
    # Pages are parsed once: the classified effective pages are kept while both the
    # quarantine and the records are derived, and the small run verdicts are materialised.
    eff = fp.classified_effective(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = fp.run_status(eff).checkpoint()
        dates = status.groupBy("run_date").agg(F.max("good").alias("good")).collect()
        processed = [str(r["run_date"]) for r in dates]
        quarantine_store(pages.sparkSession, quarantine_root).write_all(fp.quarantine_from(eff, status), replace=processed)
        recs = fp.records_from(eff, status).checkpoint()
    finally:
        eff.unpersist()
    snap.land_snapshots(recs, snapshot_root, processed=processed, good=[str(r["run_date"]) for r in dates if r["good"]])
    return recs


def load_raw(spark: SparkSession, payload: DataFrame, load_time: _dt.datetime, table: VersionedTable,
             root: str | None = None) -> DataFrame:
    """Replace the raw table with one load: stamped rows, fixed schema, required load instant.

    The new version is written completely before it becomes current, so a failed load keeps
    the previous table. It is then read as ``raw.breweries``; the name's namespace is created
    below ``root`` (by default the warehouse) if absent. The row count is gathered while writing and logged.
    """
    rows = enforce_nullability(snap.stamp(payload, load_time), RAW_SCHEMA)
    obs = Observation("raw_load")
    rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    name_raw_table(spark, table.replace(rows), root or work_path(spark))
    LOG.info("loaded %s rows into the raw table at %s", obs.get.get("rows", 0), table.root)
    return table.read(RAW_SCHEMA)


REBUILT_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("feed_id", T.LongType()),
    T.StructField("source_run_date", T.DateType()), T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()), *RAW_SCHEMA.fields,
])


def rebuild_history(pages: DataFrame, table: VersionedTable) -> DataFrame:
    """Rebuild the raw history: for each run date the complete directory as known on that day.

    A feed whose run is bad or absent keeps the records of its last good run; a good run without
    records clears them. Rows carry the run they come from (``source_run_date``) and, as load instant,
    the start of their run date. The table is replaced as a whole once all is written.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    eff = fp.classified_effective(pages).select(*fp.PAGE_KEY, "is_empty", "reason", "elements")
    eff = eff.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = fp.run_status(eff).checkpoint()
        found = snap.conform(fp.records_from(eff, status), keep=["feed_id", "run_date", "page", "pos"])
        found = found.withColumnRenamed("run_date", "source_run_date")
        rows = found.join(fp.runs_in_force(status), ["feed_id", "source_run_date"])
        table.replace(enforce_nullability(rows.withColumn(LOAD_TIME, F.to_timestamp("run_date")), REBUILT_SCHEMA))
    finally:
        eff.unpersist()
    return table.read(REBUILT_SCHEMA)


def latest_good_run_date(pages: DataFrame) -> _dt.date | None:
    """The newest run date with at least one good feed run."""
    status = fp.run_status(fp.classify(fp.effective_pages(pages)))
    row = status.filter("good").agg(F.max("run_date").alias("d")).collect()
    return row[0]["d"] if row else None


def extract_finished_at(pages: DataFrame, run_date: _dt.date) -> _dt.datetime:
    """The last fetch of a run date: the instant its extract finished."""
    return pages.filter(F.col("run_date") == F.lit(run_date)).agg(F.max("fetched_at")).collect()[0][0]


# --------------------------------------------------------------------------- reports

def pages_vs_raw(recs: DataFrame, pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per run date: records delivered by good runs against raw rows stamped that UTC day.

    Both sides are first counted per ``(run_date, id)``; one full outer join of those small
    tables then yields all six measures.
    """
    dates = pages.select("run_date").distinct()
    raw_d = raw.select(utc_date(F.col(LOAD_TIME)).alias("run_date"), "id").join(dates, "run_date", "left_semi")
    s = recs.groupBy("run_date", "id").agg(F.count(F.lit(1)).alias("s"))
    r = raw_d.groupBy("run_date", "id").agg(F.count(F.lit(1)).alias("r"))
    both = s.join(r, s["run_date"].eqNullSafe(r["run_date"]) & s["id"].eqNullSafe(r["id"]), "full_outer").select(
        F.coalesce(s["run_date"], r["run_date"]).alias("run_date"), F.coalesce(s["id"], r["id"]).alias("id"), "s", "r"
    )
    has_id = F.col("id").isNotNull()
    agg = both.groupBy("run_date").agg(
        F.sum("s").alias("snapshot_records"),
        F.count_if(has_id & F.col("s").isNotNull()).alias("snapshot_ids"),
        F.sum("r").alias("raw_rows"),
        F.count_if(has_id & F.col("r").isNotNull()).alias("raw_ids"),
        F.count_if(has_id & F.col("s").isNotNull() & F.col("r").isNull()).alias("ids_only_in_snapshot"),
        F.count_if(has_id & F.col("r").isNotNull() & F.col("s").isNull()).alias("ids_only_in_raw"),
    )
    out = dates.join(agg, "run_date", "left")
    cols = ["snapshot_records", "snapshot_ids", "raw_rows", "raw_ids", "ids_only_in_snapshot", "ids_only_in_raw"]
    return out.select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


# --------------------------------------------------------------------------- jobs

def ingest_feed_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every good feed run's records, one snapshot folder per run date; return the records."""
    base = work_path(spark, "landing", _folder_key(folder))
    return extract(fp.read_pages(spark, folder), f"{base}/snapshots", f"{base}/quarantine")


def quarantine_bad_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages that fail their runs to the quarantine table and return it."""
    pages = fp.read_pages(spark, folder)
    store = quarantine_store(spark, work_path(spark, "quarantine", _folder_key(folder)))
    dates = [str(r["run_date"]) for r in pages.select("run_date").distinct().collect()]
    store.write_all(fp.quarantine(pages), replace=dates)
    return store.read()


def _land_and_read(spark: SparkSession, folder: str):
    pages = fp.read_pages(spark, folder)
    d = latest_good_run_date(pages)
    if d is None:
        raise FileNotFoundError("no run date has a good feed run")
    t = extract_finished_at(pages, d)
    base = work_path(spark, "landing", _folder_key(folder))
    extract(pages, f"{base}/snapshots", f"{base}/quarantine", run_date=d)
    payload = snap.read_snapshot(spark, snap.snapshot_path(spark, f"{base}/snapshots", d))
    return pages, d, t, payload


def load_raw_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest good run date's snapshot as the raw table, stamped at its extract's end."""
    _, _, t, payload = _land_and_read(spark, folder)
    table = VersionedTable(spark, work_path(spark, "raw", _folder_key(folder), "breweries"))
    return load_raw(spark, payload, t, table)


def raw_history_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start a history from the raw table, then replace the newest good run date with its fresh load."""
    _, d, t, payload = _land_and_read(spark, folder)
    history = PartitionedTable(spark, new_run_path(spark, "raw_history"), "run_date", HISTORY_SCHEMA)
    existing = raw_breweries(spark, folder)
    history.write_all(existing.select(*RAW_COLUMNS, utc_date(F.col(LOAD_TIME)).alias("run_date")))
    fresh = snap.stamp(payload, t).withColumn("run_date", F.lit(d).cast("date"))
    history.replace_partition(str(d), fresh)
    return history.read()


def rebuild_raw_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw history of every run date, rebuilt from all stored page responses."""
    table = VersionedTable(spark, work_path(spark, "rebuilt_history", _folder_key(folder)))
    return rebuild_history(fp.read_pages(spark, folder), table)


def feed_run_page_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed run: requests, retried pages, end page, records, short pages, verdict and fetch span."""
    return fp.run_page_stats(fp.read_pages(spark, folder), feeds(spark, folder))


def pages_after_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches numbered above their run's first empty page, with the elements each held."""
    return fp.pages_after_empty(fp.read_pages(spark, folder))


def retried_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page numbers fetched more than once in a run, with attempts, failures and the final outcome."""
    return fp.retried_pages(fp.read_pages(spark, folder))


def unknown_keys_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys outside the 16 payload keys, per run date: records, JSON nulls and feeds."""
    return fp.unknown_keys(fp.read_pages(spark, folder))


def non_string_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payload fields delivered as numbers, booleans, arrays or objects instead of strings."""
    return fp.non_string_values(fp.read_pages(spark, folder))


def case_variant_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that match a payload key only after lower-casing, and the values the load loses."""
    return fp.case_variant_keys(fp.read_pages(spark, folder))


def snapshot_record_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: good runs, records, distinct ids, NULL ids and ids repeated in the snapshot."""
    return fp.snapshot_counts(fp.records(fp.read_pages(spark, folder)))


def record_key_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date and payload key: records carrying the key, with a non-null value, and the share."""
    return fp.key_coverage(fp.records(fp.read_pages(spark, folder)))


def snapshot_drift_by_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and run date: record counts and key coverage against the feed's previous good run."""
    return fp.coverage_drift(fp.read_pages(spark, folder))


def pages_vs_raw_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: records delivered by good runs against raw rows stamped that UTC day."""
    pages = fp.read_pages(spark, folder)
    return pages_vs_raw(fp.records(pages), pages, raw_breweries(spark, folder))
