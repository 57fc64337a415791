"""Guarded publishing: readers get a run date's load only once it has passed its checks."""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.plans import models
from brewlake.plans.ingest import HISTORY_SCHEMA
from brewlake.plans.layers import RAW, name_raw_table
from brewlake.plans.publish import publish_layers
from brewlake.schema import LOAD_TIME
from brewlake.session import ensure_checkpoint_dir, work_path
from brewlake.sources import feed_pages as fp
from brewlake.sources import snapshots as snap
from brewlake.sources.store import PartitionedTable

REPORT = "run_date date, candidate_rows long, null_ids long, passed boolean, served_run_date date, served_breweries long"


@dataclass(frozen=True)
class Limits:
    """What a load must keep to be published; one without rows never is."""

    #: Rows with a NULL id, as a percentage of the load's rows.
    most_null_ids: int = 1
    #: Rows as a percentage of those of the load served before it.
    least_rows: int = 90

    def allow(self, rows: int, null_ids: int, served_rows: int) -> bool:
        return rows > 0 and 100 * null_ids <= self.most_null_ids * rows and 100 * rows >= self.least_rows * served_rows


def stage_candidates(pages: DataFrame, candidates: PartitionedTable) -> list[_dt.date]:
    """Write each run date's load, where no reader looks; returns all run dates, oldest first.

    A load holds the records of the date's good feed runs, stamped with the date's last fetch. A date
    without any has no partition.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    finished = pages.groupBy("run_date").agg(F.max("fetched_at").alias(LOAD_TIME))
    eff = fp.classified_effective(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = sorted(r["run_date"] for r in finished.select("run_date").collect())
        found = snap.conform(fp.records_from(eff, fp.run_status(eff).checkpoint()), keep=["run_date"])
        candidates.write_all(found.join(finished, "run_date"), replace=[str(d) for d in dates])
    finally:
        eff.unpersist()
    return dates


def measure(loads: DataFrame) -> dict[_dt.date, tuple[int, int, int]]:
    """Rows, NULL ids and breweries of the cleaned layer for each run date's load, taken alone."""
    rows = loads.groupBy("run_date").agg(F.count("*").alias("rows"), F.count_if(F.col("id").isNull()).alias("null_ids"))
    # The cleaned layer keeps one row per id, and one for all rows without an id.
    staged = models.us_rows(loads.filter("name is not null"))
    cleaned = staged.groupBy("run_date", "id").agg(F.lit(1)).groupBy("run_date").agg(F.count("*").alias("breweries"))
    both = rows.join(cleaned, "run_date", "left").fillna(0, ["breweries"])
    return {r["run_date"]: (r["rows"], r["null_ids"], r["breweries"]) for r in both.collect()}


def guarded_publish(spark: SparkSession, pages: DataFrame, root: str, limits: Limits = Limits()) -> DataFrame:
    """Judge each run date's load, oldest first, and serve the newest that passes.

    A load is compared with the last one that passed before it. If it fails, that one stays in force.
    Serving a load means to point ``raw.breweries`` at its files, which are complete and checked by then, and to
    rebuild the layers. With several new dates this happens once, for the newest that passed, so readers
    are never taken back to an older load, also when the job runs again. If none passed, nothing changes.

    Returns one row per run date: the load's rows and NULL ids, the verdict, and the date and number of
    cleaned breweries of the load in force after it (NULL and 0 if none).
    """
    candidates = PartitionedTable(spark, f"{root}/candidates", "run_date", HISTORY_SCHEMA)
    dates = stage_candidates(pages, candidates)
    measured = measure(candidates.read([str(d) for d in dates]))
    report, served, served_rows, breweries = [], None, 0, 0
    for date in dates:
        rows, null_ids, cleaned = measured.get(date, (0, 0, 0))
        passed = limits.allow(rows, null_ids, served_rows)
        if passed:
            served, served_rows, breweries = date, rows, cleaned
        report.append((date, rows, null_ids, passed, served, breweries))
    if served is not None:
        name_raw_table(spark, candidates.partition_path(str(served)), root)
        publish_layers(spark, spark.table(RAW), root)
    return spark.createDataFrame(report, REPORT)


def guarded_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the load of every run date of the stored page responses and serve the newest good one."""
    root = work_path(spark, "guarded", hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12])
    return guarded_publish(spark, fp.read_pages(spark, folder), root)
