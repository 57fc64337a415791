"""Publishing the layers, the end-to-end daily run, and incremental maintenance of state.

* :func:`publish_layers` builds staging, cleaned and the mart from one raw table, publishes
  the first two as views and stores the mart as a table replaced atomically.
* :func:`daily_elt_run` runs one date end to end: extract, load, transform, test, validate.
* :func:`upsert_current` merges loads, oldest first, into a current-state table by id.
* :func:`merge_mart_load` updates a stored mart after one new load, touching only the
  states whose breweries changed.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.dedupe import latest_per_key
from brewlake.operators.loads import row_fingerprint
from brewlake.operators.quality import SuiteError
from brewlake.plans import checks, ingest, layers, models
from brewlake.plans.mart_state import MartState
from brewlake.schema import LOAD_TIME, RAW_PAYLOAD_COLUMNS, RAW_SCHEMA, TASK_ORDER
from brewlake.session import new_run_path, work_path
from brewlake.sources import feed_pages as fp
from brewlake.sources import snapshots as snap
from brewlake.sources.store import VersionedTable, publish_view
from brewlake.sources.tables import expectation_suites, model_tests, raw_breweries

LOG = logging.getLogger(__name__)
PAYLOAD_NO_ID = [c for c in RAW_PAYLOAD_COLUMNS if c != "id"]


def _key(folder: str) -> str:
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]


# --------------------------------------------------------------------------- publishing

def publish_layers(spark: SparkSession, raw: DataFrame, root: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Build and publish the three layers; return the stored mart read back.

    Staging and cleaned become the session's views ``staging`` and ``cleaned`` over ``raw``, and
    lasting views over ``raw.breweries`` if that table exists. The mart is written completely before
    ``marts.stats_mart`` names it, so a failed build leaves the previous mart readable and unchanged.
    """
    if spark.catalog.tableExists(layers.RAW):
        layers.create_views(spark, root)
    stg, cln, mart = models.build_layers(raw, loaded_at)
    publish_view(spark, stg, "staging")
    publish_view(spark, cln, "cleaned")
    return layers.store_mart(spark, mart, root)


class RunFailed(RuntimeError):
    """A daily run whose checks failed after everything was published and stored."""

    def __init__(self, message: str, mart: DataFrame):
        super().__init__(message)
        self.mart = mart


def daily_elt_run(
    spark: SparkSession,
    pages: DataFrame,
    suites: DataFrame,
    tests: DataFrame,
    run_date: _dt.date,
    load_time: _dt.datetime,
    suite_id: int | None,
    root: str,
    start_task: str = "extract",
) -> DataFrame:
    """One run date end to end; returns the published mart or raises :class:`RunFailed`.

    Stages run in order and a failing stage stops the later ones. Checks never block
    publishing: the mart is published before the tests run, and the run fails only after
    the test and suite results are stored. ``suite_id`` may be None for the default suite; it is
    looked up when the run comes to validating. ``start_task`` resumes an interrupted run: the
    stages before it are not repeated and their stored outputs (snapshot, raw table, mart,
    test results) are used instead.
    """
    if start_task not in TASK_ORDER:
        raise ValueError(f"unknown task {start_task}; expected one of {TASK_ORDER}")
    todo = set(TASK_ORDER[TASK_ORDER.index(start_task):])
    run_id = f"{run_date}@{load_time.isoformat()}"
    raw_table = VersionedTable(spark, f"{root}/raw/breweries")
    if "extract" in todo:
        LOG.info("extract %s", run_date)
        ingest.extract(pages, f"{root}/snapshots", f"{root}/quarantine", run_date=run_date)
    if "load" in todo:
        LOG.info("load %s", run_date)
        payload = snap.read_snapshot(spark, snap.snapshot_path(spark, f"{root}/snapshots", run_date))
        raw = ingest.load_raw(spark, payload, load_time, raw_table, root)
    else:
        raw = raw_table.read(RAW_SCHEMA)
    if "transform" in todo:
        LOG.info("transform")
        mart = publish_layers(spark, raw, root)
    else:
        mart = VersionedTable(spark, f"{root}/marts/stats_mart").read()
    results_root = f"{root}/quality/model_test_results"
    if "test" in todo:
        LOG.info("test")
        results = checks.store_model_test_results(spark, checks.run_model_tests(raw, tests), run_id, results_root)
    else:
        results = checks.results_store(spark, results_root).read([run_id])
    failed_tests = results.filter(F.col("status") == "fail").count()
    LOG.info("validate")
    suite_ok = True
    try:
        chosen = checks.default_suite_id(suites) if suite_id is None else suite_id
        checks.quality_gate(spark, raw, checks.load_suite(suites, chosen), run_id, f"{root}/quality")
    except (checks.ValidationFailed, SuiteError) as failed:
        LOG.warning("%s", failed)
        suite_ok = False
    if failed_tests or not suite_ok:
        raise RunFailed(f"run {run_id}: {failed_tests} model tests failed, suite passed={suite_ok}", mart)
    return mart


# --------------------------------------------------------------------------- current state

CURRENT_COLUMNS = list(RAW_PAYLOAD_COLUMNS) + ["first_seen", "last_seen", "is_active"]
CURRENT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_PAYLOAD_COLUMNS]
    + [T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
       T.StructField("is_active", T.BooleanType())]
)


def merge_current(current: DataFrame | None, load_rows: DataFrame, load_time) -> DataFrame:
    """One merge step: ids of the load are inserted or updated, the others marked inactive."""
    new = latest_per_key(load_rows.filter(F.col("id").isNotNull()), ["id"], [], PAYLOAD_NO_ID)
    new = new.select(*RAW_PAYLOAD_COLUMNS, F.lit(True).alias("_present"))
    t = F.lit(load_time).cast("timestamp")
    if current is None:
        return new.select(*RAW_PAYLOAD_COLUMNS, t.alias("first_seen"), t.alias("last_seen"), F.lit(True).alias("is_active"))
    cur = current.alias("c")
    j = cur.join(new.alias("n"), F.col("c.id") == F.col("n.id"), "full_outer")
    present = F.coalesce(F.col("n._present"), F.lit(False))
    cols = [F.when(present, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in RAW_PAYLOAD_COLUMNS]
    return j.select(
        *cols,
        F.coalesce(F.col("c.first_seen"), t).alias("first_seen"),
        F.when(present, t).otherwise(F.col("c.last_seen")).alias("last_seen"),
        present.alias("is_active"),
    )


def load_fingerprints(raw: DataFrame) -> dict[str, str]:
    """Each load instant, oldest first, with a fingerprint of its rows in any order."""
    rows = raw.groupBy(F.col(LOAD_TIME).alias("load_time")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_fingerprint(RAW_PAYLOAD_COLUMNS)[0].cast("decimal(38,0)")).alias("content")
    )
    return {r["load_time"].isoformat(): f"{r['n']}:{r['content']}" for r in rows.orderBy("load_time").collect()}


def upsert_current(spark: SparkSession, raw: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge every load not yet merged, oldest first, one committed merge per load.

    The table's commit records the merged loads with a fingerprint of their rows, so a stopped
    job resumes at the first unmerged load, and reapplying a merged load changes nothing. If a
    merged load has changed since (late rows, replaced data) or an older one has turned up, all
    loads are merged anew; the old table stays current until the first of these merges commits.
    """
    found = load_fingerprints(raw)
    done = json.loads(table.current_meta() or "{}")
    if list(found.items())[: len(done)] != list(done.items()):
        done = {}
    for at in list(found)[len(done):]:
        load_time = _dt.datetime.fromisoformat(at)
        current = table.read() if done else None
        merged = merge_current(current, raw.filter(F.col(LOAD_TIME) == F.lit(load_time)), load_time)
        done[at] = found[at]
        table.replace(merged.select(*CURRENT_COLUMNS), meta=json.dumps(done))
    if not found:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return table.read().select(*CURRENT_COLUMNS)


# --------------------------------------------------------------------------- incremental mart

def _merge_id(load_time: _dt.datetime) -> int:
    """Merge ids for loads: microseconds since the epoch, so later loads get larger ids."""
    epoch = _dt.datetime(1970, 1, 1, tzinfo=load_time.tzinfo)
    return (load_time - epoch) // _dt.timedelta(microseconds=1)


def merge_mart_load(state: MartState, load_rows: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Update the stored mart for one new load and return it read back.

    Only the states of breweries whose chosen row changes are touched (see
    :class:`~brewlake.plans.mart_state.MartState`); merging the same load again changes
    nothing, and a failed merge leaves the old mart.
    """
    state.merge_batch(load_rows, _merge_id(load_time))
    return state.mart()


# --------------------------------------------------------------------------- jobs

def publish_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Name the raw table, publish the three layers built from it and return the stored mart."""
    root = work_path(spark, "published", _key(folder))
    return publish_layers(spark, layers.name_raw_table(spark, f"{folder}/raw_breweries.parquet", root), root)


def daily_elt_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest good run date end to end; returns the published mart even when checks fail."""
    pages = fp.read_pages(spark, folder)
    d = ingest.latest_good_run_date(pages)
    t = ingest.extract_finished_at(pages, d)
    try:
        return daily_elt_run(spark, pages, expectation_suites(spark, folder), model_tests(spark, folder), d, t,
                             None, work_path(spark, "elt", _key(folder)))
    except RunFailed as failed:
        LOG.warning("%s", failed)
        return failed.mart


def upsert_current_breweries_job(spark: SparkSession, folder: str) -> DataFrame:
    table = VersionedTable(spark, work_path(spark, "current_breweries", _key(folder)))
    return upsert_current(spark, raw_breweries(spark, folder), table)


def incremental_mart_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart of all loads but the newest, then the newest load merged into it."""
    raw = raw_breweries(spark, folder)
    newest = raw.agg(F.max(LOAD_TIME)).collect()[0][0]
    state = MartState(spark, new_run_path(spark, "mart_state"))
    state.merge_batch(raw.filter(F.col(LOAD_TIME) < F.lit(newest)), _merge_id(newest) - 1)
    return merge_mart_load(state, raw.filter(F.col(LOAD_TIME) == F.lit(newest)), newest)


# --------------------------------------------------------------------------- reference SQL

UPSERT_CURRENT_BREWERIES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC,
           {', '.join(f'{c} ASC NULLS LAST' for c in PAYLOAD_NO_ID)}) AS rn,
           min(ingestion_timestamp) OVER (PARTITION BY id) AS first_seen,
           max(ingestion_timestamp) OVER (PARTITION BY id) AS last_seen
           FROM raw_breweries WHERE id IS NOT NULL)
SELECT {', '.join(RAW_PAYLOAD_COLUMNS)}, first_seen, last_seen,
       last_seen = (SELECT max(ingestion_timestamp) FROM raw_breweries) AS is_active
FROM r WHERE rn = 1"""
