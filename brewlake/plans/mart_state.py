"""Incremental state of the state mart: chosen rows per brewery and additive state counts.

The state has two parts, committed together with the id of the last merged batch:

* the *chosen* staging row of every brewery id (its newest US row, ties broken as in the
  batch build), stored in hash buckets of the id, so a merge rewrites only the buckets of
  the ids it touches;
* the mart's *counts* per state (rows, ten type counts, rows with a website, rows with
  coordinates). Counts are additive: a merge subtracts the contribution of every chosen
  row it replaces and adds the new winner's, so no state is rebuilt from all of its rows,
  states left with no brewery drop out, and every other state's row stays as stored.
  Percentages are derived from the counts when the mart is read.

A new row replaces an id's chosen row only if it wins the ordering the batch build uses,
so a late row from an older load never overrides a newer one. A merge whose id is not
above the last committed one is skipped, so replays and reruns change nothing, and a
failed merge leaves the previous state current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.numeric import pct
from brewlake.functions.text import is_non_blank
from brewlake.operators.dedupe import latest_per_key
from brewlake.plans import models
from brewlake.schema import MART_COLUMNS, MART_TYPES, RAW_SCHEMA, STAGING_COLUMNS
from brewlake.session import ensure_checkpoint_dir
from brewlake.sources.store import CommitLog

TS = "ingestion_timestamp"
COUNT_COLUMNS = ["total_breweries"] + [f"{t}_breweries" for t in MART_TYPES] + ["with_website", "with_coordinates"]


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("brewery_id"), F.lit(buckets)).cast("int")


def contributions(chosen: DataFrame, sign: int) -> DataFrame:
    """Each chosen row's contribution (``sign`` = +1 or -1) to its state's mart counts."""
    c = models.standardise(chosen).filter(F.col("state_province").isNotNull())
    s = F.lit(sign).cast("long")

    def one(cond: Column) -> Column:
        return F.when(cond, s).otherwise(F.lit(0).cast("long"))

    return c.select(
        F.col("state_province").alias("state"),
        s.alias("total_breweries"),
        *[one(F.col("brewery_type") == t).alias(f"{t}_breweries") for t in MART_TYPES],
        one(is_non_blank("website_url")).alias("with_website"),
        one(F.col("has_coordinates")).alias("with_coordinates"),
    )


def mart_from_counts(counts: DataFrame) -> DataFrame:
    """The mart's columns from stored counts (percentages rounded as in the batch mart)."""
    return counts.select(
        "state", *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS[:-2]],
        pct(F.col("with_website"), F.col("total_breweries")).alias("pct_with_websites"),
        pct(F.col("with_coordinates"), F.col("total_breweries")).alias("pct_with_coordinates"),
    ).select(*MART_COLUMNS)


class MartState:
    """Bucketed chosen rows plus mart counts, committed together with the last merge id."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.log = CommitLog(spark, f"{self.root}/_commits")
        self._staging_schema = models.staging_model(spark.createDataFrame([], RAW_SCHEMA)).schema

    def _state(self) -> dict:
        return self.log.latest() or {"chosen": {}, "counts": None, "batch": -1}

    def last_batch(self) -> int:
        return int(self._state()["batch"])

    def chosen(self, buckets: list[int] | None = None) -> DataFrame:
        parts = self._state()["chosen"]
        keep = [f"{self.root}/{p}" for b, p in sorted(parts.items()) if buckets is None or int(b) in buckets]
        if not keep:
            return self.spark.createDataFrame([], self._staging_schema)
        return self.spark.read.schema(self._staging_schema).parquet(*keep)

    def counts(self) -> DataFrame:
        path = self._state()["counts"]
        if path is None:
            empty = self.spark.createDataFrame([], self._staging_schema)
            return contributions(empty, 1)
        return self.spark.read.parquet(f"{self.root}/{path}")

    def mart(self) -> DataFrame:
        return mart_from_counts(self.counts())

    def merge_batch(self, batch_raw: DataFrame, batch_id: int) -> None:
        """Merge raw rows (any loads, in any order) under a merge id above the last one."""
        ensure_checkpoint_dir(self.spark)
        state = self._state()
        if batch_id <= int(state["batch"]):
            return
        stg = models.us_rows(models.staging_model(batch_raw, F.lit(None).cast("timestamp")))
        cand = latest_per_key(stg, ["brewery_id"], [TS], models.TIE_BREAK).select(*STAGING_COLUMNS)
        cand = cand.withColumn("_bucket", _bucket(self.buckets)).checkpoint()
        touched_buckets = [r["_bucket"] for r in cand.select("_bucket").distinct().collect()]
        if not touched_buckets:
            self.log.commit({**state, "batch": batch_id})
            return
        prev = self.chosen(touched_buckets).withColumn("_bucket", _bucket(self.buckets))
        key = prev["brewery_id"].eqNullSafe(cand["brewery_id"])
        replaced = prev.join(cand, key, "left_semi")
        winners = latest_per_key(replaced.unionByName(cand), ["brewery_id"], [TS], models.TIE_BREAK)
        kept = prev.join(cand, key, "left_anti")
        version = uuid.uuid4().hex
        chosen_path = f"chosen/_p/{version}"
        kept.unionByName(winners).write.partitionBy("_bucket").parquet(f"{self.root}/{chosen_path}")
        delta = contributions(replaced.drop("_bucket"), -1).unionByName(contributions(winners.drop("_bucket"), 1))
        counts = self.counts().unionByName(delta).groupBy("state").agg(
            *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]
        ).filter(F.col("total_breweries") > 0)
        counts_path = f"counts/_v/{version}"
        counts.write.parquet(f"{self.root}/{counts_path}")
        parts = dict(state["chosen"])
        for b in touched_buckets:
            parts[str(b)] = f"{chosen_path}/_bucket={b}"
        self.log.commit({"chosen": parts, "counts": counts_path, "batch": batch_id})
