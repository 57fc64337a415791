"""One-pass approximate reports over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.sources.tables import raw_breweries


def approx_distinct_ids_per_state(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct ids per region (relative s.d. ``rsd``).

    Each task keeps one fixed-size sketch per region and the sketches merge in the final
    aggregate, so memory does not grow with the number of ids.
    """
    return raw.filter(F.col("state_province").isNotNull()).groupBy("state_province").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"),
    )


def top_cities(raw: DataFrame, report_share: float = 0.00375) -> DataFrame:
    """(region, city) pairs holding at least ``report_share`` of all raw rows, with their counts.

    The counts come from one hash aggregation with map-side combining (so each task sends
    one partial count per pair it saw) and are exact, which satisfies any counting-error
    bound; the default threshold sits between the must-report share (0.5 %) and the
    must-not-report share (0.25 %) of a heavy-hitter report. The grand total is a separate
    scalar subquery.
    """
    counts = raw.groupBy("state_province", "city").agg(F.count(F.lit(1)).alias("n"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("n") >= total * F.lit(report_share)).select(
        "state_province", "city", F.col("n").cast("double").alias("est_rows")
    )


def approx_distinct_ids_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_ids_per_state(raw_breweries(spark, folder))


def approx_top_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_cities(raw_breweries(spark, folder))
