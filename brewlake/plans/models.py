"""The three directory layers: staging, cleaned and the state mart.

Each layer is a ``DataFrame -> DataFrame`` function, so ``raw.transform(staging_model)
.transform(cleaned_model).transform(stats_mart)`` is one lazy plan that Catalyst optimises
as a whole: the name filter reaches the Parquet scan, unused columns are pruned, and the
plan has exactly two exchanges (on ``brewery_id`` for the newest-row pick, then on
``state_province`` for the aggregate, both with map-side partial work).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.numeric import parse_decimal
from brewlake.functions.text import is_non_blank, std_lower
from brewlake.operators.aggregates import category_counts, coverage_pct, row_count
from brewlake.operators.dedupe import latest_per_key
from brewlake.plans import sqltext
from brewlake.schema import MART_TYPES, STAGING_COLUMNS
from brewlake.sources.tables import raw_breweries

# Columns that break ties between a brewery's rows of the same load, so the pick is
# repeatable: every staging column other than the key and the two recency columns. The
# five columns the mart reads come first, so the mart can break ties on those five alone
# and still count exactly what the full order would (rows equal on them count alike),
# which lets the scan skip the other columns.
MART_TIE_BREAK = ["brewery_type", "state_province", "website_url", "latitude", "longitude"]
COUNTRY_MART_TIE_BREAK = MART_TIE_BREAK + ["country"]
TIE_BREAK = COUNTRY_MART_TIE_BREAK + [
    c for c in STAGING_COLUMNS if c not in ("brewery_id", "ingestion_timestamp", "loaded_at", *COUNTRY_MART_TIE_BREAK)
]


def _build_time(loaded_at: _dt.datetime | Column | None) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at
    return F.lit(loaded_at).cast("timestamp")


def staging_model(raw: DataFrame, loaded_at: _dt.datetime | Column | None = None) -> DataFrame:
    """Typed staging layer.

    Drops rows whose name is NULL (empty names stay), renames ``id``, ``name``, ``state`` and
    ``street``, lower-cases the type without trimming it, parses the coordinates strictly
    (anything that is not a plain decimal number becomes NULL) and stamps ``loaded_at``, one
    instant for the whole build (the query time unless given).
    """
    c = F.col
    return raw.filter(c("name").isNotNull()).select(
        c("id").cast("string").alias("brewery_id"),
        c("name").cast("string").alias("brewery_name"),
        F.lower(c("brewery_type").cast("string")).alias("brewery_type"),
        c("address_1").cast("string").alias("address_1"),
        c("address_2").cast("string").alias("address_2"),
        c("address_3").cast("string").alias("address_3"),
        c("city").cast("string").alias("city"),
        c("state_province").cast("string").alias("state_province"),
        c("postal_code").cast("string").alias("postal_code"),
        c("country").cast("string").alias("country"),
        parse_decimal(c("longitude").cast("string")).alias("longitude"),
        parse_decimal(c("latitude").cast("string")).alias("latitude"),
        c("phone").cast("string").alias("phone"),
        c("website_url").cast("string").alias("website_url"),
        c("state").cast("string").alias("deprecated_state"),
        c("street").cast("string").alias("deprecated_street"),
        c("ingestion_timestamp").try_cast("timestamp").alias("ingestion_timestamp"),
        _build_time(loaded_at).alias("loaded_at"),
    )


def us_rows(staging: DataFrame) -> DataFrame:
    """Staging rows whose country, trimmed of any white space and lower-cased, is 'united states'."""
    return staging.filter(std_lower("country") == F.lit("united states"))


def standardise(deduped: DataFrame) -> DataFrame:
    """Trim and lower-case the type, and flag rows whose two parsed coordinates are present."""
    return deduped.select(
        *[std_lower("brewery_type").alias(c) if c == "brewery_type" else F.col(c) for c in STAGING_COLUMNS],
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_coordinates"),
    )


def newest_per_brewery(staging: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """The newest staging row per ``brewery_id`` (NULL ids form one group), ties broken repeatably."""
    return latest_per_key(staging, ["brewery_id"], ["ingestion_timestamp", "loaded_at"], tie_break or TIE_BREAK)


def cleaned_model(staging: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """Cleaned layer: United States rows first, then the newest row per brewery id.

    Filtering before ranking means an older US row beats a newer foreign one. ``tie_break``
    may shorten the tie-break to a prefix of the full order when only those columns are
    used downstream.
    """
    return standardise(newest_per_brewery(us_rows(staging), tie_break))


def mart_measures(df: DataFrame) -> list[Column]:
    """The state mart's 13 measures as aggregate expressions over cleaned rows."""
    return (
        [row_count("total_breweries")]
        + category_counts("brewery_type", MART_TYPES, "{v}_breweries")
        + [
            coverage_pct(is_non_blank("website_url"), "pct_with_websites"),
            coverage_pct(F.col("has_coordinates"), "pct_with_coordinates"),
        ]
    )


def stats_mart(cleaned: DataFrame) -> DataFrame:
    """Per ``state_province`` (exact spelling, NULL dropped): totals, ten type counts, coverage.

    One hash aggregate with a partial (map-side) step, so a state holding a large share of
    all rows costs no more than any other.
    """
    return (
        cleaned.filter(F.col("state_province").isNotNull())
        .groupBy(F.col("state_province").alias("state"))
        .agg(*mart_measures(cleaned))
    )


def build_layers(raw: DataFrame, loaded_at: _dt.datetime | Column | None = None):
    """Return ``(staging, cleaned, mart)`` over one raw table, sharing one build time."""
    stg = staging_model(raw, loaded_at)
    cln = cleaned_model(stg)
    return stg, cln, stats_mart(cln)


def staging_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging layer over every raw row of ``folder``."""
    return staging_model(raw_breweries(spark, folder))


def cleaned_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned layer over every raw row of ``folder``."""
    return cleaned_model(staging_model(raw_breweries(spark, folder)))


def stats_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """State mart over every raw row of ``folder`` (the scan reads only the columns it needs)."""
    return stats_mart(cleaned_model(staging_model(raw_breweries(spark, folder)), MART_TIE_BREAK))


# Reference SQL for the layers (tests compare the DataFrame plans with it).
STAGING_SQL = sqltext.STAGING_SELECT

CLEANED_SQL = f"WITH {sqltext.cleaned_ctes()} SELECT * FROM cleaned"

STATS_MART_SQL = f"""WITH {sqltext.cleaned_ctes()}
SELECT state_province AS state, {sqltext.mart_measures_sql()}
FROM cleaned WHERE state_province IS NOT NULL GROUP BY state_province"""
