"""The directory's relations under lasting names, which any later session can read.

========================  =======================================================
``raw.breweries``         table: the current load, replaced as a whole
``staging.staging``       view over the raw table
``intermediate.cleaned``  view over the staging view
``marts.stats_mart``      table: the state mart as last built
========================  =======================================================

A table is replaced by writing its new rows to a folder of their own and then pointing the name at it, so
readers never see a part, and a failed write changes nothing. The views hold SQL, not data: they follow the
raw table at once. Names live in the session's catalog; with a metastore they outlast the application.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.numeric import DECIMAL_PATTERN
from brewlake.functions.text import WHITESPACE
from brewlake.plans import models
from brewlake.schema import LOAD_TIME, MART_COLUMNS, RAW_SCHEMA, STAGING_COLUMNS
from brewlake.session import work_path
from brewlake.sources.store import VersionedTable, create_namespace

RAW, STAGING, CLEANED, MART = "raw.breweries", "staging.staging", "intermediate.cleaned", "marts.stats_mart"

_TRIM = "".join(f"\\u{ord(c):04x}" for c in WHITESPACE)

STAGING_VIEW = f"""
SELECT id AS brewery_id, name AS brewery_name, lower(brewery_type) AS brewery_type, address_1, address_2, address_3,
       city, state_province, postal_code, country,
       CASE WHEN longitude RLIKE r'{DECIMAL_PATTERN}' THEN try_cast(longitude AS DOUBLE) END AS longitude,
       CASE WHEN latitude RLIKE r'{DECIMAL_PATTERN}' THEN try_cast(latitude AS DOUBLE) END AS latitude,
       phone, website_url, state AS deprecated_state, street AS deprecated_street, {LOAD_TIME}, current_timestamp() AS loaded_at
FROM {RAW} WHERE name IS NOT NULL"""

CLEANED_VIEW = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brewery_id ORDER BY {LOAD_TIME} DESC NULLS LAST, loaded_at DESC NULLS LAST,
                               {', '.join(f'{c} ASC NULLS LAST' for c in models.TIE_BREAK)}) AS place
  FROM {STAGING} WHERE lower(btrim(country, '{_TRIM}')) = 'united states')
SELECT {', '.join(f"lower(btrim({c}, '{_TRIM}')) AS {c}" if c == 'brewery_type' else c for c in STAGING_COLUMNS)},
       latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates
FROM ranked WHERE place = 1"""


def name_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Point the catalog table ``name`` at the Parquet files in ``path``, in one catalog update."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def name_raw_table(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Make the Parquet files in ``path`` the current ``raw.breweries``; returns the table."""
    create_namespace(spark, "raw", f"{root}/catalog/raw.db")
    name_table(spark, RAW, path, RAW_SCHEMA)
    return spark.table(RAW)


def create_views(spark: SparkSession, root: str) -> None:
    """Create or renew the staging and cleaned views over ``raw.breweries``."""
    for name, query in ((STAGING, STAGING_VIEW), (CLEANED, CLEANED_VIEW)):
        create_namespace(spark, name.split(".")[0], f"{root}/catalog/{name.split('.')[0]}.db")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def store_mart(spark: SparkSession, mart: DataFrame, root: str) -> DataFrame:
    """Store ``mart`` as ``marts.stats_mart``, replacing the last one; returns the stored table."""
    create_namespace(spark, "marts", f"{root}/catalog/marts.db")
    name_table(spark, MART, VersionedTable(spark, f"{root}/marts/stats_mart").replace(mart), mart.schema)
    return spark.table(MART)


def stale_states(spark: SparkSession) -> DataFrame:
    """States in the stored mart or among the cleaned rows, and whether their stored row is out of date.

    Reads only the published names. Returns ``state``, ``mart_breweries`` as stored,
    ``current_breweries`` now, and ``is_stale``: some column differs or one of the rows is missing.
    """
    rows = lambda df, side: df.select(F.col("state"), F.struct(*MART_COLUMNS).alias(side))
    stored = rows(spark.table(MART), "stored")
    now = rows(models.stats_mart(spark.table(CLEANED)), "now")
    total = lambda side: F.coalesce(F.col(side)["total_breweries"], F.lit(0)).cast("long")
    return stored.join(now, "state", "full_outer").select(
        "state", total("stored").alias("mart_breweries"), total("now").alias("current_breweries"),
        (~F.col("stored").eqNullSafe(F.col("now"))).alias("is_stale"),
    )


# --------------------------------------------------------------------------- jobs

def _root(spark: SparkSession, folder: str) -> str:
    return work_path(spark, "layers", hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12])


def _named(spark: SparkSession, folder: str) -> DataFrame:
    return name_raw_table(spark, f"{folder.rstrip('/')}/raw_breweries.parquet", _root(spark, folder))


def staging_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging view over all raw rows of ``folder`` and read it by name."""
    _named(spark, folder)
    create_views(spark, _root(spark, folder))
    return spark.table(STAGING)


def cleaned_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned view over all raw rows of ``folder`` and read it by name."""
    staging_view_job(spark, folder)
    return spark.table(CLEANED)


def stats_mart_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the state mart from all raw rows of ``folder``, store it and read it by name."""
    cleaned = models.cleaned_model(models.staging_model(_named(spark, folder)), models.MART_TIE_BREAK)
    return store_mart(spark, models.stats_mart(cleaned), _root(spark, folder))
