"""Reports over the cleaned directory: type mix, cities, geography, names, addresses, websites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.numeric import pct
from brewlake.functions.text import is_blank, is_non_blank, std_lower, url_host
from brewlake.plans import models, sqltext
from brewlake.sources.tables import raw_breweries


def _cleaned(spark: SparkSession, folder: str, tie_break: list[str] | None = None) -> DataFrame:
    """The cleaned layer; reports that read only the mart's columns pass its shorter tie-break,
    which picks rows equal on everything they read and lets the scan skip other columns."""
    return models.cleaned_model(models.staging_model(raw_breweries(spark, folder)), tie_break)


_MART = models.MART_TIE_BREAK


def stats_mart_by_country(staging: DataFrame) -> DataFrame:
    """The state mart widened to every country: per normalised country and state."""
    cleaned = models.standardise(models.newest_per_brewery(staging, models.COUNTRY_MART_TIE_BREAK))
    return (
        cleaned.filter(F.col("state_province").isNotNull())
        .groupBy(std_lower("country").alias("country_key"), F.col("state_province").alias("state"))
        .agg(*models.mart_measures(cleaned))
    )


def top_states_by_total(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with most cleaned breweries and their share of the mart's total.

    ``orderBy().limit(n)`` plans as a per-partition top-n followed by a merge of n rows per
    partition; the grand total is a scalar subquery.
    """
    grand = mart.agg(F.sum("total_breweries")).scalar()
    top = mart.select("state", "total_breweries").orderBy(F.desc("total_breweries"), F.asc("state")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total_breweries"), F.asc("state"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "state", "total_breweries",
        pct(F.col("total_breweries"), grand).alias("share_pct"),
    )


def type_share_by_state(cleaned: DataFrame) -> DataFrame:
    """Per state and standardised type (NULL and invalid types included): count and share."""
    c = cleaned.filter(F.col("state_province").isNotNull()).groupBy(
        F.col("state_province").alias("state"), "brewery_type"
    ).agg(F.count(F.lit(1)).alias("breweries"))
    totals = c.groupBy("state").agg(F.sum("breweries").alias("state_total"))
    return c.join(totals, "state").select(
        "state", "brewery_type", "breweries", pct(F.col("breweries"), F.col("state_total")).alias("share_pct")
    )


def city_counts(cleaned: DataFrame) -> DataFrame:
    """Breweries per (state, city) with the city's competition rank within its state."""
    c = cleaned.filter(F.col("state_province").isNotNull() & F.col("city").isNotNull()).groupBy(
        F.col("state_province").alias("state"), "city"
    ).agg(F.count(F.lit(1)).alias("breweries"))
    w = Window.partitionBy("state").orderBy(F.desc("breweries"))
    return c.withColumn("rank_in_state", F.rank().over(w).cast("int"))


def geo_grid_density(cleaned: DataFrame) -> DataFrame:
    """Breweries and distinct states per one-degree latitude/longitude cell."""
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = (
        F.col("has_coordinates") & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
        & ~F.isnan(lat) & ~F.isnan(lon)
    )
    return cleaned.filter(ok).groupBy(
        F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("breweries"), F.count_distinct("state_province").alias("states"))


def name_token_counts(cleaned: DataFrame, min_names: int = 2) -> DataFrame:
    """Words of cleaned names: rows containing each, total occurrences; words in ``min_names`` rows or more."""
    tokens = F.filter(F.split(F.lower(F.col("brewery_name")), r"[^\p{L}\p{Nd}]+"), lambda t: t != F.lit(""))
    per_row = (
        cleaned.filter(F.col("brewery_name").isNotNull())
        .select("brewery_id", F.explode(tokens).alias("token"))
        .groupBy("brewery_id", "token").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_row.groupBy("token")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("n").cast("long").alias("occurrences"))
        .filter(F.col("names") >= min_names)
    )


def postal_code_issues(cleaned: DataFrame) -> DataFrame:
    """Per state: postal codes missing, numeric but shorter than five digits, or otherwise malformed."""
    pc = F.col("postal_code")
    well = pc.rlike(r"^[0-9]{5}(-[0-9]{4})?$")
    short = pc.rlike(r"^[0-9]{1,4}$")
    missing = pc.isNull() | (pc == F.lit(""))
    return cleaned.filter(F.col("state_province").isNotNull()).groupBy(F.col("state_province").alias("state")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(missing).alias("missing"),
        F.count_if(~missing & short).alias("short_numeric"),
        F.count_if(~missing & ~well & ~short).alias("other_bad"),
    )


def out_of_range_coordinates(cleaned: DataFrame) -> DataFrame:
    """Rows flagged as having coordinates whose latitude or longitude is out of range or NaN."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_lat = F.isnan(lat) | ~lat.between(-90.0, 90.0)
    bad_lon = F.isnan(lon) | ~lon.between(-180.0, 180.0)
    return cleaned.filter(F.col("has_coordinates") & (bad_lat | bad_lon)).select(
        "brewery_id", "state_province", "latitude", "longitude",
        F.when(bad_lat & bad_lon, "both").when(bad_lat, "latitude").otherwise("longitude").alias("problem"),
    )


def empty_vs_null_report(cleaned: DataFrame) -> DataFrame:
    """Per state (NULL a group): rows whose name, website or city is present but blank."""
    return cleaned.groupBy("state_province").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank("brewery_name")).alias("blank_names"),
        F.count_if(is_blank("website_url")).alias("blank_websites"),
        F.count_if(is_blank("city")).alias("blank_cities"),
    )


def address_completeness_by_state(cleaned: DataFrame) -> DataFrame:
    """Per state: percentages of rows with a non-blank street, postal code, phone and website."""
    n = F.count(F.lit(1))
    return cleaned.filter(F.col("state_province").isNotNull()).groupBy(F.col("state_province").alias("state")).agg(
        n.alias("total"),
        pct(F.count_if(is_non_blank("address_1")), n).alias("pct_address"),
        pct(F.count_if(is_non_blank("postal_code")), n).alias("pct_postal"),
        pct(F.count_if(is_non_blank("phone")), n).alias("pct_phone"),
        pct(F.count_if(is_non_blank("website_url")), n).alias("pct_website"),
    )


def website_host_counts(cleaned: DataFrame) -> DataFrame:
    """Breweries and distinct states per website host (shared or placeholder sites stand out)."""
    return (
        cleaned.filter(is_non_blank("website_url"))
        .groupBy(url_host("website_url").alias("host"))
        .agg(F.count(F.lit(1)).alias("breweries"), F.count_distinct("state_province").alias("states"))
    )


def qa_sample_per_state(cleaned: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """A repeatable uniform sample of ``min(k, n)`` cleaned rows per state.

    Each row gets a seeded 64-bit hash of its id as a random key and each state keeps the
    ``k`` smallest keys. ``row_number() <= k`` plans as a partial group limit before the
    shuffle, so a state holding a large share of the rows sends only ``k`` rows per task.
    """
    rows = cleaned.filter(F.col("brewery_id").isNotNull() & F.col("state_province").isNotNull())
    key = F.xxhash64(F.lit(seed), F.col("brewery_id"))
    w = Window.partitionBy("state_province").orderBy(key, F.col("brewery_id"))
    picked = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return picked.select(
        F.col("state_province").alias("state"), "brewery_id", "brewery_name", "city", "website_url"
    )


def stats_mart_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats_mart_by_country(models.staging_model(raw_breweries(spark, folder)))


def top_states_by_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_states_by_total(models.stats_mart(_cleaned(spark, folder, _MART)))


def type_share_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return type_share_by_state(_cleaned(spark, folder, _MART))


def city_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_counts(_cleaned(spark, folder))


def geo_grid_density_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo_grid_density(_cleaned(spark, folder, _MART))


def name_token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return name_token_counts(_cleaned(spark, folder))


def postal_code_issues_job(spark: SparkSession, folder: str) -> DataFrame:
    return postal_code_issues(_cleaned(spark, folder))


def out_of_range_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    return out_of_range_coordinates(_cleaned(spark, folder, _MART))


def empty_vs_null_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return empty_vs_null_report(_cleaned(spark, folder))


def address_completeness_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_completeness_by_state(_cleaned(spark, folder))


def website_host_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return website_host_counts(_cleaned(spark, folder, _MART))


def qa_sample_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return qa_sample_per_state(_cleaned(spark, folder))


# --------------------------------------------------------------------------- reference SQL

_C = f"WITH {sqltext.cleaned_ctes()}"
_NB = sqltext.nonblank_sql


def _blank(c: str) -> str:
    return f"({c} IS NOT NULL AND {sqltext.trim_sql(c)} = '')"


STATS_MART_BY_COUNTRY_SQL = f"""WITH {sqltext.cleaned_ctes(country_filter=False)}
SELECT {sqltext.std_sql('country')} AS country_key, state_province AS state, {sqltext.mart_measures_sql()}
FROM cleaned WHERE state_province IS NOT NULL GROUP BY ALL"""

TOP_STATES_BY_TOTAL_SQL = f"""{_C},
m AS (SELECT state_province AS state, count(*) AS total_breweries FROM cleaned
      WHERE state_province IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY total_breweries DESC, state ASC)::INT AS rank, state, total_breweries,
       {sqltext.pct_sql('total_breweries', '(SELECT sum(total_breweries) FROM m)')} AS share_pct
FROM m ORDER BY total_breweries DESC, state ASC LIMIT 10"""

TYPE_SHARE_BY_STATE_SQL = f"""{_C},
c AS (SELECT state_province AS state, brewery_type, count(*) AS breweries FROM cleaned
      WHERE state_province IS NOT NULL GROUP BY ALL)
SELECT state, brewery_type, breweries,
       {sqltext.pct_sql('breweries', 'sum(breweries) OVER (PARTITION BY state)')} AS share_pct FROM c"""

CITY_COUNTS_SQL = f"""{_C},
c AS (SELECT state_province AS state, city, count(*) AS breweries FROM cleaned
      WHERE state_province IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY state ORDER BY breweries DESC)::INT AS rank_in_state FROM c"""

GEO_GRID_DENSITY_SQL = f"""{_C}
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*) AS breweries,
       count(DISTINCT state_province) AS states
FROM cleaned WHERE has_coordinates AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT isnan(latitude) AND NOT isnan(longitude) GROUP BY ALL"""

NAME_TOKEN_COUNTS_SQL = f"""{_C},
t AS (SELECT brewery_id, unnest(regexp_split_to_array(lower(brewery_name), '[^\\pL\\p{{Nd}}]+')) AS token
      FROM cleaned WHERE brewery_name IS NOT NULL),
p AS (SELECT brewery_id, token, count(*) AS n FROM t WHERE token <> '' GROUP BY ALL)
SELECT token, count(*) AS names, sum(n)::BIGINT AS occurrences FROM p GROUP BY token HAVING count(*) >= 2"""

POSTAL_CODE_ISSUES_SQL = f"""{_C}
SELECT state_province AS state, count(*) AS total,
  count(*) FILTER (WHERE postal_code IS NULL OR postal_code = '') AS missing,
  count(*) FILTER (WHERE postal_code <> '' AND regexp_full_match(postal_code, '[0-9]{{1,4}}')) AS short_numeric,
  count(*) FILTER (WHERE postal_code <> '' AND NOT regexp_full_match(postal_code, '[0-9]{{1,4}}')
                   AND NOT regexp_full_match(postal_code, '[0-9]{{5}}(-[0-9]{{4}})?')) AS other_bad
FROM cleaned WHERE state_province IS NOT NULL GROUP BY 1"""

OUT_OF_RANGE_COORDINATES_SQL = f"""{_C},
f AS (SELECT *, isnan(latitude) OR latitude NOT BETWEEN -90 AND 90 AS bl,
             isnan(longitude) OR longitude NOT BETWEEN -180 AND 180 AS bo FROM cleaned WHERE has_coordinates)
SELECT brewery_id, state_province, latitude, longitude,
       CASE WHEN bl AND bo THEN 'both' WHEN bl THEN 'latitude' ELSE 'longitude' END AS problem
FROM f WHERE bl OR bo"""

EMPTY_VS_NULL_REPORT_SQL = f"""{_C}
SELECT state_province, count(*) AS rows, count(*) FILTER (WHERE {_blank('brewery_name')}) AS blank_names,
  count(*) FILTER (WHERE {_blank('website_url')}) AS blank_websites,
  count(*) FILTER (WHERE {_blank('city')}) AS blank_cities
FROM cleaned GROUP BY 1"""

ADDRESS_COMPLETENESS_BY_STATE_SQL = f"""{_C}
SELECT state_province AS state, count(*) AS total,
  {sqltext.pct_sql(f"count(*) FILTER (WHERE {_NB('address_1')})", 'count(*)')} AS pct_address,
  {sqltext.pct_sql(f"count(*) FILTER (WHERE {_NB('postal_code')})", 'count(*)')} AS pct_postal,
  {sqltext.pct_sql(f"count(*) FILTER (WHERE {_NB('phone')})", 'count(*)')} AS pct_phone,
  {sqltext.pct_sql(f"count(*) FILTER (WHERE {_NB('website_url')})", 'count(*)')} AS pct_website
FROM cleaned WHERE state_province IS NOT NULL GROUP BY 1"""

_T = sqltext.trim_sql("website_url")

WEBSITE_HOST_COUNTS_SQL = f"""{_C},
h AS (SELECT state_province, CASE WHEN strpos({_T}, '://') > 0
        THEN substr({_T}, strpos({_T}, '://') + 3) ELSE {_T} END AS rest
      FROM cleaned WHERE {_NB('website_url')})
SELECT regexp_replace(lower(regexp_extract(rest, '^([^/?#:]*)', 1)), '^www\\.', '') AS host,
       count(*) AS breweries, count(DISTINCT state_province) AS states FROM h GROUP BY 1"""
