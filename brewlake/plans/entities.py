"""Entity resolution over the directory: near-duplicate pairs, linked entities, nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.numeric import DECIMAL_PATTERN
from brewlake.functions.text import is_non_blank, norm_key, url_host
from brewlake.operators.geo import nearest_neighbours
from brewlake.operators.graph import connected_components, star_edges
from brewlake.operators.dedupe import latest_per_key
from brewlake.plans import history, models
from brewlake.schema import LOAD_TIME, RAW_PAYLOAD_COLUMNS
from brewlake.sources.tables import raw_breweries


def near_duplicate_breweries(latest: DataFrame) -> DataFrame:
    """Pairs of different ids with the same normalised name, city and region.

    The pairs are found with an equi-join on the three normalised keys (no cross product);
    adaptive execution splits a hot key's partitions across tasks.
    """
    keyed = latest.filter(F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        "id", norm_key("name").alias("name_key"), norm_key("city").alias("city_key"),
        norm_key("state_province").alias("state_key"),
    ).filter((F.col("name_key") != "") & (F.col("city_key") != "") & (F.col("state_key") != ""))
    a, b = keyed.alias("a"), keyed.alias("b")
    cond = (
        (F.col("a.name_key") == F.col("b.name_key")) & (F.col("a.city_key") == F.col("b.city_key"))
        & (F.col("a.state_key") == F.col("b.state_key")) & (F.col("a.id") < F.col("b.id"))
    )
    return a.join(b, cond).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        F.col("a.name_key").alias("name_key"), F.col("a.city_key").alias("city_key"),
        F.col("a.state_key").alias("state_key"),
    )


def merged_directory(latest: DataFrame) -> DataFrame:
    """One record per brewery: ids with the same normalised name, city and region are merged.

    Members rank by newest load, then smallest id. The first member's payload is kept, but a blank
    phone or website is filled from the first member that has one, and coordinates that do not parse
    from the first member where both do. ``merged_ids`` holds all members' ids in order. Rows without
    an id are left out; rows without a name, city or region stand alone.

    One aggregation with a map-side part does it all: ``min_by`` skips members without a rank.
    """
    keys = [F.coalesce(norm_key(c), F.lit("")) for c in ("name", "city", "state_province")]
    alone = (keys[0] == "") | (keys[1] == "") | (keys[2] == "")
    group = F.struct(*(F.when(~alone, k).alias(f"k{i}") for i, k in enumerate(keys)), F.when(alone, F.col("id")).alias("id"))
    rank = F.struct((-F.unix_micros(LOAD_TIME)).alias("age"), F.col("id"))
    located = F.col("longitude").rlike(DECIMAL_PATTERN) & F.col("latitude").rlike(DECIMAL_PATTERN)
    filled = {c: F.min_by(c, F.when(is_non_blank(c), rank)) for c in ("phone", "website_url")}
    merged = latest.filter(F.col("id").isNotNull()).groupBy(group.alias("brewery")).agg(
        F.min_by(F.struct(*RAW_PAYLOAD_COLUMNS), rank).alias("first"),
        F.min_by(F.struct("longitude", "latitude"), F.when(located, rank)).alias("place"),
        *(c.alias(name) for name, c in filled.items()),
        F.array_sort(F.collect_list("id")).alias("merged_ids"),
    )
    value = lambda c: (
        F.coalesce(F.col(c), F.col("first")[c]) if c in filled
        else F.when(F.col("place").isNotNull(), F.col("place")[c]).otherwise(F.col("first")[c]) if c in ("longitude", "latitude")
        else F.col("first")[c]
    )
    return merged.select(*(value(c).alias(c) for c in RAW_PAYLOAD_COLUMNS), "merged_ids")


def entity_clusters(latest: DataFrame) -> DataFrame:
    """Ids linked through a shared phone (7+ digits), website host, or name with city.

    Each shared key contributes a star of edges to its smallest id rather than all pairs,
    and the entities are the connected components of those edges.
    """
    rows = latest.filter(F.col("id").isNotNull())
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    keys = rows.select(
        "id",
        F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)).alias("k1"),
        F.when(url_host("website_url") != "", F.concat(F.lit("w:"), url_host("website_url"))).alias("k2"),
        F.when((norm_key("name") != "") & (norm_key("city") != ""),
               F.concat(F.lit("n:"), norm_key("name"), F.lit("|"), norm_key("city"))).alias("k3"),
    )
    members = keys.select("id", F.explode(F.array("k1", "k2", "k3")).alias("key")).filter(F.col("key").isNotNull()).distinct()
    comp = connected_components(star_edges(members, "key"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return comp.join(sizes, "component").filter(F.col("entity_size") >= 2).select(
        "id", F.col("component").alias("entity_id"), "entity_size"
    )


def nearest_brewery_distance(cleaned: DataFrame) -> DataFrame:
    """For each cleaned brewery with valid coordinates, the nearest other one and the distance."""
    lat, lon = F.col("latitude"), F.col("longitude")
    pts = cleaned.filter(
        F.col("brewery_id").isNotNull() & F.col("has_coordinates") & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    ).select(F.col("brewery_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    out = nearest_neighbours(pts)
    return out.select(F.col("id").alias("brewery_id"), F.col("nearest").alias("nearest_id"), "distance_km")


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_per_brewery(raw_breweries(spark, folder))


def merged_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest row of every id in ``folder``, with look-alike ids merged into one record."""
    newest = latest_per_key(raw_breweries(spark, folder), ["id"], [LOAD_TIME], history.PAYLOAD_NO_ID)
    return merged_directory(newest)


def near_duplicate_breweries_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_breweries(_latest(spark, folder))


def brewery_entity_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return entity_clusters(_latest(spark, folder))


def nearest_brewery_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = models.cleaned_model(models.staging_model(raw_breweries(spark, folder)), models.MART_TIE_BREAK)
    return nearest_brewery_distance(cleaned)


# --------------------------------------------------------------------------- reference SQL

def _norm_sql(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '[^\\pL\\p{{Nd}}]+', ' ', 'g'), ' ')"


NEAR_DUPLICATE_BREWERIES_SQL = f"""
WITH latest AS ({history.LATEST_PER_BREWERY_SQL}),
k AS (SELECT id, {_norm_sql('name')} AS name_key, {_norm_sql('city')} AS city_key,
             {_norm_sql('state_province')} AS state_key FROM latest WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, a.name_key, a.city_key, a.state_key
FROM k a JOIN k b ON a.name_key = b.name_key AND a.city_key = b.city_key AND a.state_key = b.state_key AND a.id < b.id
WHERE a.name_key <> '' AND a.city_key <> '' AND a.state_key <> ''"""
