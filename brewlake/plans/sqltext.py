"""Shared fragments for the reference SQL that tests run on an independent engine.

The fragments use only portable SQL (``trim(s, chars)``, ``regexp_full_match``,
``count(*) FILTER``), so the same text states each layer's rules outside Spark.
"""

from __future__ import annotations

from brewlake.functions.numeric import DECIMAL_PATTERN
from brewlake.functions.text import WHITESPACE
from brewlake.schema import MART_TYPES

WS = "'" + WHITESPACE.replace("'", "''") + "'"
_DEC = DECIMAL_PATTERN.strip("^$")


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WS})"


def std_sql(expr: str) -> str:
    return f"lower(trim({expr}, {WS}))"


def parse_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_DEC}') THEN TRY_CAST({expr} AS DOUBLE) END"


def pct_sql(k: str, n: str) -> str:
    return f"round(100.0::DOUBLE * ({k})::DOUBLE / NULLIF({n}, 0) * 100) / 100"


def nonblank_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {trim_sql(expr)} <> '')"


STAGING_SELECT = f"""
SELECT id AS brewery_id, name AS brewery_name, lower(brewery_type) AS brewery_type,
       address_1, address_2, address_3, city, state_province, postal_code, country,
       {parse_sql('longitude')} AS longitude, {parse_sql('latitude')} AS latitude,
       phone, website_url, state AS deprecated_state, street AS deprecated_street,
       ingestion_timestamp
FROM raw_breweries WHERE name IS NOT NULL"""

_TIE = ("brewery_type, state_province, website_url, latitude, longitude, country, brewery_name, "
        "address_1, address_2, address_3, city, postal_code, phone, deprecated_state, deprecated_street")
TIE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _TIE.split(", "))


def cleaned_ctes(country_filter: bool = True, source: str = "stg") -> str:
    where = f"WHERE {std_sql('country')} = 'united states'" if country_filter else ""
    return f"""
stg AS ({STAGING_SELECT}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brewery_id
         ORDER BY ingestion_timestamp DESC NULLS LAST, {TIE_ORDER}) AS rn
  FROM {source} {where}),
cleaned AS (
  SELECT brewery_id, brewery_name, {std_sql('brewery_type')} AS brewery_type, address_1,
         address_2, address_3, city, state_province, postal_code, country, longitude,
         latitude, phone, website_url, deprecated_state, deprecated_street,
         ingestion_timestamp,
         (latitude IS NOT NULL AND longitude IS NOT NULL) AS has_coordinates
  FROM ranked WHERE rn = 1)"""


def mart_measures_sql() -> str:
    types = ",\n  ".join(
        f"count(*) FILTER (WHERE brewery_type = '{t}') AS {t}_breweries" for t in MART_TYPES
    )
    web = f"count(*) FILTER (WHERE {nonblank_sql('website_url')})"
    coord = "count(*) FILTER (WHERE has_coordinates)"
    return f"""count(*) AS total_breweries,
  {types},
  {pct_sql(web, 'count(*)')} AS pct_with_websites,
  {pct_sql(coord, 'count(*)')} AS pct_with_coordinates"""
