"""Completeness and spelling profiles of the raw table and the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.numeric import parse_decimal
from brewlake.functions.text import phone_shape, std_lower
from brewlake.operators.dedupe import latest_per_key
from brewlake.operators.profile import column_profile, null_profile
from brewlake.plans import models, sqltext
from brewlake.schema import RAW_PAYLOAD_COLUMNS
from brewlake.sources.tables import model_tests, raw_breweries

TS = "ingestion_timestamp"


def country_spellings(raw: DataFrame) -> DataFrame:
    """Each raw country spelling with its normalised form, and whether the US filter keeps it."""
    per = raw.groupBy("country", "id").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("country").agg(F.sum("n").cast("long").alias("rows"), F.count("id").alias("ids"))
    norm = std_lower("country")
    return out.select(
        "country", norm.alias("normalised"), "rows", "ids",
        F.coalesce(norm == F.lit("united states"), F.lit(False)).alias("kept_as_us"),
    )


def coordinate_parse_failures(raw: DataFrame) -> DataFrame:
    """Coordinate texts that are not plain decimal numbers and so become NULL in staging."""
    lf = raw.select("id", F.inline(F.array(
        F.struct(F.lit("longitude").alias("column_name"), F.col("longitude").alias("value")),
        F.struct(F.lit("latitude").alias("column_name"), F.col("latitude").alias("value")),
    )))
    bad = lf.filter(F.col("value").isNotNull() & parse_decimal("value").isNull())
    per = bad.groupBy("column_name", "value", "id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("column_name", "value").agg(F.sum("n").cast("long").alias("rows"), F.count("id").alias("ids"))


def deprecated_state_mismatch(raw: DataFrame) -> DataFrame:
    """Raw (state_province, state) pairs that disagree, NULL-safely, with their row counts."""
    return (
        raw.filter(~F.col("state_province").eqNullSafe(F.col("state")))
        .groupBy("state_province", "state").agg(F.count(F.lit(1)).alias("rows"))
    )


def phone_format_profile(raw: DataFrame) -> DataFrame:
    """Phone shapes (digits as 9, letters as a) over the newest row of every id."""
    payload = [c for c in RAW_PAYLOAD_COLUMNS if c != "id"]
    newest = latest_per_key(raw.filter(F.col("id").isNotNull()), ["id"], [TS], payload)
    shaped = newest.select(phone_shape("phone").alias("shape"))
    out = shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("ids"))
    return out.select(
        "shape",
        F.when(F.col("shape").isNotNull(), F.length(F.regexp_replace("shape", r"[^9]", ""))).cast("int").alias("digits"),
        "ids",
    )


def accepted_values(tests: DataFrame) -> DataFrame:
    """The accepted-values list of the declared model tests, one row per value."""
    return (
        tests.filter(F.col("accepted_values").isNotNull())
        .select(F.explode("accepted_values").alias("value")).filter(F.col("value").isNotNull()).distinct()
    )


def type_violations_per_layer(raw: DataFrame, tests: DataFrame) -> DataFrame:
    """Type values outside the accepted list as the raw, staging and cleaned layers each see them.

    Raw and staging counts come from one aggregation over raw (the staging value is the
    lower-cased raw value of rows with a name); the cleaned layer needs its own pass.
    """
    per = raw.groupBy("brewery_type", F.col("name").isNotNull().alias("named")).agg(F.count(F.lit(1)).alias("n"))
    raw_c = per.groupBy(F.col("brewery_type").alias("value")).agg(F.sum("n").alias("rows"))
    stg_c = per.filter("named").groupBy(F.lower("brewery_type").alias("value")).agg(F.sum("n").alias("rows"))
    cln = models.cleaned_model(models.staging_model(raw), models.MART_TIE_BREAK)
    cln_c = cln.groupBy(F.col("brewery_type").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counts = (
        raw_c.select(F.lit("raw").alias("layer"), "value", "rows")
        .unionByName(stg_c.select(F.lit("staging").alias("layer"), "value", "rows"))
        .unionByName(cln_c.select(F.lit("cleaned").alias("layer"), "value", "rows"))
        .filter(F.col("value").isNotNull())
    )
    return counts.join(accepted_values(tests), "value", "left_anti").select(
        "layer", "value", F.col("rows").cast("long").alias("rows")
    )


def layer_row_counts(raw: DataFrame) -> DataFrame:
    """Rows in each layer, and the rows each step removed."""
    stg = models.staging_model(raw)
    cln = models.cleaned_model(stg, models.MART_TIE_BREAK)
    first = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("name").isNotNull()).alias("staging"),
        F.count_if(F.col("name").isNotNull() & (std_lower("country") == F.lit("united states"))).alias("us_rows"),
    )
    last = cln.agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count_if(F.col("state_province").isNotNull()).alias("mart"),
    )
    both = first.unionByName(last, allowMissingColumns=True)
    one = both.agg(*[F.max(c).alias(c) for c in ("raw", "staging", "us_rows", "cleaned", "mart")])
    names = ["raw", "staging", "us_rows", "cleaned", "mart"]
    items = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("layer"), F.col(n).cast("long").alias("rows"),
                 (F.col(names[i - 1]) - F.col(n)).cast("long").alias("removed") if i else F.lit(None).cast("long").alias("removed"))
        for i, n in enumerate(names)
    ]
    return one.select(F.inline(F.array(*items)))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(raw_breweries(spark, folder))


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(raw_breweries(spark, folder), list(RAW_PAYLOAD_COLUMNS))


def country_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_spellings(raw_breweries(spark, folder))


def coordinate_parse_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_parse_failures(raw_breweries(spark, folder))


def deprecated_state_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return deprecated_state_mismatch(raw_breweries(spark, folder))


def phone_format_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return phone_format_profile(raw_breweries(spark, folder))


def type_violations_per_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    return type_violations_per_layer(raw_breweries(spark, folder), model_tests(spark, folder))


def layer_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return layer_row_counts(raw_breweries(spark, folder))


# --------------------------------------------------------------------------- reference SQL

_WS = sqltext.WS
_STR = list(RAW_PAYLOAD_COLUMNS)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
    {f"count(*) FILTER (WHERE {c} = '')" if c in _STR else '0::BIGINT'} AS empties,
    {f"count(*) FILTER (WHERE {c} <> '' AND trim({c}, {_WS}) = '')" if c in _STR else '0::BIGINT'} AS blanks,
    count(*) - count(*) FILTER (WHERE {c} IS NULL)
      {f"- count(*) FILTER (WHERE {c} = '') - count(*) FILTER (WHERE {c} <> '' AND trim({c}, {_WS}) = '')" if c in _STR else ''} AS filled,
    {sqltext.pct_sql(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS null_pct FROM raw_breweries"""
    for c in _STR + ["ingestion_timestamp"]
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values,
    count(DISTINCT lower(trim({c}, {_WS}))) AS distinct_normalised,
    min(length({c}))::INT AS min_length, max(length({c}))::INT AS max_length,
    count(*) FILTER (WHERE {c} <> trim({c}, {_WS})) AS padded,
    count(*) FILTER (WHERE regexp_matches({c}, '[^\\x00-\\x7F]')) AS non_ascii FROM raw_breweries"""
    for c in _STR
)

COUNTRY_SPELLINGS_SQL = f"""
SELECT country, lower(trim(country, {_WS})) AS normalised, count(*) AS rows, count(DISTINCT id) AS ids,
       coalesce(lower(trim(country, {_WS})) = 'united states', false) AS kept_as_us
FROM raw_breweries GROUP BY country"""

COORDINATE_PARSE_FAILURES_SQL = f"""
WITH l AS (SELECT id, 'longitude' AS column_name, longitude AS value FROM raw_breweries
           UNION ALL SELECT id, 'latitude', latitude FROM raw_breweries)
SELECT column_name, value, count(*) AS rows, count(DISTINCT id) AS ids FROM l
WHERE value IS NOT NULL AND ({sqltext.parse_sql('value')}) IS NULL GROUP BY ALL"""

DEPRECATED_STATE_MISMATCH_SQL = """
SELECT state_province, state, count(*) AS rows FROM raw_breweries
WHERE state_province IS DISTINCT FROM state GROUP BY ALL"""

PHONE_FORMAT_PROFILE_SQL = f"""
WITH r AS (SELECT phone, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC,
           {', '.join(f'{c} ASC NULLS LAST' for c in _STR if c != 'id')}) AS rn
           FROM raw_breweries WHERE id IS NOT NULL),
s AS (SELECT regexp_replace(regexp_replace(phone, '[0-9]', '9', 'g'), '\\pL', 'a', 'g') AS shape FROM r WHERE rn = 1)
SELECT shape, length(regexp_replace(shape, '[^9]', '', 'g'))::INT AS digits, count(*) AS ids
FROM s GROUP BY shape"""

TYPE_VIOLATIONS_PER_LAYER_SQL = f"""
WITH {sqltext.cleaned_ctes()},
acc AS (SELECT DISTINCT unnest(accepted_values) AS v FROM model_tests WHERE accepted_values IS NOT NULL),
c AS (SELECT 'raw' AS layer, brewery_type AS value, count(*) AS rows FROM raw_breweries GROUP BY ALL
      UNION ALL SELECT 'staging', brewery_type, count(*) FROM stg GROUP BY ALL
      UNION ALL SELECT 'cleaned', brewery_type, count(*) FROM cleaned GROUP BY ALL)
SELECT * FROM c WHERE value IS NOT NULL AND value NOT IN (SELECT v FROM acc WHERE v IS NOT NULL)"""

LAYER_ROW_COUNTS_SQL = f"""
WITH {sqltext.cleaned_ctes()},
n AS (SELECT (SELECT count(*) FROM raw_breweries) AS raw, (SELECT count(*) FROM stg) AS staging,
      (SELECT count(*) FROM stg WHERE {sqltext.std_sql('country')} = 'united states') AS us_rows,
      (SELECT count(*) FROM cleaned) AS cleaned,
      (SELECT count(*) FROM cleaned WHERE state_province IS NOT NULL) AS mart)
SELECT 1 AS position, 'raw' AS layer, raw AS rows, NULL::BIGINT AS removed FROM n
UNION ALL SELECT 2, 'staging', staging, raw - staging FROM n
UNION ALL SELECT 3, 'us_rows', us_rows, staging - us_rows FROM n
UNION ALL SELECT 4, 'cleaned', cleaned, us_rows - cleaned FROM n
UNION ALL SELECT 5, 'mart', mart, cleaned - mart FROM n"""
