"""Reports over the raw history: every load of the directory, kept side by side.

All reports follow one pattern. Rows are first compacted to one row per ``(id, load)`` by
partial (map-side) aggregation or a top-1 group limit, so no brewery id, however many rows
it has, is ever gathered whole into one task. Per-id windows then see at most one row per
load. The load dimension itself is tiny and is ordered with a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.text import std_lower
from brewlake.operators.dedupe import latest_per_key
from brewlake.operators.loads import load_index, row_fingerprint, value_hash, with_load_order
from brewlake.plans import models, sqltext
from brewlake.schema import RAW_COLUMNS, RAW_PAYLOAD_COLUMNS
from brewlake.sources.tables import raw_breweries

TS = "ingestion_timestamp"
PAYLOAD_NO_ID = [c for c in RAW_PAYLOAD_COLUMNS if c != "id"]


# --------------------------------------------------------------------------- per load

def duplicate_ids_per_load(raw: DataFrame) -> DataFrame:
    """Per load, ids (NULL included) with more than one row, and how many rows are distinct.

    Distinct rows are counted by aggregating on ``(load, id, whole row)`` first, so a hot id's
    rows spread over all reducers by their content before the per-id count.
    """
    rows = raw.groupBy(TS, *RAW_PAYLOAD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        rows.groupBy(F.col(TS).alias("load_time"), F.col("id"))
        .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def row_count_per_load(raw: DataFrame, min_value: int = 7000, max_value: int = 15000) -> DataFrame:
    """The row-count expectation applied to every load: size, distinct ids and verdict."""
    ids = raw.filter(F.col("id").isNotNull()).groupBy(TS, "id").agg(F.lit(1).alias("one"))
    per_id = ids.groupBy(TS).agg(F.count(F.lit(1)).alias("distinct_ids"))
    rows = raw.groupBy(TS).agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(per_id, TS, "left")
    return out.select(
        F.col(TS).alias("load_time"),
        F.col("rows"),
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
        F.col("rows").between(min_value, max_value).alias("success"),
    )


def load_volume_anomalies(raw: DataFrame, window: int = 6, tolerance: float = 0.2) -> DataFrame:
    """Flag loads whose size departs by more than ``tolerance`` from the median of the previous loads."""
    sizes = raw.groupBy(F.col(TS).alias("load_time")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("load_time").rowsBetween(-window, -1)
    out = sizes.withColumn("baseline", F.percentile(F.col("rows").cast("double"), F.lit(0.5)).over(w))
    out = out.withColumn("ratio", F.try_divide(F.col("rows").cast("double"), F.col("baseline")))
    return out.select(
        "load_time", "rows", "baseline", "ratio",
        F.coalesce((F.col("ratio") < 1 - tolerance) | (F.col("ratio") > 1 + tolerance), F.lit(False)).alias("anomaly"),
    )


# --------------------------------------------------------------------------- per id

def _row_sets(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Per non-NULL id and load ``k``: the number of distinct payload rows and a set signature.

    Rows are reduced to a 128-bit fingerprint on the map side, so only ``(id, load, h1, h2)``
    is shuffled; the signature of a set of distinct rows is its size and the two sums of its
    members' hashes, which equal another set's only if the sets are equal (short of a
    128-bit collision).
    """
    h1, h2 = row_fingerprint(RAW_PAYLOAD_COLUMNS)
    fp = raw.filter(F.col("id").isNotNull()).select("id", TS, h1.alias("h1"), h2.alias("h2"))
    distinct_rows = fp.select("id", TS, "h1", "h2").distinct()
    sig = distinct_rows.groupBy("id", TS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"),
    )
    return with_load_order(sig, loads.drop("n_loads")).drop(TS)


def load_diff(raw: DataFrame) -> DataFrame:
    """Ids added, removed, changed and unchanged in each load compared with the previous load.

    An id in both loads is unchanged when its sets of distinct payload rows are equal, judged
    by the sets' signatures (see :func:`_row_sets`); only narrow per-(id, load) rows move.
    """
    loads = load_index(raw)
    sets = _row_sets(raw, loads)
    prev = sets.select("id", (F.col("k") + 1).alias("k"), F.col("n").alias("pn"), F.col("s1").alias("p1"),
                       F.col("s2").alias("p2"))
    both = sets.join(prev, ["id", "k"], "full_outer").select(
        "k",
        F.col("n").isNotNull().alias("in_cur"),
        F.col("pn").isNotNull().alias("in_prev"),
        F.coalesce((F.col("n") == F.col("pn")) & (F.col("s1") == F.col("p1")) & (F.col("s2") == F.col("p2")),
                   F.lit(False)).alias("same"),
    )
    counts = both.groupBy("k").agg(
        F.count_if(F.col("in_cur")).alias("ids"),
        F.count_if(F.col("in_cur") & ~F.col("in_prev")).alias("added"),
        F.count_if(~F.col("in_cur") & F.col("in_prev")).alias("removed"),
        F.count_if(F.col("in_cur") & F.col("in_prev") & ~F.col("same")).alias("changed"),
        F.count_if(F.col("in_cur") & F.col("in_prev") & F.col("same")).alias("unchanged"),
    )
    prev_time = loads.select((F.col("k") + 1).alias("k"), F.col("load_time").alias("previous_load"))
    out = loads.drop("n_loads").join(counts, "k", "left").join(prev_time, "k", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select("load_time", "previous_load", z("ids"), z("added"), z("removed"), z("changed"), z("unchanged"))


def changed_fields_per_load(raw: DataFrame) -> DataFrame:
    """Per load and payload column, ids whose single row changed value since the previous load.

    Each row is reduced to its fingerprint and one NULL-safe hash per column before any
    shuffle; ids with exactly one distinct row in both loads are compared column by column
    on those hashes.
    """
    loads = load_index(raw)
    h1, h2 = row_fingerprint(RAW_PAYLOAD_COLUMNS)
    hashed = raw.filter(F.col("id").isNotNull()).select(
        "id", TS, h1.alias("h1"), h2.alias("h2"), *[value_hash(c).alias(c) for c in PAYLOAD_NO_ID]
    )
    distinct_rows = hashed.groupBy("id", TS, "h1", "h2").agg(*[F.first(c).alias(c) for c in PAYLOAD_NO_ID])
    single = distinct_rows.groupBy("id", TS).agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in PAYLOAD_NO_ID]
    ).filter(F.col("n") == 1)
    single = with_load_order(single, loads.drop("n_loads")).drop(TS, "n")
    prev = single.select("id", (F.col("k") + 1).alias("k"), *[F.col(c).alias(f"p_{c}") for c in PAYLOAD_NO_ID])
    j = single.join(prev, ["id", "k"], "inner")
    counts = j.groupBy("k").agg(*[F.count_if(F.col(c) != F.col(f"p_{c}")).alias(c) for c in PAYLOAD_NO_ID])
    later = loads.filter(F.col("k") > 1).drop("n_loads")
    out = later.join(counts, "k", "left")
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("changed")) for c in PAYLOAD_NO_ID]))
    return out.select("load_time", stack.alias("s")).select("load_time", "s.column_name", "s.changed")


def first_last_seen(raw: DataFrame) -> DataFrame:
    """First and last load of every id, loads present, loads skipped in between, presence in the newest load."""
    loads = load_index(raw)
    per = raw.filter(F.col("id").isNotNull()).groupBy("id", TS).agg(F.lit(1).alias("one"))
    per = with_load_order(per, loads)
    agg = per.groupBy("id").agg(
        F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"),
        F.count(F.lit(1)).alias("loads_present"), F.min("k").alias("k_first"), F.max("k").alias("k_last"),
        F.max("n_loads").alias("n_loads"),
    )
    return agg.select(
        "id", "first_seen", "last_seen", "loads_present",
        (F.col("k_last") - F.col("k_first") + 1 - F.col("loads_present")).cast("long").alias("loads_missed"),
        (F.col("k_last") == F.col("n_loads")).alias("in_latest"),
    )


def _per_id_load_state(raw: DataFrame, loads: DataFrame) -> DataFrame:
    per = raw.filter(F.col("id").isNotNull()).groupBy("id", TS).agg(
        F.min("state_province").alias("region")
    )
    return with_load_order(per, loads)


def brewery_churn_by_state(raw: DataFrame) -> DataFrame:
    """Per load and region, ids seen for the first time and ids whose last load was the previous one."""
    loads = load_index(raw)
    per = _per_id_load_state(raw, loads)
    span = per.groupBy("id").agg(
        F.min("k").alias("k_first"), F.max("k").alias("k_last"),
        F.min_by("region", "k").alias("first_region"), F.max_by("region", "k").alias("last_region"),
        F.max("n_loads").alias("n_loads"),
    )
    opens = span.select(F.col("k_first").alias("k"), F.col("first_region").alias("state_province"),
                        F.lit(1).alias("o"), F.lit(0).alias("d"))
    departs = (
        span.filter(F.col("k_last") < F.col("n_loads"))
        .select((F.col("k_last") + 1).alias("k"), F.col("last_region").alias("state_province"),
                F.lit(0).alias("o"), F.lit(1).alias("d"))
    )
    ev = opens.unionByName(departs).groupBy("k", "state_province").agg(
        F.sum("o").cast("long").alias("openings"), F.sum("d").cast("long").alias("departures")
    )
    return ev.join(loads, "k").select("load_time", "state_province", "openings", "departures")


def _one_row_per_id_load(raw: DataFrame) -> DataFrame:
    """One whole row per ``(id, load)`` for non-NULL ids; among differing rows the smallest payload."""
    return latest_per_key(raw.filter(F.col("id").isNotNull()), ["id", TS], [], PAYLOAD_NO_ID)


def brewery_scd2_history(raw: DataFrame) -> DataFrame:
    """Validity intervals per id: a new version whenever the payload differs from the previous load holding the id."""
    loads = load_index(raw)
    per = with_load_order(_one_row_per_id_load(raw), loads)
    per = per.withColumn("_k_last", F.max("k").over(Window.partitionBy("id")))
    w = Window.partitionBy("id").orderBy(TS)
    prev = [F.lag(c).over(w) for c in PAYLOAD_NO_ID]
    first = F.lag(TS).over(w).isNull()
    diff = None
    for c, p in zip(PAYLOAD_NO_ID, prev):
        e = ~F.col(c).eqNullSafe(p)
        diff = e if diff is None else diff | e
    starts = per.withColumn("_start", first | diff).filter(F.col("_start"))
    w2 = Window.partitionBy("id").orderBy(TS)
    v = starts.select(
        "id",
        F.row_number().over(w2).alias("version"),
        *PAYLOAD_NO_ID,
        F.col(TS).alias("valid_from"),
        F.lead(TS).over(w2).alias("valid_to"),
        (F.col("_k_last") == F.col("n_loads")).alias("_in_newest"),
    )
    return v.select(
        "id", "version", *PAYLOAD_NO_ID, "valid_from", "valid_to",
        (F.col("valid_to").isNull() & F.col("_in_newest")).alias("is_current"),
    )


def type_transitions(raw: DataFrame) -> DataFrame:
    """Counts of standardised type changes between consecutive loads holding a brewery."""
    std = raw.filter(F.col("id").isNotNull()).select("id", TS, std_lower("brewery_type").alias("t"))
    per = std.groupBy("id", TS, "t").agg(F.lit(1).alias("one")).groupBy("id", TS).agg(
        F.count(F.lit(1)).alias("n"), F.max("t").alias("t")
    )
    w = Window.partitionBy("id").orderBy(TS)
    per = per.select("id", TS, "n", "t", F.lag("n").over(w).alias("pn"), F.lag("t").over(w).alias("pt"))
    moves = per.filter((F.col("n") == 1) & (F.col("pn") == 1) & ~F.col("t").eqNullSafe(F.col("pt")))
    return moves.groupBy(F.col(TS).alias("load_time"), F.col("pt").alias("from_type"), F.col("t").alias("to_type")).agg(
        F.count(F.lit(1)).alias("breweries")
    )


def latest_per_brewery(raw: DataFrame) -> DataFrame:
    """Newest raw row of every id (NULL ids one group), with the id's row and load counts."""
    newest = latest_per_key(raw, ["id"], [TS], PAYLOAD_NO_ID)
    counts = (
        raw.groupBy("id", TS).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("id").agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("loads"))
    )
    j = newest.join(counts, newest["id"].eqNullSafe(counts["id"]), "inner").drop(counts["id"])
    return j.select(*RAW_COLUMNS, "row_count", "loads")


# --------------------------------------------------------------------------- marts over loads

def mart_per_load(raw: DataFrame) -> DataFrame:
    """The state mart as each load alone would have produced it under full refresh."""
    stg = models.staging_model(raw)
    us = models.us_rows(stg)
    # Ties are broken on the columns the mart reads (the start of the full tie order), so
    # the scan skips the others and the counts equal those of the full order.
    newest = latest_per_key(us, [TS, "brewery_id"], ["loaded_at"], models.MART_TIE_BREAK)
    cleaned = models.standardise(newest)
    return (
        cleaned.filter(F.col("state_province").isNotNull())
        .groupBy(F.col(TS).alias("load_time"), F.col("state_province").alias("state"))
        .agg(*models.mart_measures(cleaned))
    )


def mart_trend_by_state(raw: DataFrame) -> DataFrame:
    """Cleaned breweries per state as of every load, and the change since the previous load.

    An id counts, as of load L, in the state of its newest US row at or before L. Rather than
    rebuilding the cleaned layer once per load, each id's rows are reduced to one per load
    it appears in, and that row adds one to its state from its load until the id's next load.
    Summing these +1/-1 events per (load, state) and accumulating over loads gives every
    load's totals in one pass.
    """
    loads = load_index(raw)
    stg = models.us_rows(models.staging_model(raw)).select("brewery_id", TS, "state_province")
    # Rows of one id tied on the load instant are interchangeable here; keep the smallest
    # region among them, which needs only three columns from the scan.
    per = stg.groupBy("brewery_id", TS).agg(F.min("state_province").alias("state_province"))
    per = with_load_order(per, loads.drop("n_loads"), TS)
    w = Window.partitionBy("brewery_id").orderBy("k")
    per = per.withColumn("k_next", F.lead("k").over(w))
    plus = per.select("k", "state_province", F.lit(1).alias("e"))
    minus = per.filter(F.col("k_next").isNotNull()).select(F.col("k_next").alias("k"), "state_province", F.lit(-1).alias("e"))
    ev = plus.unionByName(minus).filter(F.col("state_province").isNotNull())
    ev = ev.groupBy("k", "state_province").agg(F.sum("e").cast("long").alias("e"))
    first = ev.groupBy("state_province").agg(F.min("k").alias("k"))
    grid = first.join(loads, "k").select(
        "state_province", F.explode(F.sequence(F.col("k"), F.col("n_loads"))).alias("k")
    )
    series = grid.join(ev, ["k", "state_province"], "left").withColumn("e", F.coalesce("e", F.lit(0)))
    ws = Window.partitionBy("state_province").orderBy("k")
    series = series.withColumn("total", F.sum("e").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    series = series.withColumn("prev", F.lag("total", 1, 0).over(ws))
    series = series.filter((F.col("total") > 0) | (F.col("prev") > 0))
    out = series.join(loads.drop("n_loads"), "k", "inner")
    return out.select(
        "load_time",
        F.col("state_province").alias("state"),
        F.col("total").cast("long").alias("total_breweries"),
        F.when(F.col("k") > 1, (F.col("total") - F.col("prev")).cast("long")).alias("delta"),
    )


# --------------------------------------------------------------------------- jobs

def duplicate_ids_per_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_ids_per_load(raw_breweries(spark, folder))


def row_count_per_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_count_per_load(raw_breweries(spark, folder))


def load_volume_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_volume_anomalies(raw_breweries(spark, folder))


def load_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_diff(raw_breweries(spark, folder))


def changed_fields_per_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return changed_fields_per_load(raw_breweries(spark, folder))


def first_last_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_last_seen(raw_breweries(spark, folder))


def brewery_churn_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return brewery_churn_by_state(raw_breweries(spark, folder))


def brewery_scd2_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return brewery_scd2_history(raw_breweries(spark, folder))


def type_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    return type_transitions(raw_breweries(spark, folder))


def latest_per_brewery_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_brewery(raw_breweries(spark, folder))


def mart_per_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return mart_per_load(raw_breweries(spark, folder))


def mart_trend_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return mart_trend_by_state(raw_breweries(spark, folder))


# --------------------------------------------------------------------------- reference SQL

_P15 = PAYLOAD_NO_ID
_P16 = list(RAW_PAYLOAD_COLUMNS)
_LOADS_CTE = """loads AS (
  SELECT load_time, row_number() OVER (ORDER BY load_time) AS k, count(*) OVER () AS n_loads
  FROM (SELECT DISTINCT ingestion_timestamp AS load_time FROM raw_breweries))"""


def _nse(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _any_diff(a: str, b: str, cols) -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols)


DUPLICATE_IDS_PER_LOAD_SQL = f"""
SELECT ingestion_timestamp AS load_time, id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT ingestion_timestamp, {', '.join(_P16)}, count(*) AS n FROM raw_breweries
      GROUP BY ALL) GROUP BY ingestion_timestamp, id HAVING sum(n) > 1"""

ROW_COUNT_PER_LOAD_SQL = """
SELECT ingestion_timestamp AS load_time, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) BETWEEN 7000 AND 15000 AS success
FROM raw_breweries GROUP BY ingestion_timestamp"""

LOAD_VOLUME_ANOMALIES_SQL = """
WITH s AS (SELECT ingestion_timestamp AS load_time, count(*) AS rows FROM raw_breweries GROUP BY 1),
b AS (SELECT load_time, rows, quantile_cont(rows::DOUBLE, 0.5) OVER (ORDER BY load_time
      ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS baseline FROM s)
SELECT load_time, rows, baseline, rows / baseline AS ratio,
       coalesce(rows / baseline < 0.8 OR rows / baseline > 1.2, false) AS anomaly FROM b"""

LOAD_DIFF_SQL = f"""
WITH {_LOADS_CTE},
d AS (SELECT DISTINCT r.*, l.k FROM raw_breweries r JOIN loads l ON r.ingestion_timestamp = l.load_time
      WHERE r.id IS NOT NULL),
sizes AS (SELECT id, k, count(*) AS n FROM d GROUP BY id, k),
shared AS (SELECT c.id, c.k, count(*) AS m FROM d c JOIN d p ON c.id = p.id AND p.k = c.k - 1
           AND {_nse('c', 'p', _P15)} GROUP BY c.id, c.k),
b AS (SELECT coalesce(s.k, p.k + 1) AS k, s.n, p.n AS n_prev, coalesce(sh.m, 0) AS m
      FROM sizes s FULL JOIN sizes p ON s.id = p.id AND s.k = p.k + 1
      LEFT JOIN shared sh ON sh.id = coalesce(s.id, p.id) AND sh.k = coalesce(s.k, p.k + 1)),
c AS (SELECT k,
   count(*) FILTER (WHERE n IS NOT NULL) AS ids,
   count(*) FILTER (WHERE n IS NOT NULL AND n_prev IS NULL) AS added,
   count(*) FILTER (WHERE n IS NULL AND n_prev IS NOT NULL) AS removed,
   count(*) FILTER (WHERE n IS NOT NULL AND n_prev IS NOT NULL AND NOT (n = n_prev AND n = m)) AS changed,
   count(*) FILTER (WHERE n IS NOT NULL AND n_prev IS NOT NULL AND n = n_prev AND n = m) AS unchanged
   FROM b GROUP BY k)
SELECT l.load_time, lp.load_time AS previous_load, coalesce(ids, 0) AS ids, coalesce(added, 0) AS added,
       coalesce(removed, 0) AS removed, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged
FROM loads l LEFT JOIN c ON c.k = l.k LEFT JOIN loads lp ON lp.k = l.k - 1"""

CHANGED_FIELDS_PER_LOAD_SQL = f"""
WITH {_LOADS_CTE},
d AS (SELECT DISTINCT r.*, l.k FROM raw_breweries r JOIN loads l ON r.ingestion_timestamp = l.load_time
      WHERE r.id IS NOT NULL),
one AS (SELECT * FROM d WHERE (id, k) IN (SELECT (id, k) FROM d GROUP BY id, k HAVING count(*) = 1)),
pairs AS (SELECT c.k, {', '.join(f'(c.{x} IS DISTINCT FROM p.{x})::INT AS {x}' for x in _P15)}
          FROM one c JOIN one p ON c.id = p.id AND p.k = c.k - 1),
cols AS (SELECT unnest([{', '.join(repr(x) for x in _P15)}]) AS column_name),
u AS (UNPIVOT pairs ON {', '.join(_P15)} INTO NAME column_name VALUE ch),
agg AS (SELECT k, column_name, sum(ch)::BIGINT AS changed FROM u GROUP BY ALL)
SELECT l.load_time, cols.column_name, coalesce(agg.changed, 0) AS changed
FROM loads l, cols LEFT JOIN agg ON agg.k = l.k AND agg.column_name = cols.column_name
WHERE l.k > 1"""

FIRST_LAST_SEEN_SQL = f"""
WITH {_LOADS_CTE},
p AS (SELECT DISTINCT id, k, n_loads FROM raw_breweries r JOIN loads l ON r.ingestion_timestamp = l.load_time
      WHERE id IS NOT NULL)
SELECT p.id, min(l.load_time) AS first_seen, max(l.load_time) AS last_seen, count(*) AS loads_present,
       (max(p.k) - min(p.k) + 1 - count(*))::BIGINT AS loads_missed, max(p.k) = max(p.n_loads) AS in_latest
FROM p JOIN loads l ON l.k = p.k GROUP BY p.id"""

BREWERY_CHURN_BY_STATE_SQL = f"""
WITH {_LOADS_CTE},
p AS (SELECT id, k, n_loads, min(state_province) AS region FROM raw_breweries r
      JOIN loads l ON r.ingestion_timestamp = l.load_time WHERE id IS NOT NULL GROUP BY id, k, n_loads),
s AS (SELECT id, min(k) AS kf, max(k) AS kl, arg_min_null(region, k) AS fr, arg_max_null(region, k) AS lr,
      max(n_loads) AS n_loads FROM p GROUP BY id),
e AS (SELECT kf AS k, fr AS state_province, 1 AS o, 0 AS d FROM s
      UNION ALL SELECT kl + 1, lr, 0, 1 FROM s WHERE kl < n_loads)
SELECT l.load_time, e.state_province, sum(o)::BIGINT AS openings, sum(d)::BIGINT AS departures
FROM e JOIN loads l ON l.k = e.k GROUP BY l.load_time, e.state_province"""

_ROW_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _P15)

BREWERY_SCD2_HISTORY_SQL = f"""
WITH {_LOADS_CTE},
one AS (SELECT * FROM (SELECT r.*, l.k, l.n_loads, row_number() OVER (PARTITION BY id, ingestion_timestamp
        ORDER BY {_ROW_ORDER}) AS rn FROM raw_breweries r JOIN loads l ON r.ingestion_timestamp = l.load_time
        WHERE id IS NOT NULL) WHERE rn = 1),
marked AS (SELECT *, max(k) OVER (PARTITION BY id) AS k_last,
   lag(ingestion_timestamp) OVER w IS NULL OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _P15)} AS st
   FROM one WINDOW w AS (PARTITION BY id ORDER BY ingestion_timestamp)),
v AS (SELECT id, row_number() OVER w2 AS version, {', '.join(_P15)}, ingestion_timestamp AS valid_from,
      lead(ingestion_timestamp) OVER w2 AS valid_to, k_last = n_loads AS in_newest
      FROM marked WHERE st WINDOW w2 AS (PARTITION BY id ORDER BY ingestion_timestamp))
SELECT id, version::INT AS version, {', '.join(_P15)}, valid_from, valid_to,
       valid_to IS NULL AND in_newest AS is_current FROM v"""

TYPE_TRANSITIONS_SQL = f"""
WITH s AS (SELECT DISTINCT id, ingestion_timestamp, lower(trim(brewery_type, {sqltext.WS})) AS t
           FROM raw_breweries WHERE id IS NOT NULL),
p AS (SELECT id, ingestion_timestamp, count(*) AS n, max(t) AS t FROM s GROUP BY ALL),
l AS (SELECT *, lag(n) OVER w AS pn, lag(t) OVER w AS pt FROM p
      WINDOW w AS (PARTITION BY id ORDER BY ingestion_timestamp))
SELECT ingestion_timestamp AS load_time, pt AS from_type, t AS to_type, count(*) AS breweries
FROM l WHERE n = 1 AND pn = 1 AND t IS DISTINCT FROM pt GROUP BY ALL"""

LATEST_PER_BREWERY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST,
           {_ROW_ORDER}) AS rn,
           count(*) OVER (PARTITION BY id) AS row_count FROM raw_breweries),
n AS (SELECT id, count(DISTINCT ingestion_timestamp) AS loads FROM raw_breweries GROUP BY id)
SELECT {', '.join('r.' + c for c in RAW_COLUMNS)}, r.row_count, n.loads
FROM r JOIN n ON r.id IS NOT DISTINCT FROM n.id WHERE rn = 1"""

MART_PER_LOAD_SQL = f"""
WITH stg AS ({sqltext.STAGING_SELECT}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ingestion_timestamp, brewery_id
           ORDER BY {sqltext.TIE_ORDER}) AS rn
           FROM stg WHERE {sqltext.std_sql('country')} = 'united states'),
cleaned AS (SELECT ingestion_timestamp, state_province, {sqltext.std_sql('brewery_type')} AS brewery_type,
            website_url, (latitude IS NOT NULL AND longitude IS NOT NULL) AS has_coordinates
            FROM ranked WHERE rn = 1)
SELECT ingestion_timestamp AS load_time, state_province AS state, {sqltext.mart_measures_sql()}
FROM cleaned WHERE state_province IS NOT NULL GROUP BY ingestion_timestamp, state_province"""

MART_TREND_BY_STATE_SQL = f"""
WITH {_LOADS_CTE},
stg AS ({sqltext.STAGING_SELECT}),
us AS (SELECT s.*, l.k FROM stg s JOIN loads l ON s.ingestion_timestamp = l.load_time
       WHERE {sqltext.std_sql('country')} = 'united states'),
hist AS (SELECT l.k AS at_k, u.* FROM loads l JOIN us u ON u.k <= l.k),
ranked AS (SELECT at_k, state_province, row_number() OVER (PARTITION BY at_k, brewery_id
           ORDER BY ingestion_timestamp DESC, state_province ASC NULLS LAST) AS rn FROM hist),
cnt AS (SELECT at_k AS k, state_province, count(*) AS total FROM ranked
        WHERE rn = 1 AND state_province IS NOT NULL GROUP BY ALL),
states AS (SELECT DISTINCT state_province FROM cnt),
grid AS (SELECT l.k, l.load_time, s.state_province, coalesce(c.total, 0) AS total
         FROM loads l, states s LEFT JOIN cnt c ON c.k = l.k AND c.state_province = s.state_province),
t AS (SELECT *, lag(total, 1, 0) OVER (PARTITION BY state_province ORDER BY k) AS prev FROM grid)
SELECT load_time, state_province AS state, total::BIGINT AS total_breweries,
       CASE WHEN k > 1 THEN (total - prev)::BIGINT END AS delta
FROM t WHERE total > 0 OR prev > 0"""
