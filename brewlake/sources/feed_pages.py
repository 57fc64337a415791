"""Feed page responses: from raw fetches to per-run verdicts and snapshot records.

A *feed run* is one ``(feed_id, run_date)``. Its pages are fetched in order until the first
page whose body is an empty JSON array; a failed fetch is retried as a new row, and the
latest fetch of a page number is its *effective* response. A run is *good* when it has an
end page and every page below it is present, returned status 200 and holds a JSON array
of objects; only good runs deliver records.

Everything is computed per run with aggregations (end page, page counts, verdicts) joined
back to pages on ``(feed_id, run_date)``; no run is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions import jsontext as J
from brewlake.functions.numeric import pct
from brewlake.operators.dedupe import latest_per_key

RUN = ["feed_id", "run_date"]
PAGE_KEY = RUN + ["page"]

PAGE_SCHEMA = (
    "page_id bigint, feed_id bigint, run_date date, page int, fetched_at timestamp, "
    "http_status int, body string"
)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed pages under their explicit schema (no inference)."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{folder.rstrip('/')}/feed_pages.parquet")


def classify(pages: DataFrame) -> DataFrame:
    """Add ``elements`` and ``n_elements`` (NULL unless a JSON array), ``is_empty`` and the
    first ``reason`` the page is bad. The body is parsed once; only bodies that are not
    arrays are parsed a second time, to tell 'not_json' from 'not_array'."""
    body = F.col("body")
    parsed = pages.withColumn("elements", J.elements(body))
    elems = F.col("elements")
    n = F.when(elems.isNotNull(), F.size(elems))
    reason = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(body.isNull(), "null_body")
        .when(elems.isNull() & ~J.is_json(body), "not_json")
        .when(elems.isNull(), "not_array")
        .when(~J.all_objects(body, elems), "bad_element")
    )
    return parsed.withColumns({"n_elements": n, "is_empty": F.coalesce(n == 0, F.lit(False)), "reason": reason})


def effective_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every ``(feed_id, run_date, page)``."""
    return latest_per_key(pages, PAGE_KEY, ["fetched_at"], ["page_id"])


def with_verdict(eff: DataFrame) -> DataFrame:
    """Add to each page its run's ``end_page``, ``pages_below`` it, ``bad_pages`` among these, and whether it is ``good``.

    ``eff`` is the classified effective pages. Runs are judged over windows, so the pages go on with
    their elements: no join reads them again, which would parse every body once more.
    """
    run = Window.partitionBy(*RUN)
    end = F.min(F.when(F.col("is_empty"), F.col("page"))).over(run)
    has_run = F.col("feed_id").isNotNull() & F.col("run_date").isNotNull()
    below = has_run & (F.col("page") >= 1) & (F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
    counted = eff.withColumn("end_page", end).withColumns({
        "pages_below": F.count_if(below).over(run),
        "bad_pages": F.count_if(below & F.col("reason").isNotNull()).over(run),
    })
    good = (
        F.col("end_page").isNotNull()
        & (F.col("pages_below") == F.col("end_page") - 1)
        & (F.col("bad_pages") == 0)
    )
    return counted.withColumn("good", F.coalesce(good, F.lit(False)))


def run_status(eff: DataFrame) -> DataFrame:
    """One row per feed run: ``end_page``, ``good`` and the counts that decide it.

    ``eff`` is the classified effective pages.
    """
    pages = with_verdict(eff.select(*PAGE_KEY, "is_empty", "reason"))
    return pages.groupBy(*RUN).agg(
        *[F.max(c).alias(c) for c in ("end_page", "page", "pages_below", "bad_pages", "good")]
    ).withColumnRenamed("page", "max_page")


def classified_effective(pages: DataFrame) -> DataFrame:
    """The classified latest fetch of every page (the input of run verdicts)."""
    return classify(effective_pages(pages))


def delivered() -> Column:
    """Whether a page of a good run lies before its end page."""
    return (F.col("page") >= 1) & (F.col("page") < F.col("end_page"))


def records_in(good: DataFrame) -> DataFrame:
    """Records of the pages of good runs, which carry their run's ``end_page``."""
    out = good.filter(delivered()).select(*RUN, "page", F.posexplode("elements").alias("pos", "record"))
    return out.select(*RUN, "page", F.col("pos").cast("int").alias("pos"), "record", J.record_id("record").alias("id"))


def records_from(eff: DataFrame, status: DataFrame) -> DataFrame:
    """Records of good runs from classified effective pages and their runs' status."""
    return records_in(eff.join(status.filter("good").select(*RUN, "end_page"), RUN))


def records(pages: DataFrame) -> DataFrame:
    """Snapshot records of good runs: one row per array element, in page order, duplicates kept."""
    return records_in(with_verdict(classified_effective(pages)).filter("good"))


def quarantine(pages: DataFrame) -> DataFrame:
    """Page responses that make a run fail, with the reason; plus 'no_end' and 'missing_page' rows."""
    eff = classified_effective(pages)
    return quarantine_from(eff, run_status(eff))


def quarantine_from(eff: DataFrame, status: DataFrame) -> DataFrame:
    below = eff.join(status.select(*RUN, "end_page"), RUN).filter(
        F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))
    )
    bad = below.filter(F.col("reason").isNotNull()).select(
        "page_id", *RUN, "page", "http_status", "reason"
    )
    no_end = status.filter(F.col("end_page").isNull()).select(
        F.lit(None).cast("bigint").alias("page_id"), *RUN, F.lit(None).cast("int").alias("page"),
        F.lit(None).cast("int").alias("http_status"), F.lit("no_end").alias("reason"),
    )
    top = F.coalesce(F.col("end_page") - 1, F.col("max_page"))
    expected = status.filter(top >= 1).select(*RUN, F.explode(F.sequence(F.lit(1), top)).alias("page"))
    missing = expected.join(eff.select(*PAGE_KEY), PAGE_KEY, "left_anti").select(
        F.lit(None).cast("bigint").alias("page_id"), *RUN, F.col("page").cast("int").alias("page"),
        F.lit(None).cast("int").alias("http_status"), F.lit("missing_page").alias("reason"),
    )
    return bad.unionByName(no_end).unionByName(missing)


def run_page_stats(pages: DataFrame, feed_table: DataFrame) -> DataFrame:
    """Per feed run: requests, retried pages, end page, records, short pages, verdict, fetch span.

    Request counts come from a per-page aggregate over narrow columns (no body is read for
    them); content counts come from the classified effective pages.
    """
    per_page = pages.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("f0"), F.max("fetched_at").alias("f1")
    )
    per_run = per_page.groupBy(*RUN).agg(
        F.sum("n").cast("long").alias("requests"),
        F.count_if(F.col("n") > 1).alias("retried_pages"),
        F.min("f0").alias("first_fetch"),
        F.max("f1").alias("last_fetch"),
    )
    eff = classified_effective(pages)
    status = run_status(eff)
    last_page = F.coalesce(F.col("end_page") - 1, F.col("max_page"))
    below = (
        eff.join(status.select(*RUN, "end_page", "max_page"), RUN)
        .join(feed_table.select("feed_id", "per_page"), "feed_id", "left")
        .filter(F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
    )
    content = below.groupBy(*RUN).agg(
        F.sum(F.coalesce("n_elements", F.lit(0))).cast("long").alias("records"),
        F.count_if(
            F.col("n_elements").isNotNull() & (F.col("n_elements") < F.col("per_page")) & (F.col("page") != last_page)
        ).alias("short_pages"),
    )
    out = per_run.join(status.select(*RUN, "end_page", "good"), RUN, "left").join(content, RUN, "left")
    return out.select(
        *RUN, "requests", "retried_pages",
        F.col("end_page").cast("int").alias("end_page"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("short_pages", F.lit(0)).cast("long").alias("short_pages"),
        F.coalesce("good", F.lit(False)).alias("good"),
        "first_fetch", "last_fetch",
    )


def pages_after_empty(pages: DataFrame) -> DataFrame:
    """Every fetch numbered above its run's end page, with the number of elements it held."""
    eff = classify(effective_pages(pages))
    ends = eff.groupBy(*RUN).agg(F.min(F.when(F.col("is_empty"), F.col("page"))).alias("end_page"))
    out = pages.join(ends.filter(F.col("end_page").isNotNull()), RUN).filter(F.col("page") > F.col("end_page"))
    return out.select("page_id", *RUN, "page", "http_status", J.array_length("body").cast("int").alias("elements"))


def retried_pages(pages: DataFrame) -> DataFrame:
    """Page numbers fetched more than once in a run: attempts, failures and the final outcome."""
    latest = F.struct(F.col("fetched_at"), F.col("page_id"))
    agg = pages.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") != 200).alias("failed_attempts"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by("http_status", latest).alias("final_status"),
        F.max_by(J.array_length("body").isNotNull(), latest).alias("final_is_array"),
    )
    return agg.filter(F.col("attempts") >= 2)


# --------------------------------------------------------------------------- record keys

def all_page_records(pages: DataFrame) -> DataFrame:
    """Object elements of every body that parses as a JSON array (every fetch counts)."""
    out = pages.select("page_id", *RUN, F.posexplode(J.elements("body")).alias("pos", "record"))
    return out.filter(F.ltrim("record").startswith("{"))


def record_keys(recs: DataFrame) -> DataFrame:
    """One row per (record, top-level key) with the value's JSON kind."""
    kv = recs.select("*", F.explode(F.from_json("record", "map<string,variant>")).alias("key", "value"))
    return kv.withColumn("kind", J.json_kind(F.col("value"))).drop("value")


def unknown_keys(pages: DataFrame) -> DataFrame:
    """Keys outside the 16 payload keys, per run date: records, JSON nulls and feeds."""
    kv = record_keys(all_page_records(pages)).filter(~F.col("key").isin(J.KNOWN_KEYS))
    return kv.groupBy(F.col("key").alias("key_name"), "run_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "null").alias("null_values"),
        F.count_distinct("feed_id").alias("feeds"),
    )


def non_string_values(pages: DataFrame) -> DataFrame:
    """Payload fields delivered as numbers, booleans, arrays or objects rather than strings."""
    recs = all_page_records(pages).withColumn("rid", J.record_id("record"))
    kv = record_keys(recs).filter(F.col("key").isin(J.KNOWN_KEYS) & F.col("kind").isin("number", "boolean", "array", "object"))
    return kv.groupBy(F.col("key").alias("key_name"), "kind").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("rid").alias("distinct_ids")
    )


def case_variant_keys(pages: DataFrame) -> DataFrame:
    """Keys that equal a payload key only after lower-casing, and the values the load loses."""
    def is_variant(key: Column) -> Column:
        return ~key.isin(J.KNOWN_KEYS) & F.lower(key).isin(J.KNOWN_KEYS)

    # Only records with such a key are read in full.
    recs = all_page_records(pages).filter(F.exists(F.json_object_keys("record"), is_variant))
    kv = record_keys(recs.withColumn("fields", J.record_fields("record"))).filter(is_variant(F.col("key")))
    known_value = None
    for k in J.KNOWN_KEYS:
        e = F.when(F.lower("key") == k, F.col("fields")[k])
        known_value = e if known_value is None else F.coalesce(known_value, e)
    lost = (F.col("kind") != "null") & known_value.isNull()
    return kv.groupBy(F.col("key").alias("key_name"), F.lower("key").alias("known_key")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lost).alias("lost_values")
    )


def key_coverage(recs: DataFrame) -> DataFrame:
    """Per run date and payload key: records, records with the key, with a non-null value, and share."""
    keys = F.json_object_keys("record")
    fields = J.record_fields("record")
    present = [F.array_contains(F.col("keys"), k).alias(f"p_{k}") for k in J.KNOWN_KEYS]
    nonnull = [F.col("fields")[k].isNotNull().alias(f"v_{k}") for k in J.KNOWN_KEYS]
    flags = recs.select("run_date", keys.alias("keys"), fields.alias("fields")).select("run_date", *present, *nonnull)
    agg = flags.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(f"p_{k}")).alias(f"p_{k}") for k in J.KNOWN_KEYS],
        *[F.count_if(F.col(f"v_{k}")).alias(f"v_{k}") for k in J.KNOWN_KEYS],
    )
    items = F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.col(f"p_{k}").alias("present"), F.col(f"v_{k}").alias("non_null"))
        for k in J.KNOWN_KEYS
    ])
    out = agg.select("run_date", "records", F.inline(items))
    return out.select("run_date", "key_name", "records", "present", "non_null",
                      pct(F.col("present"), F.col("records")).alias("present_pct"))


def coverage_drift(pages: DataFrame) -> DataFrame:
    """Per good feed run and payload key: records and key coverage, next to the feed's previous good run.

    A good run without records counts 0 records and has no coverage.
    """
    good = with_verdict(classified_effective(pages)).filter("good")
    # The outer explode keeps runs without records.
    recs = good.select(*RUN, F.explode_outer(F.when(delivered(), F.col("elements"))).alias("record"))
    runs = recs.select(*RUN, "record", J.record_fields("record").alias("fields")).groupBy(*RUN).agg(
        F.count("record").alias("records"), *[F.count(F.col("fields")[k]).alias(f"v_{k}") for k in J.KNOWN_KEYS]
    ).fillna(0)
    keys = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(f"v_{k}").alias("non_null")) for k in J.KNOWN_KEYS])
    now = runs.select(*RUN, "records", F.inline(keys)).withColumn(
        "coverage_pct", F.try_divide(F.lit(100.0) * F.col("non_null"), F.col("records"))
    )
    before = Window.partitionBy("feed_id", "key_name").orderBy("run_date")
    now = now.withColumns({f"previous_{c}": F.lag(c).over(before) for c in ("run_date", "records", "non_null", "coverage_pct")})
    return now.select(
        *RUN, "key_name", "previous_run_date", "records", "previous_records",
        (F.col("records") - F.col("previous_records")).alias("records_change"), "non_null", "previous_non_null",
        "coverage_pct", "previous_coverage_pct", (F.col("coverage_pct") - F.col("previous_coverage_pct")).alias("coverage_change"),
    )


def runs_in_force(status: DataFrame) -> DataFrame:
    """For every run date and feed, the feed's newest good run up to then, as ``source_run_date``.

    A bad or absent run leaves the run before it in force. There is one row per day on the driver.
    """
    days = sorted(r.run_date for r in status.select("run_date").distinct().collect())
    following = F.lead("run_date").over(Window.partitionBy("feed_id").orderBy("run_date"))
    runs = status.filter("good").select("feed_id", F.col("run_date").alias("source_run_date"), following.alias("next"))
    covered = F.filter(
        F.array(*map(F.lit, days)).cast("array<date>"),
        lambda d: (d >= F.col("source_run_date")) & (F.col("next").isNull() | (d < F.col("next"))),
    )
    return runs.select("feed_id", "source_run_date", F.explode(covered).alias("run_date"))


def snapshot_counts(recs: DataFrame) -> DataFrame:
    """Per run date: good runs, records, distinct ids, NULL ids and ids repeated in the snapshot."""
    per_id = recs.filter(F.col("id").isNotNull()).groupBy("run_date", "id").agg(F.count(F.lit(1)).alias("n"))
    ids = per_id.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("n") > 1).alias("repeated_ids")
    )
    runs = recs.groupBy("run_date", "feed_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("id").isNull()).alias("nulls")
    ).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("good_runs"), F.sum("n").cast("long").alias("records"),
        F.sum("nulls").cast("long").alias("null_ids"),
    )
    out = runs.join(ids, "run_date", "left")
    return out.select(
        "run_date", "good_runs", "records",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        "null_ids",
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
    )
