"""Inferring the state of breweries that lack one from where the others are.

Each brewery gives a few clues: its city, postal area, telephone area, website host and map cell.
Training counts how often each clue goes with each state. For a brewery without a state, the evidence of its
clues is multiplied (naive Bayes). The model is a table of counts, so training and inference are joins and
aggregates, whatever the size of the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.text import is_non_blank, norm_key, std_lower, trim_ws, url_host
from brewlake.plans import models
from brewlake.session import ensure_checkpoint_dir
from brewlake.sources.tables import raw_breweries

#: Weight of the overall share of a state against what a clue shows: higher values trust rare clues less.
SMOOTHING = 2.0
INFERRED = "brewery_id string, inferred_state string, confidence double"


def clues() -> Column:
    """``array<string>`` of a brewery's clues, each with its kind; missing fields give none."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    place = [F.floor(F.col(c)).cast("long").cast("string") for c in ("latitude", "longitude")]
    single = [
        ("city", norm_key("city")), ("postal", F.regexp_extract("postal_code", r"^\s*([0-9]{3})", 1)),
        ("phone", F.regexp_extract(digits, "^1?([2-9][0-9]{2})[0-9]{7}$", 1)), ("host", url_host("website_url")),
        ("cell", F.concat_ws(",", *[F.when(F.col("has_coordinates"), p) for p in place])),
    ]
    named = [F.when(value != "", F.concat(F.lit(f"{kind}:"), value)) for kind, value in single]
    return F.array_compact(F.array(*named))


def learn_states(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts from cleaned rows with a state: ``(state_key, state, share)`` and ``(clue, state_key, n)``.

    Spellings that differ in edge white space or case are one state, called by its most frequent spelling.
    """
    rows = known.select(std_lower("state_province").alias("state_key"), trim_ws("state_province").alias("state"), clues().alias("clues"))
    spellings = rows.groupBy("state_key", "state").agg(F.count("*").alias("n"))
    states = spellings.groupBy("state_key").agg(
        F.min_by("state", F.struct(-F.col("n"), F.col("state"))).alias("state"), F.sum("n").alias("n")
    )
    evidence = rows.select("state_key", F.explode("clues").alias("clue")).groupBy("clue", "state_key").agg(F.count("*").alias("n"))
    return states.select("state_key", "state", (F.col("n") / known.count()).alias("share")), evidence


def infer_states(model: tuple[DataFrame, DataFrame], rows: DataFrame) -> DataFrame:
    """``brewery_id``, ``inferred_state`` and its probability as ``confidence`` for each cleaned row.

    A row without a known clue gets the most frequent state. Without any state to learn from
    there is no output.
    """
    states, evidence = model
    usual = states.orderBy(F.desc("share"), "state_key").first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], INFERRED)
    given = rows.select("brewery_id", F.explode(clues()).alias("clue"))
    # How much likelier each clue makes a state than its overall share.
    found = given.join(evidence, "clue").join(states, "state_key").groupBy("brewery_id", "state_key", "state", "share").agg(
        F.sum(F.log1p(F.col("n") / (SMOOTHING * F.col("share")))).alias("gain")
    )
    plain = rows.select("brewery_id", *(F.lit(usual[c]).alias(c) for c in ("state_key", "state", "share")), F.lit(0.0).alias("gain"))
    scored = found.unionByName(plain).groupBy("brewery_id", "state_key", "state", "share").agg(F.max("gain").alias("gain"))
    # States that no clue speaks for keep their overall share.
    weight = F.col("share") * F.exp("gain")
    return scored.groupBy("brewery_id").agg(
        F.max_by("state", F.struct(weight, F.col("state_key"))).alias("inferred_state"),
        (F.max(weight) / (F.sum(weight) + F.greatest(1 - F.sum("share"), F.lit(0.0)))).alias("confidence"),
    )


def recover_missing_states(cleaned: DataFrame) -> DataFrame:
    """The likeliest state of every cleaned brewery whose own is NULL or blank."""
    ensure_checkpoint_dir(cleaned.sparkSession)
    cleaned = cleaned.select(
        "brewery_id", "city", "state_province", "postal_code", "phone", "website_url", "latitude", "longitude", "has_coordinates"
    ).checkpoint()
    has_state = is_non_blank("state_province")
    return infer_states(learn_states(cleaned.filter(has_state)), cleaned.filter(~has_state))


def recover_missing_states_job(spark: SparkSession, folder: str) -> DataFrame:
    """States for the cleaned breweries that the state mart cannot count, learned from all others."""
    return recover_missing_states(models.cleaned_model(models.staging_model(raw_breweries(spark, folder))))
