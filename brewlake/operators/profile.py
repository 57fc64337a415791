"""Column profiles computed as one long-form aggregation.

Wide profiles (one measure per column) are computed by turning each row into
``(column_name, value)`` pairs and aggregating by ``(column_name, value)``: the partial
aggregate collapses repeated values on every map task, and exact distinct counts then
need one more cheap aggregation instead of one ``count(DISTINCT ...)`` expansion per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.numeric import pct
from brewlake.functions.text import std_lower, trim_ws


def long_form(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """One ``(column_name, value)`` row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact empties, blanks (white space only), filled, NULL percentage."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__n"))
        if c in string_cols:
            aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"{c}__e"))
            aggs.append(F.count_if((F.col(c) != F.lit("")) & (trim_ws(c) == F.lit(""))).alias(f"{c}__b"))
    one = df.agg(*aggs)
    items = []
    for c in df.columns:
        e = F.col(f"{c}__e") if c in string_cols else F.lit(0).cast("long")
        b = F.col(f"{c}__b") if c in string_cols else F.lit(0).cast("long")
        items.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("nulls"), e.alias("empties"), b.alias("blanks")))
    out = one.select("rows", F.inline(F.array(*items)))
    return out.select(
        "column_name", "rows", "nulls", "empties", "blanks",
        (F.col("rows") - F.col("nulls") - F.col("empties") - F.col("blanks")).alias("filled"),
        pct(F.col("nulls"), F.col("rows")).alias("null_pct"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per string column: distinct values exact and normalised, length range, padded and non-ASCII values."""
    lf = long_form(df, columns).filter(F.col("value").isNotNull())
    per_value = lf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_value = per_value.select(
        "column_name", "value", "n",
        std_lower("value").alias("norm"),
        F.char_length("value").alias("len"),
        (F.col("value") != trim_ws("value")).alias("padded"),
        F.col("value").rlike(r"[^\x00-\x7F]").alias("non_ascii"),
    )
    norms = per_value.groupBy("column_name", "norm").agg(F.lit(1).alias("one")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_normalised")
    )
    main = per_value.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("len").alias("min_length"),
        F.max("len").alias("max_length"),
        F.sum(F.when(F.col("padded"), F.col("n")).otherwise(0)).cast("long").alias("padded"),
        F.sum(F.when(F.col("non_ascii"), F.col("n")).otherwise(0)).cast("long").alias("non_ascii"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(main, "column_name", "left").join(norms, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce("distinct_normalised", F.lit(0)).cast("long").alias("distinct_normalised"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
        F.coalesce("padded", F.lit(0)).cast("long").alias("padded"),
        F.coalesce("non_ascii", F.lit(0)).cast("long").alias("non_ascii"),
    )
