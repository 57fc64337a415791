"""Operators over a table that keeps many loads, each stamped with one load instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def load_index(df: DataFrame, load_col: str = "ingestion_timestamp") -> DataFrame:
    """The load dimension: one row per load instant, its 1-based order ``k`` and ``n_loads``.

    The distinct step is a partial aggregate on every map task, so only one row per load
    and task reaches the shuffle. The ordering window then runs on that tiny table (one row
    per load, a few hundred per year of daily loads); joins against it are turned into
    broadcast joins by adaptive execution once its size has been measured.
    """
    loads = df.select(F.col(load_col).alias("load_time")).distinct()
    loads = loads.withColumn("k", F.row_number().over(Window.orderBy("load_time")))
    return loads.withColumn("n_loads", F.count(F.lit(1)).over(Window.partitionBy()))


def with_load_order(df: DataFrame, loads: DataFrame, load_col: str = "ingestion_timestamp") -> DataFrame:
    """Attach the load order ``k`` to every row."""
    return df.join(loads, df[load_col] == loads["load_time"], "inner").drop("load_time")


def _tagged(cols: Sequence[str]) -> list[Column]:
    # A NULL flag per column keeps (NULL, 'x') and ('x', NULL) apart: hash functions skip NULLs.
    return [F.struct(F.col(c).isNull(), F.col(c)) for c in cols]


def row_fingerprint(cols: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's values, NULL-safe (a 128-bit fingerprint)."""
    tagged = _tagged(cols)
    return F.xxhash64(F.lit(1), *tagged), F.xxhash64(F.lit(2), *tagged)


def value_hash(col: str) -> Column:
    """A NULL-safe 64-bit hash of one column's value."""
    return F.xxhash64(*_tagged([col]))
