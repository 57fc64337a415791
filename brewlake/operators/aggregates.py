"""Schema-generic aggregate expressions and grouped operators.

The expressions are meant to be combined in a single ``groupBy().agg()``, so any number of
measures costs one scan and one shuffle with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.numeric import pct


def row_count(alias: str = "rows") -> Column:
    """Rows per group."""
    return F.count(F.lit(1)).alias(alias)


def category_counts(col: str, values: Sequence[str], alias: str = "{v}") -> list[Column]:
    """One count per listed value (0, never NULL, when absent); unlike ``pivot``, no NULL cells."""
    return [F.count_if(F.col(col) == F.lit(v)).alias(alias.format(v=v)) for v in values]


def coverage_pct(predicate: Column, alias: str, digits: int | None = 2) -> Column:
    """Percentage of a group's rows meeting ``predicate``, rounded half away from zero."""
    return pct(F.count_if(F.coalesce(predicate, F.lit(False))), F.count(F.lit(1)), digits).alias(alias)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count", ignore_nulls: bool = False) -> DataFrame:
    """Keys occurring more than once, with their counts. NULL is a key like any other unless ignored."""
    rows = df
    if ignore_nulls:
        for k in keys:
            rows = rows.filter(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def conform_schema(df: DataFrame, columns: Sequence[str], cast: str = "string") -> DataFrame:
    """Project a fixed column list: missing columns become NULL, extras are dropped, values cast.

    Column names are matched exactly (case-sensitively), whatever the session's case setting.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{c}`").cast(cast) if c in present else F.lit(None).cast(cast)).alias(c) for c in columns
    ])
