"""Top-1-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    tie_break: Sequence[str] | None = None,
    rank_col: str = "_rank",
) -> DataFrame:
    """Keep the whole newest row of every key.

    ``newest_first`` columns order rows descending (NULLs last); ``tie_break`` columns then
    order ascending (NULLs last) so that a winner among tied rows is repeatable. By default
    the tie-break is every other column, which makes the result independent of partitioning.
    NULL keys form one group, as in SQL's ``PARTITION BY``.

    Plan: ``row_number() = 1`` becomes a partial ``WindowGroupLimit`` before the shuffle, so
    each map task sends at most one row per key and a hot key (such as the NULL group) cannot
    overload one reducer.
    """
    if tie_break is None:
        used = set(keys) | set(newest_first)
        tie_break = [c for c in df.columns if c not in used]
    order: list[Column] = [F.col(c).desc_nulls_last() for c in newest_first]
    order += [F.col(c).asc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)
