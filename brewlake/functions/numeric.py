"""Strict numeric parsing and reporting arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Rejects padding, 'NaN', 'inf', hex floats and the '1.5d'
# suffix that Spark's own cast would accept.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Parse decimal text to double; NULL for anything that is not a plain decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round a non-negative double to ``digits`` decimals, halves away from zero.

    Scaling first and rounding to an integer keeps the result stable for quotients that sit
    within one ulp of a half (``round(x, 2)`` on the raw double can differ there).
    """
    scale = float(10 ** digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def pct(k: Column, n: Column, digits: int | None = 2) -> Column:
    """``round(100 * (k / n), digits)``; NULL when ``n`` is zero. ``digits=None`` keeps it unrounded."""
    q = F.lit(100.0) * F.try_divide(k.cast("double"), n.cast("double"))
    return q if digits is None else round_half_away(q, digits)
