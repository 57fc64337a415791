"""Column expressions: text normalisation, strict parsing, rounding and JSON helpers."""

from brewlake.functions.numeric import parse_decimal, pct, round_half_away
from brewlake.functions.text import (
    WHITESPACE,
    is_blank,
    is_non_blank,
    norm_key,
    phone_shape,
    std_lower,
    trim_ws,
    url_host,
)

__all__ = [
    "WHITESPACE", "trim_ws", "std_lower", "is_blank", "is_non_blank", "norm_key", "url_host",
    "phone_shape", "parse_decimal", "round_half_away", "pct",
]
