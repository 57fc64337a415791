"""Text normalisation as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() treats as white space: tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F, space, next line, no-break
# space, ogham space mark, U+2000..U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space (all lie below U+3001).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip edge white space of any Unicode kind (plain ``trim`` strips only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def std_lower(c: Column | str) -> Column:
    """Trim edge white space, then lower-case: the standard form of a category value."""
    return F.lower(trim_ws(c))


def is_blank(c: Column | str) -> Column:
    """Non-NULL text that is empty after trimming (this includes the empty string)."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & (trim_ws(c) == F.lit("")), F.lit(False))


def is_non_blank(c: Column | str) -> Column:
    """Non-NULL text that still has characters after trimming; never NULL."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & (trim_ws(c) != F.lit("")), F.lit(False))


def norm_key(c: Column | str) -> Column:
    """Matching key: lower-case, collapse every run of non letters/digits to one space, trim."""
    return F.btrim(F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+", " "), F.lit(" "))


def url_host(c: Column | str) -> Column:
    """Host of a website value, or NULL when the value is NULL or blank.

    The value is trimmed; the host is the text after the first '://' (the whole value when
    there is none) up to the first '/', '?', '#' or ':', lower-cased, without a leading 'www.'.
    """
    t = trim_ws(c)
    after = F.when(F.instr(t, "://") > 0, F.substr(t, F.instr(t, "://") + F.lit(3))).otherwise(t)
    host = F.regexp_replace(F.lower(F.regexp_extract(after, r"^([^/?#:]*)", 1)), r"^www\.", "")
    return F.when(t != F.lit(""), host)


def phone_shape(c: Column | str) -> Column:
    """Shape of a phone text: ASCII digits become '9', letters 'a', other characters kept."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"[0-9]", "9"), r"\p{L}", "a")
