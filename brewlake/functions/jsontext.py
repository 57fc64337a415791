"""JSON text handling for page bodies and records, all in JVM-side expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewlake.schema import RAW_PAYLOAD_COLUMNS, RECORD_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Spark computes an expression anew for each field taken from it, also a parsed record.
    """
    return F.transform(F.array(value), use)[0]


def is_json(c: Column | str) -> Column:
    """Text that parses as strict JSON (no single quotes, no cut-off text); never NULL."""
    return F.coalesce(F.try_parse_json(_col(c)).isNotNull(), F.lit(False))


# Strict JSON: no single quotes, NaN, leading zeros, unquoted names or control characters.
STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


# A number that is a value; a text with any other number stays invalid.
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![\w.+-])(?!\s*+:)"
# All that stands between the number before (or the start) and the next one, whole strings included.
UP_TO_NUMBER = (
    r'\G((?:[^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!' + NUMBER + r")[0-9-]))*+"
    r'[^"0-9-]*+)(' + NUMBER + ")"
)
# What comes before a number that is a value. Some strings hold it too, so it only rules numbers out.
BEFORE_NUMBER = r"(?:^|[\[:,])\s*+-?[0-9]"
# Stands before the digits of a number that was turned into a string (a private-use character).
NUMBER_MARK = "\ue000"


def _numbers_as_strings(text: Column) -> Column:
    """Quote and mark every number of a JSON text.

    Spark's parser reads numbers by value and writes them anew (``-82.9100`` becomes ``-82.91``,
    ``1e3`` becomes ``1000.0``); strings pass through it as they are.
    """
    marked = F.regexp_replace(text, UP_TO_NUMBER, f'$1"{NUMBER_MARK}$2"')
    return F.when(text.rlike(BEFORE_NUMBER), marked).otherwise(text)


def _numbers_as_written(value: Column) -> Column:
    """Undo ``_numbers_as_strings`` in a value, or within the JSON text of a nested one."""
    plain = F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*+)"|^{NUMBER_MARK}', "$1")
    return F.when(value.contains(NUMBER_MARK), plain).otherwise(value)


def elements(c: Column | str) -> Column:
    """The array's elements, each as its own JSON text (all keys kept); NULL if not an array.

    One strict parse gives both the verdict (NULL when the text is not a JSON array) and the
    elements, so a page body is parsed once. Numbers keep their spelling.
    """
    return F.transform(F.from_json(_numbers_as_strings(_col(c)), "array<string>", STRICT), _numbers_as_written)


def array_length(c: Column | str) -> Column:
    """Number of elements when the text is a strict JSON array, else NULL."""
    el = F.from_json(_col(c), "array<string>", STRICT)
    return F.when(el.isNotNull(), F.size(el))


def all_objects(body: Column, arr: Column) -> Column:
    """True when every element of the JSON array ``body`` is an object; ``arr`` are their texts.

    A text element may itself read like an object. Only bodies in which some text begins with a
    brace are parsed again, to see each element's type.
    """
    look_alike = ~F.exists(arr, lambda e: F.coalesce(~F.ltrim(e).startswith("{"), F.lit(True)))
    typed = F.try_parse_json(body).cast("array<variant>")
    objects = ~F.exists(typed, lambda e: ~F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    return look_alike & F.when(body.rlike(r'"\s*(?:\{|\\u007[bB])'), F.coalesce(objects, F.lit(False))).otherwise(True)


def record_fields(record: Column | str) -> Column:
    """The 16 payload keys of a record as strings, matched case-sensitively.

    Missing keys and JSON null give NULL, strings are kept exactly, numbers keep their
    spelling, booleans and nested arrays or objects become their JSON text.
    """
    def as_written(fields: Column) -> Column:
        return F.when(fields.isNotNull(), F.struct(*(_numbers_as_written(fields[c]).alias(c) for c in RAW_PAYLOAD_COLUMNS)))

    return _once(F.from_json(_numbers_as_strings(_col(record)), RECORD_SCHEMA), as_written)


def record_id(record: Column | str) -> Column:
    """The record's "id" value as text; NULL if absent or null."""
    return _once(F.from_json(_numbers_as_strings(_col(record)), "struct<id string>")["id"], _numbers_as_written)


def json_kind(v: Column) -> Column:
    """Kind of a variant value: string, number, boolean, array, object or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "STRING", "string")
        .otherwise("number")
    )


KNOWN_KEYS = list(RAW_PAYLOAD_COLUMNS)
