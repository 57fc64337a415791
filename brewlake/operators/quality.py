"""Declarative data-quality checks evaluated as distributed aggregates.

Two styles are supported:

* **Model tests** select violations: ``not_null``, ``unique``, ``accepted_values`` and
  ``no_duplicate_keys``. All tests of one relation run in one scan: every row is turned into
  one ``(test_id, value)`` pair per test and a single aggregation by ``(test_id, value)``
  serves every test (``not_null`` tests emit only a NULL/not-NULL marker, so they never
  shuffle high-cardinality values).
* **Expectation suites** report metrics and a verdict per check. Each expectation type has a
  rule in a registry (``RULES``), to which callers add their own. Rules on rows and on the row count
  are compiled into one ``agg`` of count expressions, so any number of them costs one scan; a rule
  that needs its own grouping adds one. ``inline`` then turns the single result row into one row
  per check. Suite documents are validated in Spark before any data is read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "expect_column_values_to_not_be_null"
ROW_COUNT = "expect_table_row_count_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
KNOWN_EXPECTATIONS = (NOT_NULL, ROW_COUNT, IN_SET)
COLUMN_EXPECTATIONS = (NOT_NULL, IN_SET)

RESULT_COLUMNS = (
    "check_index", "check_type", "column_name", "success", "element_count", "unexpected_count",
    "unexpected_percent", "observed_value",
)


class SuiteError(ValueError):
    """A suite document that cannot run; raised before any data is read."""


# --------------------------------------------------------------------------- model tests

def _test_pairs(tests: Sequence[Mapping[str, Any]]) -> Column:
    items = []
    for t in tests:
        col = F.col(t["column_name"]).cast("string")
        value = F.when(col.isNotNull(), F.lit("")) if t["test_type"] == "not_null" else col
        items.append(F.struct(F.lit(int(t["test_id"])).alias("test_id"), value.alias("value")))
    return F.array(*items)


def _failure_expr(tests: Sequence[Mapping[str, Any]]) -> Column:
    v, n, tid = F.col("value"), F.col("n"), F.col("test_id")
    expr = F.lit(None).cast("long")
    for t in tests:
        kind = t["test_type"]
        if kind == "not_null":
            f = F.when(v.isNull(), n).otherwise(F.lit(0))
        elif kind == "unique":
            f = F.when(v.isNotNull() & (n > 1), 1).otherwise(0)
        elif kind == "no_duplicate_keys":
            f = F.when(n > 1, 1).otherwise(0)
        elif kind == "accepted_values":
            allowed = [a for a in (t.get("accepted_values") or []) if a is not None]
            f = F.when(v.isNotNull() & ~v.isin(allowed), 1).otherwise(0)
        else:
            raise ValueError(f"unknown model test type: {kind}")
        expr = F.when(tid == F.lit(int(t["test_id"])), f).otherwise(expr)
    return expr


def model_test_failures(relation: DataFrame, tests: Sequence[Mapping[str, Any]]) -> DataFrame:
    """``(test_id, failures)`` for every test of one relation, in one scan and one shuffle."""
    pairs = relation.select(F.inline(_test_pairs(tests)))
    per_value = pairs.groupBy("test_id", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("test_id").agg(F.sum(_failure_expr(tests)).cast("long").alias("failures"))


def run_model_tests(relations: Mapping[str, DataFrame], tests: DataFrame) -> DataFrame:
    """Run every declared test over its relation; one row per test with failures and status.

    ``tests`` is the small declaration table (test_id, relation, column_name, test_type,
    accepted_values); it is read on the driver to build the plan. Tests whose relation has
    no rows still get a row with zero failures.
    """
    declared = [r.asDict() for r in tests.collect()]
    unknown = {t["relation"] for t in declared} - set(relations)
    if unknown:
        raise ValueError(f"model tests name unknown relations: {sorted(unknown)}")
    parts = []
    for name, df in relations.items():
        mine = [t for t in declared if t["relation"] == name]
        if mine:
            parts.append(model_test_failures(df, mine))
    spark = tests.sparkSession
    if not parts:
        return spark.createDataFrame([], "test_id long, relation string, column_name string, test_type string, failures long, status string")
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    meta = tests.select("test_id", "relation", "column_name", "test_type")
    out = meta.join(failures, "test_id", "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("long"))
    return out.select(
        "test_id", "relation", "column_name", "test_type", "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


# --------------------------------------------------------------------------- suite documents

def validate_suite_documents(suites: DataFrame, json_col: str = "suite_json") -> DataFrame:
    """Check every suite document; adds ``expectations``, ``valid`` and ``problem``.

    ``problem`` is the first of ``not_json``, ``no_expectations`` (absent, not a list or
    empty), ``unknown_type`` and ``missing_argument`` (a column check without ``column``, a
    row-count check with neither bound) that applies, else NULL.
    """
    known = ", ".join(f"'{k}'" for k in KNOWN_EXPECTATIONS)
    cols = ", ".join(f"'{k}'" for k in COLUMN_EXPECTATIONS)
    v = suites.withColumn("__v", F.expr(f"try_parse_json({json_col})"))
    v = v.withColumn("__e", F.expr("try_variant_get(__v, '$.expectations', 'array<variant>')"))
    etype = "try_variant_get(e, '$.expectation_type', 'string')"
    unknown = F.expr(f"exists(__e, e -> coalesce({etype} NOT IN ({known}), true))")
    missing = F.expr(
        f"exists(__e, e -> ({etype} IN ({cols}) AND try_variant_get(e, '$.kwargs.column', 'string') IS NULL)"
        f" OR ({etype} = '{ROW_COUNT}' AND try_variant_get(e, '$.kwargs.min_value', 'double') IS NULL"
        f" AND try_variant_get(e, '$.kwargs.max_value', 'double') IS NULL))"
    )
    problem = (
        F.when(F.col("__v").isNull(), "not_json")
        .when(F.col("__e").isNull() | (F.size("__e") == 0), "no_expectations")
        .when(unknown, "unknown_type")
        .when(missing, "missing_argument")
    )
    out = v.withColumn("expectations", F.when(F.col("__e").isNotNull(), F.size("__e")).cast("int"))
    out = out.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())
    return out.drop("__v", "__e")


def parse_suite(suite_json: str) -> dict[str, Any]:
    """Parse a suite document that :func:`validate_suite_documents` found valid."""
    return json.loads(suite_json)


# --------------------------------------------------------------------------- suite evaluation

def _as_text(v: Any) -> str:
    return v if isinstance(v, str) else json.dumps(v)


@dataclass(frozen=True)
class TableRule:
    """A verdict on the number of rows."""

    success: Callable[[Column, Mapping[str, Any]], Column]


@dataclass(frozen=True)
class RowRule:
    """A verdict on each row alone; the check succeeds if no row is unexpected.

    ``unexpected`` turns the arguments into a condition. ``of_all_rows`` says whether the percentage
    refers to all rows or to those with a value in the checked column.
    """

    unexpected: Callable[[Mapping[str, Any]], Column]
    of_all_rows: bool = False


@dataclass(frozen=True)
class GroupRule:
    """A verdict on rows together, such as keys that must not repeat.

    ``unexpected`` gets the table, the arguments and the columns that results are grouped by (often
    none). It returns a table of these columns and ``unexpected_count``. The percentage refers to rows
    with a value in the first checked column.
    """

    unexpected: Callable[[DataFrame, Mapping[str, Any], Sequence[str]], DataFrame]


Rule = TableRule | RowRule | GroupRule


def _rows_between(rows: Column, kw: Mapping[str, Any]) -> Column:
    ok = F.lit(True)
    if kw.get("min_value") is not None:
        ok = ok & (rows >= F.lit(kw["min_value"]))
    if kw.get("max_value") is not None:
        ok = ok & (rows <= F.lit(kw["max_value"]))
    return ok


def _outside_set(kw: Mapping[str, Any]) -> Column:
    c = F.col(kw["column"])
    return c.isNotNull() & ~c.cast("string").isin([_as_text(x) for x in kw.get("value_set") or [] if x is not None])


#: The built-in expectation types. Pass ``{**RULES, "my_type": my_rule}`` to use others besides.
RULES: dict[str, Rule] = {
    NOT_NULL: RowRule(lambda kw: F.col(kw["column"]).isNull(), of_all_rows=True),
    ROW_COUNT: TableRule(_rows_between),
    IN_SET: RowRule(_outside_set),
}


def checked_column(kwargs: Mapping[str, Any]) -> str | None:
    """The (first) column that a check names, as ``column`` or in ``column_list``."""
    return kwargs.get("column") or next(iter(kwargs.get("column_list") or []), None)


def _result_struct(i: int, kind: str, kw: Mapping[str, Any], rule: Rule) -> Column:
    rows, unexpected = F.col("__rows"), F.coalesce(F.col(f"__u{i}"), F.lit(0)) if not isinstance(rule, TableRule) else None
    null_l, null_d = F.lit(None).cast("long"), F.lit(None).cast("double")
    if unexpected is None:
        fields = [F.lit(None).cast("string"), rule.success(rows, kw), rows, null_l, null_d, rows]
    else:
        base = rows if isinstance(rule, RowRule) and rule.of_all_rows else F.col(f"__nn{i}")
        pct = F.lit(100.0) * F.try_divide(unexpected.cast("double"), base.cast("double"))
        fields = [F.lit(checked_column(kw)), unexpected == 0, rows, unexpected, pct, null_l]
    names = ["column_name", "success", "element_count", "unexpected_count", "unexpected_percent", "observed_value"]
    return F.struct(
        F.lit(i).cast("int").alias("check_index"), F.lit(kind).alias("check_type"),
        *[f.alias(n) for f, n in zip(fields, names)],
    )


def runnable_checks(expectations: Sequence[Mapping[str, Any]], rules: Mapping[str, Rule]) -> list[tuple[str, Mapping[str, Any]]]:
    """Each expectation's type and arguments; raises :class:`SuiteError` if one of them cannot run."""
    checks = [(e.get("expectation_type"), e.get("kwargs") or {}) for e in expectations]
    for kind, kw in checks:
        if kind not in rules:
            raise SuiteError(f"no rule for expectation type {kind}")
        if not isinstance(rules[kind], TableRule) and checked_column(kw) is None:
            raise SuiteError(f"{kind} names no column")
    return checks


def failed_checks(expectations: Sequence[Mapping[str, Any]], rules: Mapping[str, Rule] = RULES) -> Column:
    """The positions in the suite, ascending, of the checks on single rows that a row fails.

    Checks on the row count or on rows together say nothing about one row and are left out.
    """
    checks = runnable_checks(expectations, rules)
    failed = [F.when(rules[kind].unexpected(kw), F.lit(i)) for i, (kind, kw) in enumerate(checks) if isinstance(rules[kind], RowRule)]
    return F.array_compact(F.array(*failed)).cast("array<int>")


def evaluate_suite(
    df: DataFrame, expectations: Sequence[Mapping[str, Any]], by: Sequence[str] = (), rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """One result row per expectation (and per group of ``by``).

    A type without a rule, or a column check without a column, raises :class:`SuiteError` before any
    data is read.
    """
    checks = runnable_checks(expectations, rules)
    counts = [F.count(F.lit(1)).alias("__rows")]
    grouped = []
    for i, (kind, kw) in enumerate(checks):
        rule = rules[kind]
        if not isinstance(rule, TableRule):
            counts.append(F.count(F.col(checked_column(kw))).alias(f"__nn{i}"))
        if isinstance(rule, RowRule):
            counts.append(F.count_if(rule.unexpected(kw)).alias(f"__u{i}"))
        elif isinstance(rule, GroupRule):
            grouped.append(rule.unexpected(df, kw, by).select(*by, F.col("unexpected_count").cast("long").alias(f"__u{i}")))
    one = df.groupBy(*by).agg(*counts)
    for found in grouped:
        one = one.unionByName(found, allowMissingColumns=True)
    if grouped:  # each count is in one of the rows of its group
        one = one.groupBy(*by).agg(*(F.max(c).alias(c) for c in one.columns if c not in by))
    return one.select(*by, F.inline(F.array(*(_result_struct(i, kind, kw, rules[kind]) for i, (kind, kw) in enumerate(checks)))))


def summarise(results: DataFrame, suite_name: str, run_id: str, target: str) -> DataFrame:
    """Overall verdict and statistics of one evaluation's result rows."""
    n = F.count(F.lit(1))
    ok = F.count_if(F.col("success"))
    return results.agg(
        F.lit(suite_name).alias("expectation_suite_name"),
        F.lit(run_id).alias("run_id"),
        F.lit(target).alias("validation_target"),
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        n.alias("evaluated_expectations"),
        ok.alias("successful_expectations"),
        (n - ok).alias("unsuccessful_expectations"),
        (F.lit(100.0) * F.try_divide(ok.cast("double"), n.cast("double"))).alias("success_percent"),
    )
