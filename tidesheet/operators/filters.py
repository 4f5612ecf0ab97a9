"""Dashboard filters: {column, operator, value} conditions, all of which must hold.

Operators and their missing-value semantics:

=================  ==========================================================
is_missing         value is null
is_not_missing     value is not null
equals             value == v; null fails
not_equals         not (value == v), null-safe: null rows pass
in                 value in list; null fails
gt gte lt lte      value read as a number compared with v; unreadable fails
between            number (or timestamp) in [a, b], inclusive
on_or_after        timestamp >= bound; a date-only bound means midnight
on_or_before       timestamp <= bound
contains           case-insensitive regex match on the text form; null fails
not_contains       negation of contains; null passes
=================  ==========================================================

Filters are checked against the schema before any data is read: an unknown
column or operator raises ``FilterError``. Typed predicates (equals, in,
comparisons on numeric columns) reach the parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from tidesheet.functions import parse_date, parse_decimal

OPERATORS = ("is_missing", "is_not_missing", "equals", "not_equals", "in", "gt", "gte", "lt", "lte",
             "between", "on_or_after", "on_or_before", "contains", "not_contains")


class FilterError(ValueError):
    """A filter that names an unknown column or operator, or has a bad value."""


@dataclass(frozen=True)
class Filter:
    column: str
    operator: str
    value: Any = None


def _as_number(df: DataFrame, name: str) -> Column:
    t = df.schema[name].dataType
    c = F.col(name)
    return c.cast("double") if isinstance(t, NumericType) else parse_decimal(c.cast("string"))


def _as_timestamp(df: DataFrame, name: str) -> Column:
    t = df.schema[name].dataType
    c = F.col(name)
    if isinstance(t, (TimestampType, TimestampNTZType)):
        return c.cast("timestamp_ntz")
    if isinstance(t, DateType):
        return c.cast("timestamp_ntz")
    return parse_date(c.cast("string"))


def _ts_literal(v: Any) -> Column:
    if isinstance(v, dt.datetime):
        return F.lit(v).cast("timestamp_ntz")
    if isinstance(v, dt.date):
        return F.lit(dt.datetime(v.year, v.month, v.day)).cast("timestamp_ntz")
    lit = parse_date(F.lit(str(v)))
    return lit


def _literal_for(df: DataFrame, name: str, v: Any) -> Column:
    t = df.schema[name].dataType
    if isinstance(t, StringType):
        return F.lit(str(v))
    if isinstance(t, NumericType):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            raise FilterError(f"{name}: value {v!r} does not fit a numeric column")
        return F.lit(v)
    return F.lit(v)


def condition(df: DataFrame, f: Filter) -> Column:
    """The condition of one filter, where null means "fails".

    Kept free of wrappers so that Catalyst can push typed comparisons into the
    scan; negations are written null-safe so that null never flips to a pass.
    """
    if f.column not in df.columns:
        raise FilterError(f"unknown column {f.column!r}")
    if f.operator not in OPERATORS:
        raise FilterError(f"unknown operator {f.operator!r}")
    c = F.col(f.column)
    op, v = f.operator, f.value
    if op == "is_missing":
        cond = c.isNull()
    elif op == "is_not_missing":
        cond = c.isNotNull()
    elif op == "equals":
        cond = c == _literal_for(df, f.column, v)
    elif op == "not_equals":
        cond = ~c.eqNullSafe(_literal_for(df, f.column, v))
    elif op == "in":
        if not isinstance(v, (list, tuple)) or not v:
            raise FilterError("'in' needs a non-empty list")
        cond = c.isin(*[_literal_for(df, f.column, x) for x in v])
    elif op in ("gt", "gte", "lt", "lte"):
        x = _as_number(df, f.column)
        bound = F.lit(float(v))
        cond = {"gt": x > bound, "gte": x >= bound, "lt": x < bound, "lte": x <= bound}[op]
    elif op == "between":
        if not isinstance(v, (list, tuple)) or len(v) != 2:
            raise FilterError("'between' needs exactly two values")
        a, b = v
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            cond = _as_number(df, f.column).between(F.lit(float(a)), F.lit(float(b)))
        else:
            cond = _as_timestamp(df, f.column).between(_ts_literal(a), _ts_literal(b))
    elif op == "on_or_after":
        cond = _as_timestamp(df, f.column) >= _ts_literal(v)
    elif op == "on_or_before":
        cond = _as_timestamp(df, f.column) <= _ts_literal(v)
    elif op == "contains":
        cond = c.cast("string").rlike("(?i)" + str(v))
    else:  # not_contains
        cond = ~F.coalesce(c.cast("string").rlike("(?i)" + str(v)), F.lit(False))
    return cond


def predicate(df: DataFrame, f: Filter) -> Column:
    """The boolean value of one filter for every row (never null)."""
    return F.coalesce(condition(df, f), F.lit(False))


def apply_filters(df: DataFrame, filters: list[Filter]) -> DataFrame:
    """Rows of ``df`` for which every filter holds."""
    if not filters:
        return df
    conds = [condition(df, f) for f in filters]
    return df.where(reduce(lambda a, b: a & b, conds))
