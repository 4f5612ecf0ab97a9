"""Cleaning plans: an ordered list of rules applied to a dataset.

The order is fixed and each step sees the previous step's result:

1. trim leading/trailing Unicode white space of every string value;
2. strings that are empty (after trimming) become null;
3. case rules per column: ``lower``, ``upper`` or ``title``;
4. missing-value rules, in the order given (``keep``, ``drop``, ``mean``,
   ``median``, ``zero``, ``mode``, ``custom``, ``unknown_label``, ``true``,
   ``false``, ``earliest``, ``latest``);
5. exact duplicate rows removed (nulls compare equal);
6. outlier rules per numeric column: ``cap_iqr`` clips to the interquartile
   fence, ``remove`` drops rows outside it (nulls stay).

Statistics (mean, median, mode, earliest/latest, quartiles) are computed by
distributed aggregates over the data as it stands at that step and enter the
plan as literals. Fill rules between two ``drop`` rules share one pass.
A plan is checked against the schema before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from tidesheet.functions import blank_to_null, title_case, trim_ws
from tidesheet.operators.quantiles import exact_quantiles
from tidesheet.sources.workspace import workspace_root

MISSING_STRATEGIES = ("keep", "drop", "mean", "median", "zero", "mode", "custom", "unknown_label",
                      "true", "false", "earliest", "latest")
CASE_RULES = ("lower", "upper", "title")
OUTLIER_ACTIONS = ("cap_iqr", "remove")
UNKNOWN_LABEL = "Unknown"


class CleaningPlanError(ValueError):
    """A plan that does not fit the dataset's schema."""


@dataclass(frozen=True)
class MissingRule:
    column: str
    strategy: str
    value: object = None


@dataclass(frozen=True)
class OutlierRule:
    column: str
    action: str = "cap_iqr"
    multiplier: float = 1.5


@dataclass(frozen=True)
class CleaningPlan:
    trim_whitespace: bool = True
    empty_to_null: bool = True
    case_rules: tuple[tuple[str, str], ...] = ()
    missing_rules: tuple[MissingRule, ...] = ()
    drop_duplicates: bool = False
    outlier_rules: tuple[OutlierRule, ...] = field(default_factory=tuple)


def _is_numeric(t) -> bool:
    return isinstance(t, NumericType)


def _is_time(t) -> bool:
    return isinstance(t, (TimestampType, TimestampNTZType, DateType))


def validate_plan(df: DataFrame, plan: CleaningPlan) -> None:
    """Raise ``CleaningPlanError`` for unknown columns, rules that do not fit
    a column's type, negative multipliers or two rules for one column."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def need(col: str) -> None:
        if col not in types:
            raise CleaningPlanError(f"unknown column {col!r}")

    seen: set[str] = set()
    for col, rule in plan.case_rules:
        need(col)
        if rule not in CASE_RULES:
            raise CleaningPlanError(f"unknown case rule {rule!r}")
        if not isinstance(types[col], StringType):
            raise CleaningPlanError(f"case rule on non-text column {col!r}")
        if col in seen:
            raise CleaningPlanError(f"two case rules for {col!r}")
        seen.add(col)
    seen = set()
    for r in plan.missing_rules:
        need(r.column)
        t = types[r.column]
        if r.strategy not in MISSING_STRATEGIES:
            raise CleaningPlanError(f"unknown missing-value strategy {r.strategy!r}")
        if r.column in seen:
            raise CleaningPlanError(f"two missing-value rules for {r.column!r}")
        seen.add(r.column)
        if r.strategy in ("mean", "median") and not _is_numeric(t):
            raise CleaningPlanError(f"{r.strategy} needs a numeric column, {r.column!r} is {t.simpleString()}")
        if r.strategy in ("earliest", "latest") and not _is_time(t):
            raise CleaningPlanError(f"{r.strategy} needs a date column, {r.column!r} is {t.simpleString()}")
        if r.strategy in ("true", "false") and not isinstance(t, BooleanType):
            raise CleaningPlanError(f"{r.strategy} needs a boolean column, {r.column!r} is {t.simpleString()}")
        if r.strategy == "unknown_label" and not isinstance(t, StringType):
            raise CleaningPlanError(f"unknown_label needs a text column, {r.column!r} is {t.simpleString()}")
        if r.strategy == "custom":
            if r.value is None:
                raise CleaningPlanError(f"custom fill for {r.column!r} needs a value")
            if _is_numeric(t) and (isinstance(r.value, bool) or not isinstance(r.value, (int, float))):
                raise CleaningPlanError(f"custom value {r.value!r} does not fit numeric {r.column!r}")
    seen = set()
    for r in plan.outlier_rules:
        need(r.column)
        if r.action not in OUTLIER_ACTIONS:
            raise CleaningPlanError(f"unknown outlier action {r.action!r}")
        if not _is_numeric(types[r.column]):
            raise CleaningPlanError(f"outlier rule on non-numeric column {r.column!r}")
        if r.multiplier < 0:
            raise CleaningPlanError("outlier multiplier must not be negative")
        if r.column in seen:
            raise CleaningPlanError(f"two outlier rules for {r.column!r}")
        seen.add(r.column)


def text_steps(df: DataFrame, plan: CleaningPlan) -> DataFrame:
    """Steps 1-3 (trim, empty to null, case) as one projection."""
    rules = dict(plan.case_rules)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            if plan.trim_whitespace:
                c = trim_ws(c)
            if plan.empty_to_null:
                c = blank_to_null(c)
            rule = rules.get(f.name)
            if rule == "lower":
                c = F.lower(c)
            elif rule == "upper":
                c = F.upper(c)
            elif rule == "title":
                c = title_case(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def mode_value(df: DataFrame, column: str):
    """Most frequent non-null value, the smallest among ties.

    A grouped count (partial aggregation before the shuffle) followed by a
    distributed top-1; no single buffer holds every distinct value.
    """
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).collect())
    return row[0][column] if row else None


def _fill_values(df: DataFrame, rules: list[MissingRule]) -> dict[str, object]:
    """Fill value per rule, all statistics of a batch in few passes."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = []
    for r in rules:
        if r.strategy == "mean":
            aggs.append(F.avg(r.column).alias(r.column))
        elif r.strategy == "earliest":
            aggs.append(F.min(r.column).alias(r.column))
        elif r.strategy == "latest":
            aggs.append(F.max(r.column).alias(r.column))
    stats = df.agg(*aggs).first().asDict() if aggs else {}
    medians = [r.column for r in rules if r.strategy == "median"]
    if medians:
        q = exact_quantiles(df, medians, [0.5])
        for c in medians:
            stats[c] = q[(c, 0.5)]
    out: dict[str, object] = {}
    for r in rules:
        t = types[r.column]
        if r.strategy in ("mean", "median", "earliest", "latest"):
            out[r.column] = stats.get(r.column)
        elif r.strategy == "mode":
            out[r.column] = mode_value(df, r.column)
        elif r.strategy == "zero":
            out[r.column] = "0" if isinstance(t, StringType) else 0
        elif r.strategy == "custom":
            out[r.column] = r.value
        elif r.strategy == "unknown_label":
            out[r.column] = UNKNOWN_LABEL
        elif r.strategy == "true":
            out[r.column] = True
        elif r.strategy == "false":
            out[r.column] = False
    return out


def apply_missing_rules(df: DataFrame, rules: tuple[MissingRule, ...]) -> DataFrame:
    batch: list[MissingRule] = []

    def flush(d: DataFrame) -> DataFrame:
        if not batch:
            return d
        values = _fill_values(d, batch)
        types = {f.name: f.dataType for f in d.schema.fields}
        fills = {}
        for r in batch:
            v = values[r.column]
            if v is None:
                continue
            fills[r.column] = F.coalesce(F.col(r.column), F.lit(v).cast(types[r.column]))
        batch.clear()
        return d.withColumns(fills) if fills else d

    for r in rules:
        if r.strategy == "keep":
            continue
        if r.strategy == "drop":
            df = flush(df)
            df = df.where(F.col(r.column).isNotNull())
            continue
        batch.append(r)
    return flush(df)


def outlier_bounds(df: DataFrame, columns: list[str], k: dict[str, float]) -> dict[str, tuple[float, float] | None]:
    """Interquartile fence per column, None where it does not apply."""
    counts = df.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    live = [c for c in columns if counts[c] >= 2]
    q = exact_quantiles(df, live, [0.25, 0.75]) if live else {}
    out: dict[str, tuple[float, float] | None] = {}
    for c in columns:
        if c not in live:
            out[c] = None
            continue
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        iqr = q3 - q1
        out[c] = None if iqr <= 0 else (q1 - k[c] * iqr, q3 + k[c] * iqr)
    return out


def apply_outlier_rules(df: DataFrame, rules: tuple[OutlierRule, ...]) -> DataFrame:
    for r in rules:
        bounds = outlier_bounds(df, [r.column], {r.column: r.multiplier})[r.column]
        if bounds is None:
            continue
        lo, hi = bounds
        c = F.col(r.column)
        t = df.schema[r.column].dataType
        if r.action == "cap_iqr":
            clipped = F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c.cast("double"))
            df = df.withColumn(r.column, clipped.cast(t))
        else:
            df = df.where(c.isNull() | c.between(F.lit(lo), F.lit(hi)))
    return df


def apply_plan(df: DataFrame, plan: CleaningPlan, checkpoint: bool = True) -> DataFrame:
    """The dataset after every step of ``plan``.

    With ``checkpoint`` the deduplicated table is checkpointed before outlier
    statistics are taken, so the shuffle that removes duplicates runs once
    rather than once per statistics pass and once more for the output.
    """
    validate_plan(df, plan)
    df = text_steps(df, plan)
    df = apply_missing_rules(df, plan.missing_rules)
    if plan.drop_duplicates:
        df = df.dropDuplicates()
        if checkpoint and plan.outlier_rules:
            workspace_root(df.sparkSession)
            df = df.checkpoint(eager=True)
    return apply_outlier_rules(df, plan.outlier_rules)
