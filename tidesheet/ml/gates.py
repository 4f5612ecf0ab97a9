"""Whether a training request may run: issues with its features, target and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tidesheet.functions.pii import is_personal_column

MIN_ROWS, MIN_CLASS_ROWS, MAX_CLASSES = 30, 5, 50
MANY_FEATURES, MAX_FEATURES, MAX_WIDTH = 100, 200, 5000
DATE_WIDTH = 6  # calendar parts of a date


def copies_of(df: DataFrame, target: str, features: list[str]) -> list[str]:
    """The features whose value equals the target's in every row."""
    if not features:
        return []
    same = [F.bool_and(F.col(c).cast("string").eqNullSafe(F.col(target).cast("string"))).alias(c) for c in features]
    row = df.agg(*same).first()
    return [c for c in features if row[c]]


def target_problem(df: DataFrame, target: str, task: str) -> str | None:
    """Why ``target`` cannot be predicted by ``task``; None if it can."""
    if target not in df.columns:
        return f"there is no column {target}"
    kind = df.schema[target].dataType
    if is_personal_column(target):
        return f"{target} identifies or describes a person"
    if task == "regression":
        if not isinstance(kind, NumericType):
            return f"{target} is not a number"
        if df.agg(F.min(target).eqNullSafe(F.max(target))).first()[0]:
            return f"{target} has the same value everywhere"
        return None
    if not isinstance(kind, (NumericType, StringType, BooleanType)):
        return f"{target} has no classes"
    classes = df.where(F.col(target).isNotNull()).select(target).distinct().limit(MAX_CLASSES + 1).count()
    if classes < 2:
        return f"{target} has fewer than two classes"
    return f"{target} has more than {MAX_CLASSES} classes" if classes > MAX_CLASSES else None


def request_issues(df: DataFrame, target: str, task: str, features: list[str]) -> list[tuple[str, str, str]]:
    """(level, code, message) for a request to predict ``target`` by ``task``
    ('classification' or 'regression') from ``features``; it may run if no level
    is 'error'."""
    issues = []
    if not features:
        issues.append(("error", "NO_FEATURES_SELECTED", "no features selected"))
    if len(features) > MAX_FEATURES:
        issues.append(("error", "TOO_MANY_FEATURES", f"{len(features)} features (limit {MAX_FEATURES})"))
    elif len(features) > MANY_FEATURES:
        issues.append(("warning", "MANY_FEATURES", f"{len(features)} features"))
    problem = target_problem(df, target, task)
    if problem:
        return issues + [("error", "INVALID_TARGET", problem)]
    known = df.where(F.col(target).isNotNull())
    if task == "classification":
        sizes = [r["count"] for r in known.groupBy(target).count().collect()]
        rows = sum(sizes)
        if min(sizes) < MIN_CLASS_ROWS:
            issues.append(("error", "INSUFFICIENT_CLASS_SIZE", f"the smallest class has {min(sizes)} rows (at least {MIN_CLASS_ROWS})"))
    else:
        rows = known.count()
    if rows < MIN_ROWS:
        issues.append(("error", "INSUFFICIENT_TOTAL_ROWS", f"{rows} rows with a target (at least {MIN_ROWS})"))
    issues += [("error", "DATA_LEAKAGE", f"{c} is a copy of the target") for c in copies_of(known, target, features)]
    texts = [c for c in features if isinstance(df.schema[c].dataType, StringType)]
    dates = [c for c in features if df.schema[c].dataType.typeName() in ("date", "timestamp", "timestamp_ntz")]
    width = len(features) - len(texts) + (DATE_WIDTH - 1) * len(dates)
    if texts:
        width += sum(df.agg(*[F.count_distinct(c) for c in texts]).first())
    if width > MAX_WIDTH:
        issues.append(("error", "TOO_WIDE", f"{width} encoded columns (limit {MAX_WIDTH})"))
    return issues
