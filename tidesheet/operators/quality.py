"""Data-quality rules over a typed dataset.

Table rules: ``EXACT_DUPLICATE_ROWS`` (critical) and ``ROWS_WITH_MISSING``
(warning). Column rules, for m nulls out of n rows:

* ``EMPTY_COLUMN`` (critical) when m = n; no further rules for that column;
* ``HIGH_MISSINGNESS`` (critical) when m/n > 0.5, else ``MISSING_VALUES``
  (warning) when m > 0;
* ``CONSTANT_COLUMN`` (info) with exactly one distinct non-null value;
* text columns: ``LEADING_TRAILING_WHITESPACE`` and ``EMPTY_STRINGS`` (warning);
* e-mail columns: ``INVALID_EMAILS`` (warning);
* measure columns: ``IQR_OUTLIERS`` (info), outside the 1.5 IQR fence;
* identifier columns: ``DUPLICATE_IDENTIFIERS`` (critical).

A rule is reported only when its count is positive. Every count comes from
one wide aggregate, one distinct-count pass, one duplicate-row pass and the
quartile passes of the measure columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidesheet.functions import has_edge_whitespace, is_blank
from tidesheet.operators.cleaning import outlier_bounds
from tidesheet.operators.profile import distinct_counts, distinct_row_counts

EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]+$"

SEVERITY_ORDER = {"critical": 0, "warning": 1, "info": 2}
COLUMN_RULES = ("EMPTY_COLUMN", "HIGH_MISSINGNESS", "MISSING_VALUES", "CONSTANT_COLUMN",
                "LEADING_TRAILING_WHITESPACE", "EMPTY_STRINGS", "INVALID_EMAILS", "IQR_OUTLIERS",
                "DUPLICATE_IDENTIFIERS")
TABLE_RULES = ("EXACT_DUPLICATE_ROWS", "ROWS_WITH_MISSING")
SEVERITY = {
    "EXACT_DUPLICATE_ROWS": "critical", "ROWS_WITH_MISSING": "warning",
    "EMPTY_COLUMN": "critical", "HIGH_MISSINGNESS": "critical", "MISSING_VALUES": "warning",
    "CONSTANT_COLUMN": "info", "LEADING_TRAILING_WHITESPACE": "warning", "EMPTY_STRINGS": "warning",
    "INVALID_EMAILS": "warning", "IQR_OUTLIERS": "info", "DUPLICATE_IDENTIFIERS": "critical",
}


def quality_issues(df: DataFrame, email_columns: tuple[str, ...] = (), outlier_columns: tuple[str, ...] = (),
                   identifier_columns: tuple[str, ...] = ()) -> DataFrame:
    """All issues with their ordering keys (severity_rank, scope, position,
    rule_order) besides code, severity, column_name, affected_count and
    affected_pct."""
    cols = df.columns
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    bounds = outlier_bounds(df, list(outlier_columns), {c: 1.5 for c in outlier_columns}) if outlier_columns else {}

    aggs: list[Column] = [F.count(F.lit(1)).alias("_n"),
                          F.count_if(F.greatest(*[F.col(c).isNull() for c in cols])
                                     if len(cols) > 1 else F.col(cols[0]).isNull()).alias("_rows_missing")]
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs.append(F.count_if(x.isNull()).alias(f"m{i}"))
        aggs.append(F.count_if(has_edge_whitespace(x)).alias(f"ws{i}") if c in strings else F.lit(0).alias(f"ws{i}"))
        aggs.append(F.count_if(is_blank(x)).alias(f"bl{i}") if c in strings else F.lit(0).alias(f"bl{i}"))
        aggs.append(F.count_if(x.isNotNull() & ~x.rlike(EMAIL_SHAPE)).alias(f"em{i}")
                    if c in email_columns else F.lit(0).alias(f"em{i}"))
        b = bounds.get(c)
        if b is not None:
            v = x.cast("double")
            aggs.append(F.count_if((v < F.lit(b[0])) | (v > F.lit(b[1]))).alias(f"iq{i}"))
        else:
            aggs.append(F.lit(0).alias(f"iq{i}"))
    # One row of counts per column: the figures are metadata-sized (a few per
    # column), so the issue rows are assembled from them on the driver.
    wide = df.agg(*aggs).first()
    dup = distinct_row_counts(df).first()
    dist = {r["column_name"]: r["distinct_count"] for r in distinct_counts(df, cols).collect()}
    n = wide["_n"]
    found: list[tuple] = []

    def add(code: str, column: str | None, count: int, scope: int, position: int) -> None:
        if count > 0:
            order = (TABLE_RULES + COLUMN_RULES).index(code)
            pct = 0.0 if n == 0 else round(100.0 * count / n, 2)
            found.append((code, SEVERITY[code], column, int(count), pct,
                          SEVERITY_ORDER[SEVERITY[code]], scope, position, order))

    add("EXACT_DUPLICATE_ROWS", None, dup["rows"] - dup["distinct_rows"], 0, -1)
    add("ROWS_WITH_MISSING", None, wide["_rows_missing"], 0, -1)
    for i, c in enumerate(cols):
        m, d = wide[f"m{i}"], dist.get(c, 0)
        if m == n:
            add("EMPTY_COLUMN", c, n, 1, i)
            continue
        if m * 2 > n:
            add("HIGH_MISSINGNESS", c, m, 1, i)
        else:
            add("MISSING_VALUES", c, m, 1, i)
        if d == 1:
            add("CONSTANT_COLUMN", c, n - m, 1, i)
        add("LEADING_TRAILING_WHITESPACE", c, wide[f"ws{i}"], 1, i)
        add("EMPTY_STRINGS", c, wide[f"bl{i}"], 1, i)
        add("INVALID_EMAILS", c, wide[f"em{i}"], 1, i)
        add("IQR_OUTLIERS", c, wide[f"iq{i}"], 1, i)
        if c in identifier_columns:
            add("DUPLICATE_IDENTIFIERS", c, n - m - d, 1, i)
    return df.sparkSession.createDataFrame(found, ISSUE_SCHEMA)


ISSUE_SCHEMA = ("code string, severity string, column_name string, affected_count bigint, affected_pct double, "
                "severity_rank int, scope int, position int, rule_order int")


def quality_report(df: DataFrame, **kw) -> DataFrame:
    return quality_issues(df, **kw).select("code", "severity", "column_name", "affected_count", "affected_pct")


def quality_summary(issues: DataFrame, df: DataFrame) -> DataFrame:
    """Issue totals by severity, completeness over the view's own columns and
    duplicate rows, in one row."""
    ncols = len(df.columns)
    tot = issues.agg(F.count(F.lit(1)).alias("total_issues"),
                     F.count_if(F.col("severity") == "critical").alias("critical_count"),
                     F.count_if(F.col("severity") == "warning").alias("warning_count"),
                     F.count_if(F.col("severity") == "info").alias("info_count"))
    from tidesheet.operators.profile import null_cells
    cells = df.agg(null_cells(df).alias("nulls"))
    dup = distinct_row_counts(df)
    j = tot.crossJoin(cells).crossJoin(dup)
    total_cells = F.col("rows") * F.lit(ncols)
    return j.select(
        F.col("total_issues").cast("long"), F.col("critical_count").cast("long"),
        F.col("warning_count").cast("long"), F.col("info_count").cast("long"),
        F.when(total_cells == 0, F.lit(100.0))
         .otherwise(F.round(100.0 * (1 - F.col("nulls") / total_cells), 2)).alias("completeness_pct"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def top_issues(issues: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most important issues: severity, then table rules, then
    column order, then rule order; rank is 1-based."""
    ordered = issues.orderBy("severity_rank", "scope", "position", "rule_order").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy("severity_rank", "scope", "position", "rule_order")
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "code", "severity", "column_name",
                          "affected_count")
