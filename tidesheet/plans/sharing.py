"""Jobs that prepare data to leave the workspace: PII redaction, sensitive
columns, redacted distributions and the summary for a text generator."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.functions import REDACTED, holds_pii, is_personal_column, redact
from tidesheet.operators.analytics import correlation_matrix, insights, kpi_cards, top_values_of
from tidesheet.operators.quality import quality_issues, top_issues
from tidesheet.operators.profile import null_cells
from tidesheet.plans.dashboard import KPI_MEASURES, VIEW_CATEGORICALS
from tidesheet.plans.roster import ROSTER_MEASURES, working_view
from tidesheet.sources.sheets import read_raw, typed_roster

# Free-text columns that may carry personal data: (table, key column, text column).
FREE_TEXT = (
    ("donation_records", "donation_ref", "notes"),
    ("volunteer_roster", "volunteer_id", "notes"),
    ("feedback_responses", "response_id", "comment"),
)


def redact_pii_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every free-text value, replaced whole by [REDACTED] when it holds an
    e-mail address or a phone number. One narrow projection per table, then a
    union: no shuffle."""
    parts = []
    for table, key, col in FREE_TEXT:
        t = read_raw(spark, base_dir, table)
        v = F.col(col)
        parts.append(t.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                              F.lit(col).alias("column_name"), redact(v).alias("value"),
                              F.coalesce(holds_pii(v), F.lit(False)).alias("redacted")))
    return reduce(DataFrame.unionByName, parts)


def drop_sensitive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed roster without columns whose name marks personal or
    identifying data (id, name, email, phone, contact, address, notes...)."""
    t = typed_roster(spark, base_dir)
    return t.select(*[c for c in t.columns if not is_personal_column(c)])


def category_distribution_redacted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five values of the roster view's non-sensitive categoricals, with
    values that look like personal data left out."""
    view = working_view(spark, base_dir)
    cols = [c for c in VIEW_CATEGORICALS if not is_personal_column(c)][:5]
    return top_values_of(view, cols, 5, view.count(), exclude=holds_pii(F.col("value")))


def summary_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redacted summary of the roster as (section, item, key, value) rows:
    size and completeness, the top quality issues, KPI cards, insights, the
    five strongest correlations and category distributions. Values of
    sensitive columns never appear; text values are redacted."""
    typed = typed_roster(spark, base_dir)
    view = working_view(spark, base_dir)
    n = view.count()
    size = view.agg(F.count(F.lit(1)).alias("rows"), null_cells(view).alias("missing")).first()
    complete = view.where(F.greatest(*[F.col(c).isNull() for c in view.columns]) == F.lit(False)).count()
    cells = size["rows"] * len(view.columns)
    rows: list[tuple[str, int, str, str]] = [
        ("dataset", 1, "rows", str(size["rows"])),
        ("dataset", 2, "columns", str(len(view.columns))),
        ("dataset", 3, "completeness_pct", str(round(100.0 * (1 - size["missing"] / cells), 2) if cells else 100.0)),
        ("dataset", 4, "missing_cells", str(size["missing"])),
        ("dataset", 5, "complete_rows", str(complete)),
    ]
    issues = quality_issues(typed, email_columns=("email",),
                            outlier_columns=("hours_contributed", "performance_score", "feedback_rating"),
                            identifier_columns=("volunteer_id",))
    for r in top_issues(issues, 8).collect():
        rows.append(("top_issues", r["rank"], r["code"], f"{r['column_name'] or '(table)'}: {r['affected_count']}"))
    for r in kpi_cards(view, list(KPI_MEASURES), list(VIEW_CATEGORICALS)).collect():
        rows.append(("kpis", r["card_order"], r["kpi_name"], str(r["value"])))
    for r in insights(view, list(ROSTER_MEASURES), "join_date", list(VIEW_CATEGORICALS)).collect():
        rows.append(("insights", r["insight_order"], r["insight_type"],
                     f"{r['subject']}" + (f" = {r['top_value']} ({r['share_pct']:.1f}%)" if r["top_value"] else "")))
    corr = (correlation_matrix(view, list(ROSTER_MEASURES)).where(F.col("r").isNotNull())
            .orderBy(F.abs(F.col("r")).desc(), "column_a", "column_b").limit(5).collect())
    for i, r in enumerate(corr):
        rows.append(("correlations", i + 1, f"{r['column_a']},{r['column_b']}", f"{r['r']:.4f}"))
    cols = [c for c in VIEW_CATEGORICALS if not is_personal_column(c)][:5]
    dist = top_values_of(view, cols, 5, n, exclude=holds_pii(F.col("value"))).orderBy("column_name", "rank")
    for i, r in enumerate(dist.collect()):
        rows.append(("distributions", i + 1, f"{r['column_name']}={r['value']}", f"{r['count']} ({r['pct']}%)"))
    out = spark.createDataFrame(rows, "section string, item int, key string, value string")
    return out.withColumn("value", redact(F.col("value"))).withColumn(
        "key", F.when(holds_pii(F.col("key")), F.lit(REDACTED)).otherwise(F.col("key")))


def _sql_category_distribution() -> str:
    from tidesheet.plans.roster import ROSTER_WORKING_VIEW_CTE
    # RE2 has no look-around: the phone rule is written with explicit non-digit edges
    email = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"
    phone = r"(^|[^0-9])\+?[0-9][0-9\s().-]{7,}[0-9]([^0-9]|$)"
    parts = []
    for c in VIEW_CATEGORICALS:
        parts.append(f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS cnt FROM view
  WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{email}') AND NOT regexp_matches({c}, '{phone}') GROUP BY 2""")
    return ROSTER_WORKING_VIEW_CTE + f"""
, vc AS ({' UNION ALL '.join(parts)}),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rank FROM vc)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, cnt::BIGINT AS count,
  round(100.0 * cnt / (SELECT count(*) FROM view), 2) AS pct
FROM r WHERE rank <= 5
"""


CATEGORY_DISTRIBUTION_REDACTED_SQL = _sql_category_distribution()
