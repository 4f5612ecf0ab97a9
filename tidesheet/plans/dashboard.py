"""Roster dashboard jobs: KPI cards, charts, correlations and insights.

Inputs are the typed roster (``typed_roster``) or the working view after the
saved cleaning plan (``working_view``), as each job states.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesheet.operators.analytics import correlation_matrix as correlations
from tidesheet.operators.analytics import insights, kpi_cards as cards, strongest_pairs
from tidesheet.operators.charts import category_counts, hash_sample, histogram, require_numeric, time_series, top_k_with_other
from tidesheet.operators.filters import Filter, apply_filters
from tidesheet.plans.roster import ROSTER_MEASURES, working_view
from tidesheet.sources.inspect import inspect_columns
from tidesheet.sources.sheets import TYPED_ROSTER_SQL, typed_roster
from tidesheet.sources.workspace import new_table_path, write_table

KPI_MEASURES = ("hours_contributed", "performance_score", "events_attended")
VIEW_CATEGORICALS = ("gender", "volunteer_status", "department")


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI cards of the roster working view."""
    return cards(working_view(spark, base_dir), list(KPI_MEASURES), list(VIEW_CATEGORICALS))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the typed roster's measures."""
    return correlations(typed_roster(spark, base_dir), list(ROSTER_MEASURES))


def strongest_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    corr = correlations(typed_roster(spark, base_dir), list(ROSTER_MEASURES))
    return strongest_pairs(corr, list(ROSTER_MEASURES))


def dashboard_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insight rows of the roster working view, at most eight."""
    return insights(working_view(spark, base_dir), list(ROSTER_MEASURES), "join_date", list(VIEW_CATEGORICALS))


def histogram_auto_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of volunteer hours, min(20, distinct) bins, empty bins kept."""
    return histogram(typed_roster(spark, base_dir), "hours_contributed", 20)


def scatter_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 500 roster rows with both hours and performance score, chosen by
    a seeded hash of the row so that reruns give the same points."""
    t = typed_roster(spark, base_dir).where(
        F.col("hours_contributed").isNotNull() & F.col("performance_score").isNotNull())
    picked = hash_sample(t, 500, seed=42)
    return picked.select("volunteer_id", F.col("hours_contributed").alias("x"), F.col("performance_score").alias("y"))


def custom_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scatter of hours against feedback rating: at most 1000 points, with a
    flag telling whether points were left out."""
    t = typed_roster(spark, base_dir)
    require_numeric(t, "hours_contributed", "feedback_rating")
    cand = t.where(F.col("hours_contributed").isNotNull() & F.col("feedback_rating").isNotNull())
    total = cand.count()
    picked = hash_sample(cand, 1000, seed=42)
    return picked.select(F.col("hours_contributed").alias("x"), F.col("feedback_rating").alias("y"),
                         F.lit(total > 1000).alias("truncated"))


# Columns that no chart shows: identifiers, contact data and free text.
NOT_CHARTED = ("volunteer_id", "phone", "zip_code", "date_of_birth", "notes")
RECENT_AND_SERVING = (Filter("join_date", "on_or_after", "2023-01-01"), Filter("volunteer_status", "in", ["active", "on leave"]))


def role_dashboard(spark: SparkSession, base_dir: str, filters: tuple[Filter, ...] = RECENT_AND_SERVING) -> DataFrame:
    """KPI cards and charts of the filtered working view, one row per point.

    The types of the columns decide which are measures and which categories.
    Filters come first, so every figure is of the same rows; correlations and
    insights of these rows are written beside the charts.
    """
    view = working_view(spark, base_dir)
    rows = apply_filters(view, list(filters)).cache()
    kinds = {r["column_name"]: r["inferred_type"] for r in inspect_columns(view.drop(*NOT_CHARTED)).collect()}
    measures = [c for c, k in kinds.items() if k in ("integer", "float")]
    few = {c: rows.select(c).where(F.col(c).isNotNull()).distinct().limit(21).count()
           for c, k in kinds.items() if k in ("categorical", "text")}
    categories = [c for c, n in few.items() if kinds[c] == "categorical" or n <= 20]

    parts = [cards(rows, measures, []).select(F.lit("kpi").alias("chart"), F.col("card_order").alias("point"),
                                              F.col("kpi_name").alias("label"), "value")]

    def add(chart: str, points: DataFrame, order: list, label: Column, value: str) -> None:
        # charts have few points, so one task numbers them
        point = F.row_number().over(Window.orderBy(*order))
        parts.append(points.select(F.lit(chart).alias("chart"), point.alias("point"), label.alias("label"),
                                   F.col(value).cast("double").alias("value")))

    for c in categories[:2]:
        add(f"bar_{c}", top_k_with_other(rows, c, 10), ["rank"], F.col("label"), "count")
    for c in [c for c in categories if 1 <= few[c] <= 5][:1]:
        add(f"donut_{c}", category_counts(rows, c), [F.desc("count"), "label"], F.col("label"), "count")
    for c in measures[:2]:
        add(f"histogram_{c}", histogram(rows, c, 20), ["bin_index"], F.col("bin_index").cast("string"), "count")
    if measures:
        total = {"total": F.coalesce(F.sum(F.col(measures[0]).cast("double")), F.lit(0.0))}
        add("line_join_date", time_series(rows, "join_date", total, fill={"total": 0.0}), ["period_end"],
            F.date_format("period_end", "yyyy-MM-dd"), "total")

    write_table(correlations(rows, measures), new_table_path(spark, "dashboard_correlations"))
    write_table(insights(rows, measures, "join_date", categories), new_table_path(spark, "dashboard_insights"))
    charts = write_table(reduce(DataFrame.unionByName, parts), new_table_path(spark, "dashboard_charts"))
    rows.unpersist()
    return charts


def _sql_hist() -> str:
    return f"""
WITH v AS (SELECT hours_contributed AS x FROM ({TYPED_ROSTER_SQL}) WHERE hours_contributed IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, least(20, count(DISTINCT x)) AS b FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin_index FROM s, range(0, s.b) AS t(i)),
idx AS (
  SELECT CASE WHEN x = hi THEN b - 1 ELSE CAST(floor((x - lo) / ((hi - lo) / b)) AS INTEGER) END AS bin_index
  FROM v, s)
SELECT bins.bin_index, s.lo + bins.bin_index * ((s.hi - s.lo) / s.b) AS bin_start,
  CASE WHEN bins.bin_index = s.b - 1 THEN s.hi ELSE s.lo + (bins.bin_index + 1) * ((s.hi - s.lo) / s.b) END AS bin_end,
  (SELECT count(*) FROM idx WHERE idx.bin_index = bins.bin_index)::BIGINT AS count
FROM bins, s
"""


HISTOGRAM_AUTO_BINS_SQL = _sql_hist()


def _sql_corr() -> str:
    parts = []
    ms = ROSTER_MEASURES
    for i in range(len(ms)):
        for j in range(i + 1, len(ms)):
            a, b = ms[i], ms[j]
            parts.append(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2
    OR var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) = 0 OR var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) = 0
    THEN NULL ELSE corr({a}, {b}) END AS r
FROM t
WHERE (SELECT count({a}) >= 2 AND min({a}) <> max({a}) FROM t) AND (SELECT count({b}) >= 2 AND min({b}) <> max({b}) FROM t)""")
    return f"WITH t AS ({TYPED_ROSTER_SQL})" + "\nUNION ALL".join(parts)


CORRELATION_MATRIX_SQL = _sql_corr()


def _sql_kpi_cards() -> str:
    from tidesheet.plans.roster import ROSTER_WORKING_VIEW_CTE

    cand = ["SELECT 1 AS o, 'total_records' AS k, CAST(count(*) AS DOUBLE) AS v, 1 AS keep FROM view"]
    for i, m in enumerate(KPI_MEASURES):
        s = f"CAST(coalesce(sum({m}), 0) AS DOUBLE)"
        cand.append(f"SELECT {i + 2}, 'sum_{m}', {s}, CASE WHEN isfinite({s}) THEN 1 ELSE 0 END FROM view")
    for i, c in enumerate(VIEW_CATEGORICALS):
        cand.append(f"SELECT {i + 2 + len(KPI_MEASURES)}, 'distinct_{c}', CAST(count(DISTINCT {c}) AS DOUBLE), 1 "
                    f"FROM view")
    return ROSTER_WORKING_VIEW_CTE + f"""
, cand AS ({' UNION ALL '.join(cand)}),
k AS (SELECT *, sum(keep) OVER (ORDER BY o ROWS UNBOUNDED PRECEDING) - keep AS before FROM cand)
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS card_order, k AS kpi_name, v AS value
FROM k WHERE keep = 1 AND (o <= {1 + len(KPI_MEASURES)} OR before < 4)
QUALIFY card_order <= 6
"""


KPI_CARDS_SQL = _sql_kpi_cards()


def _sql_strongest() -> str:
    order = ", ".join(f"'{m}'" for m in ROSTER_MEASURES)
    return f"""
WITH c AS (SELECT * FROM ({CORRELATION_MATRIX_SQL})),
o AS (SELECT *, list_position([{order}], column_a) * 10000 + list_position([{order}], column_b) AS i
      FROM c WHERE r IS NOT NULL),
p AS (SELECT 'positive' AS kind, column_a, column_b, r FROM o ORDER BY r DESC, i LIMIT 1),
n AS (SELECT 'negative' AS kind, column_a, column_b, r FROM o ORDER BY r ASC, i LIMIT 1)
SELECT * FROM p WHERE r > -1 UNION ALL SELECT * FROM n WHERE r < 1
"""


STRONGEST_CORRELATIONS_SQL = _sql_strongest()
