"""Evaluation jobs over prediction tables built from the roster.

The metric code takes any (actual, predicted) or (label, score) table. Here
the tables come from simple rule predictions on the typed roster, so that the
metrics can be checked against an independent statement:

* retention: actual = retained (rows where it is known), predicted = the
  performance score is at least 6.5, score = performance score / 10 clipped
  to [0, 1] (0.5 when unknown);
* hours: y = hours contributed (rows where known), p = 15 x events attended
  (0 when unknown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.operators import metrics as M
from tidesheet.sources.sheets import TYPED_ROSTER_SQL, typed_roster

CLASSES = ["true", "false"]


def retention_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = typed_roster(spark, base_dir).where(F.col("retained").isNotNull())
    score = F.when(F.col("performance_score").isNull(), F.lit(0.5)).otherwise(
        F.least(F.greatest(F.col("performance_score") / 10.0, F.lit(0.0)), F.lit(1.0)))
    return t.select(
        "volunteer_id",
        F.col("retained").cast("string").alias("actual"),
        F.coalesce(F.col("performance_score") >= 6.5, F.lit(False)).cast("string").alias("predicted"),
        F.col("retained").cast("int").alias("label"),
        score.alias("score"),
    )


def hours_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = typed_roster(spark, base_dir).where(F.col("hours_contributed").isNotNull())
    return t.select("volunteer_id", F.col("hours_contributed").alias("y"),
                    (15.0 * F.coalesce(F.col("events_attended"), F.lit(0))).cast("double").alias("p"))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.classification_metrics(retention_predictions(spark, base_dir), CLASSES)


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.per_class_metrics(retention_predictions(spark, base_dir), CLASSES)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.confusion_matrix(retention_predictions(spark, base_dir), CLASSES)


def roc_curve_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.roc_curve(retention_predictions(spark, base_dir), "label", "score")


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.log_loss(retention_predictions(spark, base_dir), "label", "score")


def test_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.class_distribution(retention_predictions(spark, base_dir), "actual")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    m = M.regression_metrics(hours_predictions(spark, base_dir))
    return spark.createDataFrame([(k, m[k]) for k in M.REGRESSION_ORDER], "metric string, value double")


def residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.residual_summary(hours_predictions(spark, base_dir))


def baseline_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule model against the class-prior baseline on F1, accuracy and log
    loss: improvement, relative improvement, which is better, and a warning
    when the model's log loss is worse."""
    pred = retention_predictions(spark, base_dir)
    counts = M.confusion_counts(pred)
    model = M.summary_metrics(counts, CLASSES)
    model_ll = M.log_loss(pred, "label", "score").first()["log_loss"]
    n_true = sum(v for (a, _p), v in counts.items() if a == "true")
    n = sum(counts.values())
    majority = "true" if n_true > n - n_true else "false"
    prior = n_true / n if n else 0.0
    base = pred.select("actual", F.lit(majority).alias("predicted"), "label", F.lit(prior).alias("score"))
    base_m = M.summary_metrics(M.confusion_counts(base), CLASSES)
    base_ll = M.log_loss(base, "label", "score").first()["log_loss"]
    rows = []
    for name, mv, bv, higher_better in (("f1_weighted", model["f1_weighted"], base_m["f1_weighted"], True),
                                         ("accuracy", model["accuracy"], base_m["accuracy"], True),
                                         ("log_loss", model_ll, base_ll, False)):
        imp = (mv - bv) if higher_better else (bv - mv)
        rel = imp / abs(bv) if bv else None
        rows.append((name, float(mv), float(bv), float(imp), rel, imp > 0, model_ll > base_ll))
    return spark.createDataFrame(rows, "metric string, model_value double, baseline_value double, improvement double, "
                                       "relative_improvement double, better boolean, log_loss_warning boolean")


# --- DuckDB statements --------------------------------------------------------------

_PRED_SQL = f"""
WITH pred AS (
  SELECT volunteer_id, CAST(retained AS VARCHAR) AS actual,
    CAST(coalesce(performance_score >= 6.5, false) AS VARCHAR) AS predicted, CAST(retained AS INTEGER) AS label,
    CASE WHEN performance_score IS NULL THEN 0.5 ELSE least(greatest(performance_score / 10.0, 0.0), 1.0) END AS score
  FROM ({TYPED_ROSTER_SQL}) WHERE retained IS NOT NULL
)
"""

_PER_CLASS_SQL = _PRED_SQL + """
, cls AS (SELECT * FROM (VALUES ('true'), ('false')) AS t(c)),
pc AS (
  SELECT c AS class_value,
    (SELECT count(*) FROM pred WHERE actual = c AND predicted = c) AS tp,
    (SELECT count(*) FROM pred WHERE predicted = c) AS pp,
    (SELECT count(*) FROM pred WHERE actual = c) AS ap
  FROM cls
),
pcm AS (
  SELECT class_value, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
    CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS recall, ap AS support FROM pc
),
pcf AS (
  SELECT class_value, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    support::BIGINT AS support FROM pcm
)
"""

PER_CLASS_METRICS_SQL = _PER_CLASS_SQL + "SELECT class_value, precision, recall, f1, support FROM pcf"

CLASSIFICATION_METRICS_SQL = _PER_CLASS_SQL + """
SELECT 'accuracy' AS metric, (SELECT count(*) FILTER (WHERE actual = predicted) / count(*) FROM pred) AS value
UNION ALL SELECT 'balanced_accuracy', avg(recall) FROM pcf
UNION ALL SELECT 'precision_weighted', sum(precision * support) / sum(support) FROM pcf
UNION ALL SELECT 'recall_weighted', sum(recall * support) / sum(support) FROM pcf
UNION ALL SELECT 'f1_weighted', sum(f1 * support) / sum(support) FROM pcf
UNION ALL SELECT 'f1_macro', avg(f1) FROM pcf
"""

CONFUSION_MATRIX_SQL = _PRED_SQL + """
, cls AS (SELECT * FROM (VALUES ('true'), ('false')) AS t(c))
SELECT a.c AS actual, p.c AS predicted,
  (SELECT count(*) FROM pred WHERE actual = a.c AND predicted = p.c)::BIGINT AS count,
  CASE WHEN (SELECT count(*) FROM pred WHERE actual = a.c) = 0 THEN 0.0 ELSE
    (SELECT count(*) FROM pred WHERE actual = a.c AND predicted = p.c) / (SELECT count(*) FROM pred WHERE actual = a.c)
  END AS row_share
FROM cls a, cls p
"""

LOG_LOSS_SQL = _PRED_SQL + """
SELECT avg(-ln(least(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 2.220446049250313e-16),
  1 - 2.220446049250313e-16))) AS log_loss, count(*)::BIGINT AS rows FROM pred
"""

TEST_CLASS_DISTRIBUTION_SQL = _PRED_SQL + """
SELECT actual AS class_value, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM pred) AS share
FROM pred GROUP BY 1
"""

ROC_CURVE_AUC_SQL = _PRED_SQL + """
, th AS (SELECT DISTINCT score AS t FROM pred),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM pred),
auc AS (
  SELECT (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
          FROM pred p, pred n WHERE p.label = 1 AND n.label = 0) / (P * N) AS auc FROM tot
)
SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr, auc.auc FROM auc
UNION ALL
SELECT th.t AS threshold,
  (SELECT count(*) FROM pred WHERE label = 0 AND score >= th.t) / tot.N AS fpr,
  (SELECT count(*) FROM pred WHERE label = 1 AND score >= th.t) / tot.P AS tpr, auc.auc
FROM th, tot, auc
"""

_HOURS_SQL = f"""
WITH h AS (
  SELECT hours_contributed AS y, 15.0 * coalesce(events_attended, 0) AS p
  FROM ({TYPED_ROSTER_SQL}) WHERE hours_contributed IS NOT NULL
)
"""

REGRESSION_METRICS_SQL = _HOURS_SQL + """
SELECT 'mae' AS metric, avg(abs(y - p)) AS value FROM h
UNION ALL SELECT 'mse', avg((y - p) * (y - p)) FROM h
UNION ALL SELECT 'rmse', sqrt(avg((y - p) * (y - p))) FROM h
UNION ALL SELECT 'r2', 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) FROM h
UNION ALL SELECT 'explained_variance', 1 - var_pop(y - p) / var_pop(y) FROM h
UNION ALL SELECT 'median_ae', quantile_cont(abs(y - p), 0.5) FROM h
UNION ALL SELECT 'mape', avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) FROM h
"""

RESIDUAL_SUMMARY_SQL = _HOURS_SQL + """
SELECT avg(y - p) AS residual_mean, stddev_pop(y - p) AS residual_std, min(y - p) AS residual_min,
  max(y - p) AS residual_max, min(y) AS target_min, max(y) AS target_max, min(p) AS prediction_min,
  max(p) AS prediction_max FROM h
"""
