"""Evaluation metrics over prediction tables.

Classification metrics come from one grouped count of (actual, predicted)
pairs - the confusion table - which is tiny whatever the number of rows.
Probability metrics (ROC, AUC, log loss) use a grouped count per distinct
score. Regression metrics are one aggregate plus an exact median.
Zero divisions count as 0 throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidesheet.operators.quantiles import exact_quantile

EPS = 2.220446049250313e-16


def confusion_counts(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> dict[tuple, int]:
    """{(actual, predicted): rows} - the only pass over the prediction table."""
    rows = df.groupBy(actual, predicted).count().collect()
    return {(r[actual], r[predicted]): r["count"] for r in rows}


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def per_class(counts: dict[tuple, int], classes: list) -> list[dict]:
    out = []
    for c in classes:
        tp = counts.get((c, c), 0)
        pred = sum(v for (a, p), v in counts.items() if p == c)
        act = sum(v for (a, p), v in counts.items() if a == c)
        prec, rec = _div(tp, pred), _div(tp, act)
        f1 = _div(2 * prec * rec, prec + rec)
        out.append({"class_value": c, "precision": prec, "recall": rec, "f1": f1, "support": act})
    return out


def summary_metrics(counts: dict[tuple, int], classes: list) -> dict[str, float]:
    pc = per_class(counts, classes)
    total = sum(counts.values())
    correct = sum(v for (a, p), v in counts.items() if a == p)
    sup = sum(x["support"] for x in pc)
    return {
        "accuracy": _div(correct, total),
        "balanced_accuracy": sum(x["recall"] for x in pc) / len(pc) if pc else 0.0,
        "precision_weighted": _div(sum(x["precision"] * x["support"] for x in pc), sup),
        "recall_weighted": _div(sum(x["recall"] * x["support"] for x in pc), sup),
        "f1_weighted": _div(sum(x["f1"] * x["support"] for x in pc), sup),
        "f1_macro": sum(x["f1"] for x in pc) / len(pc) if pc else 0.0,
    }


METRIC_ORDER = ("accuracy", "balanced_accuracy", "precision_weighted", "recall_weighted", "f1_weighted", "f1_macro")


def classification_metrics(df: DataFrame, classes: list, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    m = summary_metrics(confusion_counts(df, actual, predicted), classes)
    return df.sparkSession.createDataFrame([(k, float(m[k])) for k in METRIC_ORDER], "metric string, value double")


def per_class_metrics(df: DataFrame, classes: list, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    rows = per_class(confusion_counts(df, actual, predicted), classes)
    return df.sparkSession.createDataFrame(
        [(str(r["class_value"]), float(r["precision"]), float(r["recall"]), float(r["f1"]), int(r["support"]))
         for r in rows], "class_value string, precision double, recall double, f1 double, support bigint")


def confusion_matrix(df: DataFrame, classes: list, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    counts = confusion_counts(df, actual, predicted)
    rows = []
    for a in classes:
        row_total = sum(counts.get((a, p), 0) for p in classes)
        for p in classes:
            k = counts.get((a, p), 0)
            rows.append((str(a), str(p), int(k), _div(k, row_total)))
    return df.sparkSession.createDataFrame(rows, "actual string, predicted string, count bigint, row_share double")


def class_distribution(df: DataFrame, actual: str = "actual") -> DataFrame:
    w = Window.partitionBy(F.lit(1))
    g = df.groupBy(F.col(actual).cast("string").alias("class_value")).agg(F.count(F.lit(1)).alias("count"))
    return g.select("class_value", F.col("count").cast("long"),
                    (F.col("count") / F.sum("count").over(w)).alias("share"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr, auc): a first point (null, 0, 0), then one point
    per distinct score t from high to low with the rates of score >= t.
    The AUC (trapezoids over the points, ties as one step) equals the
    probability that a positive outscores a negative, ties counting half.

    Rows are first reduced to one row per distinct score (partial
    aggregation); the running sums over the distinct scores are computed
    range by range (``running_totals``), so even a model with a distinct
    probability per row never needs one task for the whole curve.
    """
    from tidesheet.operators.running import running_totals

    g = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    tot = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals(g, [F.col("t").desc()], "t", {"tp": F.col("pos"), "fp": F.col("neg")}, descending=True)
    j = cum.crossJoin(tot)
    # AUC: each positive counts the negatives scored strictly lower plus half the tied ones.
    auc = j.agg(F.sum(F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))).alias("s"),
                F.first("P").alias("P"), F.first("N").alias("N"))
    auc = auc.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("s") / (F.col("P") * F.col("N")))
                     .alias("auc"))
    pts = j.select(F.col("t").cast("double").alias("threshold"),
                   F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                   F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    first = tot.select(F.lit(None).cast("double").alias("threshold"),
                       F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                       F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return first.unionByName(pts).crossJoin(auc)


def log_loss(df: DataFrame, label: str = "label", p_true: str = "p") -> DataFrame:
    p = F.when(F.col(label) == 1, F.col(p_true)).otherwise(1 - F.col(p_true))
    p = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return df.agg(F.avg(-F.log(p)).alias("log_loss"), F.count(F.lit(1)).cast("long").alias("rows"))


REGRESSION_ORDER = ("mae", "mse", "rmse", "r2", "explained_variance", "median_ae", "mape")


def regression_metrics(df: DataFrame, y: str = "y", p: str = "p") -> dict[str, float | None]:
    e = F.col(y) - F.col(p)
    row = df.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                 F.sum(e * e).alias("sse"), F.var_pop(F.col(y)).alias("vy"), F.count(F.lit(1)).alias("n"),
                 F.var_pop(e).alias("ve"),
                 F.avg(F.abs(e) / F.greatest(F.abs(F.col(y)), F.lit(EPS))).alias("mape")).first()
    n = row["n"]
    if n == 0:
        return {k: None for k in REGRESSION_ORDER}
    sst = row["vy"] * n
    med = exact_quantile(df.select(F.abs(e).alias("ae")), "ae", 0.5)
    return {
        "mae": row["mae"], "mse": row["mse"], "rmse": math.sqrt(row["mse"]),
        "r2": (1 - row["sse"] / sst) if sst else 0.0,
        "explained_variance": (1 - row["ve"] / row["vy"]) if row["vy"] else 0.0,
        "median_ae": med, "mape": row["mape"],
    }


def residual_summary(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    r = F.col(y) - F.col(p)
    return df.agg(F.avg(r).alias("residual_mean"), F.stddev_pop(r).alias("residual_std"),
                  F.min(r).alias("residual_min"), F.max(r).alias("residual_max"),
                  F.min(y).alias("target_min"), F.max(y).alias("target_max"),
                  F.min(p).alias("prediction_min"), F.max(p).alias("prediction_max"))
