"""Dashboard analytics: KPI cards, correlations and rule-based insights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kpi_cards(df: DataFrame, measures: list[str], categoricals: list[str], max_cards: int = 6,
              distinct_below: int = 4) -> DataFrame:
    """(card_order, kpi_name, value): the record count, the sum of each
    measure (skipped when not finite), then distinct counts of categoricals
    while fewer than ``distinct_below`` cards exist; at most ``max_cards``.
    One aggregate computes every candidate figure."""
    aggs = [F.count(F.lit(1)).cast("double").alias("total_records")]
    aggs += [F.sum(F.col(m).cast("double")).alias(f"sum_{m}") for m in measures]
    aggs += [F.count_distinct(c).cast("double").alias(f"distinct_{c}") for c in categoricals]
    row = df.agg(*aggs).first()
    cards: list[tuple[str, float]] = [("total_records", row["total_records"])]
    for m in measures:
        v = row[f"sum_{m}"]
        if v is None:
            v = 0.0
        if math.isfinite(v) and len(cards) < max_cards:
            cards.append((f"sum_{m}", float(v)))
    for c in categoricals:
        if len(cards) >= distinct_below or len(cards) >= max_cards:
            break
        cards.append((f"distinct_{c}", float(row[f"distinct_{c}"])))
    return df.sparkSession.createDataFrame([(i + 1, k, v) for i, (k, v) in enumerate(cards)],
                                           "card_order int, kpi_name string, value double")


def _pair_aggs(a: str, b: str, i: int) -> list[Column]:
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    return [F.count_if(both).alias(f"n{i}"), F.covar_samp(xb, yb).alias(f"c{i}"),
            F.var_samp(xb).alias(f"va{i}"), F.var_samp(yb).alias(f"vb{i}"),
            F.min(xb).alias(f"xa{i}"), F.max(xb).alias(f"xb{i}"),
            F.min(yb).alias(f"ya{i}"), F.max(yb).alias(f"yb{i}")]


def correlation_matrix(df: DataFrame, measures: list[str]) -> DataFrame:
    """(column_a, column_b, n, r) for each pair a before b of the measures
    that have at least two values and are not constant.

    Pearson r over the rows where both are present, from co-moments (Spark's
    ``corr`` divides by zero on constant input under ANSI); r is null when
    fewer than two rows pair up or either side is constant over them.
    """
    spark = df.sparkSession
    schema = "column_a string, column_b string, n bigint, r double"
    checks = df.agg(*[F.count(m).alias(f"n_{m}") for m in measures],
                    *[F.min(F.col(m).cast("double")).alias(f"lo_{m}") for m in measures],
                    *[F.max(F.col(m).cast("double")).alias(f"hi_{m}") for m in measures]).first()
    live = [m for m in measures if checks[f"n_{m}"] >= 2 and checks[f"lo_{m}"] != checks[f"hi_{m}"]]
    pairs = [(live[i], live[j]) for i in range(len(live)) for j in range(i + 1, len(live))]
    if not pairs:
        return spark.createDataFrame([], schema)
    row = df.agg(*[e for k, (a, b) in enumerate(pairs) for e in _pair_aggs(a, b, k)]).first()
    out = []
    for k, (a, b) in enumerate(pairs):
        n = row[f"n{k}"]
        r = None
        constant = row[f"xa{k}"] == row[f"xb{k}"] or row[f"ya{k}"] == row[f"yb{k}"]
        if n >= 2 and not constant and row[f"va{k}"] and row[f"vb{k}"]:
            r = row[f"c{k}"] / math.sqrt(row[f"va{k}"] * row[f"vb{k}"])
            r = max(-1.0, min(1.0, r))
        out.append((a, b, int(n), r))
    return spark.createDataFrame(out, schema)


def strongest_pairs(corr: DataFrame, measures: list[str]) -> DataFrame:
    """(kind, column_a, column_b, r): the largest r (if > -1) as 'positive'
    and the smallest r (if < 1) as 'negative'; ties go to the pair that comes
    first in measure order."""
    order = F.array(*[F.lit(m) for m in measures])
    c = corr.where(F.col("r").isNotNull()).withColumn(
        "_i", F.array_position(order, F.col("column_a")) * 10000 + F.array_position(order, F.col("column_b")))
    pos = c.orderBy(F.col("r").desc(), "_i").limit(1).where(F.col("r") > -1).select(
        F.lit("positive").alias("kind"), "column_a", "column_b", "r")
    neg = c.orderBy(F.col("r").asc(), "_i").limit(1).where(F.col("r") < 1).select(
        F.lit("negative").alias("kind"), "column_a", "column_b", "r")
    return pos.unionByName(neg)


def dominant_value(df: DataFrame, col: str) -> tuple[object, int] | None:
    """Most frequent non-null value (smallest on ties) with its count."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.col("count").desc(), F.col(col).asc()).limit(1).collect())
    return (row[0][col], row[0]["count"]) if row else None


def insights(df: DataFrame, measures: list[str], date_col: str | None, categoricals: list[str],
             max_insights: int = 8) -> DataFrame:
    """(insight_order, insight_type, subject, top_value, share_pct,
    reliability): strong correlation, too few dates, dominant categories."""
    spark = df.sparkSession
    schema = ("insight_order int, insight_type string, subject string, top_value string, share_pct double, "
              "reliability string")
    n = df.count()
    found: list[tuple] = []
    if n > 0:
        corr = correlation_matrix(df, measures)
        best = strongest_pairs(corr, measures).where(F.col("kind") == "positive").collect()
        if best and best[0]["r"] > 0.6:
            found.append(("correlation", f"{best[0]['column_a']},{best[0]['column_b']}", None, None,
                          "Medium" if n > 30 else "Limited"))
        if date_col is not None:
            k = df.where(F.col(date_col).isNotNull()).count()
            if 1 <= k <= 9:
                found.append(("limitation", date_col, None, None, "High"))
        for c in categoricals:
            top = dominant_value(df, c)
            if top is not None and top[1] / n > 0.4:
                found.append(("dominant_category", c, str(top[0]), 100.0 * top[1] / n,
                              "High" if n > 30 else "Medium"))
    rows = [(i + 1, *f) for i, f in enumerate(found[:max_insights])]
    return spark.createDataFrame(rows, schema)


def top_values_of(df: DataFrame, columns: list[str], k: int, n: int, exclude: Column | None = None) -> DataFrame:
    """(column_name, rank, value, count, pct) of the ``k`` most frequent
    values per column, optionally dropping values where ``exclude`` holds
    (``exclude`` is written over a column named ``value``)."""
    from tidesheet.operators.profile import value_counts

    vc = value_counts(df, columns)
    if exclude is not None:
        vc = vc.where(~F.coalesce(exclude, F.lit(False)))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    pct = F.lit(0.0) if n == 0 else F.round(100.0 * F.col("count") / F.lit(n), 2)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"),
                         pct.alias("pct"))
