"""Chart data: small aggregated tables whose rows are the points of a chart.

Every chart is a distributed aggregate followed by a bounded step: a top-k
(``orderBy().limit()`` runs as a per-partition top-k plus a merge), a spine of
periods or bins generated from a one-row range (``sequence`` + ``explode``),
or a hash-ordered sample of bounded size. Nothing scales with the input on
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

GRAINS = ("day", "week", "month", "quarter", "year")


class ChartError(ValueError):
    """A chart request that the data cannot serve."""


# --- category counts ---------------------------------------------------------

def category_counts(df: DataFrame, col: str) -> DataFrame:
    """(label, count) per non-null value of ``col`` (exact text)."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("label"))
            .agg(F.count(F.lit(1)).alias("count")))


def top_k_with_other(df: DataFrame, col: str, k: int, other_label: str = "Other") -> DataFrame:
    """(rank, label, count): the ``k`` most frequent values (count desc, value
    asc) and, when other values exist, rank k+1 labelled ``other_label`` with
    their total count."""
    counts = category_counts(df, col)
    top = counts.orderBy(F.col("count").desc(), F.col("label").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), "label", F.col("count").cast("long"))
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("values"))
    top_sum = ranked.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("top"), F.count(F.lit(1)).alias("shown"))
    other = (totals.crossJoin(top_sum)
             .where(F.col("values") > F.col("shown"))
             .select((F.col("shown") + 1).cast("int").alias("rank"), F.lit(other_label).alias("label"),
                     (F.col("total") - F.col("top")).cast("long").alias("count")))
    return ranked.unionByName(other)


def share_pct(df: DataFrame, count_col: str = "count", total: Column | None = None) -> Column:
    tot = total if total is not None else F.sum(count_col).over(Window.partitionBy(F.lit(1)))
    return F.round(100.0 * F.col(count_col) / tot, 2)


def donut(df: DataFrame, col: str, max_slices: int = 5) -> DataFrame:
    """(label, count, share_pct) per value, only when there are 1 to
    ``max_slices`` distinct values (else empty)."""
    counts = category_counts(df, col)
    stats = counts.agg(F.count(F.lit(1)).alias("values"), F.sum("count").alias("total"))
    j = counts.crossJoin(stats).where((F.col("values") >= 1) & (F.col("values") <= max_slices))
    return j.select("label", F.col("count").cast("long"),
                    F.round(100.0 * F.col("count") / F.col("total"), 2).alias("share_pct"))


def donut_top_k(df: DataFrame, col: str, k: int = 5, warn_above: int = 20) -> DataFrame:
    """(rank, label, count, share_pct, many_categories): top ``k`` plus Other,
    with a flag on every row when more than ``warn_above`` values exist."""
    bars = top_k_with_other(df, col, k)
    stats = category_counts(df, col).agg(F.count(F.lit(1)).alias("values"), F.sum("count").alias("total"))
    j = bars.crossJoin(stats)
    return j.select("rank", "label", "count",
                    F.round(100.0 * F.col("count") / F.col("total"), 2).alias("share_pct"),
                    (F.col("values") > warn_above).alias("many_categories"))


# --- grouped measures --------------------------------------------------------

def aggregate_expr(y: str | None, how: str) -> Column:
    """Aggregate of a custom chart's measure. ``count`` counts rows (null
    measures included); ``sum`` of only nulls is 0; others ignore nulls."""
    if how == "count":
        return F.count(F.lit(1)).cast("double")
    if y is None:
        raise ChartError(f"aggregation {how!r} needs a measure column")
    v = F.col(y).cast("double")
    table = {
        "sum": F.coalesce(F.sum(v), F.lit(0.0)),
        "mean": F.avg(v), "avg": F.avg(v),
        "min": F.min(v), "max": F.max(v),
        "median": F.percentile(v, 0.5),
        "nunique": F.count_distinct(v).cast("double"),
        "std": F.stddev_samp(v), "var": F.var_samp(v),
    }
    if how not in table:
        raise ChartError(f"unknown aggregation {how!r}")
    return table[how]


def grouped_bar(df: DataFrame, x: str, y: str | None, how: str = "mean", top_n: int = 10) -> DataFrame:
    """(rank, x, y): ``how``(y) per non-null x, largest first (nulls last),
    ties by x ascending, first ``top_n``."""
    g = df.where(F.col(x).isNotNull()).groupBy(F.col(x).cast("string").alias("x")).agg(aggregate_expr(y, how).alias("y"))
    order = [F.col("y").desc_nulls_last(), F.col("x").asc()]
    top = g.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "x", "y")


# --- histograms --------------------------------------------------------------

def histogram(df: DataFrame, col: str, max_bins: int = 20, min_values: int = 0) -> DataFrame:
    """(bin_index, bin_start, bin_end, count) with min(max_bins, distinct)
    equal-width bins over [min, max]; bin i is [start, end), the last closed;
    empty bins appear with 0. A constant column gives one bin min +- 0.5.

    With ``min_values`` > 0, fewer non-null values raise ``ChartError``.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    n = st["n"]
    if n < min_values:
        raise ChartError(f"a histogram of {col!r} needs at least {min_values} numbers, found {n}")
    spark = df.sparkSession
    schema = "bin_index int, bin_start double, bin_end double, count bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    if lo == hi:
        return vals.agg(F.lit(0).alias("bin_index"), F.lit(lo - 0.5).alias("bin_start"),
                        F.lit(lo + 0.5).alias("bin_end"), F.count(F.lit(1)).alias("count"))
    ndv = vals.select("v").distinct().limit(max_bins).count()
    b = min(max_bins, ndv)
    step = (hi - lo) / b

    def edge(i: Column) -> Column:
        return F.when(i >= b, F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * F.lit(step))

    v = F.col("v")
    i0 = F.least(F.greatest(F.floor((v - F.lit(lo)) * F.lit(b / (hi - lo))).cast("int"), F.lit(0)), F.lit(b - 1))
    idx = (F.when(v < edge(i0), i0 - 1)
           .when((v >= edge(i0 + 1)) & (i0 != b - 1), i0 + 1)
           .otherwise(i0))
    counts = vals.groupBy(idx.alias("bin_index")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(b).select(F.col("id").cast("int").alias("bin_index"))
    j = spine.join(counts, "bin_index", "left")
    return j.select(F.col("bin_index").cast("int"), edge(F.col("bin_index")).alias("bin_start"),
                    edge(F.col("bin_index") + 1).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))


# --- time series -------------------------------------------------------------

def period_end(d: Column, grain: str) -> Column:
    """Last day of the period of date ``d`` (weeks run Monday to Sunday)."""
    if grain == "day":
        return d
    if grain == "week":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if grain == "month":
        return F.last_day(d)
    if grain == "quarter":
        return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
    if grain == "year":
        return F.last_day(F.add_months(F.trunc(d, "year"), 11))
    raise ChartError(f"unknown grain {grain!r}")


def _spine(first: Column, last: Column, grain: str) -> Column:
    """All period ends from ``first`` to ``last`` (both period ends)."""
    if grain == "day":
        return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    if grain == "week":
        return F.sequence(first, last, F.expr("INTERVAL 7 DAY"))
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr(f"INTERVAL {months} MONTH"))
    return F.transform(starts, lambda s: F.last_day(s))


def auto_grain(span_days: int) -> str:
    """Month over 90 days of span, week over 30, else day."""
    return "month" if span_days > 90 else "week" if span_days > 30 else "day"


def time_series(df: DataFrame, ts_col: str, aggs: dict[str, Column], grain: str | None = None,
                fill: dict[str, object] | None = None) -> DataFrame:
    """One row per period from the first to the last period with rows, gaps
    included. ``aggs`` name the aggregates per period; ``fill`` gives the
    value of an aggregate for an empty period (else null). Without ``grain``
    it is chosen from the whole-day span of the timestamps."""
    rows = df.where(F.col(ts_col).isNotNull())
    if grain is None:
        rng = rows.agg(F.min(ts_col).alias("a"), F.max(ts_col).alias("b")).first()
        if rng["a"] is None:
            grain = "day"
        else:
            grain = auto_grain((rng["b"] - rng["a"]).days)
    keyed = rows.withColumn("period_end", period_end(F.to_date(F.col(ts_col)), grain))
    per = keyed.groupBy("period_end").agg(*[e.alias(n) for n, e in aggs.items()])
    bounds = per.agg(F.min("period_end").alias("first"), F.max("period_end").alias("last"))
    spine = bounds.where(F.col("first").isNotNull()).select(
        F.explode(_spine(F.col("first"), F.col("last"), grain)).alias("period_end"))
    j = spine.join(per, "period_end", "left")
    fill = fill or {}
    return j.select("period_end", *[
        (F.coalesce(F.col(n), F.lit(fill[n])) if n in fill else F.col(n)).alias(n) for n in aggs
    ])


# --- samples -----------------------------------------------------------------

def hash_sample(df: DataFrame, n: int, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows chosen by the smallest hash of (seed, row values).

    Reproducible for the same input and seed whatever the partitioning, and
    distributed: each partition keeps its own ``n`` smallest, then one merge.
    """
    cols = key_cols or df.columns
    return df.orderBy(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), *[F.col(c) for c in cols]).limit(n)


def require_numeric(df: DataFrame, *cols: str) -> None:
    for c in cols:
        if c not in df.columns:
            raise ChartError(f"unknown column {c!r}")
        if not isinstance(df.schema[c].dataType, NumericType):
            raise ChartError(f"column {c!r} is not numeric")
