"""Dataset and column profiles.

All per-column figures come from few wide aggregates; results that have one
row per column are produced by unpivoting a one-row aggregate (``stack``), so
nothing is assembled on the driver. Distinct counts go through a single
``(column, value)`` table that is shuffled once with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidesheet.operators.quantiles import exact_quantiles


def stack_rows(one_row: DataFrame, rows: list[list[tuple[str, Column | str]]], names: list[str]) -> DataFrame:
    """Turn a one-row DataFrame into one output row per entry of ``rows``.

    Each entry lists ``(name, expression)`` pairs in the order of ``names``;
    a plain string expression is a literal.
    """
    stacked = F.inline(F.array(*[
        F.struct(*[(F.lit(e) if isinstance(e, str) else e).alias(n) for n, e in r]) for r in rows
    ]))
    return one_row.select(stacked).toDF(*names)


def null_cells(df: DataFrame) -> Column:
    """Number of null cells over all columns of ``df`` (an aggregate)."""
    return sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)).cast("long")


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``distinct_rows`` (nulls compare equal).

    One shuffle: rows are grouped on all columns (partial aggregation first,
    so repeated rows collapse map-side), then the group counts are summed.
    """
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))


def _pct(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(F.round(100.0 * num / den, 2))


def table_profile(df: DataFrame) -> DataFrame:
    """Size, missing cells, complete rows and exact duplicates in one row."""
    ncols = len(df.columns)
    base = df.agg(F.count(F.lit(1)).alias("row_count"),
                  null_cells(df).alias("missing_cells"),
                  F.count_if(~F.greatest(*[F.col(c).isNull() for c in df.columns])).alias("complete_rows")
                  if ncols > 1 else F.count_if(F.col(df.columns[0]).isNotNull()).alias("complete_rows"))
    dup = distinct_row_counts(df)
    j = base.crossJoin(dup)
    total = F.col("row_count") * F.lit(ncols)
    return j.select(
        F.col("row_count").cast("long"),
        F.lit(ncols).cast("int").alias("column_count"),
        total.cast("long").alias("total_cells"),
        F.col("missing_cells").cast("long"),
        _pct(F.col("missing_cells"), total).alias("missing_pct"),
        F.col("complete_rows").cast("long"),
        _pct(F.col("complete_rows"), F.col("row_count")).alias("complete_pct"),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        _pct(F.col("row_count") - F.col("distinct_rows"), F.col("row_count")).alias("duplicate_pct"),
    )


def value_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long table (column_name, value) of the non-null values as exact text."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns])
    return df.select(F.inline(arr)).where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) over the non-null values of ``columns``."""
    return value_pairs(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, distinct_count) for every column, 0 for all-null ones."""
    vc = value_pairs(df, columns).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, position int")
    return (names.join(vc, "column_name", "left")
            .select("column_name", "position", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")))


def column_completeness(df: DataFrame) -> DataFrame:
    """Per column: type, missing and non-null counts, distinct values, and
    their percentages of all rows."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}")
                                                    for i, c in enumerate(cols)])
    missing = stack_rows(counts, [[("column_name", c), ("n", F.col("_n")), ("missing_count", F.col(f"m{i}"))]
                                  for i, c in enumerate(cols)], ["column_name", "n", "missing_count"])
    dist = distinct_counts(df, cols)
    typ = df.sparkSession.createDataFrame(list(types.items()), "column_name string, data_type string")
    j = missing.join(dist, "column_name").join(typ, "column_name")
    n = F.col("n")
    return j.select(
        "column_name", "data_type",
        F.col("missing_count").cast("long"),
        (n - F.col("missing_count")).cast("long").alias("non_null_count"),
        "distinct_count",
        _pct(F.col("missing_count"), n).alias("missing_pct"),
        _pct(F.col("distinct_count"), n).alias("distinct_pct"),
        "position",
    ).orderBy("position").drop("position")


def _dbl(v) -> Column:
    return F.lit(v).cast("double")


def numeric_stats(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Summary statistics, zero/negative counts and interquartile outliers.

    Quartiles and medians are exact (see ``quantiles``); the outlier count is
    a second pass with the fences as literals.
    """
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        q1, med, q3 = q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)]
        iqr = None if q1 is None else q3 - q1
        if iqr is not None and iqr > 0:
            lo, hi = q1 - k * iqr, q3 + k * iqr
            out = F.count_if((x < F.lit(lo)) | (x > F.lit(hi)))
        else:
            out = F.lit(0)
        aggs += [F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.count(x).alias(f"n{i}"),
                 F.count_if(x == 0).alias(f"z{i}"), F.count_if(x < 0).alias(f"neg{i}"), out.alias(f"o{i}")]
        rows.append([("column_name", c), ("min", F.col(f"min{i}")), ("max", F.col(f"max{i}")),
                     ("mean", F.col(f"mean{i}")), ("median", _dbl(med)),
                     ("std", F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}"))),
                     ("q1", _dbl(q1)), ("q3", _dbl(q3)), ("iqr", _dbl(iqr)),
                     ("zero_count", F.col(f"z{i}").cast("long")), ("negative_count", F.col(f"neg{i}").cast("long")),
                     ("outlier_count", F.col(f"o{i}").cast("long")),
                     ("outlier_pct", F.when(F.col(f"n{i}") == 0, F.lit(0.0))
                      .otherwise(F.round(100.0 * F.col(f"o{i}") / F.col(f"n{i}"), 2)))])
    one = df.agg(*aggs)
    names = [n for n, _ in rows[0]]
    return stack_rows(one, rows, names)


def top_values(df: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values per column (count desc, value
    asc), with their share of all rows and a mode flag on rank 1.

    The per-column ranking is a window with a rank limit, which Spark runs as
    a partial top-k before the shuffle (WindowGroupLimit).
    """
    from pyspark.sql import Window

    n = df.count()
    vc = value_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    pct = F.lit(0.0) if n == 0 else F.round(100.0 * F.col("count") / F.lit(n), 2)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"),
                         pct.alias("pct"), (F.col("rank") == 1).alias("is_mode"))


def text_length_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Average, shortest and longest length in Unicode code points."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        ln = F.length(F.col(c))
        aggs += [F.avg(ln).alias(f"a{i}"), F.min(ln).alias(f"lo{i}"), F.max(ln).alias(f"hi{i}")]
        rows.append([("column_name", c), ("avg_length", F.col(f"a{i}").cast("double")),
                     ("min_length", F.col(f"lo{i}").cast("int")), ("max_length", F.col(f"hi{i}").cast("int"))])
    return stack_rows(df.agg(*aggs), rows, ["column_name", "avg_length", "min_length", "max_length"])


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
