"""Column inspection of an uploaded sheet and the column-metadata table.

Inspection reads every row (no sampling). Per column it counts nulls and
distinct values, checks whether every value is a flag word or all digits,
and counts values that read as dates - all in one aggregate plus one
distinct-value pass. The semantic type follows from those figures:

``unknown``      no non-null value
``boolean``      boolean column, or every lower-cased value a flag word
``integer``      integer column;  ``float``: floating column
``datetime``     timestamp column, or text not wholly numeric of which more
                 than 80% reads as a date
``categorical``  distinct / non-null < 0.2 and fewer than 50 distinct values
``text``         otherwise
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tidesheet.functions import parse_date
from tidesheet.operators.profile import value_counts
from tidesheet.sources.workspace import metadata_table_root, read_latest, write_version

FLAG_WORDS = ("true", "false", "yes", "no", "1", "0", "t", "f")
SAMPLES = 5
ROWS_PER_TASK = 100_000  # whose different values a task holds at once

INSPECTION_SCHEMA = ("column_name string, position int, row_count bigint, missing_count bigint, "
                     "distinct_count bigint, nullable boolean, inferred_type string, samples array<string>")


def infer_type(dtype, non_null: int, distinct: int, not_flag: int, not_digits: int, dates: int) -> str:
    if non_null == 0:
        return "unknown"
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, IntegralType):
        return "integer"
    if isinstance(dtype, FractionalType):
        return "float"
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return "datetime"
    if not_flag == 0:
        return "boolean"
    if not_digits > 0 and dates / non_null > 0.8:
        return "datetime"
    if distinct / non_null < 0.2 and distinct < 50:
        return "categorical"
    return "text"


def in_small_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in enough partitions that its files, however large, do not decide how
    many values a task gathers. Equal rows stay together."""
    tasks = -(-rows // ROWS_PER_TASK)
    return df if df.rdd.getNumPartitions() >= tasks else df.repartition(tasks, F.xxhash64(*df.columns))


def inspect_columns(df: DataFrame) -> DataFrame:
    """One row per column: counts, nullability, samples, semantic type.

    Every figure comes from one (column, value, count) table - one shuffle
    with partial aggregation - so the per-value checks (flag word, all
    digits, reads as a date) run once per distinct value, not once per row.
    """
    cols = df.columns
    n = df.count()
    vc = value_counts(in_small_tasks(df, n), cols).persist()
    v = F.col("value")
    k = F.col("count")
    stats = {r["column_name"]: r for r in vc.groupBy("column_name").agg(
        F.sum(k).alias("nn"), F.count(F.lit(1)).alias("d"),
        F.sum(F.when(~F.lower(v).isin(*FLAG_WORDS), k).otherwise(0)).alias("nf"),
        F.sum(F.when(~v.rlike(r"^\p{N}+$"), k).otherwise(0)).alias("nd"),
        F.sum(F.when(parse_date(v).isNotNull(), k).otherwise(0)).alias("dt"),
    ).collect()}
    w = Window.partitionBy("column_name").orderBy("value")
    samples: dict[str, list[str]] = {}
    picked = vc.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= SAMPLES).collect()
    vc.unpersist()
    for r in sorted(picked, key=lambda r: (r["column_name"], r["rn"])):
        samples.setdefault(r["column_name"], []).append(r["value"])
    rows = []
    for i, f in enumerate(df.schema.fields):
        st = stats.get(f.name)
        nn, d = (int(st["nn"]), int(st["d"])) if st else (0, 0)
        if isinstance(f.dataType, StringType) and st:
            t = infer_type(f.dataType, nn, d, int(st["nf"]), int(st["nd"]), int(st["dt"]))
        else:
            t = infer_type(f.dataType, nn, d, 1, 1, 0)
        rows.append((f.name, i + 1, n, n - nn, d, n - nn > 0, t, samples.get(f.name, [])))
    return df.sparkSession.createDataFrame(rows, INSPECTION_SCHEMA)


# --- column-metadata table ------------------------------------------------------

def read_column_metadata(spark: SparkSession) -> DataFrame | None:
    return read_latest(spark, metadata_table_root(spark, "column_metadata"))


def upsert_column_metadata(spark: SparkSession, dataset: str, inspected: DataFrame) -> DataFrame:
    """Replace the rows of ``dataset`` in the column-metadata table (keyed by
    dataset and column) with ``inspected``; other datasets keep theirs."""
    new = inspected.withColumn("dataset", F.lit(dataset))
    current = read_column_metadata(spark)
    if current is not None:
        keep = current.join(new.select("dataset", "column_name"), ["dataset", "column_name"], "left_anti")
        new = keep.unionByName(new)
    return write_version(new, metadata_table_root(spark, "column_metadata"))
