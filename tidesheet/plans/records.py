"""Jobs that follow donors and volunteers over time and across tables, and the
profile of all tables.

Each job takes ``(spark, base_dir)`` and returns a DataFrame. SQL constants
beside a job state its result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidesheet.operators.profile import distinct_row_counts
from tidesheet.plans.activity import unique_shifts
from tidesheet.sources.inspect import inspect_columns
from tidesheet.sources.sheets import (
    RAW_SCHEMAS,
    TYPED_DONATIONS_SQL,
    TYPED_ROSTER_SQL,
    TYPING_VERSION,
    null_tokens_all,
    read_raw,
    typed_donations,
    typed_roster,
)
from tidesheet.sources.workspace import metadata_table_root, read_latest, write_version


def merge_gift_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every gift that this sheet has ever held, with its
    ``state``: 'current' for the newest one of a donation_ref, else 'replaced'.

    New rows are merged into the stored table, which keeps all columns and is
    partitioned by state; rows that it already has change nothing and write
    nothing. Of versions entered at the same time, the larger amount, then the
    later donation date is current.
    """
    place = hashlib.sha1(f"{base_dir.rstrip('/')}|{TYPING_VERSION}".encode()).hexdigest()[:16]
    root = metadata_table_root(spark, f"gift_versions/{place}")
    gifts = typed_donations(spark, base_dir).where(F.col("donation_ref").isNotNull())
    rows, stored = gifts.dropDuplicates(), read_latest(spark, root)
    if stored is not None:
        rows = stored.select(gifts.columns).unionByName(gifts).dropDuplicates()
        if rows.count() == stored.count():
            return stored
    newest = [F.col(c).desc_nulls_last() for c in ("entered_at", "amount", "donation_date")]
    rank = F.row_number().over(Window.partitionBy("donation_ref").orderBy(*newest, F.xxhash64(*gifts.columns)))
    rows = rows.withColumn("state", F.when(rank == 1, "current").otherwise("replaced"))
    return write_version(rows, root, ["state"])


def current_donations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every gift, when it was first entered, and how
    many versions it has had."""
    versions = merge_gift_versions(spark, base_dir)
    shown = F.struct("amount", "donation_date", "entered_at")
    return (versions.groupBy("donation_ref")
            .agg(F.max(F.when(F.col("state") == "current", shown)).alias("now"),
                 F.min("entered_at").alias("first_entered_at"), F.count("*").alias("versions"))
            .select("donation_ref", "now.*", "first_entered_at", "versions"))


CURRENT_DONATIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({TYPED_DONATIONS_SQL}) WHERE donation_ref IS NOT NULL)
SELECT donation_ref, amount, donation_date, entered_at,
       min(entered_at) OVER (PARTITION BY donation_ref) AS first_entered_at,
       count(*) OVER (PARTITION BY donation_ref) AS versions
FROM v
QUALIFY row_number() OVER (PARTITION BY donation_ref ORDER BY entered_at DESC NULLS LAST, amount DESC NULLS LAST,
                           donation_date DESC NULLS LAST) = 1
"""


def donor_retention_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the donors who first gave in a year, how many gave in each year since,
    and how much. Refunds and anonymous or undated gifts are left out."""
    gifts = typed_donations(spark, base_dir).dropDuplicates().where(
        (F.col("amount") > 0) & F.col("donor_ref").isNotNull() & F.col("donation_date").isNotNull())
    yearly = gifts.groupBy("donor_ref", F.year("donation_date").alias("gift_year")).agg(F.sum("amount").alias("amount"))
    yearly = yearly.withColumn("cohort_year", F.min("gift_year").over(Window.partitionBy("donor_ref")))
    pairs = yearly.groupBy("cohort_year", "gift_year").agg(F.count("*").alias("donors"), F.sum("amount").alias("total_amount"))
    # all donors of a cohort gave in its first year
    size = F.max(F.when(F.col("gift_year") == F.col("cohort_year"), F.col("donors"))).over(Window.partitionBy("cohort_year"))
    return pairs.withColumn("cohort_size", size).select(
        "cohort_year", "gift_year", "donors", "cohort_size",
        (100.0 * F.col("donors") / F.col("cohort_size")).alias("retention_pct"), "total_amount")


DONOR_RETENTION_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT donor_ref, year(donation_date) AS y, amount FROM (SELECT DISTINCT * FROM ({TYPED_DONATIONS_SQL}))
  WHERE amount > 0 AND donor_ref IS NOT NULL AND donation_date IS NOT NULL
),
first AS (SELECT donor_ref, min(y) AS c FROM g GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM first GROUP BY 1)
SELECT first.c::INTEGER AS cohort_year, g.y::INTEGER AS gift_year, count(DISTINCT donor_ref) AS donors,
       any_value(sizes.n) AS cohort_size, 100.0 * count(DISTINCT donor_ref) / any_value(sizes.n) AS retention_pct,
       sum(amount) AS total_amount
FROM g JOIN first USING (donor_ref) JOIN sizes ON sizes.c = first.c
GROUP BY 1, 2
"""


def reconcile_volunteer_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per volunteer, the hours in the roster beside those in the shift log.

    Both tables are summed up per volunteer before they meet. Shifts logged
    without a volunteer form one row with a null ``volunteer_id``.
    """
    sheet = (typed_roster(spark, base_dir).where(F.col("volunteer_id").isNotNull()).groupBy("volunteer_id")
             .agg(F.max("hours_contributed").alias("sheet_hours"), F.lit(True).alias("_sheet")))
    finite = F.when(F.abs("hours") < float("inf"), F.col("hours"))
    log = (unique_shifts(spark, base_dir).groupBy("volunteer_id")
           .agg(F.sum(finite).alias("logged_hours"), F.count("shift_id").alias("shifts"), F.lit(True).alias("_log")))
    found = F.when(F.col("_sheet") & F.col("_log"), "both").when(F.col("_sheet"), "roster").otherwise("log")
    return sheet.join(log, "volunteer_id", "full").select(
        "volunteer_id", found.alias("found_in"), "sheet_hours", "logged_hours",
        F.coalesce("shifts", F.lit(0)).cast("long").alias("shift_count"),
        (F.col("logged_hours") - F.col("sheet_hours")).alias("difference"))


RECONCILE_VOLUNTEER_HOURS_SQL = f"""
WITH r AS (SELECT volunteer_id, max(hours_contributed) AS h FROM ({TYPED_ROSTER_SQL})
           WHERE volunteer_id IS NOT NULL GROUP BY 1),
s AS (SELECT volunteer_id, sum(hours) FILTER (WHERE isfinite(hours)) AS h, count(*) AS n
      FROM (SELECT DISTINCT ON (shift_id) * FROM volunteer_shifts) GROUP BY 1)
SELECT coalesce(r.volunteer_id, s.volunteer_id) AS volunteer_id,
       CASE WHEN s.n IS NULL THEN 'roster' WHEN r.volunteer_id IS NULL THEN 'log' ELSE 'both' END AS found_in,
       r.h AS sheet_hours, s.h AS logged_hours, coalesce(s.n, 0)::BIGINT AS shift_count, s.h - r.h AS difference
FROM r FULL JOIN s ON r.volunteer_id = s.volunteer_id
"""

COLUMN_KINDS = {
    "numeric_columns": ("integer", "float"),
    "text_columns": ("categorical", "text"),
    "datetime_columns": ("datetime",),
    "boolean_columns": ("boolean",),
    "unknown_columns": ("unknown",),
}


def workspace_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per table: size, missing cells, repeated rows, and how many of
    its columns are of each kind. Missing tokens and NaN count as missing."""
    out = []
    for table in RAW_SCHEMAS:
        rows = null_tokens_all(read_raw(spark, base_dir, table))
        for f in rows.schema.fields:
            if isinstance(f.dataType, (DoubleType, FloatType)):
                rows = rows.withColumn(f.name, F.when(~F.isnan(f.name), F.col(f.name)))
        columns = inspect_columns(rows).collect()
        n, distinct = distinct_row_counts(rows).first()
        missing = sum(c["missing_count"] for c in columns)
        kinds = [sum(c["inferred_type"] in types for c in columns) for types in COLUMN_KINDS.values()]
        out.append((table, n, len(columns), missing, round(100.0 * missing / (n * len(columns)), 2) if n else 0.0,
                    n - distinct, *kinds))
    return spark.createDataFrame(out, "table_name string, row_count bigint, column_count int, missing_cells bigint, "
                                      "missing_pct double, duplicate_rows bigint, "
                                      + ", ".join(f"{k} int" for k in COLUMN_KINDS))
