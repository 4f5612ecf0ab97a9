"""Approximate profiles for very large or skewed data.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quartiles
use a Greenwald-Khanna style sketch (``percentile_approx``). Both are
mergeable partial aggregates: every task summarises its rows in a bounded
buffer, so even a campaign holding a third of all gifts costs one small
sketch per task rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.operators.profile import stack_rows, value_pairs
from tidesheet.plans.donations import donations_with_campaign
from tidesheet.sources.sheets import typed_donations

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the typed donations: exact nulls, approximate distinct
    values, and approximate quartiles of the amount.

    Distinct counts run on the long (column, value) form with one sketch per
    column group: a single wide aggregate holding one high-precision sketch
    per column would exceed the generated-code limits and fall back to slow
    interpreted evaluation.
    """
    t = typed_donations(spark, base_dir)
    cols = t.columns
    nulls = t.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
                  F.percentile_approx("amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    rows = []
    for i, c in enumerate(cols):
        q = F.col("q") if c == "amount" else F.lit(None).cast("array<double>")
        rows.append([("column_name", c), ("null_count", F.col(f"n{i}").cast("long")),
                     ("approx_q1", q[0]), ("approx_median", q[1]), ("approx_q3", q[2])])
    per_col = stack_rows(nulls, rows, ["column_name", "null_count", "approx_q1", "approx_median", "approx_q3"])
    ndv = (value_pairs(t, cols).groupBy("column_name")
           .agg(F.approx_count_distinct("value", DISTINCT_RSD).cast("long").alias("approx_distinct")))
    j = per_col.join(ndv, "column_name", "left")
    return j.select("column_name", "null_count", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"),
                    "approx_q1", "approx_median", "approx_q3")


def approx_campaign_amount_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of gift amounts per matched catalog campaign."""
    d = donations_with_campaign(spark, base_dir).where(F.col("campaign_id").isNotNull() & F.col("amount").isNotNull())
    g = d.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("gifts"),
                                     F.percentile_approx("amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    return g.select("campaign_id", F.col("gifts").cast("long"), F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


# Below this estimate a group's distinct count is recounted exactly.
EXACT_BELOW = 200


def approx_distinct_donors_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gifts and approximate distinct donors per month of donation date.

    Months whose sketch estimate is small are recounted exactly (their
    distinct pairs are few by definition), so small counts carry no sketch
    error while large months keep the bounded-memory estimate.
    """
    t = typed_donations(spark, base_dir).where(F.col("donation_date").isNotNull() & F.col("donor_ref").isNotNull())
    t = t.select(F.trunc(F.to_date("donation_date"), "month").alias("month"), "donor_ref")
    est = t.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("gifts"),
                                 F.approx_count_distinct("donor_ref", DISTINCT_RSD).cast("long").alias("approx_donors"))
    small = est.where(F.col("approx_donors") < EXACT_BELOW).select("month")
    exact = (t.join(F.broadcast(small), "month", "left_semi")
             .groupBy("month").agg(F.count_distinct("donor_ref").cast("long").alias("exact_donors")))
    return est.join(exact, "month", "left").select(
        "month", "gifts", F.coalesce("exact_donors", "approx_donors").alias("approx_donors"))
