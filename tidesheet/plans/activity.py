"""Shift-log and feedback jobs: hours by department, charts, ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.functions import parse_decimal, parse_flag, parse_rating
from tidesheet.operators.charts import donut, donut_top_k, histogram, time_series
from tidesheet.operators.cleaning import OutlierRule, apply_outlier_rules
from tidesheet.plans.roster import working_view
from tidesheet.sources.sheets import read_raw

UNASSIGNED = "Unassigned"


def unique_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per shift_id (re-sent copies of a shift are identical)."""
    return read_raw(spark, base_dir, "volunteer_shifts").dropDuplicates(["shift_id"])


def volunteer_hours_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly shift hours per roster department.

    The department of a volunteer is the smallest non-null department among
    their rows of the working view. The join is left to Spark, which broadcasts
    the lookup if it is small and otherwise splits partitions of volunteers who
    log a large share of all shifts.
    """
    shifts = unique_shifts(spark, base_dir).where(F.col("hours").isNotNull() & (F.col("hours") >= 0))
    dept = working_view(spark, base_dir).groupBy("volunteer_id").agg(F.min("department").alias("department"))
    j = shifts.select("shift_id", "volunteer_id", "shift_start", "hours").join(dept, "volunteer_id", "left")
    j = j.withColumn("department", F.coalesce(F.col("department"), F.lit(UNASSIGNED)))
    return (j.groupBy("department", F.trunc(F.to_date("shift_start"), "month").alias("month"))
            .agg(F.sum("hours").alias("total_hours"), F.count(F.lit(1)).alias("shift_count"),
                 F.count_distinct("volunteer_id").alias("volunteer_count")))


def donut_source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of shift-log rows per source channel (1 to 5 channels)."""
    return donut(read_raw(spark, base_dir, "volunteer_shifts"), "source", 5)


DONUT_SOURCE_SHARE_SQL = """
WITH c AS (SELECT source AS label, count(*) AS count FROM volunteer_shifts WHERE source IS NOT NULL GROUP BY 1)
SELECT label, count::BIGINT AS count, round(100.0 * count / (SELECT sum(count) FROM c), 2) AS share_pct FROM c
WHERE (SELECT count(*) FROM c) BETWEEN 1 AND 5
"""


def cap_outliers_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift hours clipped to the interquartile fence with multiplier 3."""
    return apply_outlier_rules(read_raw(spark, base_dir, "volunteer_shifts"), (OutlierRule("hours", "cap_iqr", 3.0),))


CAP_OUTLIERS_IQR_SQL = """
WITH q AS (SELECT quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.75) AS q3, count(hours) AS n
           FROM volunteer_shifts)
SELECT shift_id, CASE WHEN q.n < 2 OR q.q3 - q.q1 <= 0 OR hours IS NULL THEN hours
  ELSE greatest(q.q1 - 3 * (q.q3 - q.q1), least(q.q3 + 3 * (q.q3 - q.q1), hours)) END AS hours
FROM volunteer_shifts, q
"""


def custom_period_chart(spark: SparkSession, base_dir: str, grain: str = "quarter") -> DataFrame:
    """Shift hours per calendar period (default quarter) labelled by period
    end: totals with empty periods as 0, means with empty periods null."""
    shifts = read_raw(spark, base_dir, "volunteer_shifts")
    return time_series(shifts, "shift_start",
                       {"total_hours": F.coalesce(F.sum("hours"), F.lit(0.0)), "mean_hours": F.avg("hours")},
                       grain=grain, fill={"total_hours": 0.0})


CUSTOM_PERIOD_CHART_SQL = """
WITH p AS (SELECT last_day(CAST(date_trunc('quarter', shift_start) + INTERVAL 2 MONTH AS DATE)) AS pe, hours
           FROM volunteer_shifts WHERE shift_start IS NOT NULL),
agg AS (SELECT pe, coalesce(sum(hours), 0.0) AS total_hours, avg(hours) AS mean_hours FROM p GROUP BY 1),
spine AS (SELECT last_day(CAST(x AS DATE)) AS pe FROM (SELECT min(pe) AS a, max(pe) AS b FROM agg),
          unnest(generate_series(CAST(date_trunc('month', a) AS TIMESTAMP), CAST(date_trunc('month', b) AS TIMESTAMP),
                                 INTERVAL 3 MONTH)) AS t(x))
SELECT spine.pe AS period_end, coalesce(agg.total_hours, 0.0) AS total_hours, agg.mean_hours
FROM spine LEFT JOIN agg USING (pe)
"""


def custom_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of feedback ratings read as plain numbers; fewer than two
    numbers is an error."""
    fb = read_raw(spark, base_dir, "feedback_responses").select(parse_decimal(F.col("rating")).alias("rating_value"))
    return histogram(fb, "rating_value", 20, min_values=2)


def custom_donut(spark: SparkSession, base_dir: str) -> DataFrame:
    """Satisfaction answers: top five plus Other, with shares and a flag when
    there are more than twenty distinct answers."""
    return donut_top_k(read_raw(spark, base_dir, "feedback_responses"), "satisfaction", 5, 20)


CUSTOM_DONUT_SQL = """
WITH c AS (SELECT satisfaction AS label, count(*) AS cnt FROM feedback_responses WHERE satisfaction IS NOT NULL
           GROUP BY 1),
r AS (SELECT label, cnt, row_number() OVER (ORDER BY cnt DESC, label) AS rn FROM c),
tot AS (SELECT sum(cnt) AS total, count(*) AS k FROM c),
bars AS (SELECT CAST(rn AS INTEGER) AS rank, label, cnt FROM r WHERE rn <= 5
         UNION ALL SELECT 6, 'Other', sum(cnt) FROM r WHERE rn > 5 HAVING count(*) > 0)
SELECT rank, label, cnt::BIGINT AS count, round(100.0 * cnt / total, 2) AS share_pct, k > 20 AS many_categories
FROM bars, tot
"""


def feedback_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog campaign with responses: count, average readable rating
    and the share of readable would-return answers that are yes."""
    fb = read_raw(spark, base_dir, "feedback_responses")
    per = fb.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(parse_rating(F.col("rating"))).alias("avg_rating"),
        F.count_if(parse_flag(F.col("would_return"))).alias("_yes"),
        F.count(parse_flag(F.col("would_return"))).alias("_readable"))
    catalog = read_raw(spark, base_dir, "campaign_catalog").select("campaign_id", "campaign_name")
    j = per.join(catalog, "campaign_id")
    return j.select("campaign_id", "campaign_name", F.col("responses").cast("long"), "avg_rating",
                    F.when(F.col("_readable") > 0, F.col("_yes") / F.col("_readable")).alias("return_share"))


def _sql_rating(c: str) -> str:
    from tidesheet.sources.sheets import sql_trim
    t = f"lower({sql_trim(c)})"
    whole = (f"CASE WHEN regexp_matches({t}, '^[0-9]+(\\.0+)?(/5)?$') "
             f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER) END")
    words = f"CASE {t} WHEN 'one' THEN 1 WHEN 'two' THEN 2 WHEN 'three' THEN 3 WHEN 'four' THEN 4 WHEN 'five' THEN 5 END"
    v = f"coalesce({words}, {whole})"
    return f"CASE WHEN {v} BETWEEN 1 AND 5 THEN {v} END"


def _sql_bool(c: str) -> str:
    from tidesheet.sources.sheets import sql_flag
    return sql_flag(c)


FEEDBACK_BY_CAMPAIGN_SQL = f"""
SELECT f.campaign_id, c.campaign_name, count(*)::BIGINT AS responses, avg({_sql_rating('f.rating')}) AS avg_rating,
  CASE WHEN count({_sql_bool('f.would_return')}) > 0 THEN
    count(*) FILTER (WHERE {_sql_bool('f.would_return')}) / count({_sql_bool('f.would_return')}) END AS return_share
FROM feedback_responses f JOIN campaign_catalog c USING (campaign_id)
GROUP BY 1, 2
"""


def _sql_hours_by_department() -> str:
    from tidesheet.plans.roster import ROSTER_WORKING_VIEW_CTE
    return ROSTER_WORKING_VIEW_CTE + """
, dept AS (SELECT volunteer_id, min(department) AS department FROM view GROUP BY 1),
s AS (SELECT DISTINCT ON (shift_id) * FROM volunteer_shifts),
j AS (SELECT s.*, coalesce(dept.department, 'Unassigned') AS dep FROM s LEFT JOIN dept USING (volunteer_id)
      WHERE s.hours IS NOT NULL AND s.hours >= 0)
SELECT dep AS department, CAST(date_trunc('month', shift_start) AS DATE) AS month, sum(hours) AS total_hours,
  count(*)::BIGINT AS shift_count, count(DISTINCT volunteer_id)::BIGINT AS volunteer_count
FROM j GROUP BY 1, 2
"""


VOLUNTEER_HOURS_BY_DEPARTMENT_SQL = _sql_hours_by_department()
