"""Volunteer roster jobs: typing, the saved cleaning plan, profiles and quality.

Each job takes ``(spark, base_dir)`` and returns a DataFrame. SQL constants
beside a job state its result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.operators.cleaning import (
    CleaningPlan,
    MissingRule,
    OutlierRule,
    apply_missing_rules,
    apply_plan,
    outlier_bounds,
    text_steps,
    validate_plan,
)
from tidesheet.operators.mapping import apply_mapping
from tidesheet.operators.profile import column_completeness as completeness
from tidesheet.operators.profile import distinct_row_counts, null_cells, numeric_stats
from tidesheet.operators.quality import quality_issues, top_issues as rank_issues
from tidesheet.operators.quality import quality_summary as summarize_issues
from tidesheet.sources.sheets import TYPED_ROSTER_SQL, TYPING_VERSION, store_typed, typed_roster
from tidesheet.sources.workspace import input_key, metadata_table_root, read_latest, write_version

ROSTER_MEASURES = ("hours_contributed", "performance_score", "feedback_rating", "events_attended")
ROSTER_CATEGORICALS = ("gender", "volunteer_status", "department")

# The saved cleaning plan of the roster workspace.
ROSTER_PLAN = CleaningPlan(
    trim_whitespace=True,
    empty_to_null=True,
    case_rules=(("full_name", "title"), ("volunteer_status", "lower"), ("department", "lower")),
    missing_rules=(
        MissingRule("hours_contributed", "median"),
        MissingRule("department", "unknown_label"),
        MissingRule("gender", "unknown_label"),
        MissingRule("performance_score", "mean"),
    ),
    drop_duplicates=True,
    outlier_rules=(OutlierRule("hours_contributed", "cap_iqr", 1.5),),
)


class EmptyResultError(ValueError):
    """A cleaning plan that would leave no rows."""


def ingest_roster_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed roster written as a table: missing tokens and non-finite numbers
    to null, dates parsed, retained read from yes/no."""
    return store_typed(spark, base_dir, "volunteer_roster")


INGEST_ROSTER_SHEET_SQL = TYPED_ROSTER_SQL


def _view_root(spark: SparkSession, base_dir: str, plan: CleaningPlan) -> str:
    key = input_key(spark, f"{base_dir.rstrip('/')}/volunteer_roster.parquet", extra=TYPING_VERSION + repr(plan))
    return metadata_table_root(spark, f"views/roster_working_view/{key}")


def store_working_view(spark: SparkSession, base_dir: str, plan: CleaningPlan = ROSTER_PLAN) -> DataFrame:
    """Apply ``plan`` to the typed roster and store the result as the working
    view of this input. The plan is validated against the schema before any
    data is read, and a plan that leaves no rows is refused."""
    typed = typed_roster(spark, base_dir)
    validate_plan(typed, plan)
    view = apply_plan(typed, plan)
    if view.isEmpty():
        raise EmptyResultError("the cleaning plan leaves no rows")
    return write_version(view, _view_root(spark, base_dir, plan))


def working_view(spark: SparkSession, base_dir: str, plan: CleaningPlan = ROSTER_PLAN) -> DataFrame:
    """The stored working view of this input and plan, built when missing.

    Dashboards, profiles and models all start from it, so the plan's passes
    (medians, deduplication, quartiles) run once per input, not once per job.
    """
    validate_plan(typed_roster(spark, base_dir), plan)
    stored = read_latest(spark, _view_root(spark, base_dir, plan))
    return stored if stored is not None else store_working_view(spark, base_dir, plan)


def build_roster_working_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the saved cleaning plan to the typed roster and write the result
    as the working view used by dashboards and models."""
    return store_working_view(spark, base_dir, ROSTER_PLAN)


def cleaning_impact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Before/after figures of the roster cleaning plan in one row."""
    before = typed_roster(spark, base_dir)
    plan = ROSTER_PLAN
    after = apply_plan(before, plan)
    mid = apply_missing_rules(text_steps(before, plan), plan.missing_rules)
    b = before.agg(F.count(F.lit(1)).alias("rows_before"), null_cells(before).alias("missing_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"), null_cells(after).alias("missing_after"))
    d = distinct_row_counts(mid).select(F.col("distinct_rows"))
    cols = [r.column for r in plan.outlier_rules]
    bounds = outlier_bounds(before, cols, {r.column: r.multiplier for r in plan.outlier_rules})
    conds = []
    for c in cols:
        if bounds[c] is not None:
            lo, hi = bounds[c]
            conds.append(F.count_if((F.col(c) < lo) | (F.col(c) > hi)))
    o = before.agg(sum(conds, F.lit(0)).cast("long").alias("outliers_affected"))
    j = b.crossJoin(a).crossJoin(d).crossJoin(o)
    return j.select(
        F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_removed"),
        F.col("missing_before").cast("long"), F.col("missing_after").cast("long"),
        (F.col("rows_before") - F.col("distinct_rows")).cast("long").alias("duplicates_removed"),
        "outliers_affected",
    )


def _roster_issues(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    typed = typed_roster(spark, base_dir)
    issues = quality_issues(typed, email_columns=("email",),
                            outlier_columns=("hours_contributed", "performance_score", "feedback_rating"),
                            identifier_columns=("volunteer_id",))
    return typed, issues


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality issues of the typed roster, one row per rule that fires."""
    _, issues = _roster_issues(spark, base_dir)
    return issues.select("code", "severity", "column_name", "affected_count", "affected_pct")


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    typed, issues = _roster_issues(spark, base_dir)
    return summarize_issues(issues, typed)


def top_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    _, issues = _roster_issues(spark, base_dir)
    return rank_issues(issues, 8)


def column_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return completeness(typed_roster(spark, base_dir))


def numeric_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_stats(typed_roster(spark, base_dir), list(ROSTER_MEASURES))


# The roster columns as named in the mapped view: None drops a column.
ROSTER_MAPPING = {
    "social_handle": None, "notes": None, "phone": None, "zip_code": None, "skills": None,
    "internship_role": None, "country": None,
    "city": "town", "state": "region", "performance_score": "score", "feedback_rating": "rating",
    "events_attended": "events", "retained": "retained_flag",
}


def map_roster_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped roster view: excluded columns dropped, the rest renamed; two
    columns with one final name are refused before any data is read."""
    return apply_mapping(typed_roster(spark, base_dir), ROSTER_MAPPING)


# --- DuckDB statements of the roster jobs -------------------------------------

def _sql_clean_text(col: str) -> str:
    from tidesheet.sources.sheets import sql_trim
    from tidesheet.functions.text import BLANK
    t = sql_trim(col)
    return f"CASE WHEN regexp_matches({t}, '{BLANK}') THEN NULL ELSE {t} END"


def _sql_title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({expr}), '(\\pL+|\\PL+)'), "
            f"lambda w: upper(w[1]) || w[2:]), '')")


_ROSTER_TEXT = ["volunteer_id", "full_name", "email", "phone", "gender", "city", "state", "country", "zip_code",
                "volunteer_status", "skills", "department", "internship_role", "social_handle", "notes"]
_ROSTER_ALL = ["volunteer_id", "full_name", "email", "phone", "gender", "date_of_birth", "city", "state",
               "country", "zip_code", "join_date", "volunteer_status", "hours_contributed", "skills", "department",
               "internship_role", "performance_score", "feedback_rating", "events_attended", "social_handle",
               "notes", "retained"]


def _sql_steps_1_3() -> str:
    cols = []
    for c in _ROSTER_ALL:
        if c in _ROSTER_TEXT:
            e = _sql_clean_text(c)
            if c == "full_name":
                e = f"CASE WHEN ({e}) IS NULL THEN NULL ELSE {_sql_title(e)} END"
            elif c in ("volunteer_status", "department"):
                e = f"lower({e})"
            cols.append(f"{e} AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM typed"


def _sql_step_4() -> str:
    cols = []
    for c in _ROSTER_ALL:
        if c == "hours_contributed":
            cols.append("coalesce(hours_contributed, (SELECT quantile_cont(hours_contributed, 0.5) FROM s13)) "
                        "AS hours_contributed")
        elif c in ("department", "gender"):
            cols.append(f"coalesce({c}, 'Unknown') AS {c}")
        elif c == "performance_score":
            cols.append("coalesce(performance_score, (SELECT avg(performance_score) FROM s13)) AS performance_score")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM s13"


ROSTER_WORKING_VIEW_CTE = f"""
WITH typed AS ({TYPED_ROSTER_SQL}),
s13 AS ({_sql_steps_1_3()}),
s4 AS ({_sql_step_4()}),
s5 AS (SELECT DISTINCT * FROM s4),
q AS (SELECT quantile_cont(hours_contributed, 0.25) AS q1, quantile_cont(hours_contributed, 0.75) AS q3,
             count(hours_contributed) AS n FROM s5),
view AS (
  SELECT * REPLACE (
    CASE WHEN q.n < 2 OR q.q3 - q.q1 <= 0 OR hours_contributed IS NULL THEN hours_contributed
         ELSE greatest(q.q1 - 1.5 * (q.q3 - q.q1), least(q.q3 + 1.5 * (q.q3 - q.q1), hours_contributed))
    END AS hours_contributed)
  FROM s5, q
)
"""

BUILD_ROSTER_WORKING_VIEW_SQL = ROSTER_WORKING_VIEW_CTE + """
SELECT volunteer_id, full_name, email, gender, join_date, volunteer_status, hours_contributed, department,
       performance_score, events_attended, retained FROM view
"""

_SQL_NULLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _ROSTER_ALL)

CLEANING_IMPACT_REPORT_SQL = ROSTER_WORKING_VIEW_CTE + f"""
, b AS (SELECT count(*) AS rows_before, {_SQL_NULLS} AS missing_before FROM typed),
a AS (SELECT count(*) AS rows_after, {_SQL_NULLS} AS missing_after FROM view),
d AS (SELECT count(*) AS distinct_rows FROM s5),
qb AS (SELECT quantile_cont(hours_contributed, 0.25) AS q1, quantile_cont(hours_contributed, 0.75) AS q3,
              count(hours_contributed) AS n FROM typed),
o AS (SELECT count(*) FILTER (WHERE qb.n >= 2 AND qb.q3 - qb.q1 > 0 AND
        (hours_contributed < qb.q1 - 1.5 * (qb.q3 - qb.q1) OR hours_contributed > qb.q3 + 1.5 * (qb.q3 - qb.q1)))
        AS outliers_affected FROM typed, qb)
SELECT rows_before::BIGINT AS rows_before, rows_after::BIGINT AS rows_after,
       (rows_before - rows_after)::BIGINT AS rows_removed, missing_before::BIGINT AS missing_before,
       missing_after::BIGINT AS missing_after, (rows_before - distinct_rows)::BIGINT AS duplicates_removed,
       outliers_affected::BIGINT AS outliers_affected
FROM b, a, d, o
"""


def _sql_completeness() -> str:
    types = {c: "string" for c in _ROSTER_TEXT}
    types.update({"date_of_birth": "timestamp_ntz", "join_date": "timestamp_ntz", "hours_contributed": "double",
                  "performance_score": "double", "feedback_rating": "double", "events_attended": "bigint",
                  "retained": "boolean"})
    parts = []
    for c in _ROSTER_ALL:
        parts.append(f"""SELECT '{c}' AS column_name, '{types[c]}' AS data_type,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing_count, count({c})::BIGINT AS non_null_count,
  count(DISTINCT {c})::BIGINT AS distinct_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) END
    AS missing_pct,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(DISTINCT {c}) / count(*), 2) END AS distinct_pct
FROM typed""")
    return f"WITH typed AS ({TYPED_ROSTER_SQL})\n" + "\nUNION ALL\n".join(parts)


COLUMN_COMPLETENESS_SQL = _sql_completeness()


def _sql_numeric_stats() -> str:
    parts = []
    for c in ROSTER_MEASURES:
        parts.append(f"""SELECT '{c}' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean,
  quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std, any_value(q1) AS q1, any_value(q3) AS q3,
  any_value(q3 - q1) AS iqr,
  count(*) FILTER (WHERE x = 0)::BIGINT AS zero_count, count(*) FILTER (WHERE x < 0)::BIGINT AS negative_count,
  count(*) FILTER (WHERE q3 - q1 > 0 AND (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)))::BIGINT
    AS outlier_count,
  CASE WHEN count(x) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE q3 - q1 > 0 AND
    (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) / count(x), 2) END AS outlier_pct
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM typed WHERE {c} IS NOT NULL),
     (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3
      FROM typed)""")
    return f"WITH typed AS ({TYPED_ROSTER_SQL})\n" + "\nUNION ALL\n".join(parts)


NUMERIC_COLUMN_STATS_SQL = _sql_numeric_stats()


# --- row-level roster jobs ----------------------------------------------------------

def normalize_text_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw roster with full_name in title case, volunteer_status lower case
    and state upper case; nulls stay null, white space is kept."""
    from tidesheet.functions import title_case
    from tidesheet.sources.sheets import read_raw

    raw = read_raw(spark, base_dir, "volunteer_roster")
    return raw.withColumns({"full_name": title_case(F.col("full_name")),
                            "volunteer_status": F.lower("volunteer_status"), "state": F.upper("state")})


NORMALIZE_TEXT_CASE_SQL = f"""
SELECT volunteer_id, CASE WHEN full_name IS NULL THEN NULL ELSE {_sql_title('full_name')} END AS full_name,
  lower(volunteer_status) AS volunteer_status, upper(state) AS state FROM volunteer_roster
"""

IMPUTE_RULES = (
    MissingRule("volunteer_status", "drop"),
    MissingRule("hours_contributed", "median"),
    MissingRule("performance_score", "mean"),
    MissingRule("feedback_rating", "zero"),
    MissingRule("events_attended", "mode"),
    MissingRule("city", "custom", "Not given"),
    MissingRule("department", "unknown_label"),
    MissingRule("retained", "false"),
    MissingRule("join_date", "earliest"),
)


def impute_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed roster with missing values filled by per-column strategies,
    after dropping rows without a status; statistics are taken after the drop."""
    plan = CleaningPlan(trim_whitespace=False, empty_to_null=False, missing_rules=IMPUTE_RULES)
    return apply_plan(typed_roster(spark, base_dir), plan)


IMPUTE_MISSING_VALUES_SQL = f"""
WITH typed AS ({TYPED_ROSTER_SQL}),
k AS (SELECT * FROM typed WHERE volunteer_status IS NOT NULL),
m AS (SELECT events_attended AS v FROM k WHERE events_attended IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT volunteer_id, volunteer_status,
  coalesce(hours_contributed, (SELECT quantile_cont(hours_contributed, 0.5) FROM k)) AS hours_contributed,
  coalesce(performance_score, (SELECT avg(performance_score) FROM k)) AS performance_score,
  coalesce(feedback_rating, 0) AS feedback_rating,
  coalesce(events_attended, (SELECT v FROM m)) AS events_attended,
  coalesce(city, 'Not given') AS city, coalesce(department, 'Unknown') AS department,
  coalesce(retained, false) AS retained, coalesce(join_date, (SELECT min(join_date) FROM k)) AS join_date
FROM k
"""


def filter_missing_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed roster rows with no e-mail but a phone number."""
    from tidesheet.operators.filters import Filter, apply_filters

    return apply_filters(typed_roster(spark, base_dir),
                         [Filter("email", "is_missing"), Filter("phone", "is_not_missing")])


FILTER_MISSING_CONTACTS_SQL = f"""
SELECT volunteer_id, full_name, email, phone FROM ({TYPED_ROSTER_SQL}) WHERE email IS NULL AND phone IS NOT NULL
"""


def page_rows(spark: SparkSession, base_dir: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """One page of the roster working view in a fixed order (volunteer_id,
    then the other columns, nulls first), with positions and the total."""
    from pyspark.sql import Window

    limit = max(0, min(int(limit), 100))
    view = working_view(spark, base_dir)
    order = ["volunteer_id"] + [c for c in view.columns if c != "volunteer_id"]
    keys = [F.col(c).asc_nulls_first() for c in order]
    total = view.count()
    page = view.orderBy(*keys).offset(int(offset)).limit(limit)
    w = Window.orderBy(*keys)
    return page.select((F.row_number().over(w) + F.lit(int(offset))).cast("long").alias("row_number"),
                       F.lit(total).cast("long").alias("total_rows"), *view.columns)


def target_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts and shares of the retention target with the table-wide
    figures (rows, missing, classes, smallest class) on every row."""
    from pyspark.sql import Window

    t = typed_roster(spark, base_dir)
    tot = t.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("retained").isNull()).alias("missing_count"))
    cls = (t.where(F.col("retained").isNotNull())
           .groupBy(F.col("retained").cast("string").alias("class_value"))
           .agg(F.count(F.lit(1)).alias("class_count")))
    w = Window.partitionBy(F.lit(1))
    cls = cls.select("class_value", "class_count",
                     F.sum("class_count").over(w).alias("_nn"),
                     F.count(F.lit(1)).over(w).alias("distinct_count"),
                     F.min("class_count").over(w).alias("smallest_class_count"))
    return cls.crossJoin(tot).select(
        "class_value", F.col("class_count").cast("long"),
        F.round(100.0 * F.col("class_count") / F.col("_nn"), 2).alias("class_pct"),
        F.col("total_rows").cast("long"), F.col("missing_count").cast("long"),
        F.col("distinct_count").cast("long"), F.col("smallest_class_count").cast("long"))


TARGET_STATS_SQL = f"""
WITH t AS ({TYPED_ROSTER_SQL}),
c AS (SELECT CAST(retained AS VARCHAR) AS class_value, count(*) AS class_count FROM t
      WHERE retained IS NOT NULL GROUP BY 1)
SELECT class_value, class_count::BIGINT AS class_count,
  round(100.0 * class_count / (SELECT sum(class_count) FROM c), 2) AS class_pct,
  (SELECT count(*) FROM t)::BIGINT AS total_rows, (SELECT count(*) FROM t WHERE retained IS NULL)::BIGINT AS missing_count,
  (SELECT count(*) FROM c)::BIGINT AS distinct_count, (SELECT min(class_count) FROM c)::BIGINT AS smallest_class_count
FROM c
"""


_VIEW_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _ROSTER_ALL)

PAGE_ROWS_SQL = ROSTER_WORKING_VIEW_CTE + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_VIEW_ORDER}) AS row_number, (SELECT count(*) FROM view) AS total_rows,
    volunteer_id, full_name, hours_contributed
  FROM view)
WHERE row_number > 100 AND row_number <= 150
"""


def _sql_quality_report() -> str:
    from tidesheet.functions.text import WHITESPACE_CLASS
    from tidesheet.operators.quality import EMAIL_SHAPE, SEVERITY

    edge = f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}\\z"
    blank = f"^{WHITESPACE_CLASS}*\\z"
    measures = ("hours_contributed", "performance_score", "feedback_rating")
    rows = ["SELECT 'EXACT_DUPLICATE_ROWS' AS code, NULL AS column_name, "
            "(SELECT count(*) FROM typed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM typed)) AS cnt",
            "SELECT 'ROWS_WITH_MISSING', NULL, count(*) FILTER (WHERE "
            + " OR ".join(f"{c} IS NULL" for c in _ROSTER_ALL) + ") FROM typed"]
    for c in _ROSTER_ALL:
        m = f"(count(*) - count({c}))"
        live = f"{m} < count(*)"
        rows.append(f"SELECT 'EMPTY_COLUMN', '{c}', CASE WHEN {m} = count(*) THEN count(*) ELSE 0 END FROM typed")
        rows.append(f"SELECT 'HIGH_MISSINGNESS', '{c}', CASE WHEN {live} AND 2 * {m} > count(*) THEN {m} ELSE 0 END "
                    f"FROM typed")
        rows.append(f"SELECT 'MISSING_VALUES', '{c}', CASE WHEN {live} AND 2 * {m} <= count(*) THEN {m} ELSE 0 END "
                    f"FROM typed")
        rows.append(f"SELECT 'CONSTANT_COLUMN', '{c}', CASE WHEN {live} AND count(DISTINCT {c}) = 1 THEN count({c}) "
                    f"ELSE 0 END FROM typed")
        if c in _ROSTER_TEXT:
            rows.append(f"SELECT 'LEADING_TRAILING_WHITESPACE', '{c}', CASE WHEN {live} THEN "
                        f"count(*) FILTER (WHERE regexp_matches({c}, '{edge}')) ELSE 0 END FROM typed")
            rows.append(f"SELECT 'EMPTY_STRINGS', '{c}', CASE WHEN {live} THEN "
                        f"count(*) FILTER (WHERE regexp_matches({c}, '{blank}')) ELSE 0 END FROM typed")
        if c == "email":
            rows.append(f"SELECT 'INVALID_EMAILS', '{c}', CASE WHEN {live} THEN count(*) FILTER (WHERE {c} IS NOT NULL "
                        f"AND NOT regexp_matches({c}, '{EMAIL_SHAPE}')) ELSE 0 END FROM typed")
        if c in measures:
            rows.append(f"""SELECT 'IQR_OUTLIERS', '{c}', CASE WHEN {live} THEN (SELECT count(*) FROM typed,
  (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3, count({c}) AS k FROM typed) q
  WHERE q.k >= 2 AND q.q3 - q.q1 > 0 AND ({c} < q.q1 - 1.5 * (q.q3 - q.q1) OR {c} > q.q3 + 1.5 * (q.q3 - q.q1)))
  ELSE 0 END FROM typed""")
        if c == "volunteer_id":
            rows.append(f"SELECT 'DUPLICATE_IDENTIFIERS', '{c}', CASE WHEN {live} THEN count({c}) - count(DISTINCT {c}) "
                        f"ELSE 0 END FROM typed")
    sev = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SEVERITY.items())
    return f"""WITH typed AS ({TYPED_ROSTER_SQL}),
r AS ({' UNION ALL '.join(rows)})
SELECT code, CASE code {sev} END AS severity, column_name, cnt::BIGINT AS affected_count,
  round(100.0 * cnt / (SELECT count(*) FROM typed), 2) AS affected_pct
FROM r WHERE cnt > 0
"""


QUALITY_REPORT_SQL = _sql_quality_report()

_SQL_ROSTER_NULLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _ROSTER_ALL)

QUALITY_SUMMARY_SQL = f"""
WITH q AS ({QUALITY_REPORT_SQL}),
typed AS ({TYPED_ROSTER_SQL}),
t AS (SELECT count(*) AS n, {_SQL_ROSTER_NULLS} AS nulls FROM typed),
d AS (SELECT count(*) AS dn FROM (SELECT DISTINCT * FROM typed))
SELECT (SELECT count(*) FROM q)::BIGINT AS total_issues,
  (SELECT count(*) FROM q WHERE severity = 'critical')::BIGINT AS critical_count,
  (SELECT count(*) FROM q WHERE severity = 'warning')::BIGINT AS warning_count,
  (SELECT count(*) FROM q WHERE severity = 'info')::BIGINT AS info_count,
  CASE WHEN t.n = 0 THEN 100.0 ELSE round(100.0 * (1 - t.nulls / (t.n * {len(_ROSTER_ALL)})), 2) END AS completeness_pct,
  (t.n - d.dn)::BIGINT AS duplicate_rows
FROM t, d
"""


def _sql_top_issues() -> str:
    from tidesheet.operators.quality import COLUMN_RULES, TABLE_RULES

    cols = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_ROSTER_ALL))
    rules = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(TABLE_RULES + COLUMN_RULES))
    return f"""
WITH q AS ({QUALITY_REPORT_SQL}),
o AS (SELECT *, CASE severity WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 ELSE 2 END AS s,
        CASE WHEN column_name IS NULL THEN 0 ELSE 1 END AS scope,
        CASE column_name {cols} ELSE -1 END AS pos, CASE code {rules} END AS rule FROM q)
SELECT CAST(row_number() OVER (ORDER BY s, scope, pos, rule) AS INTEGER) AS rank, code, severity, column_name,
  affected_count
FROM o QUALIFY rank <= 8
"""


TOP_ISSUES_SQL = _sql_top_issues()
