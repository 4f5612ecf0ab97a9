"""Donation jobs: typing, campaign matching and campaign-level reporting.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the parquet
tables, and returns a DataFrame. The SQL constants beside a job state the same
result in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesheet.operators.mapping import match_names
from tidesheet.sources.sheets import TYPED_DONATIONS_SQL, read_raw, typed_donations

# --- campaign matching --------------------------------------------------------


def donations_with_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed donations, exact duplicate rows removed, with the catalog
    campaign_id matched from the free-typed campaign name."""
    d = typed_donations(spark, base_dir).dropDuplicates()
    catalog = read_raw(spark, base_dir, "campaign_catalog")
    return match_names(d, "campaign", catalog, "campaign_name", "campaign_id")


def harmonize_campaign_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct raw campaign text: its catalog campaign_id (or null) and
    the number of donation rows carrying it.

    Rows are counted per raw value first (a map-side partial aggregate, so the
    hot campaign collapses before the shuffle), and only the distinct values
    are matched against the catalog.
    """
    raw = read_raw(spark, base_dir, "donation_records")
    per_value = raw.groupBy(F.col("campaign").alias("raw_campaign")).agg(F.count(F.lit(1)).alias("rows"))
    catalog = read_raw(spark, base_dir, "campaign_catalog")
    matched = match_names(per_value, "raw_campaign", catalog, "campaign_name", "campaign_id")
    return matched.select("raw_campaign", "campaign_id", "rows")


SQL_CAMPAIGN_KEY = ("trim(regexp_replace(lower({}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g'))")

HARMONIZE_CAMPAIGN_NAMES_SQL = f"""
WITH cat AS (
  SELECT {SQL_CAMPAIGN_KEY.format('campaign_name')} AS k, min(campaign_id) AS campaign_id
  FROM campaign_catalog GROUP BY 1 HAVING k <> ''
)
SELECT d.campaign AS raw_campaign, cat.campaign_id, count(*)::BIGINT AS rows
FROM donation_records d LEFT JOIN cat ON {SQL_CAMPAIGN_KEY.format('d.campaign')} = cat.k
GROUP BY d.campaign, cat.campaign_id
"""

_MATCHED_DONATIONS_SQL = f"""
WITH typed AS (SELECT DISTINCT * FROM ({TYPED_DONATIONS_SQL})),
cat AS (
  SELECT {SQL_CAMPAIGN_KEY.format('campaign_name')} AS k, min(campaign_id) AS campaign_id
  FROM campaign_catalog GROUP BY 1 HAVING k <> ''
),
matched AS (
  SELECT typed.*, cat.campaign_id FROM typed LEFT JOIN cat ON {SQL_CAMPAIGN_KEY.format('typed.campaign')} = cat.k
)
"""


def donations_monthly_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per catalog campaign of typed, deduplicated, matched
    donations; unmatched rows and rows without date or amount left out."""
    d = (donations_with_campaign(spark, base_dir)
         .where(F.col("campaign_id").isNotNull() & F.col("donation_date").isNotNull() & F.col("amount").isNotNull()))
    return (d.groupBy("campaign_id", F.trunc(F.to_date("donation_date"), "month").alias("month"))
            .agg(F.sum("amount").alias("total_amount"),
                 F.count(F.lit(1)).alias("gift_count"),
                 F.count_distinct("donor_ref").alias("donor_count")))


DONATIONS_MONTHLY_BY_CAMPAIGN_SQL = _MATCHED_DONATIONS_SQL + """
SELECT campaign_id, CAST(date_trunc('month', donation_date) AS DATE) AS month,
       sum(amount) AS total_amount, count(*)::BIGINT AS gift_count, count(DISTINCT donor_ref)::BIGINT AS donor_count
FROM matched
WHERE campaign_id IS NOT NULL AND donation_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""


def campaign_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount raised per catalog campaign against its target, with gift and
    donor counts; campaigns without gifts show 0."""
    d = donations_with_campaign(spark, base_dir).where(
        F.col("campaign_id").isNotNull() & F.col("amount").isNotNull())
    per = d.groupBy("campaign_id").agg(F.sum("amount").alias("raised"),
                                       F.count(F.lit(1)).alias("gift_count"),
                                       F.count_distinct("donor_ref").alias("donor_count"))
    catalog = read_raw(spark, base_dir, "campaign_catalog")
    j = catalog.join(per, "campaign_id", "left")
    raised = F.coalesce(F.col("raised"), F.lit(0.0))
    return j.select(
        "campaign_id", "campaign_name",
        raised.alias("raised"),
        F.coalesce("gift_count", F.lit(0)).cast("long").alias("gift_count"),
        F.coalesce("donor_count", F.lit(0)).cast("long").alias("donor_count"),
        "target_amount",
        F.when(F.col("target_amount").isNull() | (F.col("target_amount") == 0), F.lit(None).cast("double"))
         .otherwise(100.0 * raised / F.col("target_amount")).alias("pct_of_target"),
    )


CAMPAIGN_PROGRESS_SQL = _MATCHED_DONATIONS_SQL + """
, per AS (
  SELECT campaign_id, sum(amount) AS raised, count(*) AS gift_count, count(DISTINCT donor_ref) AS donor_count
  FROM matched WHERE campaign_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
)
SELECT c.campaign_id, c.campaign_name, coalesce(per.raised, 0.0) AS raised,
       coalesce(per.gift_count, 0)::BIGINT AS gift_count, coalesce(per.donor_count, 0)::BIGINT AS donor_count,
       c.target_amount,
       CASE WHEN c.target_amount IS NULL OR c.target_amount = 0 THEN NULL
            ELSE 100.0 * coalesce(per.raised, 0.0) / c.target_amount END AS pct_of_target
FROM campaign_catalog c LEFT JOIN per USING (campaign_id)
"""


# --- typing and inspection ------------------------------------------------------

def ingest_donation_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed donation sheet written as a table, with its column metadata
    upserted into the workspace's column-metadata table."""
    from tidesheet.sources.inspect import inspect_columns as inspect
    from tidesheet.sources.inspect import upsert_column_metadata
    from tidesheet.sources.sheets import null_tokens_all, store_typed

    raw = read_raw(spark, base_dir, "donation_records")
    typed = store_typed(spark, base_dir, "donation_records")
    upsert_column_metadata(spark, "donation_records", inspect(null_tokens_all(raw)))
    return typed


INGEST_DONATION_SHEET_SQL = TYPED_DONATIONS_SQL


def inspect_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column metadata of the donation sheet after the missing-token rule."""
    from tidesheet.sources.inspect import inspect_columns as inspect
    from tidesheet.sources.sheets import null_tokens_all

    return inspect(null_tokens_all(read_raw(spark, base_dir, "donation_records")))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, missing cells, complete rows and exact duplicates of the typed
    donations."""
    from tidesheet.operators.profile import table_profile

    return table_profile(typed_donations(spark, base_dir))


_DONATION_COLS = ("donation_ref", "donor_ref", "donor_name", "donor_email", "donor_phone", "donor_type", "campaign",
                  "amount", "currency", "donation_date", "payment_mode", "is_recurring", "receipt_issued",
                  "gift_aid_ref", "notes", "entered_at")
_SQL_DONATION_NULLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _DONATION_COLS)
_SQL_DONATION_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _DONATION_COLS)

DATASET_PROFILE_SQL = f"""
WITH typed AS ({TYPED_DONATIONS_SQL}),
a AS (SELECT count(*) AS n, {_SQL_DONATION_NULLS} AS m, count(*) FILTER (WHERE {_SQL_DONATION_COMPLETE}) AS c
      FROM typed),
d AS (SELECT count(*) AS dn FROM (SELECT DISTINCT * FROM typed))
SELECT n::BIGINT AS row_count, 16 AS column_count, (n * 16)::BIGINT AS total_cells, m::BIGINT AS missing_cells,
  CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * m / (n * 16), 2) END AS missing_pct,
  c::BIGINT AS complete_rows, CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * c / n, 2) END AS complete_pct,
  (n - dn)::BIGINT AS duplicate_rows, CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * (n - dn) / n, 2) END AS duplicate_pct
FROM a, d
"""


# --- dashboard and filters ------------------------------------------------------

def donation_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard overview of typed donations under the filters payment_mode in
    (UPI, Card, Bank Transfer) and amount > 0: row counts before and after,
    total amount, distinct campaigns and donor types, missing cells and the
    date range of the passing rows."""
    from tidesheet.operators.filters import Filter, apply_filters
    from tidesheet.operators.profile import null_cells

    typed = typed_donations(spark, base_dir)
    filters = [Filter("payment_mode", "in", ["UPI", "Card", "Bank Transfer"]), Filter("amount", "gt", 0)]
    passing = apply_filters(typed, filters)
    before = typed.agg(F.count(F.lit(1)).alias("rows_before"))
    after = passing.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("campaign").alias("distinct_campaigns"),
        F.count_distinct("donor_type").alias("distinct_donor_types"),
        null_cells(passing).alias("missing_cells"),
        F.min("donation_date").alias("first_date"),
        F.max("donation_date").alias("last_date"),
    )
    return before.crossJoin(after).select(
        F.col("rows_before").cast("long"), F.col("rows_after").cast("long"), "total_amount",
        F.col("distinct_campaigns").cast("long"), F.col("distinct_donor_types").cast("long"),
        F.col("missing_cells").cast("long"), "first_date", "last_date")


DONATION_DASHBOARD_SQL = f"""
WITH typed AS ({TYPED_DONATIONS_SQL}),
p AS (SELECT * FROM typed WHERE payment_mode IN ('UPI', 'Card', 'Bank Transfer') AND amount > 0)
SELECT (SELECT count(*) FROM typed)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after,
  sum(amount) AS total_amount, count(DISTINCT campaign)::BIGINT AS distinct_campaigns,
  count(DISTINCT donor_type)::BIGINT AS distinct_donor_types,
  ({_SQL_DONATION_NULLS})::BIGINT AS missing_cells, min(donation_date) AS first_date, max(donation_date) AS last_date
FROM p
"""


def filter_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed donations paid by UPI, Cash or Cheque whose donor type is not
    exactly 'Corporate' (null donor types pass)."""
    from tidesheet.operators.filters import Filter, apply_filters

    return apply_filters(typed_donations(spark, base_dir), [
        Filter("payment_mode", "in", ["UPI", "Cash", "Cheque"]),
        Filter("donor_type", "not_equals", "Corporate"),
    ])


FILTER_BY_CATEGORY_SQL = f"""
SELECT donation_ref, donor_type, payment_mode, amount FROM ({TYPED_DONATIONS_SQL})
WHERE payment_mode IN ('UPI', 'Cash', 'Cheque') AND donor_type IS DISTINCT FROM 'Corporate'
"""


def filter_amount_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw donations whose amount reads as a number in [1000, 50000] and
    below 40000, with the number read."""
    from tidesheet.functions import parse_decimal
    from tidesheet.operators.filters import Filter, apply_filters

    raw = read_raw(spark, base_dir, "donation_records")
    kept = apply_filters(raw, [Filter("amount", "between", [1000, 50000]), Filter("amount", "lt", 40000)])
    return kept.withColumn("amount_value", parse_decimal(F.col("amount")))


def _sql_amount_value() -> str:
    from tidesheet.sources.sheets import sql_decimal
    return sql_decimal("amount")


FILTER_AMOUNT_RANGE_SQL = f"""
SELECT donation_ref, amount, {_sql_amount_value()} AS amount_value, campaign FROM donation_records
WHERE {_sql_amount_value()} BETWEEN 1000 AND 50000 AND {_sql_amount_value()} < 40000
"""


def filter_date_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed donations dated from 2024-01-01 to 2024-06-30 midnight, inclusive."""
    from tidesheet.operators.filters import Filter, apply_filters

    return apply_filters(typed_donations(spark, base_dir), [
        Filter("donation_date", "on_or_after", "2024-01-01"),
        Filter("donation_date", "on_or_before", "2024-06-30"),
    ])


FILTER_DATE_WINDOW_SQL = f"""
SELECT donation_ref, donation_date, amount FROM ({TYPED_DONATIONS_SQL})
WHERE donation_date >= TIMESTAMP '2024-01-01 00:00:00' AND donation_date <= TIMESTAMP '2024-06-30 00:00:00'
"""


def filter_note_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw donations whose notes match 'receipt|cheque' and not 'pending',
    ignoring case."""
    from tidesheet.operators.filters import Filter, apply_filters

    return apply_filters(read_raw(spark, base_dir, "donation_records"), [
        Filter("notes", "contains", "receipt|cheque"),
        Filter("notes", "not_contains", "pending"),
    ])


FILTER_NOTE_PATTERN_SQL = """
SELECT donation_ref, notes FROM donation_records
WHERE regexp_matches(notes, 'receipt|cheque', 'i') AND NOT coalesce(regexp_matches(notes, 'pending', 'i'), false)
"""


# --- cleaning steps on the donation sheet -------------------------------------

def trim_and_blank_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text value of the raw sheet trimmed of Unicode white space; values
    left empty become null. Other columns unchanged."""
    from tidesheet.operators.cleaning import CleaningPlan, text_steps

    return text_steps(read_raw(spark, base_dir, "donation_records"), CleaningPlan())


def _sql_trim_blank(c: str) -> str:
    from tidesheet.functions.text import BLANK
    from tidesheet.sources.sheets import sql_trim
    t = sql_trim(c)
    return f"CASE WHEN regexp_matches({t}, '{BLANK}') THEN NULL ELSE {t} END"


TRIM_AND_BLANK_TO_NULL_SQL = f"""
SELECT {_sql_trim_blank('donation_ref')} AS donation_ref, {_sql_trim_blank('donor_name')} AS donor_name,
  {_sql_trim_blank('donor_type')} AS donor_type, {_sql_trim_blank('campaign')} AS campaign,
  {_sql_trim_blank('amount')} AS amount, {_sql_trim_blank('payment_mode')} AS payment_mode,
  {_sql_trim_blank('notes')} AS notes, entered_at
FROM donation_records
"""


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw donation row once (nulls compare equal)."""
    return read_raw(spark, base_dir, "donation_records").dropDuplicates()


DROP_DUPLICATE_ROWS_SQL = """
SELECT donation_ref, donor_ref, amount, donation_date, notes, entered_at FROM (SELECT DISTINCT * FROM donation_records)
"""


def remove_outliers_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed donations without those whose amount lies outside the 1.5 IQR
    fence; rows without an amount stay."""
    from tidesheet.operators.cleaning import OutlierRule, apply_outlier_rules

    return apply_outlier_rules(typed_donations(spark, base_dir), (OutlierRule("amount", "remove", 1.5),))


REMOVE_OUTLIERS_IQR_SQL = f"""
WITH typed AS ({TYPED_DONATIONS_SQL}),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3, count(amount) AS n FROM typed)
SELECT donation_ref, amount FROM typed, q
WHERE q.n < 2 OR q.q3 - q.q1 <= 0 OR amount IS NULL
   OR amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""


# --- charts ---------------------------------------------------------------------

def bar_top10_other(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donation counts of the ten most frequent raw campaign values plus an
    Other bar for the rest."""
    from tidesheet.operators.charts import top_k_with_other

    bars = top_k_with_other(read_raw(spark, base_dir, "donation_records"), "campaign", 10)
    return bars.select(F.col("rank").alias("bar_order"), "label", "count")


def _sql_top_k_other(table: str, col: str, k: int, rank_name: str, label: str, count: str) -> str:
    return f"""
WITH c AS (SELECT CAST({col} AS VARCHAR) AS label, count(*) AS cnt FROM {table} WHERE {col} IS NOT NULL GROUP BY 1),
r AS (SELECT label, cnt, row_number() OVER (ORDER BY cnt DESC, label) AS rn FROM c)
SELECT CAST(rn AS INTEGER) AS {rank_name}, label AS {label}, cnt::BIGINT AS {count} FROM r WHERE rn <= {k}
UNION ALL
SELECT {k + 1} AS {rank_name}, 'Other' AS {label}, sum(cnt)::BIGINT AS {count} FROM r WHERE rn > {k} HAVING count(*) > 0
"""


BAR_TOP10_OTHER_SQL = _sql_top_k_other("donation_records", "campaign", 10, "bar_order", "label", "count")


def custom_count_bar_other(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record counts of raw donor types: top five plus an Other bar."""
    from tidesheet.operators.charts import top_k_with_other

    bars = top_k_with_other(read_raw(spark, base_dir, "donation_records"), "donor_type", 5)
    return bars.select("rank", F.col("label").alias("x"), F.col("count").alias("y"))


CUSTOM_COUNT_BAR_OTHER_SQL = _sql_top_k_other("donation_records", "donor_type", 5, "rank", "x", "y")


def custom_bar_chart(spark: SparkSession, base_dir: str, how: str = "mean") -> DataFrame:
    """Mean (or ``how``) donation amount per payment mode, top ten."""
    from tidesheet.operators.charts import grouped_bar

    return grouped_bar(typed_donations(spark, base_dir), "payment_mode", "amount", how, 10)


CUSTOM_BAR_CHART_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY y DESC NULLS LAST, x) AS INTEGER) AS rank, x, y FROM (
  SELECT payment_mode AS x, avg(amount) AS y FROM ({TYPED_DONATIONS_SQL}) WHERE payment_mode IS NOT NULL GROUP BY 1
) QUALIFY rank <= 10
"""


def time_series_auto_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donation amount per period (grain from the date span), labelled by
    period end, empty periods zero."""
    from tidesheet.operators.charts import time_series

    typed = typed_donations(spark, base_dir)
    return time_series(typed, "donation_date",
                       {"total_amount": F.coalesce(F.sum("amount"), F.lit(0.0)),
                        "row_count": F.count(F.lit(1))},
                       fill={"total_amount": 0.0, "row_count": 0})


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent values of the raw categorical donation columns."""
    from tidesheet.operators.profile import top_values as top

    return top(read_raw(spark, base_dir, "donation_records"), ["donor_type", "campaign", "payment_mode", "is_recurring"], 5)


TOP_VALUES_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY cnt DESC, v) AS INTEGER) AS rank,
  v AS value, cnt::BIGINT AS count, round(100.0 * cnt / (SELECT count(*) FROM donation_records), 2) AS pct,
  row_number() OVER (ORDER BY cnt DESC, v) = 1 AS is_mode
FROM (SELECT {c} AS v, count(*) AS cnt FROM donation_records WHERE {c} IS NOT NULL GROUP BY 1)) WHERE rank <= 5
""" for c in ("donor_type", "campaign", "payment_mode", "is_recurring"))


def boolean_feature_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """is_recurring read as a model flag: word forms, then numbers (positive
    is true)."""
    from tidesheet.functions import parse_flag_or_number

    raw = read_raw(spark, base_dir, "donation_records")
    return raw.select("donation_ref", "is_recurring",
                      parse_flag_or_number(F.col("is_recurring")).alias("is_recurring_flag"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` (at most 100) typed donations ordered by entered_at,
    donation_ref, then the other columns, nulls first."""
    n = max(0, min(int(n), 100))
    typed = typed_donations(spark, base_dir)
    order = ["entered_at", "donation_ref"] + [c for c in typed.columns if c not in ("entered_at", "donation_ref")]
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = typed.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("row_number"), *typed.columns)


PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY entered_at NULLS FIRST, donation_ref NULLS FIRST,
  donor_ref NULLS FIRST, donor_name NULLS FIRST, donor_email NULLS FIRST, donor_phone NULLS FIRST,
  donor_type NULLS FIRST, campaign NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
  donation_date NULLS FIRST, payment_mode NULLS FIRST, is_recurring NULLS FIRST, receipt_issued NULLS FIRST,
  gift_aid_ref NULLS FIRST, notes NULLS FIRST) AS INTEGER) AS row_number,
  donation_ref, donor_ref, campaign, amount, donation_date, entered_at
FROM ({TYPED_DONATIONS_SQL}) QUALIFY row_number <= 20
"""

def _sql_flag_or_number(c: str) -> str:
    from tidesheet.sources.sheets import sql_decimal, sql_flag
    return f"coalesce({sql_flag(c)}, CASE WHEN {sql_decimal(c)} IS NOT NULL THEN {sql_decimal(c)} > 0 END)"


BOOLEAN_FEATURE_PARSE_SQL = f"""
SELECT donation_ref, is_recurring, {_sql_flag_or_number('is_recurring')} AS is_recurring_flag FROM donation_records
"""


def _sql_inspect() -> str:
    from tidesheet.sources.sheets import DONATION_SHEET, _sql_tokens, sql_date

    parts = []
    for i, f in enumerate(DONATION_SHEET.fields):
        c = f.name
        if f.dataType.simpleString() == "string":
            v = f"({_sql_tokens(c)})"
            kind = f"""CASE WHEN count({v}) = 0 THEN 'unknown'
  WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND lower({v}) NOT IN ('true','false','yes','no','1','0','t','f')) = 0
    THEN 'boolean'
  WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND NOT regexp_full_match({v}, '\\p{{N}}+')) > 0
    AND count({sql_date(v)}) / count({v}) > 0.8 THEN 'datetime'
  WHEN count(DISTINCT {v}) / count({v}) < 0.2 AND count(DISTINCT {v}) < 50 THEN 'categorical'
  ELSE 'text' END"""
        else:
            v = c
            kind = ("CASE WHEN count(receipt_issued) = 0 THEN 'unknown' ELSE 'boolean' END" if c == "receipt_issued"
                    else f"CASE WHEN count({c}) = 0 THEN 'unknown' ELSE 'datetime' END")
        parts.append(f"""SELECT '{c}' AS column_name, {i + 1} AS position, count(*)::BIGINT AS row_count,
  (count(*) - count({v}))::BIGINT AS missing_count, count(DISTINCT {v})::BIGINT AS distinct_count,
  count(*) > count({v}) AS nullable, {kind} AS inferred_type FROM donation_records""")
    return "\nUNION ALL\n".join(parts)


INSPECT_COLUMNS_SQL = _sql_inspect()
