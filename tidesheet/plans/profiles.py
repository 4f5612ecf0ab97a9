"""Column profiles across the workspace's tables: text lengths, date ranges,
flag readings and identifier detection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from tidesheet.functions import null_missing_tokens, parse_date, trim_ws
from tidesheet.functions.parse import FALSE_WORDS, TRUE_WORDS
from tidesheet.operators.profile import distinct_counts
from tidesheet.operators.profile import text_length_stats as lengths
from tidesheet.sources.sheets import read_raw

# Name tokens that suggest a column holds identifiers.
ID_NAME_TOKENS = ("id", "uuid", "ref", "code", "key", "identifier", "number")
ID_VALUE_PATTERN = r"^[A-Za-z]+[-_]*[0-9]+\z"


def text_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, shortest and longest length (code points) of the free-text
    columns of the raw tables."""
    spec = (("donation_records", ("notes",)), ("volunteer_roster", ("notes", "skills")),
            ("feedback_responses", ("comment",)))
    parts = [lengths(read_raw(spark, base_dir, t), list(cols)).select(F.lit(t).alias("table_name"), "*")
             for t, cols in spec]
    return reduce(DataFrame.unionByName, parts)


TEXT_LENGTH_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, avg(length({c}))::DOUBLE AS avg_length, "
    f"min(length({c}))::INTEGER AS min_length, max(length({c}))::INTEGER AS max_length FROM {t}"
    for t, c in (("donation_records", "notes"), ("volunteer_roster", "notes"), ("volunteer_roster", "skills"),
                 ("feedback_responses", "comment")))


def datetime_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest parsed date of each date column, the span in whole
    days, and how many values parsed or did not."""
    spec = (("donation_records", "donation_date"), ("volunteer_roster", "join_date"),
            ("volunteer_roster", "date_of_birth"))
    parts = []
    for t, c in spec:
        text = null_missing_tokens(F.col(c))
        d = read_raw(spark, base_dir, t).select(text.alias("t"), parse_date(text).alias("d"))
        agg = d.agg(F.min("d").alias("earliest"), F.max("d").alias("latest"),
                    F.count("d").alias("parsed_count"),
                    F.count_if(F.col("t").isNotNull() & F.col("d").isNull()).alias("unparsed_count"))
        # whole days of the wall-clock difference (no time zone involved)
        secs = F.expr("timestampdiff(SECOND, earliest, latest)")
        parts.append(agg.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "earliest", "latest",
                                F.floor(secs / F.lit(86_400)).cast("long").alias("range_days"),
                                F.col("parsed_count").cast("long"), F.col("unparsed_count").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def _flag_counts(df: DataFrame, table: str, col: str) -> DataFrame:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, BooleanType):
        t_, f_, u_ = c == F.lit(True), c == F.lit(False), F.lit(False)
    else:
        w = F.lower(trim_ws(c))
        t_, f_ = w.isin(*TRUE_WORDS), w.isin(*FALSE_WORDS)
        u_ = c.isNotNull() & ~t_ & ~f_
    return df.agg(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                  F.count_if(t_).cast("long").alias("true_count"), F.count_if(f_).cast("long").alias("false_count"),
                  F.count_if(u_).cast("long").alias("unreadable_count"),
                  F.count_if(c.isNull()).cast("long").alias("null_count"))


def boolean_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """True, false, unreadable and null counts of flag columns."""
    d = read_raw(spark, base_dir, "donation_records")
    fb = read_raw(spark, base_dir, "feedback_responses")
    return reduce(DataFrame.unionByName, [
        _flag_counts(d, "donation_records", "is_recurring"),
        _flag_counts(d, "donation_records", "receipt_issued"),
        _flag_counts(fb, "feedback_responses", "would_return"),
    ])


def _sql_flag_counts(t: str, c: str, boolean: bool) -> str:
    if boolean:
        tt, ff, uu = f"{c} = true", f"{c} = false", "false"
    else:
        from tidesheet.sources.sheets import sql_trim
        w = f"lower({sql_trim(c)})"
        tt = f"{w} IN ('true','yes','1','t','y')"
        ff = f"{w} IN ('false','no','0','f','n')"
        uu = f"{c} IS NOT NULL AND NOT ({tt}) AND NOT ({ff})"
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {tt})::BIGINT AS true_count, "
            f"count(*) FILTER (WHERE {ff})::BIGINT AS false_count, count(*) FILTER (WHERE {uu})::BIGINT "
            f"AS unreadable_count, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {t}")


BOOLEAN_COUNTS_SQL = "\nUNION ALL\n".join([
    _sql_flag_counts("donation_records", "is_recurring", False),
    _sql_flag_counts("donation_records", "receipt_issued", True),
    _sql_flag_counts("feedback_responses", "would_return", False),
])


def _name_hint(name: str) -> bool:
    import re
    return bool(set(t for t in re.split(r"[^a-z0-9]+", name.lower()) if t) & set(ID_NAME_TOKENS))


def identifier_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which string columns of the roster and donation sheets act as
    identifiers: by name hint or by value shape, with uniqueness above 0.5."""
    parts = []
    for table in ("volunteer_roster", "donation_records"):
        t = read_raw(spark, base_dir, table)
        cols = [f.name for f in t.schema.fields if isinstance(f.dataType, StringType)]
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c)
            aggs += [F.count(x).alias(f"n{i}"), F.count_if(x.rlike(ID_VALUE_PATTERN)).alias(f"p{i}")]
        distinct = distinct_counts(t, cols).agg(*[F.max(F.when(F.col("position") == i, F.col("distinct_count"))).alias(f"d{i}")
                                                  for i in range(len(cols))])
        one = t.agg(*aggs).crossJoin(distinct)  # one row each
        rows = []
        for i, c in enumerate(cols):
            n, d, p = F.col(f"n{i}"), F.col(f"d{i}"), F.col(f"p{i}")
            ratio = F.when(n == 0, F.lit(0.0)).otherwise(d / n)
            share = F.when(n == 0, F.lit(0.0)).otherwise(p / n)
            hint = F.lit(_name_hint(c))
            rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                 n.cast("long").alias("non_null"), d.cast("long").alias("distinct"),
                                 ratio.alias("unique_ratio"), (n - d).cast("long").alias("duplicate_count"),
                                 hint.alias("name_hint"),
                                 ((hint & (ratio > 0.5)) | ((share > 0.8) & (ratio > 0.5))).alias("is_identifier"),
                                 share.alias("pattern_share")))
        parts.append(one.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)
