"""Raw sheet schemas and the typing step that turns sheet text into a dataset.

Uploads keep every value as text. Typing applies one rule set everywhere:

* a cell that is exactly a missing-value token becomes null;
* numbers, dates and flags are read with the helpers of
  ``tidesheet.functions.parse``; text that does not read becomes null;
* float columns lose NaN and infinities (null is the only "missing").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidesheet.functions import (
    nan_to_null,
    null_missing_tokens,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_yes_no,
)
from tidesheet.sources.workspace import input_key, metadata_table_root, new_table_path, read_latest, read_table, write_table, write_version


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "double": DoubleType(), "bigint": LongType(), "int": IntegerType(),
             "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


DONATION_SHEET = _schema(
    "donation_ref string, donor_ref string, donor_name string, donor_email string, donor_phone string,"
    " donor_type string, campaign string, amount string, currency string, donation_date string,"
    " payment_mode string, is_recurring string, receipt_issued boolean, gift_aid_ref string, notes string,"
    " entered_at timestamp_ntz")

ROSTER_SHEET = _schema(
    "volunteer_id string, full_name string, email string, phone string, gender string, date_of_birth string,"
    " city string, state string, country string, zip_code string, join_date string, volunteer_status string,"
    " hours_contributed double, skills string, department string, internship_role string,"
    " performance_score double, feedback_rating double, events_attended bigint, social_handle string,"
    " notes string, retained string")

SHIFT_LOG = _schema(
    "shift_id bigint, volunteer_id string, campaign_id bigint, shift_start timestamp_ntz,"
    " shift_end timestamp_ntz, hours double, location string, source string, logged_at timestamp_ntz")

FEEDBACK = _schema(
    "response_id bigint, volunteer_id string, campaign_id bigint, rating string, satisfaction string,"
    " would_return string, comment string, submitted_at timestamp_ntz")

CAMPAIGN_CATALOG = _schema(
    "campaign_id bigint, campaign_name string, event_name string, department string, start_date string,"
    " end_date string, target_amount double")

SHEET_COLUMNS = _schema("upload_id bigint, position int, original_name string, sample_value string")

MAPPING_EDITS = _schema(
    "edit_id bigint, upload_id bigint, position int, action string, standard_field string,"
    " display_name string, edited_at timestamp_ntz")

RAW_SCHEMAS = {
    "donation_records": DONATION_SHEET,
    "volunteer_roster": ROSTER_SHEET,
    "volunteer_shifts": SHIFT_LOG,
    "feedback_responses": FEEDBACK,
    "campaign_catalog": CAMPAIGN_CATALOG,
    "sheet_columns": SHEET_COLUMNS,
    "mapping_edits": MAPPING_EDITS,
}


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw table read with its declared schema (no inference)."""
    return read_table(spark, base_dir, name, RAW_SCHEMAS[name])


def null_tokens_all(df: DataFrame) -> DataFrame:
    """Apply the missing-token rule to every string column, order kept."""
    return df.select(*[
        null_missing_tokens(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def type_donations(raw: DataFrame) -> DataFrame:
    """Typed donation dataset: tokens to null, amount as double, donation date
    as timestamp, is_recurring as boolean; other columns keep their text."""
    df = null_tokens_all(raw)
    return df.withColumns({
        "amount": parse_decimal(F.col("amount")),
        "donation_date": parse_date(F.col("donation_date")),
        "is_recurring": parse_flag(F.col("is_recurring")),
    })


def type_roster(raw: DataFrame) -> DataFrame:
    """Typed volunteer roster: tokens to null, non-finite measures to null,
    dates parsed, retained read from yes/no."""
    df = null_tokens_all(raw)
    return df.withColumns({
        "date_of_birth": parse_date(F.col("date_of_birth")),
        "join_date": parse_date(F.col("join_date")),
        "hours_contributed": nan_to_null(F.col("hours_contributed")),
        "performance_score": nan_to_null(F.col("performance_score")),
        "feedback_rating": nan_to_null(F.col("feedback_rating")),
        "retained": parse_yes_no(F.col("retained")),
    })


# Bumped whenever a typing rule changes, so stored typed tables are rebuilt.
TYPING_VERSION = "typing-2"
TYPERS = {"donation_records": type_donations, "volunteer_roster": type_roster}


def _typed_root(spark: SparkSession, base_dir: str, table: str) -> str:
    key = input_key(spark, f"{base_dir.rstrip('/')}/{table}.parquet", extra=TYPING_VERSION)
    return metadata_table_root(spark, f"typed/{table}/{key}")


def store_typed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Type a raw sheet and write it as a table of the workspace."""
    typed = TYPERS[table](read_raw(spark, base_dir, table))
    return write_version(typed, _typed_root(spark, base_dir, table))


def stored_typed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The typed table of this input, typed and stored once when missing.

    Reading the stored parquet table instead of re-typing the text lets
    filters on typed columns (payment mode, amount, dates) reach the scan as
    pushed filters, and the parsing runs once per input, not once per job.
    """
    stored = read_latest(spark, _typed_root(spark, base_dir, table))
    return stored if stored is not None else store_typed(spark, base_dir, table)


def typed_donations(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_typed(spark, base_dir, "donation_records")


def typed_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_typed(spark, base_dir, "volunteer_roster")




# --- The same typing rules as DuckDB SQL over views named like the raw tables.
# Used as an independent statement of what the typed datasets hold.

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_tokens(col: str) -> str:
    from tidesheet.functions.text import MISSING_TOKENS
    toks = ", ".join(_sql_str(t) for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IN ({toks}) THEN NULL ELSE {col} END"


def sql_trim(expr: str) -> str:
    from tidesheet.functions.text import EDGE_WHITESPACE
    return f"regexp_replace({expr}, {_sql_str(EDGE_WHITESPACE)}, '', 'g')"


def sql_decimal(expr: str) -> str:
    from tidesheet.functions.parse import DECIMAL_PATTERN
    t = sql_trim(expr)
    return f"CASE WHEN regexp_matches({t}, {_sql_str(DECIMAL_PATTERN)}) THEN TRY_CAST({t} AS DOUBLE) END"


SQL_DATE_FORMATS = ("%Y-%m-%d", "%d/%m/%Y", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%B %d, %Y")


def sql_date(expr: str) -> str:
    t = sql_trim(expr)
    parts = ", ".join(f"try_strptime({t}, {_sql_str(f)})" for f in SQL_DATE_FORMATS)
    return f"CAST(coalesce({parts}) AS TIMESTAMP)"


def sql_flag(expr: str) -> str:
    t = f"lower({sql_trim(expr)})"
    return (f"CASE WHEN {t} IN ('true','yes','1','t','y') THEN true "
            f"WHEN {t} IN ('false','no','0','f','n') THEN false END")


def _sql_typed(schema: StructType, table: str, overrides: dict[str, str]) -> str:
    cols = []
    for f in schema.fields:
        base = _sql_tokens(f.name) if isinstance(f.dataType, StringType) else f.name
        cols.append(f"{overrides[f.name].replace("@@", base)} AS {f.name}" if f.name in overrides else f"{base} AS {f.name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


TYPED_DONATIONS_SQL = _sql_typed(DONATION_SHEET, "donation_records", {
    "amount": sql_decimal("@@"),
    "donation_date": sql_date("@@"),
    "is_recurring": sql_flag("@@"),
})

TYPED_ROSTER_SQL = _sql_typed(ROSTER_SHEET, "volunteer_roster", {
    "date_of_birth": sql_date("@@"),
    "join_date": sql_date("@@"),
    "hours_contributed": "CASE WHEN isnan(@@) OR isinf(@@) THEN NULL ELSE @@ END",
    "performance_score": "CASE WHEN isnan(@@) OR isinf(@@) THEN NULL ELSE @@ END",
    "feedback_rating": "CASE WHEN isnan(@@) OR isinf(@@) THEN NULL ELSE @@ END",
    "retained": f"CASE WHEN lower({sql_trim('@@')}) = 'yes' THEN true WHEN lower({sql_trim('@@')}) = 'no' THEN false END",
})


# --- CSV uploads ------------------------------------------------------------------

def read_sheet_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV upload with a header row, every column read as text.

    Spark's reader knows one null token only, so values are read verbatim
    (no inference, empty fields kept as text) and the missing-token rule is
    applied afterwards, the same as for parquet sheets. The header names the
    columns; with a ``schema``, its columns are picked by name in its order, and
    are null where the header lacks them.

    A line with an odd number of quotes means that some value holds a line
    break. Only then is each file read by one task; otherwise files are split.
    """
    broken = not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()
    rows = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", broken)
            .option("escape", '"').option("emptyValue", "").option("nullValue", None).csv(path))
    if schema is not None:
        header = {c.strip().lower() for c in rows.columns}
        rows = rows.toDF(*[c.strip() for c in rows.columns]).select(*[
            (F.col(f.name) if f.name in header else F.lit(None).cast("string")).alias(f.name) for f in schema.fields])
    return null_tokens_all(rows)


def type_sheet_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV upload of a known sheet and type it like the parquet sheet;
    columns that the sheet stores as booleans or timestamps are cast with the
    same null-on-failure rule."""
    schema = RAW_SCHEMAS[table]
    text = read_sheet_csv(spark, path, schema)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = parse_flag(c)
        elif isinstance(f.dataType, TimestampNTZType):
            c = F.coalesce(parse_date(c), c.try_cast("timestamp_ntz"))
        elif not isinstance(f.dataType, StringType):
            c = parse_decimal(c).cast(f.dataType) if isinstance(f.dataType, DoubleType) else \
                F.coalesce(c.try_cast(f.dataType), F.when(parse_decimal(c) == F.floor(parse_decimal(c)), parse_decimal(c)).cast(f.dataType))
        cols.append(c.alias(f.name))
    return TYPERS[table](text.select(*cols)) if table in TYPERS else text.select(*cols)


def load_sheet_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Type a CSV upload of a known sheet and store it as a new table of the workspace."""
    return write_table(type_sheet_csv(spark, path, table), new_table_path(spark, f"upload-{table}"))
