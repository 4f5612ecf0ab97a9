"""Typed reading of sheet text: numbers, dates, flags and ratings.

Spreadsheet uploads arrive as text in mixed forms. These helpers turn such
text into typed values with built-in expressions only; anything that does not
read cleanly becomes null instead of raising (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidesheet.functions.text import trim_ws

# A plain signed decimal with an optional exponent: "12", "-3.5", ".5", "9.6e+03".
# Thousands separators, currency signs, "inf"/"nan" and Java's "5d" suffix do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date forms accepted in sheets, tried in this order on the trimmed text.
# ISO date, day-first slash date, ISO with slashes, ISO date-time, ISO with a
# literal trailing Z (the zone is dropped, the wall clock kept), and an
# English month name ("March 5, 2024").
DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd/MM/yyyy",
    "yyyy/MM/dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "MMMM d, yyyy",
)

# Word forms of a yes/no flag, compared after lower-casing and trimming.
TRUE_WORDS = ("true", "yes", "1", "t", "y")
FALSE_WORDS = ("false", "no", "0", "f", "n")

# Spelled-out ratings on a 1-5 scale.
RATING_WORDS = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5}


def parse_decimal(c: Column) -> Column:
    """Double from trimmed text that is a plain signed decimal, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


# English month names for the "March 5, 2024" form (any case).
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december")


def _timestamp(y: Column, m: Column, d: Column, hh: Column | None = None, mm: Column | None = None,
               ss: Column | None = None) -> Column:
    """timestamp_ntz from parts; impossible dates (month 13, 30 February,
    year 0 month 0) give null. No time zone is involved at any step."""
    zero = F.lit(0)
    made = F.try_make_timestamp_ntz(y, m, d, hh if hh is not None else zero, mm if mm is not None else zero,
                                    ss if ss is not None else zero)
    return made if ss is None else F.when(ss < 60, made)  # second 60 would count as the next minute


def parse_date(c: Column) -> Column:
    """timestamp_ntz from trimmed text in one of ``DATE_FORMATS``, else null.

    Every form has a fixed layout, so the text is checked against its
    layout and the parts are read by position; impossible dates
    ("31/31/2023", "0000-00-00") and other text give null. Building the value
    from parts keeps wall-clock times exact whatever the session time zone
    (no daylight-saving gaps) and raises nothing.
    """
    t = trim_ws(c)
    n = F.length(t)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    name = F.lower(F.regexp_extract(t, r"^([A-Za-z]+) ", 1))
    month = F.lit(None).cast("int")
    for i, m in enumerate(MONTH_NAMES):
        month = F.when(name == m, F.lit(i + 1)).otherwise(month)
    return (
        F.when((n == 10) & t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _timestamp(part(1, 4), part(6, 2), part(9, 2)))
        .when((n == 10) & t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _timestamp(part(7, 4), part(4, 2), part(1, 2)))
        .when((n == 10) & t.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), _timestamp(part(1, 4), part(6, 2), part(9, 2)))
        .when((n == 19) & t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              _timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)))
        .when((n == 20) & t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"),
              _timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)))
        .when(n.between(10, 20) & t.rlike(r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"),
              _timestamp(F.regexp_extract(t, r", ([0-9]{4})$", 1).try_cast("int"), month,
                         F.regexp_extract(t, r" ([0-9]{1,2}),", 1).try_cast("int")))
    )


def parse_flag(c: Column) -> Column:
    """Boolean from word forms (true/yes/1/t/y, false/no/0/f/n), else null."""
    t = F.lower(trim_ws(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_flag_or_number(c: Column) -> Column:
    """Boolean for modelling: word forms first, then any text that reads as a
    number is true when positive; other text and null give null."""
    num = parse_decimal(c)
    return F.coalesce(parse_flag(c), F.when(num.isNotNull(), num > 0))


def parse_yes_no(c: Column) -> Column:
    """True for "yes", false for "no" (lower-cased, trimmed), else null."""
    t = F.lower(trim_ws(c))
    return F.when(t == "yes", F.lit(True)).when(t == "no", F.lit(False))


def parse_rating(c: Column) -> Column:
    """Integer rating 1-5 from "4", "4.0", "4/5" or "four" (any case, trimmed).

    Out-of-range numbers, fractions that are not whole ("4.5") and other text
    give null.
    """
    t = F.lower(trim_ws(c))
    word = F.lit(None).cast("int")
    for k, v in RATING_WORDS.items():
        word = F.when(t == k, F.lit(v)).otherwise(word)
    whole = F.when(t.rlike(r"^[1-5](\.0|/5)?$"), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int"))
    value = F.coalesce(word, whole)
    return F.when((value >= 1) & (value <= 5), value)


def nan_to_null(c: Column) -> Column:
    """Null for NaN and plus/minus infinity; other values unchanged."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def is_finite_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def sanitize_floats(df):
    """NaN and plus/minus infinity in every float column become null, so
    results can be written as JSON or compared across engines."""
    from pyspark.sql.types import DoubleType, FloatType

    return df.select(*[nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
                       else F.col(f.name) for f in df.schema.fields])
