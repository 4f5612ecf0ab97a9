"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesheet.sources.workspace import new_table_path, write_table

# Words are runs of anything but space, tab, line feed, vertical tab, form
# feed and carriage return; bytes.split() in Python cuts at the same six.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    uses it and wherever the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text; an empty array for null, empty or blank text."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, BLANK_RUN)))


def spaced_words(text: Column) -> Column:
    """The words of a text, each with the white space after it. Blank text gives
    one element that is empty."""
    return F.split(F.btrim(text, F.lit(BLANKS)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that
    several later steps use it without computing it again and a lost executor
    costs nothing."""
    return write_table(df, new_table_path(df.sparkSession, f"llm-{name}"))


def one_row_each(df: DataFrame, key: str) -> DataFrame:
    """``df`` with one row per ``key``: the one whose values hash lowest. Only the
    keys and the rows that share one are shuffled."""
    several = stored(df.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key"), "repeated-keys")
    if several.isEmpty():
        return df
    same = df[key].eqNullSafe(several["_key"])
    row = F.struct(*df.columns)
    one = df.join(several, same, "left_semi").groupBy(F.col(key).alias("_key")).agg(F.min_by(row, F.xxhash64(row)).alias("_row"))
    return df.join(several, same, "left_anti").unionByName(one.select("_row.*"))


def ranges_for(df: DataFrame, rows: int, rows_per_range: int) -> int:
    """How many ranges to cut ``rows`` rows into: enough for every shuffle
    partition, and never more than ``rows_per_range`` rows each."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_range), 1)
