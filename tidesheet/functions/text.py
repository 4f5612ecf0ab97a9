"""Column expressions for cleaning and normalising text values.

Everything here builds a ``Column`` from a ``Column``: the work stays inside
Spark's generated code, with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of a sheet cell that mean "no value", compared as exact text
# (no trimming first). These are the tokens that spreadsheet exports and
# pandas-style readers treat as missing.
MISSING_TOKENS = (
    "", "#N/A", "#NA", "N/A", "n/a", "NA", "<NA>", "NULL", "null",
    "NaN", "nan", "-nan", "None",
)

# White space in the Unicode sense (tab, line breaks, no-break space, the
# typographic spaces, ideographic space) plus the ASCII separators that
# Python's str.isspace also counts. Written as explicit code points so the
# same class reads the same in Java regex and in RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# The same white-space characters as a plain set, for ``btrim`` (no regex).
WHITESPACE_CHARS = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))
BLANK = rf"^{WHITESPACE_CLASS}*\z"


def null_missing_tokens(c: Column) -> Column:
    """Null when the text is exactly one of the missing-value tokens."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column) -> Column:
    """Null for a value that is empty or only white space."""
    return F.when(trim_ws(c) == "", F.lit(None).cast("string")).otherwise(c)


def has_edge_whitespace(c: Column) -> Column:
    return c.rlike(rf"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}\z")


def is_blank(c: Column) -> Column:
    return trim_ws(c) == ""


def title_case(c: Column) -> Column:
    """First letter of every maximal run of letters upper, the rest lower.

    Unlike ``initcap`` (which only capitalises after spaces) this gives
    "O'Neil-Smith 3Rd" for "o'neil-smith 3rd". The value is split into runs of
    letters and runs of non-letters; each run gets its first character upper
    cased (a no-op for non-letters) and the lower-cased remainder.
    """
    runs = F.regexp_extract_all(F.lower(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 2147483647)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def normalize_header(c: Column) -> Column:
    """Lower case; each run of characters other than ASCII a-z/0-9 becomes one
    underscore; leading and trailing underscores removed."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")


def name_key(c: Column) -> Column:
    """Matching key of a free-typed name: lower case, each run of characters
    that are not Unicode letters or digits turned into one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))


def name_tokens(c: Column) -> Column:
    """Lower-cased tokens of a column name, split at non-alphanumerics and at
    camelCase boundaries."""
    spaced = F.regexp_replace(c, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.filter(F.split(F.lower(F.regexp_replace(spaced, r"[^A-Za-z0-9]+", "_")), "_"), lambda t: t != "")
