"""Detection of personal data in values and in column names.

Values: a free-text value that holds an e-mail address or a phone number is
replaced whole by a marker before it leaves the workspace (summaries, shared
distributions). Columns: a column whose name carries a personal or identifier
token is left out of shared output altogether. Nested records: fields at any
depth are redacted by their name or by what their text holds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tidesheet.functions.text import trim_ws

REDACTED = "[REDACTED]"

# E-mail: local part of letters, digits or ._%+-, an @, a domain of letters,
# digits, dots or hyphens, then a dot and a top-level domain of 2+ letters,
# on word boundaries.
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"

# Phone: optional +, a digit, 7 or more digits/spaces/brackets/dots/hyphens,
# then a digit, with no digit directly before or after.
PHONE_PATTERN = r"(?<!\d)(?:\+?\d[\d\s().-]{7,}\d)(?!\d)"

# Unicode-aware classes (\d, \s, \b), as in Python's default regex semantics.
_UNICODE = "(?U)"

# Words in column names that announce personal data, by what they tell of a person.
PERSONAL_WORDS = {
    "who it is": ("id", "ref", "uuid", "name", "surname", "handle", "username"),
    "how to reach them": ("email", "mail", "phone", "mobile", "telephone", "contact", "address", "street"),
    "where they live": ("zip", "postcode", "postal", "pin"),
    "when they were born": ("birth", "dob"),
    "what was written about them": ("note", "comment", "remark", "description"),
}
_PERSONAL_NAME = re.compile(r"(^|_)(%s)s?(_|$)" % "|".join(w for words in PERSONAL_WORDS.values() for w in words))


def holds_pii(c: Column) -> Column:
    """True when the text contains an e-mail address or a phone number."""
    return c.rlike(_UNICODE + EMAIL_PATTERN) | c.rlike(_UNICODE + PHONE_PATTERN)


def redact(c: Column) -> Column:
    """The value, or the redaction marker when it holds personal data."""
    return F.when(holds_pii(c), F.lit(REDACTED)).otherwise(c)


def is_personal_column(name: str) -> bool:
    """Whether a column's name announces personal data: identifiers, names,
    contacts, postcodes, birth dates, handles and free text. The parts of a name
    are set apart by other characters than letters and digits, or by capitals."""
    parts = re.sub(r"\W+|(?<=[a-z])(?=[A-Z])", "_", name)
    return _PERSONAL_NAME.search(parts.lower()) is not None


# Words in the names of record fields whose value is redacted whatever it holds.
FIELD_WORDS = ("id", "name", "email", "phone", "mobile", "contact", "address", "note", "notes", "comment", "comments")
# Such a word within a name, between other characters than letters and digits or
# where a capital follows a lower-case letter or a digit.
_HUMP = r"(?<=[\p{Ll}\p{N}])(?=\p{Lu})"
_FIELD_NAME = rf"(?:(?<![\p{{L}}\p{{N}}])|{_HUMP})(?i:{'|'.join(FIELD_WORDS)})(?:(?![\p{{L}}\p{{N}}])|{_HUMP})"


def is_sensitive_field(name: str) -> bool:
    """Whether one of the words of a record field's name is in ``FIELD_WORDS``."""
    apart = "".join((" " + c if c.isupper() and (before.islower() or before.isdigit()) else c) if c.isalnum() else " "
                    for before, c in zip(" " + name, name))
    return not set(FIELD_WORDS).isdisjoint(apart.lower().split())


def redact_nested(c: Column, kind: DataType) -> Column:
    """``c`` of type ``kind`` with personal data redacted at any depth of structs,
    lists and maps.

    A struct's sensitive field becomes the marker whatever it held, null included.
    So does a map's value under a sensitive key; where a map's values aren't text
    it becomes null, as it can't hold the marker. Text is replaced whole if it holds
    an e-mail address or a phone number, or is nothing but a sensitive name. Map
    keys, null structs, other nulls and list positions stay.
    """
    if isinstance(kind, StructType):
        fields = [(F.lit(REDACTED) if is_sensitive_field(f.name) else redact_nested(c.getField(f.name), f.dataType)).alias(f.name)
                  for f in kind.fields]
        return F.when(c.isNotNull(), F.struct(*fields)) if fields else c
    if isinstance(kind, ArrayType):
        return F.transform(c, lambda x: redact_nested(x, kind.elementType))
    if isinstance(kind, MapType):
        marker = F.lit(REDACTED if isinstance(kind.valueType, StringType) else None)
        named = (lambda k: k.rlike(_FIELD_NAME)) if isinstance(kind.keyType, StringType) else lambda k: F.lit(False)
        return F.transform_values(c, lambda k, v: F.when(named(k), marker).otherwise(redact_nested(v, kind.valueType)))
    if isinstance(kind, StringType):
        bare = trim_ws(c)
        return F.when(holds_pii(c) | (~F.contains(bare, F.lit(" ")) & bare.rlike(_FIELD_NAME)), F.lit(REDACTED)).otherwise(c)
    return c


def redact_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with every column redacted as a field of a record, but for those to ``keep``."""
    return df.select(*[F.col(f"`{f.name}`") if f.name in keep else
                       (F.lit(REDACTED) if is_sensitive_field(f.name) else redact_nested(F.col(f"`{f.name}`"), f.dataType)).alias(f.name)
                       for f in df.schema.fields])
