"""Column roles for dashboards and type families for profiles.

Roles come from the schema plus one aggregate: a numeric column is a measure
unless its name marks it as an identifier; text columns are categorical when
they repeat (few distinct values), identifiers when nearly unique with an id
name, datetime when most values read as dates.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from tidesheet.functions import parse_date

# Name fragments marking identifiers; matched as substrings of the lower-cased name.
ID_KEYWORDS = ("id", "uuid", "identifier", "code", "key", "ref")
NOTE_KEYWORDS = ("note", "comment", "description", "remark")
CATEGORICAL_MAX_DISTINCT = 20


def _id_named(name: str) -> bool:
    n = name.lower()
    return any(k in n for k in ID_KEYWORDS)


def column_roles(df: DataFrame) -> DataFrame:
    """(column_name, role) with role in measure, categorical, datetime,
    boolean, identifier, text."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(strings):
        aggs += [F.count(c).alias(f"nn{i}"), F.approx_count_distinct(c, 0.01).alias(f"d{i}"),
                 F.count_if(parse_date(F.col(c)).isNotNull()).alias(f"dt{i}")]
    row = df.agg(*aggs).first()
    out = []
    for f in df.schema.fields:
        c, t = f.name, f.dataType
        if isinstance(t, BooleanType):
            role = "boolean"
        elif isinstance(t, (TimestampType, TimestampNTZType, DateType)):
            role = "datetime"
        elif isinstance(t, NumericType):
            role = "identifier" if _id_named(c) else "measure"
        else:
            i = strings.index(c)
            nn, d, dt = row[f"nn{i}"], row[f"d{i}"], row[f"dt{i}"]
            if nn and dt / nn > 0.8:
                role = "datetime"
            elif _id_named(c) and nn and d / nn > 0.5:
                role = "identifier"
            elif d <= CATEGORICAL_MAX_DISTINCT and not any(k in c.lower() for k in NOTE_KEYWORDS):
                role = "categorical"
            elif nn and d / nn < 0.2 and d < 50:
                role = "categorical"
            else:
                role = "text"
        out.append((c, role))
    return df.sparkSession.createDataFrame(out, "column_name string, role string")


def type_family_counts(df: DataFrame) -> DataFrame:
    """Number of columns per type family: numeric, text, datetime, boolean."""
    fam = {}
    for f in df.schema.fields:
        t = f.dataType
        k = ("numeric" if isinstance(t, NumericType) else "boolean" if isinstance(t, BooleanType)
             else "datetime" if isinstance(t, (TimestampType, TimestampNTZType, DateType)) else "text")
        fam[k] = fam.get(k, 0) + 1
    return df.sparkSession.createDataFrame(sorted(fam.items()), "family string, columns bigint")


def split_name(name: str) -> set[str]:
    return {t for t in re.split(r"[^a-z0-9]+", name.lower()) if t}
