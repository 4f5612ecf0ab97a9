"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

import math
import os

import duckdb

TABLES = ("donation_records", "volunteer_roster", "volunteer_shifts", "feedback_responses",
          "campaign_catalog", "sheet_columns", "mapping_edits")


def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(spark_df, sql, base_dir, digits=6, ordered=False, rel=1e-9):
    con = duck(base_dir)
    rel_sql = con.sql(sql)
    cols = rel_sql.columns
    expected = [tuple(_norm(v, digits) for v in r) for r in rel_sql.fetchall()]
    got = [tuple(_norm(v, digits) for v in r) for r in rows_of_spark(spark_df, cols)]
    if not ordered:
        expected = sorted(expected, key=_key)
        got = sorted(got, key=_key)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits * 5), (c, g, e)
            else:
                assert a == b, (c, g, e)
