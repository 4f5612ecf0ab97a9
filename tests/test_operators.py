"""Unit tests of the building blocks on small DataFrames built here."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidesheet.functions import parse_date, parse_decimal, parse_flag_or_number, parse_rating, title_case, trim_ws
from tidesheet.functions.pii import EMAIL_PATTERN, PHONE_PATTERN, holds_pii, is_personal_column
from tidesheet.operators.charts import histogram, top_k_with_other
from tidesheet.operators.cleaning import (
    CleaningPlan, CleaningPlanError, MissingRule, OutlierRule, apply_plan,
)
from tidesheet.operators.filters import Filter, FilterError, apply_filters
from tidesheet.operators.mapping import MappingError, apply_mapping
from tidesheet.operators.metrics import roc_curve
from tidesheet.operators.quantiles import exact_quantiles, values_at_ranks


@pytest.fixture(scope="module")
def gifts(spark):
    return spark.createDataFrame(
        [("G1", 100, "Card", "2024-01-05"), ("G2", 250, "UPI", "2024-02-10"), ("G3", 250, "Cash", "2024-02-11"),
         ("G4", 900, "UPI", "2024-04-01"), ("G5", None, None, None)], "ref string, amount int, mode string, day string")


@pytest.mark.parametrize("column, op, value, refs", [
    ("amount", "gt", 250, "G4"), ("amount", "gte", 250, "G2 G3 G4"), ("amount", "lt", 250, "G1"), ("amount", "lte", 250, "G1 G2 G3"),
    ("amount", "between", [100, 250], "G1 G2 G3"), ("mode", "in", ["UPI", "Cash"], "G2 G3 G4"), ("mode", "equals", "UPI", "G2 G4"),
    ("day", "on_or_after", "2024-02-11", "G3 G4"), ("day", "on_or_before", "2024-02-10", "G1 G2")])
def test_filters(gifts, column, op, value, refs):
    assert sorted(r.ref for r in apply_filters(gifts, [Filter(column, op, value)]).collect()) == refs.split()


def test_filters_combine_and_refuse(gifts):
    assert [r.ref for r in apply_filters(gifts, [Filter("mode", "equals", "UPI"), Filter("amount", "lt", 500)]).collect()] == ["G2"]
    for wrong in (Filter("colour", "equals", 1), Filter("amount", "near", 1)):
        with pytest.raises(FilterError):
            apply_filters(gifts, [wrong])


def test_null_semantics_of_filters(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "x string")
    assert apply_filters(df, [Filter("x", "not_equals", "a")]).count() == 2
    assert apply_filters(df, [Filter("x", "equals", "a")]).count() == 1
    assert apply_filters(df, [Filter("x", "not_contains", "A")]).count() == 2
    assert apply_filters(df, [Filter("x", "contains", "A")]).count() == 1


def _plan(**kw):
    return CleaningPlan(trim_whitespace=False, empty_to_null=False, **kw)


@pytest.fixture(scope="module")
def shifts(spark):
    rows = [(1, " Pune", 2.0), (2, "Pune", 4.0), (3, "Pune", 4.0), (4, "Delhi", 6.0), (5, "", 5.0), (6, None, None), (7, "Agra", 400.0)]
    return spark.createDataFrame(rows, "n int, place string, hours double")


def _cleaned(df, column, plan):
    return {r.n: r[column] for r in apply_plan(df, plan).collect()}


def test_missing_values_are_filled(shifts):
    fill = lambda column, *rule: _cleaned(shifts, column, _plan(missing_rules=(MissingRule(column, *rule),)))
    assert fill("hours", "mean")[6] == pytest.approx(421 / 6)
    assert fill("hours", "median")[6] == 4.5
    assert fill("hours", "zero")[6] == 0
    assert fill("place", "mode")[6] == "Pune"
    assert fill("place", "custom", "elsewhere")[6] == "elsewhere"
    assert 6 not in fill("hours", "drop")


def test_text_and_outlier_rules(shifts):
    assert _cleaned(shifts, "place", _plan(case_rules=(("place", "upper"),)))[4] == "DELHI"
    tidy = _cleaned(shifts, "place", CleaningPlan())
    assert tidy[1] == "Pune" and tidy[5] is None and tidy[6] is None
    capped = _cleaned(shifts, "hours", _plan(outlier_rules=(OutlierRule("hours", "cap_iqr", 1.5),)))
    assert capped[7] < 10 and capped[2] == 4
    assert set(_cleaned(shifts, "hours", _plan(outlier_rules=(OutlierRule("hours", "remove", 1.5),)))) == {1, 2, 3, 4, 5, 6}


@pytest.mark.parametrize("rules", [
    {"missing_rules": (MissingRule("colour", "mean"),)}, {"missing_rules": (MissingRule("hours", "guess"),)},
    {"missing_rules": (MissingRule("place", "mean"),)}, {"outlier_rules": (OutlierRule("hours", "cap_iqr", -2.0),)}])
def test_impossible_plans_are_refused(shifts, rules):
    with pytest.raises(CleaningPlanError):
        apply_plan(shifts, _plan(**rules))


def test_cleaning_edge_cases(spark):
    const = spark.createDataFrame([(1.0,)] * 5, "A double")
    assert apply_plan(const, _plan(outlier_rules=(OutlierRule("A", "cap_iqr", 1.5),))).count() == 5
    empty = spark.createDataFrame([(None,), (None,)], "A double")
    out = apply_plan(empty, _plan(missing_rules=(MissingRule("A", "mean"),))).collect()
    assert [r["A"] for r in out] == [None, None]
    dup = spark.createDataFrame([(1,), (1,), (2,)], "A bigint")
    assert apply_plan(dup, _plan(drop_duplicates=True)).count() == 2


def test_title_case_and_trim(spark):
    # made-up names for the test
    rows = [("o'neil-smith 3rd",), ("ÉLODIE  de la CRUZ",), (None,), (" padded\t",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got[:3] == ["O'Neil-Smith 3Rd", "Élodie  De La Cruz", None]
    got = [r[0] for r in df.select(trim_ws(F.col("s"))).collect()]
    assert got[3] == "padded"


def test_parsers(spark):
    rows = [("2024-03-05",), ("05/03/2024",), ("2024/03/05",), ("2024-03-05 14:22:10",), ("2024-03-05T10:11:12Z",),
            ("March 5, 2024",), ("31/31/2023",), ("0000-00-00",), ("TBD",), (" 2024-03-05 ",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2024-03-05T00:00:00", "2024-03-05T00:00:00", "2024-03-05T00:00:00", "2024-03-05T14:22:10",
        "2024-03-05T10:11:12", "2024-03-05T00:00:00", None, None, None, "2024-03-05T00:00:00", None]
    nums = spark.createDataFrame([("1250.00",), ("1,250",), ("₹1,250.00",), (" 300 ",), ("9.6e+03",), ("5d",),
                                  ("nan",), ("-12",), (".5",)], "t string")
    got = [r[0] for r in nums.select(parse_decimal(F.col("t"))).collect()]
    assert got == [1250.0, None, None, 300.0, 9600.0, None, None, -12.0, 0.5]
    flags = spark.createDataFrame([("Y",), ("no",), ("2",), ("-1",), ("maybe",), ("",), (None,)], "t string")
    got = [r[0] for r in flags.select(parse_flag_or_number(F.col("t"))).collect()]
    assert got == [True, False, True, False, None, None, None]
    ratings = spark.createDataFrame([("4",), ("4/5",), ("4.0",), ("Four",), ("10",), ("0",), ("4.5",), (" ",)],
                                    "t string")
    got = [r[0] for r in ratings.select(parse_rating(F.col("t"))).collect()]
    assert got == [4, 4, 4, 4, None, None, None, None]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.zeros(2000), rng.integers(0, 5, 1000).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)] * 10, "x double")
    # a small collect bound forces the bracketing passes
    got = exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.75, 0.99], max_collect=100)
    for p in (0.1, 0.25, 0.5, 0.75, 0.99):
        assert math.isclose(got[("x", p)], float(np.quantile(vals, p)), abs_tol=1e-12)
    ranks = values_at_ranks(df, "x", [0, 17, 5999], max_collect=50)
    s = np.sort(vals)
    assert ranks == {0: s[0], 17: s[17], 5999: s[5999]}


def test_histogram_matches_numpy(spark):
    vals = [0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0, 3.3, 9.9, 10.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = histogram(df, "x", 20).orderBy("bin_index").collect()
    counts, edges = np.histogram(vals, bins=min(20, len(set(vals))))
    assert [r["count"] for r in got] == list(counts)
    assert [r["bin_start"] for r in got] == pytest.approx(list(edges[:-1]))
    one = histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").collect()
    assert [(r["bin_start"], r["bin_end"], r["count"]) for r in one] == [(1.5, 2.5, 2)]


def test_top_k_with_other(spark):
    df = spark.createDataFrame([(v,) for v in "aaabbbccd"] + [(None,)], "v string")
    got = [(r["rank"], r["label"], r["count"]) for r in top_k_with_other(df, "v", 2).orderBy("rank").collect()]
    assert got == [(1, "a", 3), (2, "b", 3), (3, "Other", 3)]


def test_roc_auc_matches_pairs(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300)
    scores = np.round(rng.random(300), 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "label int, score double")
    auc = roc_curve(df).first()["auc"]
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert math.isclose(auc, brute, rel_tol=1e-12)


def test_pii_patterns_match_python_re(spark):
    # made-up contact details for the test
    texts = ["write to a.b@example.org today", "call +91 98765 43210", "ref 12345", "room 1234567",
             "phone (022) 555-0134", "no contact", "x@y", "123-456-7890 and 5", "१२३४५६७८९०"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(holds_pii(F.col("t"))).collect()]
    want = [bool(re.search(EMAIL_PATTERN, t) or re.search(PHONE_PATTERN, t)) for t in texts]
    assert got == want


def test_sensitive_columns_and_mapping(spark):
    gone = "volunteer_id full_name email phone date_of_birth zip_code social_handle notes donorEmail"
    stay = ("gender join_date city state country volunteer_status hours_contributed skills department internship_role "
            "performance_score feedback_rating events_attended retained")
    assert all(map(is_personal_column, gone.split())) and not any(map(is_personal_column, stay.split()))
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert apply_mapping(df, {"a": "x", "b": None}).columns == ["x", "c"]
    with pytest.raises(MappingError):
        apply_mapping(df, {"a": "c"})
