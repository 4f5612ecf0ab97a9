"""Every job that has a DuckDB statement of its result is compared with it,
on the mid-size tables and on the small tables with nulls and repeats."""

import importlib
import inspect

import pytest

from oracle import assert_same

PLAN_MODULES = ("donations", "roster", "dashboard", "profiles", "sharing", "evaluation", "activity", "sheets",
                "records")


def _pairs():
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"tidesheet.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL"):
                out.append(pytest.param(fn, getattr(mod, name.upper() + "_SQL"), id=f"{m}.{name}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_mid(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), sql, odd_dir)
