"""Jobs over several tables or uploads, on results that need no SQL."""

import math

from pyspark.sql import functions as F

from tidesheet.operators.quantiles import exact_quantiles
from tidesheet.plans import dashboard, models, records
from tidesheet.plans.roster import working_view
from tidesheet.sources.sheets import type_sheet_csv


def test_merging_the_same_gifts_again_writes_nothing(spark, odd_dir):
    first = records.merge_gift_versions(spark, odd_dir)
    again = records.merge_gift_versions(spark, odd_dir)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert first.where("state = 'current'").count() == first.select("donation_ref").distinct().count()


def test_workspace_profile_covers_every_column(spark, sf_small):
    rows = {r["table_name"]: r for r in records.workspace_profile(spark, sf_small).collect()}
    assert len(rows) == 7
    for r in rows.values():
        assert r["column_count"] == sum(r[k] for k in records.COLUMN_KINDS)
    assert rows["donation_records"]["unknown_columns"] == 1  # gift_aid_ref is never filled
    assert rows["campaign_catalog"]["row_count"] == 240


def test_role_dashboard_shows_filtered_rows_only(spark, sf_small):
    rows = dashboard.role_dashboard(spark, sf_small).collect()
    value = {(r["chart"], r["label"]): r["value"] for r in rows}
    kept = working_view(spark, sf_small).where("join_date >= '2023-01-01' and volunteer_status in ('active', 'on leave')")
    n, hours = kept.agg(F.count("*"), F.sum("hours_contributed")).first()
    assert value["kpi", "total_records"] == n
    assert math.isclose(value["kpi", "sum_hours_contributed"], hours)
    by_period = sum(r["value"] for r in rows if r["chart"] == "line_join_date")
    assert math.isclose(by_period, hours)
    assert sum(r["value"] for r in rows if r["chart"] == "histogram_hours_contributed") == kept.where(
        "hours_contributed is not null").count()
    for chart in {r["chart"] for r in rows}:
        points = sorted(r["point"] for r in rows if r["chart"] == chart)
        assert points == list(range(1, len(points) + 1))


def test_residuals_have_the_reported_error(spark, sf_small):
    rows = models.hours_actual_vs_predicted(spark, sf_small).collect()
    error = math.sqrt(sum(r["residual"] ** 2 for r in rows) / len(rows))
    reported = {r["metric"]: r["value"] for r in models.train_hours_regressor(spark, sf_small).collect()}
    assert math.isclose(error, reported["rmse"], rel_tol=1e-6)


def test_quantiles_beside_a_frequent_value(spark, monkeypatch):
    monkeypatch.setattr(F, "percentile", None)  # would hold the whole column in one buffer
    rows = spark.range(10_000).select(F.when(F.col("id") < 5000, 7.0).otherwise(F.col("id") * 1.0).alias("x"))
    got = exact_quantiles(rows, ["x"], [0.25, 0.5, 0.75], max_collect=100)
    assert got == {("x", 0.25): 7.0, ("x", 0.5): (7.0 + 5000.0) / 2, ("x", 0.75): 7499.25}


def test_csv_columns_are_bound_by_header(spark, tmp_path):
    # made-up upload: columns in another order, one value with a line break
    (tmp_path / "a.csv").write_text('event_name,campaign_name,campaign_id\n"Spring\nWalk",Trees,7\nN/A,"Wells, deep",8\n')
    got = type_sheet_csv(spark, str(tmp_path / "a.csv"), "campaign_catalog").orderBy("campaign_id")
    assert [tuple(r) for r in got.select("campaign_id", "campaign_name", "event_name", "department").collect()] == [
        (7, "Trees", "Spring\nWalk", None), (8, "Wells, deep", None, None)]
