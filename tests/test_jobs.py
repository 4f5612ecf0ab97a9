"""Jobs whose result SQL cannot state, checked against brute-force versions,
exact counterparts or their acceptance rules."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidesheet.functions.pii import EMAIL_PATTERN, PHONE_PATTERN
from tidesheet.plans import approx, dashboard, evaluation, models, sharing, sheets
from tidesheet.sources.sheets import read_raw, typed_donations, typed_roster


def test_stratified_split(spark, sf_mid):
    out = models.stratified_split_job(spark, sf_mid)
    labelled = typed_roster(spark, sf_mid).where(F.col("retained").isNotNull())
    n = labelled.count()
    assert out.count() == n
    counts = {(r["retained"], r["split"]): r["count"] for r in out.groupBy("retained", "split").count().collect()}
    assert sum(v for (c, s), v in counts.items() if s == "test") == math.ceil(0.2 * n)
    for c in (True, False):
        nc = counts.get((c, "test"), 0) + counts.get((c, "train"), 0)
        assert abs(counts.get((c, "test"), 0) - 0.2 * nc) < 1
    again = models.stratified_split_job(spark, sf_mid)
    key = ["volunteer_id", "retained", "split"]
    assert sorted(map(tuple, out.select(key).collect())) == sorted(map(tuple, again.select(key).collect()))
    spread = models.stratified_split_job(spark, sf_mid)
    assert spread.exceptAll(out).count() == 0


def test_scatter_samples(spark, sf_mid):
    a = dashboard.scatter_sample(spark, sf_mid)
    b = dashboard.scatter_sample(spark, sf_mid)
    cand = typed_roster(spark, sf_mid).where(F.col("hours_contributed").isNotNull()
                                             & F.col("performance_score").isNotNull()).count()
    assert a.count() == min(500, cand)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = dashboard.custom_scatter(spark, sf_mid)
    rows = c.collect()
    assert len(rows) <= 1000 and len({r["truncated"] for r in rows}) == 1


def test_redaction_matches_python_re(spark, odd_dir):
    got = {(r["table_name"], r["row_key"], r["value"], r["redacted"])
           for r in sharing.redact_pii_text(spark, odd_dir).collect()}
    notes = read_raw(spark, odd_dir, "donation_records").select("donation_ref", "notes").collect()
    for r in notes:
        hit = r["notes"] is not None and bool(re.search(EMAIL_PATTERN, r["notes"]) or re.search(PHONE_PATTERN, r["notes"]))
        want = ("donation_records", r["donation_ref"], "[REDACTED]" if hit else r["notes"], hit)
        assert want in got


def test_approximate_profiles_are_close(spark, sf_mid):
    prof = {r["column_name"]: r for r in approx.approx_column_profile(spark, sf_mid).collect()}
    t = typed_donations(spark, sf_mid)
    for c in t.columns:
        exact = t.select(c).where(F.col(c).isNotNull()).distinct().count()
        got = prof[c]["approx_distinct"]
        assert abs(got - exact) <= max(0.05 * exact, 50)
        assert prof[c]["null_count"] == t.where(F.col(c).isNull()).count()
    amounts = np.sort([r[0] for r in t.where(F.col("amount").isNotNull()).select("amount").collect()])
    n = len(amounts)
    for key, p in (("approx_q1", 0.25), ("approx_median", 0.5), ("approx_q3", 0.75)):
        v = prof["amount"][key]
        rank_lo, rank_hi = np.searchsorted(amounts, v, "left"), np.searchsorted(amounts, v, "right")
        target = p * n
        assert rank_lo - 0.01 * n - 1 <= target <= rank_hi + 0.01 * n + 1


def test_donors_by_month_close(spark, sf_mid):
    got = {r["month"]: r for r in approx.approx_distinct_donors_by_month(spark, sf_mid).collect()}
    t = typed_donations(spark, sf_mid).where(F.col("donation_date").isNotNull() & F.col("donor_ref").isNotNull())
    exact = t.groupBy(F.trunc(F.to_date("donation_date"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("g"), F.count_distinct("donor_ref").alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        assert got[r["m"]]["gifts"] == r["g"]
        d = got[r["m"]]["approx_donors"]
        assert d == r["d"] if r["d"] < 100 else abs(d - r["d"]) <= 0.05 * r["d"]


def test_linear_fits_match_closed_forms(spark, sf_small):
    d = models._design(spark, sf_small).toPandas()
    fr = ["performance_z", "rating_z", "events_z"]
    X = np.hstack([d[fr].to_numpy(float), np.ones((len(d), 1))])
    pen = np.eye(4)
    pen[-1, -1] = 0
    beta = np.linalg.solve(X.T @ X + pen, X.T @ d["y"].to_numpy(float))
    got = {r["feature"]: r["coefficient"] for r in models.ridge_regression_fit(spark, sf_small).collect()}
    for name, v in zip(fr + ["intercept"], beta):
        assert math.isclose(got[name], v, rel_tol=1e-6, abs_tol=1e-6)
    lab = d[d.retained.notna()]
    feats = [c for c in d.columns if c.endswith("_z") or c.startswith("department_")]
    X = np.hstack([lab[feats].to_numpy(float), np.ones((len(lab), 1))])
    y = lab.retained.astype(int).to_numpy()
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    pen = np.eye(X.shape[1])
    pen[-1, -1] = 0
    b = np.zeros(X.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-X @ b))
        b -= np.linalg.solve(X.T @ (X * (w * p * (1 - p))[:, None]) + pen, X.T @ (w * (p - y)) + pen @ b)
    got = {r["feature"]: r["coefficient"] for r in models.logistic_regression_fit(spark, sf_small).collect()}
    for name, v in zip(feats + ["intercept"], b):
        assert math.isclose(got[name], v, abs_tol=1e-5)


def test_standardized_features(spark, sf_small):
    z = models.standardize_features(spark, sf_small).toPandas()
    for c in ("hours_z", "performance_z", "rating_z", "events_z"):
        assert abs(z[c].mean()) < 1e-9
        assert abs(z[c].std(ddof=0) - 1) < 1e-9 or z[c].abs().max() == 0


def test_retention_training_acceptance(spark, sf_small):
    metrics = {r["metric"]: r["value"] for r in models.train_retention_model(spark, sf_small).collect()}
    for k in ("accuracy", "balanced_accuracy", "precision_weighted", "recall_weighted", "f1_weighted", "f1_macro",
              "roc_auc"):
        assert 0.0 <= metrics[k] <= 1.0
    assert metrics["log_loss"] >= 0
    board = models.cross_validation_leaderboard(spark, sf_small).collect()
    assert {r["model_name"] for r in board} == {"baseline_prior", "logistic_regression", "random_forest",
                                                "forest_nobootstrap"}
    for r in board:
        if r["status"] == "ok":
            assert r["min_f1"] <= r["mean_f1"] <= r["max_f1"]
    imp = models.feature_importance(spark, sf_small).collect()
    assert all(r["importance"] >= 0 for r in imp) and len(imp) <= 20
    scores = models.score_volunteers_batch(spark, sf_small).collect()
    for r in scores:
        assert math.isclose(r["p_true"] + r["p_false"], 1.0, abs_tol=1e-9)
        assert r["predicted"] == (r["p_true"] >= r["p_false"])
        assert r["low_confidence"] == (r["max_probability"] < 0.6)


def test_baseline_comparison_consistent(spark, sf_mid):
    rows = {r["metric"]: r for r in evaluation.baseline_comparison(spark, sf_mid).collect()}
    cls = {r["metric"]: r["value"] for r in evaluation.classification_metrics(spark, sf_mid).collect()}
    assert math.isclose(rows["accuracy"]["model_value"], cls["accuracy"])
    assert rows["log_loss"]["improvement"] == pytest.approx(rows["log_loss"]["baseline_value"]
                                                            - rows["log_loss"]["model_value"])


def test_mapping_merge_is_idempotent(spark, sf_small):
    a = sheets.resolve_column_mappings(spark, sf_small)
    b = sheets.resolve_column_mappings(spark, sf_small)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_upload_types_like_parquet(spark, sf_small, tmp_path):
    from tidesheet.sources.sheets import read_raw, type_sheet_csv

    raw = read_raw(spark, sf_small, "donation_records")
    path = str(tmp_path / "donations_csv")
    (raw.write.option("header", True).option("escape", '"').option("nullValue", "")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    from_csv = type_sheet_csv(spark, path, "donation_records")
    from_parquet = typed_donations(spark, sf_small)
    cols = ["donation_ref", "amount", "donation_date", "is_recurring", "receipt_issued", "entered_at"]
    a = from_csv.select(cols)
    b = from_parquet.select(cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
