"""Model jobs on the volunteer roster: features, splits, fits, the retention
classifier and the hours regressor end to end, and batch scoring.

Trained runs are stored in the workspace under ``models/<task>/<input key>/``:
the MLlib pipeline (feature preparation included), the cross-validation
leaderboard, the test metrics, the feature importances and the prediction
input schema. Jobs that need a trained model load the newest complete run for
the same input and train one only when none exists.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.ml import train as T
from tidesheet.ml.features import INFREQUENT, FeaturePlan, calendar_parts
from tidesheet.ml.gates import request_issues
from tidesheet.ml.split import TEST, fold_column, random_split, stratified_split
from tidesheet.operators import metrics as M
from tidesheet.operators.profile import distinct_counts
from tidesheet.plans.roster import ROSTER_PLAN, working_view
from tidesheet.sources.sheets import TYPING_VERSION, typed_roster
from tidesheet.sources.workspace import _fs, input_key, workspace_root

NUMERIC = ["hours_contributed", "performance_score", "feedback_rating", "events_attended"]
CATEGORICAL = ["gender", "volunteer_status", "department"]
DATES = ["join_date"]
HOURS_NUMERIC = ["performance_score", "feedback_rating", "events_attended"]
LOW_CONFIDENCE = 0.60
# Part of the key of stored models: raise it when features or model settings change.
MODEL_VERSION = "3"


# --- feature jobs --------------------------------------------------------------------

def datetime_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of the roster join date; -1 (weekend 0) when missing."""
    t = typed_roster(spark, base_dir)
    parts = calendar_parts(F.col("join_date"))
    return t.select("volunteer_id", *[v.alias(k) for k, v in parts.items()])


def _sql_datetime_features() -> str:
    from tidesheet.sources.sheets import TYPED_ROSTER_SQL
    d = "join_date"
    return f"""
SELECT volunteer_id, CAST(coalesce(year({d}), -1) AS INTEGER) AS year, CAST(coalesce(month({d}), -1) AS INTEGER) AS month,
  CAST(coalesce(day({d}), -1) AS INTEGER) AS day, CAST(coalesce(isodow({d}) - 1, -1) AS INTEGER) AS day_of_week,
  CAST(coalesce(quarter({d}), -1) AS INTEGER) AS quarter, CAST(coalesce(isodow({d}) >= 6, false) AS INTEGER) AS is_weekend
FROM ({TYPED_ROSTER_SQL})
"""


DATETIME_FEATURES_SQL = _sql_datetime_features()


def impute_model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working-view model inputs with medians (numeric) and modes (categorical)
    learned on the same rows filling the gaps."""
    view = working_view(spark, base_dir)
    plan = FeaturePlan(NUMERIC, CATEGORICAL).fit(view)
    return view.select("volunteer_id", *[plan.numeric_expr(c).alias(c) for c in NUMERIC],
                       *[F.coalesce(F.col(c), F.lit(plan.modes[c])).alias(c) for c in CATEGORICAL])


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores (population std; 0 where the spread is 0) of the imputed
    numeric features."""
    imp = impute_model_features(spark, base_dir)
    row = imp.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()
    names = {"hours_contributed": "hours_z", "performance_score": "performance_z", "feedback_rating": "rating_z",
             "events_attended": "events_z"}
    cols = []
    for c in NUMERIC:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        cols.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(names[c]))
    return imp.select("volunteer_id", *cols)


def one_hot_infrequent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department slot per row: the value when it has at least 1% of rows,
    else the shared infrequent slot."""
    view = working_view(spark, base_dir)
    plan = FeaturePlan([], ["department"]).fit(view)
    return view.select("volunteer_id", F.coalesce("department", F.lit(plan.modes["department"])).alias("department"),
                       plan.slot_expr("department").alias("slot"))


def _design(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized features, department slots and targets, row by row."""
    view = working_view(spark, base_dir)
    plan = FeaturePlan(NUMERIC, CATEGORICAL).fit(view)
    z = {}
    for c, name in zip(NUMERIC, ("hours_z", "performance_z", "rating_z", "events_z")):
        m, s = plan.means[c], plan.stds[c]
        z[name] = F.lit(0.0) if not s else (plan.numeric_expr(c) - F.lit(m)) / F.lit(s)
    slots = plan.slots["department"] + ([INFREQUENT] if plan.has_rare["department"] else [])
    ind = {f"department_{s}": (plan.slot_expr("department") == F.lit(s)).cast("double") for s in slots}
    return view.select("volunteer_id", "retained", plan.numeric_expr("hours_contributed").alias("y"),
                       *[v.alias(k) for k, v in z.items()], *[v.alias(k) for k, v in ind.items()])


def logistic_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression of retention on
    z-scored measures and department indicators (intercept not penalised)."""
    d = _design(spark, base_dir).where(F.col("retained").isNotNull()).withColumn("label", F.col("retained").cast("int"))
    feats = [c for c in d.columns if c.endswith("_z") or c.startswith("department_")]
    d = T.balanced_weights(d)
    n = d.count()
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(d)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12).fit(data)
    rows = [(f, float(v)) for f, v in zip(feats, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def ridge_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the ridge regression (penalty 1, intercept free) of
    imputed hours on z-scored performance, rating and events."""
    d = _design(spark, base_dir).withColumnRenamed("y", "label")
    feats = ["performance_z", "rating_z", "events_z"]
    row = d.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("s")).first()
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(d)
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=1.0 * row["s"] / row["n"],
                           elasticNetParam=0.0, standardization=False, solver="normal").fit(data)
    rows = [(f, float(v)) for f, v in zip(feats, lin.coefficients.toArray())] + [("intercept", float(lin.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled roster rows split 80/20, stratified by retention, seed 42."""
    t = typed_roster(spark, base_dir).where(F.col("retained").isNotNull())
    return stratified_split(t, "retained", 0.2, 42).select("volunteer_id", "retained", "split")


# --- retention classifier --------------------------------------------------------------

def _input_key(spark: SparkSession, base_dir: str, table: str) -> str:
    return input_key(spark, f"{base_dir.rstrip('/')}/{table}.parquet", extra=TYPING_VERSION + MODEL_VERSION + repr(ROSTER_PLAN))


def _runs_root(spark: SparkSession, task: str, key: str) -> str:
    return f"{workspace_root(spark)}/tidesheet/models/{task}/{key}"


def _latest_run(spark: SparkSession, root: str) -> str | None:
    p, fs, jvm = _fs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        q = st.getPath()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(q, "_COMPLETE")):
            done.append((st.getModificationTime(), q.toString()))
    return max(done)[1] if done else None


def _mark_complete(spark: SparkSession, run: str) -> None:
    spark.createDataFrame([(1,)], "ok int").coalesce(1).write.parquet(f"{run}/_COMPLETE")


def labelled_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working-view rows with a known retention outcome, split 80/20."""
    view = working_view(spark, base_dir).where(F.col("retained").isNotNull())
    return stratified_split(view, "retained", 0.2, 42).withColumn("label", F.col("retained").cast("int"))


class TrainingRefused(ValueError):
    """The training gates block this request."""


def train_retention(spark: SparkSession, base_dir: str) -> str:
    """Train, select and store a retention model; returns the run folder.
    Reuses a complete stored run for the same input."""
    root = _runs_root(spark, "retention", _input_key(spark, base_dir, "volunteer_roster"))
    done = _latest_run(spark, root)
    if done:
        return done
    gates = training_gate_rows(spark, base_dir)
    if any(r[0] == "error" for r in gates):
        raise TrainingRefused("; ".join(r[2] for r in gates if r[0] == "error"))
    run = f"{root}/run-{uuid.uuid4().hex}"
    rows = labelled_training_rows(spark, base_dir)
    train = rows.where(F.col("split") != TEST).drop("split")
    test = rows.where(F.col("split") == TEST).drop("split")
    smallest = min(r["count"] for r in train.groupBy("label").count().collect())
    k = max(2, min(5, smallest))
    folded = fold_column(train, "label", k).cache()

    def learn(df):
        return T.learn_features(df, NUMERIC, CATEGORICAL, DATES)

    board = T.cross_validate(folded, T.CLASSIFIERS, learn, T.fit_classifier, T.predict_classifier, T.weighted_f1, k)
    ok = [b for b in board if b["status"] == "ok" and b["model_name"] != "baseline_prior"]
    if not ok:
        raise RuntimeError("every candidate model failed")
    best = max(ok, key=lambda b: (b["mean"], -T.CLASSIFIERS.index(b["model_name"])))["model_name"]
    plan = learn(train)
    model = T.fit_classifier(best, train, plan)
    scores = T.classification_scores(T.predict_classifier(model, test))
    base_scores = T.classification_scores(T.predict_classifier(T.fit_classifier("baseline_prior", train, plan), test))
    folded.unpersist()

    model.pipeline.write().save(f"{run}/model")
    spark.createDataFrame([(b["model_name"], b["fold_count"], b["mean"], b["std"], b["min"], b["max"], b["status"])
                           for b in board],
                          "model_name string, fold_count int, mean_f1 double, std_f1 double, min_f1 double, "
                          "max_f1 double, status string").coalesce(1).write.parquet(f"{run}/leaderboard")
    metric_names = list(M.METRIC_ORDER) + ["roc_auc", "log_loss"]
    spark.createDataFrame([(best, m, scores[m], base_scores[m]) for m in metric_names],
                          "model_name string, metric string, value double, baseline_value double") \
        .coalesce(1).write.parquet(f"{run}/metrics")
    spark.createDataFrame(T.feature_importances(model, 20), "rank int, feature string, importance double, sign string") \
        .coalesce(1).write.parquet(f"{run}/importance")
    input_schema(train).coalesce(1).write.parquet(f"{run}/input_schema")
    inputs = {"numeric": plan.numeric, "categorical": plan.categorical, "dates": plan.dates, "model_name": best}
    spark.createDataFrame([(json.dumps(inputs),)], "plan string").coalesce(1).write.parquet(f"{run}/plan")
    _mark_complete(spark, run)
    return run


def input_schema(train: DataFrame) -> DataFrame:
    """Per raw feature: role, numeric range, or sorted categories seen."""
    spark = train.sparkSession
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in NUMERIC],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in NUMERIC],
                    *[F.array_sort(F.collect_set(c)).alias(f"cat_{c}") for c in CATEGORICAL]).first()
    rows = [(c, "numeric", row[f"lo_{c}"], row[f"hi_{c}"], None) for c in NUMERIC]
    rows += [(c, "categorical", None, None, list(row[f"cat_{c}"])) for c in CATEGORICAL]
    rows += [(c, "datetime", None, None, None) for c in DATES]
    return spark.createDataFrame(rows, "feature string, role string, min_value double, max_value double, "
                                       "categories array<string>")


def train_retention_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test metrics of the chosen retention model (trained if needed)."""
    run = train_retention(spark, base_dir)
    return spark.read.parquet(f"{run}/metrics").select("model_name", "metric", "value")


def cross_validation_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    run = train_retention(spark, base_dir)
    return spark.read.parquet(f"{run}/leaderboard")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    run = train_retention(spark, base_dir)
    return spark.read.parquet(f"{run}/importance")


def prediction_input_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    run = train_retention(spark, base_dir)
    return spark.read.parquet(f"{run}/input_schema")


def score_volunteers_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the working view with the stored retention model and write the
    scores as a table: class, probabilities, a low-confidence flag and a
    warning per unseen category or unusable number."""
    from tidesheet.sources.workspace import new_table_path, write_table

    run = train_retention(spark, base_dir)
    model = PipelineModel.load(f"{run}/model")
    plan = json.loads(spark.read.parquet(f"{run}/plan").first()["plan"])
    rows = working_view(spark, base_dir)
    for c in plan["numeric"] + plan["categorical"] + plan["dates"]:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None))
    warn = []
    for c in plan["categorical"]:
        warn.append(F.when(F.col(c).isNotNull() & F.col(f"s_{c}").isNull(),  # the model has no slot for it
                           F.concat(F.lit(f"unseen category for {c}: "), F.col(c))))
    for c in plan["numeric"]:
        v = F.col(c).try_cast("double")
        warn.append(F.when(F.col(c).isNotNull() & (v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))),
                           F.lit(f"{c} is not a finite number")))
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))
    out = scored.select("volunteer_id", (p[1] >= p[0]).alias("predicted"), p[1].alias("p_true"), p[0].alias("p_false"),
                        F.greatest(p[0], p[1]).alias("max_probability"),
                        (F.greatest(p[0], p[1]) < LOW_CONFIDENCE).alias("low_confidence"),
                        F.filter(F.array(*warn), lambda x: x.isNotNull()).alias("warnings"))
    return write_table(out, new_table_path(spark, "retention_scores"))


def random_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 50-tree, depth-10, class-balanced forest fitted on the training
    split and its predictions for the test split."""
    rows = labelled_training_rows(spark, base_dir)
    train = rows.where(F.col("split") != TEST).drop("split")
    test = rows.where(F.col("split") == TEST).drop("split")
    model = T.fit_classifier("random_forest", train, T.learn_features(train, NUMERIC, CATEGORICAL, DATES))
    pred = T.predict_classifier(model, test)
    return pred.select("volunteer_id", F.col("retained").alias("actual"), (F.col("predicted") == 1).alias("predicted"),
                       "p_true")


def extra_trees_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extremely randomised trees (50 of depth 10, split at random thresholds)
    fitted on the training split, and their predictions for the test split."""
    rows = labelled_training_rows(spark, base_dir)
    train = rows.where(F.col("split") != TEST).drop("split")
    test = rows.where(F.col("split") == TEST).drop("split")
    model = T.fit_classifier("extra_trees", train, T.learn_features(train, NUMERIC, CATEGORICAL, DATES))
    pred = T.predict_classifier(model, test)
    return pred.select(F.lit("extra_trees").alias("model_name"), "volunteer_id",
                       F.col("retained").alias("actual"), (F.col("predicted") == 1).alias("predicted"), "p_true")


# --- hours regressor ----------------------------------------------------------------

def _hours_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    view = working_view(spark, base_dir).where(F.col("hours_contributed").isNotNull())
    return random_split(view.withColumn("label", F.col("hours_contributed").cast("double")), 0.2, 42)


def train_hours(spark: SparkSession, base_dir: str) -> str:
    root = _runs_root(spark, "hours", _input_key(spark, base_dir, "volunteer_roster"))
    done = _latest_run(spark, root)
    if done:
        return done
    run = f"{root}/run-{uuid.uuid4().hex}"
    rows = _hours_rows(spark, base_dir)
    train = rows.where(F.col("split") != TEST).drop("split")
    test = rows.where(F.col("split") == TEST).drop("split")
    folded = fold_column(train, None, 5).cache()

    def learn(df):
        return T.learn_features(df, HOURS_NUMERIC, CATEGORICAL, DATES)

    board = T.cross_validate(folded, T.REGRESSORS, learn, T.fit_regressor, T.predict_regressor, T.rmse, 5)
    ok = [b for b in board if b["status"] == "ok" and b["model_name"] != "baseline_mean"]
    if not ok:
        raise RuntimeError("every candidate model failed")
    best = min(ok, key=lambda b: (b["mean"], T.REGRESSORS.index(b["model_name"])))["model_name"]
    plan = learn(train)
    model = T.fit_regressor(best, train, plan)
    pred = T.predict_regressor(model, test).select(F.col("label").alias("y"), F.col("predicted").alias("p"))
    m = M.regression_metrics(pred)
    base = T.predict_regressor(T.fit_regressor("baseline_mean", train, plan), test).select(F.col("label").alias("y"),
                                                                         F.col("predicted").alias("p"))
    bm = M.regression_metrics(base)
    folded.unpersist()
    model.pipeline.write().save(f"{run}/model")
    spark.createDataFrame([(b["model_name"], b["fold_count"], b["mean"], b["std"], b["min"], b["max"], b["status"])
                           for b in board],
                          "model_name string, fold_count int, mean_rmse double, std_rmse double, min_rmse double, "
                          "max_rmse double, status string").coalesce(1).write.parquet(f"{run}/leaderboard")
    spark.createDataFrame([(best, k, m[k], bm[k]) for k in M.REGRESSION_ORDER],
                          "model_name string, metric string, value double, baseline_value double") \
        .coalesce(1).write.parquet(f"{run}/metrics")
    _mark_complete(spark, run)
    return run


def train_hours_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    run = train_hours(spark, base_dir)
    return spark.read.parquet(f"{run}/metrics").select("model_name", "metric", "value")


def hours_actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual hours, those that the stored hours model predicts, and the
    difference, for every volunteer of the test share."""
    model = PipelineModel.load(f"{train_hours(spark, base_dir)}/model")
    test = _hours_rows(spark, base_dir).where(F.col("split") == TEST)
    return model.transform(test).select("volunteer_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
                                        (F.col("label") - F.col("prediction")).alias("residual"))


# --- model readiness: targets, features, gates, leakage -------------------------------

def training_gate_rows(spark: SparkSession, base_dir: str) -> list[tuple[str, str, str]]:
    """(level, code, message) for the retention training request."""
    return request_issues(working_view(spark, base_dir), "retained", "classification", NUMERIC + CATEGORICAL + DATES)


def training_gates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate issues of the retention training request and whether it may run."""
    rows = training_gate_rows(spark, base_dir)
    can = not any(r[0] == "error" for r in rows)
    out = [(lvl, code, msg, can) for lvl, code, msg in rows] or [("info", "OK", "all gates pass", can)]
    return spark.createDataFrame(out, "level string, code string, message string, can_train boolean")


def _tokens(name: str) -> set[str]:
    import re
    return {t for t in re.split(r"[^a-z0-9]+", name.lower()) if t}


def leakage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features that leak the hours target on the training share: exact
    copies block, shared name tokens or |r| > 0.98 warn."""
    t = typed_roster(spark, base_dir).where(F.col("hours_contributed").isNotNull())
    train = random_split(t, 0.2, 42).where(F.col("split") != TEST)
    target = "hours_contributed"
    cands = ["performance_score", "feedback_rating", "events_attended", "volunteer_status", "department"]
    numeric = {"performance_score", "feedback_rating", "events_attended"}
    y = F.col(target)
    aggs = []
    for i, c in enumerate(cands):
        x = F.col(c)
        same = x.cast("string").eqNullSafe(y.cast("string")) if c not in numeric else \
            x.cast("double").eqNullSafe(y)
        aggs.append(F.bool_and(same).alias(f"copy{i}"))
        if c in numeric:
            both = x.isNotNull() & y.isNotNull()
            xb, yb = F.when(both, x.cast("double")), F.when(both, y)
            aggs += [F.covar_samp(xb, yb).alias(f"c{i}"), F.var_samp(xb).alias(f"vx{i}"),
                     F.var_samp(yb).alias(f"vy{i}"), F.count_if(both).alias(f"n{i}")]
    row = train.agg(*aggs).first()
    out = []
    for i, c in enumerate(cands):
        copy = bool(row[f"copy{i}"])
        overlap = bool(_tokens(c) & _tokens(target))
        r = None
        if c in numeric and row[f"n{i}"] >= 2 and row[f"vx{i}"] and row[f"vy{i}"]:
            r = min(1.0, abs(row[f"c{i}"] / (row[f"vx{i}"] * row[f"vy{i}"]) ** 0.5))
        high = r is not None and r > 0.98
        sev = "block" if copy else "warn" if (overlap or high) else "ok"
        out.append((c, copy, overlap, r, high, sev))
    return spark.createDataFrame(out, "feature string, exact_copy boolean, name_overlap boolean, abs_r double, "
                                      "high_corr boolean, severity string")


# Name tokens that suggest a column's role in modelling.
ID_TOKENS = {"id", "uuid", "identifier", "ref", "code", "key"}
CONTACT_TOKENS = {"email", "phone", "mobile", "contact", "address", "zip", "handle", "social"}
NAME_TOKENS = {"name"}
TEXT_TOKENS = {"notes", "note", "comment", "comments", "description", "skills"}
REGRESSION_TOKENS = {"hours", "amount", "score", "rating", "count", "total", "age", "attended"}
CLASSIFICATION_TOKENS = {"status", "retained", "flag", "type", "gender", "department", "category"}


def _column_stats(df: DataFrame) -> dict[str, dict]:
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"n_{c}") for c in df.columns]).first()
    return {r["column_name"]: {"rows": row["_rows"], "non_null": row[f"n_{r['column_name']}"], "distinct": r["distinct_count"]}
            for r in distinct_counts(df, df.columns).collect()}


def target_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each roster column as a possible target: eligible or not (with the
    reason) and the suggested task, ranked."""
    t = typed_roster(spark, base_dir)
    stats = _column_stats(t)
    types = {f.name: f.dataType.simpleString() for f in t.schema.fields}
    out = []
    for c in t.columns:
        s, toks, typ = stats[c], _tokens(c), types[c]
        reason, task = None, None
        if s["non_null"] == 0:
            reason = "empty"
        elif toks & (ID_TOKENS | CONTACT_TOKENS | NAME_TOKENS):
            reason = "identifier or contact field"
        elif typ.startswith("timestamp"):
            reason = "date column"
        elif s["distinct"] <= 1:
            reason = "constant"
        elif toks & TEXT_TOKENS:
            reason = "free text"
        elif s["distinct"] / s["non_null"] > 0.9 and typ == "string":
            reason = "nearly unique values"
        else:
            numeric = typ in ("double", "bigint", "int")
            if typ == "boolean" or s["distinct"] <= 10 and not (numeric and toks & REGRESSION_TOKENS):
                task = "classification"
            elif numeric:
                task = "regression"
            elif s["distinct"] <= 50 or toks & CLASSIFICATION_TOKENS:
                task = "classification"
            else:
                reason = "too many classes"
        missing_pct = 100.0 * (s["rows"] - s["non_null"]) / s["rows"] if s["rows"] else 0.0
        out.append((c, reason is None, task, reason, int(s["distinct"]), round(missing_pct, 2)))
    out.sort(key=lambda r: (not r[1], r[5], r[0]))
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(out)],
                                 "rank int, column_name string, eligible boolean, task string, reason string, "
                                 "distinct_count bigint, missing_pct double")


def feature_recommendations(spark: SparkSession, base_dir: str, target: str = "retained") -> DataFrame:
    """Each roster column as a feature for ``target``: recommended, optional or
    excluded, with the reason."""
    t = typed_roster(spark, base_dir)
    stats = _column_stats(t)
    types = {f.name: f.dataType.simpleString() for f in t.schema.fields}
    out = []
    for c in t.columns:
        s, toks, typ = stats[c], _tokens(c), types[c]
        missing = (s["rows"] - s["non_null"]) / s["rows"] if s["rows"] else 1.0
        if c == target:
            status, reason = "excluded", "the target itself"
        elif missing > 0.9:
            status, reason = "excluded", "more than 90% missing"
        elif s["distinct"] <= 1:
            status, reason = "excluded", "constant"
        elif toks & (ID_TOKENS | CONTACT_TOKENS | NAME_TOKENS):
            status, reason = "excluded", "identifier or contact field"
        elif toks & TEXT_TOKENS:
            status, reason = "excluded", "free text"
        elif typ == "string" and s["distinct"] > 100:
            status, reason = "excluded", "high cardinality"
        elif missing > 0.3:
            status, reason = "optional", "many missing values"
        else:
            status, reason = "recommended", "usable " + ("numeric" if typ in ("double", "bigint") else
                                                         "date" if typ.startswith("timestamp") else "categorical")
        out.append((c, status, reason, round(100.0 * missing, 2), int(s["distinct"])))
    return spark.createDataFrame(out, "column_name string, status string, reason string, missing_pct double, "
                                      "distinct_count bigint")
