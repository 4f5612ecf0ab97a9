"""Models for whatever roster columns users choose as targets.

Each request is checked, trained and stored on its own, all at the same time; one
that is refused or fails leaves the others running. A trained request keeps, under
``models/target-<column>/``, the pipeline with its feature preparation, the
cross-validation scores of every candidate and the result.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidesheet.ml import train as T
from tidesheet.ml.gates import request_issues
from tidesheet.ml.split import TEST, fold_column, random_split, stratified_split
from tidesheet.operators import metrics as M
from tidesheet.plans.models import _input_key, _latest_run, _mark_complete, _runs_root, feature_recommendations
from tidesheet.plans.roster import working_view

REQUESTS = (("department", "classification"), ("volunteer_status", "classification"), ("volunteer_id", "classification"),
            ("events_attended", "regression"))
# Which of several errors is given as the reason.
REASONS = ("NO_FEATURES_SELECTED", "INVALID_TARGET", "INSUFFICIENT_TOTAL_ROWS", "INSUFFICIENT_CLASS_SIZE", "DATA_LEAKAGE")
FOLDS = 3
RESULT = ("target string, task string, status string, reason string, model_name string, test_score double, "
          "baseline_score double")


def weighted_f1(pred: DataFrame) -> float:
    """F1 of each class of ``label``, weighted by its rows."""
    counts = M.confusion_counts(pred.select(F.col("label").alias("actual"), "predicted"))
    return M.summary_metrics(counts, sorted({c for pair in counts for c in pair}))["f1_weighted"]


def predict(fitted: T.Fitted, df: DataFrame) -> DataFrame:
    """``df`` with the class or number ``predicted``."""
    kind = df.schema["label"].dataType
    return fitted.pipeline.transform(df).select(*df.columns, F.col("prediction").cast(kind).alias("predicted"))


def train_target(view: DataFrame, target: str, task: str, features: list[str], root: str) -> tuple:
    """Check and train one request; its row of ``RESULT``. The run goes under ``root``."""
    spark = view.sparkSession
    errors = [code for level, code, _ in request_issues(view, target, task, features) if level == "error"]
    if errors:
        rank = lambda code: REASONS.index(code) if code in REASONS else len(REASONS)
        return target, task, "refused", min(errors, key=rank), None, None, None
    types = {c: view.schema[c].dataType for c in features}
    texts = [c for c in features if isinstance(types[c], StringType)]
    dates = [c for c in features if types[c].typeName() in ("date", "timestamp", "timestamp_ntz")]
    numbers = [c for c in features if c not in texts + dates]
    rows = view.where(F.col(target).isNotNull()).withColumns({c: F.col(c).cast("double") for c in numbers if not isinstance(types[c], NumericType)})
    if task == "classification":
        classes = sorted(r[0] for r in rows.select(target).distinct().collect())
        rows = stratified_split(rows, target, 0.2, 42).withColumn("label", F.array_position(F.array(*map(F.lit, classes)), F.col(target)).cast("int") - 1)
        names, fit, score, sign = T.CLASSIFIERS[1:], T.fit_classifier, weighted_f1, 1
    else:
        rows = random_split(rows.withColumn("label", F.col(target).cast("double")), 0.2, 42)
        names, fit, score, sign = T.REGRESSORS[1:], T.fit_regressor, T.rmse, -1
    rows = rows.persist()
    train, test = rows.where(F.col("split") != TEST).drop("split"), rows.where(F.col("split") == TEST).drop("split")
    learn = lambda df: T.learn_features(df, numbers, texts, dates)
    folded = fold_column(train, "label" if task == "classification" else None, FOLDS).persist()
    board = T.cross_validate(folded, names, learn, fit, predict, score, FOLDS)
    folded.unpersist()
    ranked = sorted((b for b in board if b["status"] == "ok"), key=lambda b: -sign * b["mean"])
    if not ranked:
        raise RuntimeError(f"every candidate for {target} failed")
    best = ranked[0]["model_name"]
    model = fit(best, train, learn(train))
    if task == "classification":
        usual = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    else:
        usual = train.agg(F.avg("label")).first()[0]
    result = (target, task, "trained", None, best, score(predict(model, test)), score(test.withColumn("predicted", F.lit(usual))))
    rows.unpersist()
    run = f"{root}/run-{uuid.uuid4().hex}"
    model.pipeline.write().save(f"{run}/model")
    spark.createDataFrame([(b["model_name"], b["fold_count"], b["mean"], b["std"], b["min"], b["max"], b["status"]) for b in board],
                          "model_name string, fold_count int, mean double, std double, min double, max double, status string") \
        .coalesce(1).write.parquet(f"{run}/leaderboard")
    spark.createDataFrame([result], RESULT).coalesce(1).write.parquet(f"{run}/result")
    _mark_complete(spark, run)
    return result


def train_chosen_targets(spark: SparkSession, base_dir: str, requests: tuple[tuple[str, str], ...] = REQUESTS) -> DataFrame:
    """One row per request: the model chosen for the target and its score on
    held-out rows beside that of a constant guess, or why it was refused. Requests
    trained before on the same input are not trained again."""
    view = working_view(spark, base_dir)
    advised = [r["column_name"] for r in feature_recommendations(spark, base_dir, "").where("status = 'recommended'").collect()]
    key = _input_key(spark, base_dir, "volunteer_roster")

    def answer(request: tuple[str, str]) -> tuple:
        target, task = request
        root = _runs_root(spark, f"target-{target}-{task}", key)
        done = _latest_run(spark, root)
        if done:
            return tuple(spark.read.parquet(f"{done}/result").first())
        try:
            return train_target(view, target, task, [c for c in advised if c != target and c in view.columns], root)
        except Exception as error:  # the other requests go on
            return target, task, "refused", f"TRAINING_FAILED: {error}"[:500], None, None, None

    with ThreadPoolExecutor(len(requests)) as pool:
        return spark.createDataFrame(list(pool.map(answer, requests)), RESULT)
