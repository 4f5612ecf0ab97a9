"""Feature preparation of the models on small tables with rare and new values."""
from tidesheet.plans import models


def test_input_schema_names_what_training_saw(spark, sf_small):
    rows = {r["feature"]: r for r in models.prediction_input_schema(spark, sf_small).collect()}
    assert {r["role"] for r in rows.values()} == {"numeric", "categorical", "datetime"}
    assert rows["department"]["categories"] == sorted(set(rows["department"]["categories"]))
    assert rows["hours_contributed"]["min_value"] <= rows["hours_contributed"]["max_value"]
    warned = models.score_volunteers_batch(spark, sf_small).where("size(warnings) > 0").collect()
    assert all("unseen category" in w for r in warned for w in r["warnings"])


def test_inspection_cuts_large_files(spark, monkeypatch):
    """One large partition is inspected in several tasks, with the same result."""
    from tidesheet.sources import inspect
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('note ', id % 300) AS note", "if(id % 3 = 0, null, 'yes') AS flag")
    before = inspect.inspect_columns(df).collect()
    monkeypatch.setattr(inspect, "ROWS_PER_TASK", 100)
    assert inspect.in_small_tasks(df, 1000).rdd.getNumPartitions() == 10
    assert inspect.inspect_columns(df).collect() == before
