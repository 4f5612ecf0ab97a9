"""Reading rules on literal values, the leakage gate and the header vocabulary."""

from datetime import datetime

from pyspark.sql import functions as F

from tidesheet.functions import parse_date, parse_rating
from tidesheet.operators.mapping import resolve_mappings, suggest_mappings
from tidesheet.ml.gates import copies_of


def _read(spark, rule, *values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v string")
    return [r.x for r in df.select("n", rule(F.col("v")).alias("x")).orderBy("n").collect()]


def test_second_sixty_is_no_time(spark):
    assert _read(spark, parse_date, "2024-01-01 10:10:59", "2024-01-01 10:10:60") == [datetime(2024, 1, 1, 10, 10, 59), None]


def test_only_the_known_forms_of_a_rating(spark):
    assert _read(spark, parse_rating, "4", "4.0", "4/5", " Four ", "4.0/5", "04", "6", "4.5", None) == [4, 4, 4, 4, None, None, None, None, None]


def test_a_copied_target_is_found(spark):
    df = spark.createDataFrame([("yes", "yes", 1), ("no", "no", 1), (None, None, 2)], "target string, copy string, other int")
    assert copies_of(df, "target", ["copy", "other"]) == ["copy"]


def test_headers_are_matched_by_field_then_alias_then_part(spark):
    headers = ["Zip Code", "PIN code", "My mobile no.", "Status", "T-shirt size", "संपर्क"]
    df = spark.createDataFrame([(h,) for h in headers], "original_name string")
    got = {r.original_name: (r.standard_field, r.mapping_status) for r in suggest_mappings(df).collect()}
    assert got == {"Zip Code": ("zip_code", "mapped"), "PIN code": ("zip_code", "mapped"), "My mobile no.": ("phone", "keep"),
                   "Status": ("volunteer_status", "keep"), "T-shirt size": (None, "keep"), "संपर्क": (None, "keep")}


def test_a_later_edit_clears_the_clash_of_the_other_column(spark):
    columns = spark.createDataFrame([(1, 1, "Town"), (1, 2, "City")], "upload_id long, position int, original_name string")
    edits = "edit_id long, upload_id long, position int, action string, standard_field string, display_name string, edited_at int"
    first = (7, 1, 1, "map", "City", None, 1)
    clash = resolve_mappings(columns, spark.createDataFrame([first], edits)).collect()
    assert all(r.duplicate_name and r.upload_rejected for r in clash)
    clear = resolve_mappings(columns, spark.createDataFrame([first, (8, 1, 1, "keep", None, "Place", 2)], edits)).collect()
    assert not any(r.duplicate_name or r.upload_rejected for r in clear)
