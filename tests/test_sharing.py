"""Personal data in nested records. All people and contacts are made up."""

from pyspark.sql import functions as F

from tidesheet.functions import REDACTED, redact_records
from tidesheet.functions.pii import is_sensitive_field


def test_words_of_field_names():
    assert all(map(is_sensitive_field, ("id", "donorID", "full_name", "Contact-Person", "line2Address", "Notes", "e.mail.phone")))
    assert not any(map(is_sensitive_field, ("idea", "rename", "Noted", "emails", "IDCard", "amount", "")))


def test_redaction_at_any_depth(spark):
    schema = ("ref string, phone string, donor struct<fullName:string,kind:string,visits:array<struct<at:int,contact:struct<a:int>>>>, "
              "tags array<string>, more map<string,string>, counts map<string,int>, deep map<string,array<struct<email:int,`x y`:string>>>")
    rows = [("a@b.example", None, (None, "donorId", [(1, (2,)), None]), ["call 555 0100 200", None, "a name", " Phone ", "ideas"],
             {"homeAddress": "x", "city": "me@b.example", "other": None}, {"id": 1, "n": 2}, {"k": [(1, "a@b.example")]}),
            ("r", "1", None, None, None, None, None)]
    once = redact_records(spark.createDataFrame(rows, schema), keep=("ref",))
    first, second = (r.asDict(recursive=True) for r in once.orderBy("ref").collect())
    assert first == {
        "ref": "a@b.example", "phone": REDACTED,
        "donor": {"fullName": REDACTED, "kind": REDACTED, "visits": [{"at": 1, "contact": REDACTED}, None]},
        "tags": [REDACTED, None, "a name", REDACTED, "ideas"],
        "more": {"homeAddress": REDACTED, "city": REDACTED, "other": None}, "counts": {"id": None, "n": 2},
        "deep": {"k": [{"email": REDACTED, "x y": REDACTED}]}}
    assert second == {"ref": "r", "phone": REDACTED} | dict.fromkeys(("donor", "tags", "more", "counts", "deep"))
    assert redact_records(once, keep=("ref",)).orderBy("ref").collect() == once.orderBy("ref").collect()


def test_csv_values_return_as_they_are(spark, tmp_path):
    from tidesheet.sources.sheets import load_sheet_csv
    comments = ['a, "b"\nnext line', " edge \t", "back\\slash\\", "\r\nü\r", "N/A", '"', "\n\n"]  # made-up answers
    lines = ["comment,response_id,submitted_at,rating"] + [
        '"' + c.replace('"', '""') + f'",{9007199254740993 + i},2024-03-01 00:00:00.00000{i},5' for i, c in enumerate(comments)]
    (tmp_path / "answers.csv").write_bytes("\n".join(lines).encode())
    got = load_sheet_csv(spark, str(tmp_path / "answers.csv"), "feedback_responses").select(
        "response_id", "comment", "rating", "volunteer_id", F.col("submitted_at").cast("string").alias("at")).orderBy("response_id").collect()
    assert [r.comment for r in got] == [None if c == "N/A" else c for c in comments]
    assert [r.response_id for r in got] == [9007199254740993 + i for i in range(len(comments))]
    assert [r.at for r in got[:2]] == ["2024-03-01 00:00:00", "2024-03-01 00:00:00.000001"]
    assert {(r.rating, r.volunteer_id) for r in got} == {("5", None)}
