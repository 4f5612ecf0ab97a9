"""Streams lose no late arrival, and a batch that runs twice changes nothing."""

import uuid
from datetime import date, datetime

import pytest

from tidesheet.sources.sheets import SHIFT_LOG
from tidesheet.sources.workspace import workspace_root
from tidesheet.streaming import jobs


@pytest.fixture
def folder(spark):
    return f"{workspace_root(spark)}/streams-{uuid.uuid4().hex}"


def shift(n, day, hours=1.5):
    at = datetime(2024, 1, day, 9)
    given = {"shift_id": n, "volunteer_id": f"V{n % 2}", "shift_start": datetime(2024, 1, 3, 8), "hours": hours, "source": "app", "logged_at": at}
    return tuple(given.get(f.name) for f in SHIFT_LOG.fields)


def arrive(spark, folder, *rows):
    spark.createDataFrame(rows, SHIFT_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/src")


def test_old_files_after_new_ones_lose_nothing(spark, folder):
    for rows in ([shift(1, 20)], [shift(2, 21), shift(1, 20)], [shift(3, 10)], [shift(4, 22), shift(3, 10)]):
        arrive(spark, folder, *rows)
    jobs.ingest_shifts(spark, f"{folder}/src", f"{folder}/table", f"{folder}/ck")
    got = [(r.shift_id, r.ingest_date) for r in jobs.read_shift_table(spark, f"{folder}/table").collect()]
    assert sorted(got) == [(1, date(2024, 1, 20)), (2, date(2024, 1, 21)), (3, date(2024, 1, 10)), (4, date(2024, 1, 22))]
    jobs.weekly_hours(spark, f"{folder}/src", f"{folder}/weeks", f"{folder}/ck2")
    assert [tuple(r) for r in jobs.read_weekly_hours(spark, f"{folder}/weeks").collect()] == [(None, date(2024, 1, 7), 6.0, 4, 2)]


def test_a_replayed_batch_changes_nothing(spark, folder):
    jobs._shift_table(spark, folder)
    first = spark.createDataFrame([shift(1, 5), shift(2, 6)], SHIFT_LOG)
    second = spark.createDataFrame([shift(2, 6), shift(3, 5)], SHIFT_LOG)
    for batch, n in ((first, 0), (second, 1), (second, 1)):
        jobs._add_new_shifts(batch, n, folder)
    assert sorted(r.shift_id for r in jobs.read_shift_table(spark, folder).collect()) == [1, 2, 3]
