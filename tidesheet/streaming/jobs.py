"""Structured Streaming jobs over arriving sheet and log files.

Every job reads a folder of parquet files as a stream (files are taken in
arrival order, ``max_files`` per micro-batch), keeps its progress and state in
a checkpoint folder, and writes to sinks that are exactly-once across a stop
and restart:

* file sinks (append) record committed files in their own log, so a replayed
  micro-batch never adds rows twice;
* ``foreachBatch`` sinks write each micro-batch to partitions of its own batch
  id; a replay overwrites them, so running a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidesheet.functions import parse_rating
from tidesheet.operators.charts import period_end
from tidesheet.sources.sheets import DONATION_SHEET, FEEDBACK, SHIFT_LOG, type_donations

SHIFT_TABLE = StructType([*SHIFT_LOG.fields]).add("ingest_date", "date").add("batch_id", "long")


def _read_stream(spark: SparkSession, source_dir: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _add_new_shifts(batch: DataFrame, batch_id: int, table_dir: str, monthly: bool = False) -> None:
    """Add the shifts of a batch that the table at ``table_dir`` lacks.

    Copies of a shift are identical and so share their ingest date: only the
    stored partitions of the batch's dates are searched, whatever the order in
    which the dates arrive. The batch's own folder is left out and overwritten.
    ``monthly`` puts the first of the month in place of the date, for few folders."""
    day = F.trunc("logged_at", "month") if monthly else F.to_date("logged_at")
    new = batch.dropDuplicates(["shift_id"]).withColumn("ingest_date", day).persist()
    dates = [r[0] for r in new.select("ingest_date").distinct().collect()]
    stored = read_shift_table(batch.sparkSession, table_dir, "batch_id").where(
        F.col("ingest_date").isin(dates) & (F.col("batch_id") != batch_id))
    (new.join(stored, ["ingest_date", "shift_id"], "left_anti").select(*SHIFT_LOG.names, "ingest_date")
     .hint("rebalance", "ingest_date")  # one file a date, several tasks for a large one
     .write.mode("overwrite").partitionBy("ingest_date").parquet(f"{table_dir}/batch_id={batch_id}"))
    new.unpersist()


def _shift_table(spark: SparkSession, table_dir: str) -> None:
    """Make the folder of a shift table that has no rows yet."""
    spark.createDataFrame([], SHIFT_TABLE).write.mode("append").partitionBy("batch_id", "ingest_date").parquet(table_dir)


# --- shift log -> deduplicated shift table ------------------------------------------

def ingest_shifts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  max_files: int = 1) -> StreamingQuery:
    """Add each new shift once to a table partitioned by ingest_date (the date
    of logged_at), however late it arrives. Processes what has arrived, then
    stops; run again to pick up later arrivals."""
    _shift_table(spark, table_dir)
    q = (_read_stream(spark, source_dir, SHIFT_LOG, max_files).writeStream
         .foreachBatch(lambda batch, batch_id: _add_new_shifts(batch, batch_id, table_dir))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _run(q)


def read_shift_table(spark: SparkSession, table_dir: str, *more: str) -> DataFrame:
    return spark.read.schema(SHIFT_TABLE).parquet(table_dir).select(*[f.name for f in SHIFT_LOG.fields], "ingest_date", *more)


# --- shift log -> weekly hours per campaign -------------------------------------------

def weekly_hours(spark: SparkSession, source_dir: str, updates_dir: str, checkpoint_dir: str,
                 max_files: int = 1) -> StreamingQuery:
    """Keep weekly hours per campaign current as shifts arrive.

    Each micro-batch first adds its new shifts to a table under ``updates_dir``,
    then reduces what it added to sums per (campaign_id, week_end, volunteer_id),
    stored under its batch id. Late shifts add to their week; the volunteer grain
    keeps distinct-volunteer counts exact when batches are combined.
    """
    _shift_table(spark, f"{updates_dir}/shifts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _add_new_shifts(batch, batch_id, f"{updates_dir}/shifts", monthly=True)
        added = read_shift_table(batch.sparkSession, f"{updates_dir}/shifts", "batch_id").where(F.col("batch_id") == batch_id)
        part = (added.groupBy("campaign_id", period_end(F.to_date("shift_start"), "week").alias("week_end"), "volunteer_id")
                .agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"), F.count(F.lit(1)).alias("shifts")))
        part.write.mode("overwrite").parquet(f"{updates_dir}/hours/batch_id={batch_id}")

    q = (_read_stream(spark, source_dir, SHIFT_LOG, max_files).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _run(q)


def read_weekly_hours(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Weekly totals: the batches' sums are added per volunteer and per week."""
    per_vol = spark.read.parquet(f"{updates_dir}/hours").groupBy("campaign_id", "week_end", "volunteer_id").agg(
        F.sum("hours").alias("hours"), F.sum("shifts").alias("shifts"))
    return (per_vol.groupBy("campaign_id", "week_end")
            .agg(F.sum("hours").alias("total_hours"), F.sum("shifts").cast("long").alias("shift_count"),
                 F.count(F.lit(1)).cast("long").alias("volunteer_count")))


# --- donation sheet -> typed table + quarantine -------------------------------------

def quarantine_reason(raw_amount, raw_date, amount, donation_date):
    """'bad_amount' when amount text is present but unreadable, else
    'bad_date' when the date is unreadable, else null."""
    return (F.when(raw_amount.isNotNull() & amount.isNull(), F.lit("bad_amount"))
            .when(donation_date.isNull(), F.lit("bad_date")))


def ingest_donations(spark: SparkSession, source_dir: str, accepted_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, max_files: int = 1) -> list[StreamingQuery]:
    """Type arriving donation rows; rows with unreadable amount or date go to
    a quarantine table with their raw text and the reason, the rest to the
    typed table. Two file-sink queries, each exactly-once on its own."""
    raw = _read_stream(spark, source_dir, DONATION_SHEET, max_files)
    # the raw text travels next to the typed values (the missing-token rule applies to it too)
    with_raw = type_donations(raw.withColumn("raw_amount", F.col("amount"))
                              .withColumn("raw_donation_date", F.col("donation_date")))
    reason = quarantine_reason(F.col("raw_amount"), F.col("raw_donation_date"), F.col("amount"),
                               F.col("donation_date"))
    marked = with_raw.withColumn("reason", reason)
    accepted = marked.where(F.col("reason").isNull()).drop("reason", "raw_amount", "raw_donation_date")
    quarantined = marked.where(F.col("reason").isNotNull()).select(
        "donation_ref", "raw_amount", "raw_donation_date", "amount", "donation_date", "reason", "entered_at")
    qa = (accepted.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint_dir}/accepted").trigger(availableNow=True).start(accepted_dir))
    qq = (quarantined.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(availableNow=True)
          .start(quarantine_dir))
    return [_run(qa), _run(qq)]


def read_donation_outcome(spark: SparkSession, accepted_dir: str, quarantine_dir: str) -> DataFrame:
    a = spark.read.parquet(accepted_dir).select("donation_ref", "amount", "donation_date",
                                                F.lit("accepted").alias("status"),
                                                F.lit(None).cast("string").alias("reason"))
    q = spark.read.parquet(quarantine_dir).select("donation_ref", "amount", "donation_date",
                                                  F.lit("quarantined").alias("status"), "reason")
    return a.unionByName(q)


# --- survey stream -> running rating counts --------------------------------------

def rating_value(c):
    r = parse_rating(c)
    return F.coalesce(r.cast("string"), F.lit("unreadable"))


def rating_counts(spark: SparkSession, source_dir: str, updates_dir: str, checkpoint_dir: str,
                  max_files: int = 1) -> StreamingQuery:
    """Running response counts per (campaign_id, rating_value). A streaming
    aggregation in update mode: each micro-batch stores the changed counts under
    its batch id; the newest count per key is current. The state holds
    one counter per campaign and rating value."""
    fb = _read_stream(spark, source_dir, FEEDBACK, max_files)
    counts = fb.groupBy("campaign_id", rating_value(F.col("rating")).alias("rating_value")).agg(
        F.count(F.lit(1)).alias("responses"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    q = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _run(q)


def read_latest_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    u = spark.read.parquet(updates_dir)
    w = Window.partitionBy("campaign_id", "rating_value").orderBy(F.col("batch_id").desc())
    return (u.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
            .select("campaign_id", "rating_value", F.col("responses").cast("long")))
