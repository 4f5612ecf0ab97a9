"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and numbered; a row's
rank divided by the size of its source places it between 0 and 1. Sorted by
this fraction, every stretch of rows has the sources in their overall
proportions, so cutting the order into equal parts gives shards with equal row
counts and equal mixtures.

Numbering never sorts a source, let alone the table, in one task: rows are cut
into ranges of the hash (and then of the fraction), each range is numbered by
itself, and the counts of the ranges before it are added. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidesheet.llm.columns import ranges_for


def interleave(df: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 42,
               rows_per_range: int = 200_000) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1, row counts at most one apart)
    and ``slot`` (0, 1, 2, ... within the shard).

    A null ``stratum`` is a source of its own. Rows with equal ``key`` are
    separate rows, in an order that their values decide. An empty table stays
    empty. All columns are kept; existing ``shard`` and ``slot`` columns are
    replaced. Every column given is shuffled twice, so pass narrow rows.
    """
    own = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    hashed = F.xxhash64(F.lit(seed), F.col(key), F.col(stratum))
    total = df.count()
    n = ranges_for(df, total, rows_per_range)
    source = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))
    # 24 leading bits of the hash, cut into n equal ranges
    d = df.select(F.struct(*own).alias("_row"), source.alias("_source"), hashed.alias("_hash"),
                  F.xxhash64(*own).alias("_tie")).withColumn(
        "_range", F.expr(f"cast(shiftrightunsigned(_hash, 40) * {n}L div {1 << 24} as int)"))

    counts = d.groupBy("_source", "_range").count()
    in_source = Window.partitionBy("_source")
    before = in_source.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_source", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
                           F.sum("count").over(in_source).alias("_size"))
    in_range = Window.partitionBy("_source", "_range").orderBy(F.expr("shiftrightunsigned(_hash, 1)"), "_hash", "_tie")
    d = (d.join(counts, ["_source", "_range"])
         .withColumn("_rank", F.col("_before") + F.row_number().over(in_range))
         .withColumn("_part", F.expr(f"(2 * _rank - 1) * {n}L div (2 * _size)")))

    # rows of a source in parts before p: ranks r with (2r - 1) * n < 2 * size * p
    sizes = counts.groupBy("_source").agg(F.max("_size").alias("_size"))
    earlier = (sizes.select("_size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("_part"))
               .groupBy("_part").agg(F.expr(f"sum((2 * _size * _part + {n - 1}L) div {2 * n}L)").alias("_earlier")))
    in_part = Window.partitionBy("_part").orderBy((F.col("_rank") - 0.5) / F.col("_size"), "_source", "_rank")
    position = F.col("_earlier") + F.row_number().over(in_part) - 1
    rows = max(total, 1)
    return (d.join(earlier, "_part").withColumn("_position", position)
            .withColumn("shard", F.expr(f"cast(_position * {shards}L div {rows}L as int)"))
            .select("_row.*", "shard", F.expr(f"_position - (shard * {rows}L + {shards - 1}L) div {shards}L").alias("slot")))
