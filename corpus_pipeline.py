"""From raw documents to shards of training text.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and
returns the documents that it keeps, with the columns it was given; the last one
adds each row's shard and slot. ``run`` stores every stage's result in the
session's shared work folder before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.llm.columns import one_row_each, stored
from tidesheet.llm.decontaminate import find_leaks
from tidesheet.llm.mixing import mixed_texts
from tidesheet.llm.quality_rules import cascade_order, passes
from tidesheet.llm.sharding import interleave
from tidesheet.llm.simhash import near_duplicates

SHARDS = 24


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and blank texts do not;
    repeated rows are judged alike; an empty table stays empty."""
    return docs.where(passes(F.col("text"), cascade_order(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once.

    Of several rows with one id only the least by text and other values is looked
    at. All texts without words form one group. An empty table stays empty."""
    docs = one_row_each(docs, "doc_id")
    groups = near_duplicates(docs, shingle_words=3, distance=2)
    return docs.join(stored(groups.where("doc_id != component_id").select("doc_id"), "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark. Null and empty texts hold none;
    repeated rows are judged alike; an empty table stays empty."""
    leaks = find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mixture of sources, as ``mixed_texts`` cuts it, with ``n_chars`` counted
    anew. Texts without words are never taken; ids must be unique, as the stage
    before leaves them; an empty table stays empty."""
    mixed = mixed_texts(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their ``shard`` and the ``slot`` in it. Every row is dealt,
    those with null or empty texts and repeated ones, too."""
    return interleave(docs, SHARDS)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
