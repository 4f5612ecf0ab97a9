"""Corpus jobs over the workspace's tables, each ``job(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesheet.llm.decontaminate import find_leaks
from tidesheet.llm.divergence import source_divergence
from tidesheet.llm.language_id import identify_languages
from tidesheet.llm.language_model import score_texts
from tidesheet.llm.licenses import scan_licenses
from tidesheet.llm.mixing import mix
from tidesheet.llm.quality_model import score_quality
from tidesheet.llm.quality_rules import judge_texts
from tidesheet.llm.sharding import interleave
from tidesheet.llm.simhash import near_duplicates
from tidesheet.llm.toxicity import score_toxicity
from tidesheet.llm.url_rules import host_of, judge_urls, path_of

SHARDS = 24

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, base_dir, "pages"), rules)


def filter_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text counts and the verdict of the quality rules."""
    return judge_texts(_table(spark, base_dir, "documents"))


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    found = near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mixture of sources takes."""
    texts, _ = mix(_table(spark, base_dir, "documents"))
    return texts.select("doc_id", "size", "source_size", "target", "taken", "source")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and the place in it of every document."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document's text names."""
    return scan_licenses(_table(spark, base_dir, "documents"))


def _one_in(n: int) -> Column:
    """True for the documents that are held out of learning: one in ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n == 2


def identify_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from three in four of them."""
    docs = _table(spark, base_dir, "documents")
    return identify_languages(docs, ~_one_in(4)).select("doc_id", _one_in(4).alias("held_out"), "lang_pred", "score")


def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being good: of high quality and not toxic.
    The last number in a page's path names its document."""
    labels = _table(spark, base_dir, "labels").select("doc_id", F.expr("int(quality = 1 and toxic = 0)").alias("good"))
    pages = _table(spark, base_dir, "pages").select(
        F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})\D*$", 1).alias("id"), host_of(F.col("url")).alias("host"))
    pages = pages.where("id != ''").select(F.col("id").cast("long").alias("doc_id"), "host")
    return score_quality(_table(spark, base_dir, "documents"), labels, pages)


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def score_document_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log probability, learned from six in seven of them."""
    scores = score_texts(_table(spark, base_dir, "documents"), ~_one_in(7))
    return scores.select("doc_id", _one_in(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "bits_per_byte")


def audit_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ, and the terms that mark them."""
    return source_divergence(_table(spark, base_dir, "documents"))


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three in four of them."""
    labels = _table(spark, base_dir, "labels").where(~_one_in(4)).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", _one_in(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
