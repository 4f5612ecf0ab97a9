"""Toxicity of texts: gradient-boosted trees over a few dense features.

The features say how densely a text uses words that toxic texts are known for,
how near they stand to a "you", and how much it shouts, punctuates and disguises
its words. The word list is learned from the labels. An isotonic fit on rows that
the trees did not see turns their votes into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesheet.llm.columns import stored
from tidesheet.llm.linear import some_rows

ROWS_PER_LABEL = 10_000  # labelled rows learned from, at most about so many of each label
LEXICON_ENTRIES = 1_000  # words, and word beginnings of STEM letters with a star
STEM = 4
# A listed word is this much likelier in toxic texts, and chance hardly explains it
# (log-likelihood ratio; 15 is a probability of about one in 10,000).
MIN_ODDS, MIN_EVIDENCE = 4, 15
NEAR = 5  # words between a listed word and a "you"

WORD = re.compile(r"[^\W\d_]+")
# A word with digits or signs among its letters.
DISGUISED = re.compile(r"[^\W\d_]+(?:[\d@$*!|+.-]+[^\W\d_]+)+")
PLAIN_LETTERS = str.maketrans("013457@$!|", "oieastasil", "*+.-")
SHOUTED = re.compile(r"[!?]{2,}")
# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
FEATURES = ("listed", "listed_share", "different", "near_you", "capitals", "shouted_words", "marks", "mark_runs", "disguised", "disguised_listed")


def is_listed(word: str, lexicon: frozenset[str]) -> bool:
    return word in lexicon or word[:STEM] + "*" in lexicon


def text_features(text: str, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The ``FEATURES`` of one text; all zero for a text without words."""
    written = WORD.findall(text)
    if not written:
        return (0.0,) * len(FEATURES)
    words = " ".join(written).lower().split(" ")
    hits = {w for w in set(words) if is_listed(w, lexicon)}
    listed = [i for i, w in enumerate(words) if w in hits] if hits else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in listed)
    disguised = DISGUISED.findall(text)
    uncovered = sum(is_listed(w.lower().translate(PLAIN_LETTERS), lexicon) for w in disguised)
    n = len(words)
    return (log1p(len(listed)), len(listed) / n, float(len(hits)), near / n,
            sum(map(str.isupper, text)) / len(text), sum(len(w) > 1 and w.isupper() for w in written) / n,
            (text.count("!") + text.count("?")) / n, len(SHOUTED.findall(text)) / n, len(disguised) / n, uncovered / n)


def with_features(df: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``df`` with its ``text`` (null: empty) replaced by the features."""
    others = [c for c in df.columns if c != "text"]
    schema = df.select(others).schema
    for name in FEATURES:
        schema = schema.add(f"f_{name}", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or "", lexicon) for t in batch["text"]]
            found = zip(*rows) if rows else [()] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch[c] for c in others] + [pa.array(f, pa.float64()) for f in found], names=schema.names)

    return df.select(*others, "text").mapInArrow(run, schema)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word and word beginning of a text, with the words around its
    first place."""
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            words = WORD.findall((text.as_py() or "").lower())
            first: dict[str, int] = {}
            for i, w in enumerate(words):
                first.setdefault(w, i)
                first.setdefault(w[:STEM] + "*", i)
            around = [" ".join(words[max(0, i - 1):i] + words[i + 1:i + 2]) for i in first.values()]
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(first), pa.int32()), pa.array(list(first), pa.string()),
                                              pa.array(around, pa.string())], names=["label", "word", "around"])


def learn_lexicon(rows: DataFrame) -> frozenset[str]:
    """At most ``LEXICON_ENTRIES`` words and word beginnings that speak for ``label``
    1. Each counts once for each different surrounding, so copies add nothing."""
    seen = rows.select("label", "text").mapInArrow(_surroundings, "label int, word string, around string").distinct()
    texts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count_distinct(F.md5(F.coalesce("text", F.lit("")))).alias("n")).collect()}
    share = texts.get(1, 0) / max(sum(texts.values()), 1)
    if not 0 < share < 1:
        return frozenset()
    surprise = lambda n, part: f"if({n} = 0, 0, {n} * ln({n} / ((bad + good) * {part})))"
    words = (seen.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"))
             .where((F.col("bad") + 0.5) / (F.col("good") + 0.5) >= MIN_ODDS * share / (1 - share))
             .select("word", F.expr(f"2 * ({surprise('bad', share)} + {surprise('good', 1 - share)})").alias("evidence"))
             .where(F.col("evidence") > MIN_EVIDENCE))
    return frozenset(r["word"] for r in words.orderBy(F.desc("evidence"), "word").limit(LEXICON_ENTRIES).collect())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, learned from ``labels``
    (``doc_id``, ``label`` 1 for toxic, else 0).

    At most about ``ROWS_PER_LABEL`` labelled rows of each label are learned from,
    weighted back to their true shares. Null and empty texts are scored like texts
    without any sign of toxicity; null labels and labels without a document are left
    out. If only one label occurs, every score is that label; without labels it is 0.
    Repeated rows are scored each time, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    rows = stored(docs.join(some_rows(known, "doc_id", ROWS_PER_LABEL, "label"), "doc_id"), "toxicity-lesson")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    used = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(used) < 2:
        return docs.select("doc_id", F.lit(float(max(used, default=0))).alias("score"))

    learns = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(4)) != 0  # the others calibrate
    lexicon = learn_lexicon(rows.where(learns))
    weight = F.when(F.col("label") == 1, sizes[1] / used[1]).otherwise(sizes[0] / used[0])
    vector = VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="features")
    lesson = stored(with_features(rows, lexicon).withColumn("weight", weight).withColumn("learns", learns), "toxicity-features")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=3, maxIter=20, stepSize=0.3, seed=1).fit(
        vector.transform(lesson.where("learns")))

    def voted(df: DataFrame) -> DataFrame:
        return trees.transform(vector.transform(df)).withColumn("votes", vector_to_array("probability")[1])

    held = lesson.where("not learns")
    if held.isEmpty():
        return voted(with_features(docs, lexicon)).select("doc_id", F.col("votes").alias("score"))
    curve = IsotonicRegression(featuresCol="votes", labelCol="label", weightCol="weight", predictionCol="score").fit(
        voted(held).select("votes", F.col("label").cast("double").alias("label"), "weight"))
    return curve.transform(voted(with_features(docs, lexicon)).select("doc_id", "votes")).select("doc_id", "score")
