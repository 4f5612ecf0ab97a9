"""A quality classifier trained by co-training on two views of a document.

One classifier sees the words and the make-up of the text, the other only the
metadata of the document and its page. Both start from labelled documents. In
each round both score all unlabelled documents, and either one passes those that
it is most sure of to the other to learn from. Each view's logit is then
calibrated on labelled documents kept out of the training, and the views are
combined as independent evidence to score all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesheet.llm.columns import stored
from tidesheet.llm.linear import Ftrl, some_rows

WORDS = 1 << 18
SHAPES = 64
PUNCTUATION = b".,;:!?\"'()[]"
SYMBOLS = b"#*$%&|<>!"
ASCII = re.compile(r"[\x00-\x7f]+")


def text_features(text: str | None) -> np.ndarray:
    """Hashed words of the whole text, and its make-up in steps: symbols and
    capitals per word, share of different words, word length and length."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    plain = raw.lower().translate(None, PUNCTUATION)
    w = plain.split()
    n = max(len(w), 1)
    different = set(w)
    capitals = len(raw) - len(raw.translate(None, bytes(range(65, 91))))
    if text and not text.isascii():
        capitals += sum(map(str.isupper, ASCII.sub("", text)))
    shape = [8 * min((len(raw) - len(raw.translate(None, SYMBOLS))) / n, 0.99), 2 * min(capitals / n, 3.5),
             8 * min(len(different) / n, 0.99), min(len(plain) / n, 15) / 2, min(np.log2(n), 15) / 2]
    steps = [WORDS + 8 * i + int(s) for i, s in enumerate(shape)]
    return np.r_[np.unique(np.fromiter((crc32(x) % WORDS for x in different), int, len(different))), steps].astype("int32")


def meta_features(meta: str) -> np.ndarray:
    """Hashed ``name=value`` entries of a document's metadata."""
    return np.unique([crc32(x.encode()) % WORDS for x in meta.split("\n")]).astype("int32")


def _logits(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    return np.array([weights[r].sum() for r in rows])


def _calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit of the labels to the logits."""
    x = np.c_[logits, np.ones(len(logits))]
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-3])
        w = w - np.linalg.solve(hessian, x.T @ (p - labels) + 1e-3 * w)
    return max(float(w[0]), 0.0), float(w[1])


Lesson = tuple[np.ndarray, int]  # features and label
View = tuple[np.ndarray, float, float]  # weights, and slope and offset of the calibration


def co_train(views: list[list[np.ndarray]], labels: np.ndarray, rounds: int,
             surest: Callable[[list[View]], list[list[Lesson]]]) -> list[View]:
    """Both views, trained on labelled rows. After each round ``surest`` gives, for
    each view, what the other one is most sure of among the unlabelled rows. Every
    fourth row is kept out for the calibration."""
    kept_out = np.arange(len(labels)) % 4 == 0
    own = [[(r, int(y)) for r, y, out in zip(rows, labels, kept_out) if not out] for rows in views]
    lessons = own
    models = [Ftrl(WORDS + SHAPES, 2, rate=0.05, l1=2.0, l2=1.0) for _ in views]
    for nth in range(rounds + 1):
        learned = []
        for model, rows, lesson in zip(models, views, lessons):
            for _ in range(1 if nth else 3):
                for i in np.random.default_rng(nth).permutation(len(lesson)):
                    at, label = lesson[i]
                    model.learn(at, np.ones(len(at)), label)
            weights = np.diff(model.weights(), axis=1)[:, 0].astype(np.float32)
            learned.append((weights, *_calibration(_logits(weights, [r for r, out in zip(rows, kept_out) if out]), labels[kept_out])))
        if nth < rounds:
            lessons = [mine + more for mine, more in zip(own, surest(learned))]
    return learned


def score_quality(df: DataFrame, labels: DataFrame, meta: DataFrame, key: str = "doc_id", text: str = "text",
                  own_meta: tuple[str, ...] = ("source", "lang"), sample_rows: int = 6000, rounds: int = 2,
                  sure: float = 0.97) -> DataFrame:
    """One row per input row: ``key``, ``score`` (the probability that the
    document is good), ``kept`` (``score`` of at least one half), and the logits
    ``text_logit`` and ``meta_logit`` of the two views.

    ``labels`` has ``key`` and ``good`` (0 or 1, null rows ignored); ``meta`` adds
    string columns by ``key``, one row each. The classifiers learn from about
    ``sample_rows`` labelled documents of each kind. In each of ``rounds`` rounds they
    score all unlabelled documents, and each learns from the ``sample_rows`` / 4 of
    either label of which the other is surest, at a probability of ``sure`` or more. All
    documents are scored by their whole text. Null and empty texts are scored by
    their length and metadata, null metadata is a value of its own, and without
    labels of both kinds every score is one half. Labels should have one row per
    key; of several the smallest counts.
    """
    kind = df.schema[key].dataType.simpleString()
    extra = [c for c in meta.columns if c != key]
    narrow = df.select(key, *own_meta).join(meta.groupBy(key).agg(*[F.min(c).alias(c) for c in extra]), key, "left")
    entry = lambda c: F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("?")))
    described = narrow.select(key, F.concat_ws("\n", *map(entry, (*own_meta, *extra))).alias("meta"))
    marks = labels.where("good is not null").groupBy(key).agg(F.min("good").cast("int").alias("good"))
    marked = described.join(marks, key, "left").withColumn("good", F.coalesce("good", F.lit(-1)))
    marked = stored(marked.dropDuplicates([key]).withColumnRenamed(key, "key"), "described")
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(words=[text_features(t) for t in b["text"]]).drop(columns="text")

    def fetch(some: DataFrame) -> pd.DataFrame:
        """Features of a bounded number of documents, in an order of their keys' hashes."""
        rows = (docs.join(F.broadcast(some), "key").select("key", "text", "meta", "good", "view")
                .mapInPandas(featured, f"key {kind}, meta string, good int, view int, words array<int>").toPandas())
        rows = rows.sort_values("key", key=lambda k: pd.util.hash_array(k.to_numpy()), kind="stable").drop_duplicates(["key", "view"])
        return rows.assign(words=[np.asarray(w, int) for w in rows["words"]], meta=[meta_features(m) for m in rows["meta"]])

    def logits(learned: list[View]) -> DataFrame:
        """``marked`` with the calibrated logits of both views, for each row of ``df``."""
        (by_text, a, b), (by_meta, c, d) = learned

        def text_logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for x in batches:
                yield pd.DataFrame({"key": x["key"], "text_logit": a * _logits(by_text, [text_features(t) for t in x["text"]]) + b})

        @F.pandas_udf("double")
        def meta_logit(m: pd.Series) -> pd.Series:
            seen = {x: c * float(by_meta[meta_features(x)].sum()) + d for x in m.unique()}
            return m.map(seen).astype(float)

        return (docs.mapInPandas(text_logits, f"key {kind}, text_logit double").join(marked, "key")
                .withColumn("meta_logit", meta_logit("meta")))

    def surest(learned: list[View]) -> list[list[Lesson]]:
        scored = stored(logits(learned).where("good < 0").select("key", "meta", "text_logit", "meta_logit"), "unlabelled")
        least, picks = float(np.log(sure / (1 - sure))), []
        for view, by in enumerate(("meta_logit", "text_logit")):  # each learns from the other
            for label, x in enumerate((-F.col(by), F.col(by))):
                best = scored.where(x >= least).orderBy(x.desc(), F.xxhash64("key"), "key").limit(sample_rows // 4)
                picks.append(best.select("key", "meta", F.lit(label).alias("good"), F.lit(view).alias("view")))
        found = fetch(stored(reduce(DataFrame.unionByName, picks), "surest"))
        return [[(at, y) for at, y in zip(part[c], part["good"])] for view, c in enumerate(("words", "meta"))
                for part in [found[found["view"] == view]]]

    rows = fetch(some_rows(marked.where("good >= 0"), "key", sample_rows, "good").withColumn("view", F.lit(0)))
    good = rows["good"].to_numpy()
    if {0, 1} <= set(good):
        # the sample holds as many good as bad ones; the offset puts back their shares among all labels
        counts = dict(marks.groupBy("good").count().collect())
        prior = np.log((good == 1).sum() / (good == 0).sum())
        shift = np.log(counts[1] / counts[0]) - prior
        learned = co_train([list(rows["words"]), list(rows["meta"])], good, rounds, surest)
    else:
        learned = [(np.zeros(WORDS + SHAPES, np.float32), 0.0, 0.0)] * 2
        shift = prior = 0.0

    scored = logits(learned).withColumnRenamed("key", key)
    both = F.col("text_logit") + F.col("meta_logit") - float(prior) + float(shift)
    return scored.withColumn("score", 1 / (1 + F.exp(-both))).select(
        key, "score", (F.col("score") >= 0.5).alias("kept"), "text_logit", "meta_logit")
