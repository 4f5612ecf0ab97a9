"""Language identification by character n-grams.

Texts become TF-IDF vectors of hashed 1- to 3-grams of characters. A sparse
multinomial logistic regression is trained on them by follow-the-regularised-
leader with an elastic-net penalty, and a temperature fitted on texts kept out of
the training makes its probabilities honest. Document frequencies cover all
labelled texts; the weights are fitted on a bounded number per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesheet.llm.linear import Ftrl, some_rows, softmax

FEATURES = 1 << 15
CHUNK = 1 << 20
UNKNOWN = "und"


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed 1-, 2- and 3-gram of the lower-case text occurs."""
    out = np.zeros(FEATURES, np.int64)
    text = (text or "").lower()
    for i in range(0, len(text), CHUNK):  # two characters of overlap complete the grams at the seam
        c = np.frombuffer(text[max(i - 2, 0):i + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        seam = min(i, 2)
        h = c
        for n in range(3):
            if n:
                h = h[:-1] * np.uint32(0x01000193) + c[n:]
            new = h[max(seam - n, 0):]
            out += np.bincount((new * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=FEATURES)
    return out


def _vector(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = gram_counts(text)
    at = np.flatnonzero(counts)
    x = np.log1p(counts[at]) * idf[at]
    return at, x / (np.sqrt(x @ x) or 1.0)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are most likely."""
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 61), key=loss)) if len(labels) else 1.0


def identify_languages(df: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       per_language: int = 600, passes: int = 3) -> DataFrame:
    """One row per input row: ``key``, ``lang_pred`` and ``score``, the
    probability of the prediction.

    Learns from rows where ``learn_from`` holds and ``lang`` is not null; from
    about ``per_language`` of each language for the weights (one in five of them for
    the temperature). Predictions use the text alone. A text that is null or has
    no letter gets ``und`` with score 0, and so does every text if there is
    nothing to learn from. Repeated rows are predicted alike, an empty table
    gives an empty result, and other columns are ignored.
    """
    kind = df.schema[key].dataType.simpleString()
    known = df.where(learn_from & F.col(lang).isNotNull()).select(key, text, lang)

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs = np.zeros(FEATURES, np.int64), 0
        for b in batches:
            for t in b["text"]:
                seen += gram_counts(t) > 0
                docs += 1
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "docs": np.r_[docs, seen]}).query("docs > 0")

    found = (known.select(F.col(text).alias("text")).mapInPandas(frequencies, "feature int, docs long")
             .groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas())
    n = np.zeros(FEATURES + 1)
    n[found["feature"].to_numpy(int) + 1] = found["docs"].to_numpy(float)
    idf = np.log((1 + n[0]) / (1 + n[1:])) + 1

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            v = [_vector(t, idf) for t in b["text"]]
            yield pd.DataFrame({"key": b["key"], "lang": b["lang"], "at": [a.astype("int32") for a, _ in v], "x": [x for _, x in v]})

    some = F.broadcast(some_rows(known.select(key, lang), key, per_language, lang).select(key).distinct())
    rows = (known.join(some, key, "left_semi").select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
            .mapInPandas(vectors, f"key {kind}, lang string, at array<int>, x array<double>").toPandas())
    langs = sorted(rows["lang"].unique())
    rows = rows.sort_values("key", key=lambda k: pd.util.hash_array(k.to_numpy()), kind="stable")
    examples = [(np.asarray(a, int), np.asarray(x), langs.index(y)) for a, x, y in zip(rows["at"], rows["x"], rows["lang"])]
    model = Ftrl(FEATURES, max(len(langs), 1), rate=1.0, l1=0.01, l2=0.01)
    kept_out, training = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    for _ in range(passes):
        for e in training:
            model.learn(*e)
    weights = model.weights()
    heat = _temperature(np.array([x @ weights[a] for a, x, _ in kept_out]), np.array([y for *_, y in kept_out]))
    weights = (weights / heat).astype(np.float32)

    def predict(text: str | None) -> tuple[str, float]:
        if not langs or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, x = _vector(text, idf)
        p = softmax(x @ weights[at])
        best = int(p.argmax())
        return langs[best], min(float(p[best]), 1.0)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            said = [predict(t) for t in b["text"]]
            yield pd.DataFrame({"key": b["key"], "lang_pred": [s[0] for s in said], "score": [s[1] for s in said]})

    return (df.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(score, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key))
