"""Rule-based quality filter for text, run as a short-circuit cascade.

Every rule says when a text is rejected. On a sample of the texts each rule's
running time and rejection rate are measured, and the rules are ordered by
rejections per second: a text leaves the cascade at the first rule that rejects
it, so most bad texts never meet the expensive rules. The order changes only
the cost; a text is kept exactly if no rule rejects it.

Everything is built from DataFrame functions, and each text is handled within
its own row: nothing is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesheet.llm.columns import let, words

SYMBOLS = r"[#*$%&|<>]"


def _repeat_words(w: Column) -> Column:
    """Words covered by a 3-word window that occurs at least twice."""
    def covered(keyed: Column) -> Column:
        def repeated(e: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(keyed, j)["h"] == e["h"], F.lit(False))
            return same(i - 1) | same(i + 1)
        starts = F.transform(F.filter(keyed, repeated), lambda e: e["i"])
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def count(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(keyed, covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                          lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) < 4, 0).otherwise(let(windows, count))


def text_counts(text: Column) -> Column:
    """A struct of whole-text counts: ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in 3-word windows that occur twice or more, first ones included).
    Null text counts as empty. Windows are compared by 64-bit hashes."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c: c.cast("long")
    return let(words(text), lambda w: F.struct(
        long(F.size(w)).alias("n_words"),
        long(F.char_length(F.concat_ws("", w))).alias("word_chars"),
        long(F.regexp_count(whole, F.lit(SYMBOLS))).alias("n_symbols"),
        let(lines, lambda x: long(F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        long(_repeat_words(w)).alias("n_repeat_words")))


@dataclass(frozen=True)
class Rule:
    """``rejects(text, counts)`` is true for a text that the rule rejects."""

    name: str
    rejects: Callable[[Column, Column], Column]


BASE_RULES = (
    Rule("too_short", lambda t, c: c["n_words"] < 50),
    Rule("repeats_itself", lambda t, c: 100 * c["n_repeat_words"] > 50 * c["n_words"]),
)

RULES = (
    Rule("symbols", lambda t, c: 10 * c["n_symbols"] > c["n_words"]),
    Rule("repeated_lines", lambda t, c: 10 * c["n_dup_lines"] > 3 * F.size(F.split(t, "\n"))),
    Rule("word_length", lambda t, c: ~(c["word_chars"] / F.greatest(c["n_words"], F.lit(1))).between(2, 15)),
    Rule("few_letters", lambda t, c: 2 * F.regexp_count(t, F.lit(r"\p{L}")) < c["word_chars"]),
    Rule("shouting", lambda t, c: 2 * F.regexp_count(t, F.lit(r"\p{Lu}")) > c["word_chars"]),
    Rule("exclamations", lambda t, c: 10 * F.regexp_count(t, F.lit("!!")) > c["n_words"]),
)


def _any(rules: tuple[Rule, ...], text: Column, counts: Column) -> Column:
    return reduce(lambda later, r: F.when(r.rejects(text, counts), True).otherwise(later), reversed(rules), F.lit(False))


def cascade_order(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                  sample_rows: int = 2000, seed: int = 42) -> tuple[Rule, ...]:
    """``rules``, the one with the most rejections per second of work first,
    as measured on about ``sample_rows`` texts. Without texts the order stays."""
    rows = df.select(F.coalesce(text, F.lit("")).alias("t"))
    share = min(1.0, 2 * sample_rows / max(rows.count(), 1))
    sample = rows.sample(share, seed).limit(sample_rows).select("t", text_counts(F.col("t")).alias("c")).cache()

    def measured(rule: Rule) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(F.col("t"), F.col("c")))).first()[0]
        return time.perf_counter() - began, rejected

    try:
        if not sample.count():
            return rules
        idle = min(measured(Rule("none", lambda t, c: F.length(t) < 0))[0] for _ in range(2))
        rate = {r.name: n / max(s - idle, 1e-3) for r in rules for s, n in [measured(r)]}
    finally:
        sample.unpersist()
    return tuple(sorted(rules, key=lambda r: -rate[r.name]))


def passes(text: Column, ordered: tuple[Rule, ...]) -> Column:
    """Whether a text passes the base rules and the cascade."""
    whole = F.coalesce(text, F.lit(""))
    return let(text_counts(text), lambda c: ~_any(BASE_RULES + ordered, whole, c))


def judge_texts(df: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, the counts of ``text_counts``,
    ``base_failed`` (a base rule rejects) and ``kept`` (no rule rejects).

    Null, empty and blank texts count no words and are rejected as too short.
    Repeated rows are judged alike, an empty table gives an empty result, and
    other columns of the input are ignored.
    """
    ordered = cascade_order(df, rules, text)
    d = df.select(key, F.coalesce(text, F.lit("")).alias("_text"), text_counts(F.col(text)).alias("_counts"))
    d = d.withColumn("_base", _any(BASE_RULES, F.col("_text"), F.col("_counts")))
    return d.select(key, "_counts.*", F.col("_base").alias("base_failed"),
                    F.when(F.col("_base"), False).otherwise(~_any(ordered, F.col("_text"), F.col("_counts"))).alias("kept"))
