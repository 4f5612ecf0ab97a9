"""Exact percentiles (linear interpolation) that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value and
merges all of them into one buffer: fine for thousands of values, not for a
column of a billion distinct doubles. This module finds the same order
statistics by bracketing:

1. ``percentile_approx`` (a mergeable sketch) gives two values close to the
   wanted rank, and one counting pass tells how many values lie below and at each;
2. either the rank falls on one of them, or the search goes on strictly between
   them, so a frequent value never keeps a range large;
3. once a range holds at most ``max_collect`` values, their (value, count) pairs
   are collected and the rank is read off.

Every pass is one distributed aggregate over all requested columns at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_COLLECT = 50_000


@dataclass
class _Rank:
    """The value at a 0-based rank of a column, known to lie strictly between
    ``lower`` and ``upper`` (None: no bound), which leave out the ``below``
    smallest values and keep those up to number ``above``."""

    column: str
    rank: int
    above: int
    below: int = 0
    lower: float | None = None
    upper: float | None = None
    value: float | None = None

    def within(self) -> Column:
        c = F.col(self.column)
        cond = c.isNotNull()
        if self.lower is not None:
            cond = cond & (c > self.lower)
        return cond if self.upper is None else cond & (c < self.upper)

    def narrow(self, value: float, less: int, up_to: int) -> None:
        """Use that ``less`` values are below ``value`` and ``up_to`` not above it."""
        if up_to <= self.rank:
            if up_to > self.below:
                self.lower, self.below = value, up_to
        elif less <= self.rank:
            self.value = value
        elif less < self.above:
            self.upper, self.above = value, less


def _find(src: DataFrame, ranks: list[_Rank], accuracy: int, max_collect: int) -> None:
    """Set the value of every rank. Each pass takes two values close to the rank,
    counts what lies below and at them, and goes on strictly between them, so
    that frequent values are found or left out at once."""
    margin = 3.0 / accuracy
    while wide := [r for r in ranks if r.value is None and r.above - r.below > max_collect]:
        near = []
        for r in wide:
            at, size = r.rank - r.below, r.above - r.below
            shares = [max(0.0, at / size - margin), min(1.0, (at + 1) / size + margin)]
            near.append(F.percentile_approx(F.when(r.within(), F.col(r.column)), shares, accuracy))
        pivots = src.agg(*[e.alias(f"p{i}") for i, e in enumerate(near)]).first()
        tried = [(r, float(v)) for r, p in zip(wide, pivots) for v in sorted(set(p))]
        counts = src.agg(*[e.alias(f"{kind}{i}") for i, (r, v) in enumerate(tried) for kind, e in (
            ("less", F.count_if(F.col(r.column) < v)), ("upto", F.count_if(F.col(r.column) <= v)))]).first()
        for i, (r, v) in enumerate(tried):
            r.narrow(v, counts[f"less{i}"], counts[f"upto{i}"])

    left = [r for r in ranks if r.value is None]
    if left:
        parts = [src.where(r.within()).select(F.lit(i).alias("i"), F.col(r.column).alias("v")) for i, r in enumerate(left)]
        at = [r.below for r in left]
        for i, v, k in sorted(map(tuple, reduce(DataFrame.unionByName, parts).groupBy("i", "v").count().collect())):
            if at[i] <= left[i].rank < at[i] + k:
                left[i].value = v
            at[i] += k


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = DEFAULT_ACCURACY,
                    max_collect: int = DEFAULT_MAX_COLLECT) -> dict[tuple[str, float], float | None]:
    """Exact linearly interpolated percentiles of numeric ``columns``.

    Returns ``{(column, p): value}``; the value is None for a column with no
    non-null value. Nulls are ignored; repeated values count.
    """
    if not columns:
        return {}
    src = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    n = src.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    places = {(c, p): (n[c] - 1) * p for c in columns for p in probs if n[c]}
    ranks = {k: _Rank(k[0], math.floor(h), n[k[0]]) for k, h in places.items()}
    _find(src, list(ranks.values()), accuracy, max_collect)

    # between two ranks: the next value, unless the lower one repeats
    split = [k for k, h in places.items() if h > ranks[k].rank]
    following = src.agg(*[e.alias(f"{kind}{i}") for i, k in enumerate(split) for kind, e in (
        ("upto", F.count_if(F.col(k[0]) <= ranks[k].value)),
        ("next", F.min(F.when(F.col(k[0]) > ranks[k].value, F.col(k[0])))))]).first() if split else None
    out: dict[tuple[str, float], float | None] = {(c, p): None for c in columns for p in probs}
    out |= {k: r.value for k, r in ranks.items()}
    for i, k in enumerate(split):
        r = ranks[k]
        if following[f"upto{i}"] == r.rank + 1:
            out[k] = r.value + (places[k] - r.rank) * (following[f"next{i}"] - r.value)
    return out


def values_at_ranks(df: DataFrame, column: str, ranks: list[int], accuracy: int = DEFAULT_ACCURACY,
                    max_collect: int = DEFAULT_MAX_COLLECT) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the sorted non-null ``column``
    (ranks beyond the count are left out)."""
    src = df.select(F.col(column).cast("double").alias(column))
    n = src.where(F.col(column).isNotNull()).count()
    wanted = [_Rank(column, r, n) for r in ranks if 0 <= r < n]
    _find(src, wanted, accuracy, max_collect)
    return {r.rank: r.value for r in wanted}


def exact_quantile(df: DataFrame, column: str, prob: float, **kw) -> float | None:
    return exact_quantiles(df, [column], [prob], **kw)[(column, prob)]


def iqr_fence(df: DataFrame, column: str, k: float = 1.5) -> tuple[float, float] | None:
    """[q1 - k*iqr, q3 + k*iqr] of a column, or None when it cannot apply
    (fewer than two values, or iqr <= 0)."""
    n = df.where(F.col(column).isNotNull()).limit(2).count()
    if n < 2:
        return None
    q = exact_quantiles(df, [column], [0.25, 0.75])
    q1, q3 = q[(column, 0.25)], q[(column, 0.75)]
    iqr = q3 - q1
    if iqr <= 0:
        return None
    return q1 - k * iqr, q3 + k * iqr
