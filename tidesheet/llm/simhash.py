"""Near-duplicate detection with SimHash fingerprints.

Each text gets a 64-bit fingerprint: a bit is set if it is set in over half of
the hashes of the text's word shingles. Texts whose fingerprints differ in few
bits are linked, and linked texts form a component.

Linking uses the generalised pigeonhole principle. The 64 bits are cut into
partitions of correlated bits, and each partition i gets its own threshold t_i,
where the sum of t_i + 1 is the maximum distance + 1. Two fingerprints within
the maximum distance then agree up to t_i bits in at least one partition. The
thresholds come from dynamic programming on candidate counts estimated on a
sample; partitions whose bits say little get threshold -1 (never probed). The
sample decides only the cost: every pair within the distance is found.

Partition values shared by many fingerprints would give all pairs of a group.
Fingerprints that meet such a value are linked through keys instead: two
fingerprints within 2 bits both lie within 1 bit of some third value, and all
that lie within 1 bit of one value are within 2 bits of each other, so a link to
the smallest of them replaces all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesheet.llm.columns import stored

BITS = 64
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of a whole text, repeated shingles counted each time;
    zero for a text without words."""
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    n = max(len(w) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(w[i:] for i in range(shingle_words)))) if len(w) > shingle_words else [b" ".join(w)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return sum(1 << i for i in range(BITS) if 2 * ones[i] > n)


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``key`` and ``fp`` (the fingerprint as a signed long) of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.array([fingerprint(t, shingle_words) for t in b["_text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"_key": b["_key"], "fp": fp})

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInPandas(run, f"_key {kind}, fp long")
    return rows.withColumnRenamed("_key", key)


def bit_partitions(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of almost equal size, correlated bits
    together: each group grows from its strongest remaining pair."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(0)
    scale = np.sqrt((bits ** 2).sum(0)) + 1e-9
    linked = np.abs(bits.T @ bits / np.outer(scale, scale))
    np.fill_diagonal(linked, 0)
    left, groups = list(range(BITS)), []
    for g in range(parts, 0, -1):
        group = [left[int(linked[np.ix_(left, left)].max(1).argmax())]]
        rest = [b for b in left if b not in group]
        while len(group) < -(-len(left) // g):
            group.append(rest.pop(int(linked[np.ix_(rest, group)].mean(1).argmax())))
        groups.append(sorted(group))
        left = rest
    return groups


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def allocate(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, list[int]]]:
    """(partition mask, bit flips to probe) of each probed partition: the
    cheapest allocation over 1 to ``distance`` + 1 partitions, where a cost is
    the number of probes plus the candidates expected among ``total``
    fingerprints."""
    sample, total = sample if len(sample) else np.zeros(1, np.uint64), max(total, 1)
    best: tuple[float, list] = (float("inf"), [])
    scale = (total / max(len(sample), 1)) ** 2 / 2
    for parts in range(1, distance + 2):
        groups = bit_partitions(sample, parts)
        # chosen[k]: cheapest way to spend k = sum of (threshold + 1) on the partitions so far
        chosen: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            near = np.zeros(distance + 1)
            part = sample & np.uint64(_mask(group))
            for i in range(0, len(part), 512):
                apart = np.bitwise_count(part[i:i + 512, None] ^ part[None, :])
                near += [(apart <= t).sum() for t in range(distance + 1)]
            step: dict[int, tuple[float, list]] = {}
            for spent, (cost, plan) in chosen.items():
                for t in range(-1, distance - spent + 1):
                    flips = [_mask(c) for r in range(t + 1) for c in combinations(group, r)]
                    now = cost + (total * len(flips) + (near[t] - len(part)) * scale if t >= 0 else 0)
                    if now < step.get(spent + t + 1, (float("inf"),))[0]:
                        step[spent + t + 1] = (now, plan + ([(_mask(group), flips)] if t >= 0 else []))
            chosen = step
        best = min(best, chosen[distance + 1], key=lambda x: x[0])
    return best[1]


def _keys(fp: Column, plan: list[tuple[int, list[int]]], probing: bool) -> Column:
    """Array of (partition, value) keys: of the fingerprint itself, or of all
    values that a probe looks up."""
    def keys(part: int, mask: int, flips: list[int]) -> Column:
        return F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: F.struct(
            F.lit(part).alias("part"), fp.bitwiseXOR(f).bitwiseAND(F.lit(_signed(mask))).alias("value")))

    return F.concat(*[keys(i, mask, flips if probing else [0]) for i, (mask, flips) in enumerate(plan)])


def links(fps: DataFrame, distance: int = 2, group_limit: int = 64, sample_rows: int = 4096) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints ``fp`` that connect all
    fingerprints within ``distance`` (1 or 2) bits, though not every such pair.

    Groups of over ``group_limit`` fingerprints with one partition value are
    linked through common neighbours, see the module's text."""
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    sample = fps.orderBy(F.xxhash64("fp"), "fp").limit(sample_rows).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    plan = allocate(sample, fps.count(), distance)
    index = fps.select("fp", F.explode(_keys(F.col("fp"), plan, False)).alias("k"))
    probes = fps.select("fp", F.explode(_keys(F.col("fp"), plan, True)).alias("k"))
    crowded = index.groupBy("k").count().where(F.col("count") > group_limit).select("k")

    # a crowded value takes part in no join of pairs
    sparse = index.join(crowded, "k", "left_anti")
    x, y = sparse.select("k", F.col("fp").alias("a")), probes.select("k", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = x.join(y, "k").where((F.col("a") != F.col("b")) & close).select("a", "b")

    meeting = probes.join(crowded, "k", "left_semi").select("fp").distinct()
    flips = F.array(*[F.lit(_signed(1 << b)) for b in range(BITS)])
    if distance == 2:  # all within 1 bit of a value
        near = F.concat(F.array("fp"), F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f)))
        near = F.transform(near, lambda v: F.struct(F.lit(0).cast("long").alias("bit"), v.alias("value")))
    else:  # all that agree but for one bit
        near = F.transform(flips, lambda f: F.struct(f.alias("bit"), F.col("fp").bitwiseAND(F.bitwise_not(f)).alias("value")))
    meets = meeting.select("fp", F.explode(near).alias("k"))
    first = meets.groupBy("k").agg(F.min("fp").alias("a"), F.max("fp").alias("last")).where("a < last").select("k", "a")
    stars = meets.join(first, "k").where("a != fp").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(stars).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``), where
    ``root`` is the smallest node that links lead to.

    Rounds of large-star and small-star steps: each node hands its larger, then
    its smaller neighbours to the smallest one, until every node hangs directly
    on its root. The number of rounds grows with the logarithm of the nodes."""
    low, high = F.least("a", "b"), F.greatest("a", "b")
    e = stored(edges.where("a != b").select(low.alias("u"), high.alias("v")).distinct(), "edges")
    state = None
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("u"), "v").where("u != v").distinct()
        # every row of `large` points from a smaller to a larger node
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v")
        e = stored(small.select(F.col("m").alias("u"), "v").unionByName(
            small.where("u != m").select(F.col("m").alias("u"), F.col("u").alias("v"))).distinct(), "edges")
        now = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return e.select(F.col("v").alias("node"), F.col("u").alias("root"))
        state = now


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """One row per input row: ``key``, ``fp`` and ``component_id``, the smallest
    key among the texts that links of up to ``distance`` bits lead to (the row's
    own key if there are none).

    Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any others. Rows with equal keys are each returned; an empty
    table gives an empty result; other columns of the input are ignored.
    """
    docs = stored(fingerprints(df, key, text, shingle_words), "fingerprints")
    distinct = stored(docs.groupBy("fp").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = components(links(distinct.select("fp"), distance))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
    named = distinct.join(members.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "root").select("fp", "component_id")
    return docs.join(ids, "fp").select(key, "fp", "component_id")
