"""Mix sources to target weights, in fixed-length blocks of words.

The texts of a source, in an order that a hash of their keys decides, are cut into
blocks of a fixed number of words. Each output shard draws how many of its blocks
come from each source; the draws are multinomial, within what each source still has
to give. The k-th block that a source gives is looked up through a pseudorandom
permutation of its block numbers; after all blocks were used once, the next pass
follows another permutation. The short block at the end of a source comes last in
each pass, and the last block that a source gives is cut to the words still wanted,
so every source meets its target to the word. Blocks and texts meet in a join on
source and block number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidesheet.llm.columns import BLANKS, let, ranges_for, spaced_words, stored, words

CHUNK = 10_000


def targets(sizes: dict[str | None, int], weight: Callable[[int], float], most: float = 3.0) -> dict[str | None, float]:
    """Words wanted of each source. Sources in code-point order (null last) have
    ``weight(0)``, ``weight(1)``, ... and share the sum of all sizes; none gets
    more than ``most`` times its size, and what is above is shared again by
    weight among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: weight(i) for i, s in enumerate(order)}
    out, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > most * sizes[s]}
        if not full:
            return out | {s: weights[s] * unit for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def permuted(i: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 for each ``seed``, at ``i``: a
    four-round Feistel network on the next even number of bits, applied again
    while it leads out of the range."""
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = i.astype(np.uint64), np.arange(len(i))
    n, seed = n.astype(np.uint64), seed.astype(np.uint64)
    while len(todo):
        x, h, m, s = out[todo], half[todo], low[todo], seed[todo]
        a, b = x >> h, x & m
        for k in range(4):
            f = (b + s + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            a, b = b, a ^ ((f >> np.uint64(32)) & m)
        out[todo] = (a << h) | b
        todo = todo[out[todo] >= n[todo]]
    return out.astype(np.int64)


def draw(rng: np.random.Generator, left: np.ndarray, size: int) -> np.ndarray:
    """How many of ``size`` blocks come from each source: a multinomial draw by what
    is left of each, drawn again for those that a source no longer has."""
    drawn = np.zeros_like(left)
    while short := size - int(drawn.sum()):
        room = left - drawn
        drawn += np.minimum(rng.multinomial(short, room / room.sum()), room)
    return drawn


def mix(df: DataFrame, weight: Callable[[int], float] = lambda i: 1 + i % 3, most: int = 3, key: str = "doc_id",
        source: str = "source", text: str = "text", block_words: int = 128, shards: int = 24, seed: int = 42,
        rows_per_range: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """(texts, pieces). ``texts`` has a row per input row: ``key``, ``source``,
    ``size`` (words), ``source_size`` and ``target`` of its source, and
    ``taken``, the words of it in the mixture, repeats counted. ``pieces`` lists
    the mixture: ``shard``, ``pass`` (0 to ``most`` - 1), ``source``, ``block``,
    ``key``, and ``from_word`` and ``n_words`` of the piece of text.

    No text is taken more than ``most`` times. Null, empty and blank texts have
    size 0 and are never taken; a null source is a source of its own; the
    choice depends only on keys, sizes and ``seed``, not on partitions. ``key`` should be unique:
    rows that share a key and a source share their ``taken``, too. The table of
    sources is held by the driver.
    """
    sized = stored(df.select(key, source, F.size(words(F.col(text))).cast("long").alias("size")), "sizes")
    sizes = {r[0]: r[1] for r in sized.groupBy(source).agg(F.sum("size")).collect()}
    wanted = targets(sizes, weight, most)

    # where each text starts among the words of its source, in the order of their hashes;
    # the leading bits cut that order into ranges
    n = ranges_for(df, sized.count(), rows_per_range)
    d = sized.select("*", F.xxhash64(F.lit(seed), key).alias("_hash"),
                     F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("_source")).withColumn(
        "_range", F.expr(f"shiftrightunsigned(_hash, 32) * {n}L div {1 << 32}L"))
    sums = d.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_source", "_range", F.coalesce(F.sum("_words").over(
        before(Window.partitionBy("_source").orderBy("_range"))), F.lit(0)).alias("_before"))
    in_range = Window.partitionBy("_source", "_range").orderBy(F.expr("shiftrightunsigned(_hash, 1)"), "_hash", key, "size")
    own = F.coalesce(F.sum("size").over(before(in_range)), F.lit(0))
    placed = d.join(sums, ["_source", "_range"]).withColumn("_start", F.col("_before") + own).where("size > 0")
    L = block_words
    parts = placed.withColumn("block", F.explode(F.expr(f"sequence(_start div {L}, (_start + size - 1) div {L})")))
    parts = parts.withColumn("from_word", F.greatest(F.lit(0), F.col("block") * L - F.col("_start"))).withColumn(
        "n_words", F.least("size", (F.col("block") + 1) * L - F.col("_start")) - F.col("from_word"))

    slots = _slots(df, sizes, wanted, most, L, shards, seed)
    inside = F.col("_start") + F.col("from_word") - F.col("block") * L
    # the slots come from a few rows and look small to Spark, which would send them all to every task
    pieces = (parts.join(slots.hint("merge"), ["_source", "block"]).withColumn("n_words", F.least("n_words", F.col("_upto") - inside))
              .where("n_words > 0").select("shard", "pass", source, "block", key, "from_word", "n_words"))
    taken = pieces.groupBy(key, F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("_source")).agg(F.sum("n_words").alias("taken"))

    spark = df.sparkSession
    about = spark.createDataFrame([("" if s is None else f"={s}", sizes[s], float(wanted[s])) for s in sizes],
                                  "_source string, source_size long, target double")
    texts = (d.join(about, "_source").join(taken, [key, "_source"], "left")
             .select(key, source, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
    return texts, pieces


def _slots(df: DataFrame, sizes: dict, wanted: dict, most: int, block_words: int, shards: int, seed: int) -> DataFrame:
    """(``_source``, ``block``, ``pass``, ``shard``, ``_upto``) for every block
    drawn; its first ``_upto`` words are taken."""
    names = sorted((s for s in sizes if sizes[s]), key=lambda s: (s is None, s or ""))
    blocks = np.array([-(-sizes[s] // block_words) for s in names], np.int64)
    words_left = [min(most * sizes[s], round(wanted[s])) for s in names]
    passes = [w // sizes[s] for s, w in zip(names, words_left)]
    rest = [w % sizes[s] for s, w in zip(names, words_left)]
    left = np.array([p * b - (-r // block_words) for p, b, r in zip(passes, blocks, rest)], np.int64)
    ends = [(int(n) - 1, r % block_words or block_words) if r else (-1, 0) for n, r in zip(left, rest)]
    rng, total, used, cells = np.random.default_rng(seed), int(left.sum()), np.zeros(len(names), np.int64), []
    for shard in range(shards):
        drawn = draw(rng, left, total * (shard + 1) // shards - total * shard // shards)
        cells += [("" if s is None else f"={s}", i, shard, int(used[i]), int(drawn[i]), int(blocks[i]), sizes[s] // block_words, *ends[i])
                  for i, s in enumerate(names) if drawn[i]]
        left, used = left - drawn, used + drawn

    @F.pandas_udf("long")
    def permute(i: pd.Series, n: pd.Series, salt: pd.Series) -> pd.Series:
        i, n, whole = i.to_numpy(copy=True), n.to_numpy(), (i < n).to_numpy()  # the short block keeps its place
        i[whole] = permuted(i[whole], n[whole], salt.to_numpy()[whole])
        return pd.Series(i)

    d = df.sparkSession.createDataFrame(cells, "_source string, _id long, shard int, first long, n long, blocks long, whole long, "
                                               "last long, last_words long")
    d = d.withColumn("_from", F.explode(F.expr(f"sequence(first, first + n - 1, {CHUNK}L)")))
    d = d.repartition("_source", "_from").withColumn(
        "_slot", F.explode(F.expr(f"sequence(_from, least(_from + {CHUNK - 1}L, first + n - 1))")))
    d = d.withColumn("pass", F.expr("cast(_slot div blocks as int)"))
    salt = F.lit(seed) * 1_000_003 + F.col("_id") * 101 + F.col("pass")
    upto = F.when(F.col("_slot") == F.col("last"), F.col("last_words")).otherwise(block_words)
    return d.select("_source", permute(F.col("_slot") % F.col("blocks"), "whole", salt).alias("block"), "pass", "shard", upto.alias("_upto"))


def mixed_texts(df: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``df`` that make up the mixture, with all their columns. Each pass
    over a source gives a row once if it takes the whole text, and else one row for
    each unbroken stretch that it takes, cut from the text as it stands.

    ``options`` go to ``mix``. ``key`` must be unique. Null, empty and blank texts
    are never taken; an empty table stays empty.
    """
    texts, pieces = mix(df, key=key, text=text, **options)
    piece = F.struct("from_word", (F.col("from_word") + F.col("n_words")).alias("to_word"))
    taken = pieces.groupBy(F.col(key).alias("_key"), "pass").agg(
        F.sum("n_words").alias("_taken"), F.sort_array(F.collect_list(piece)).alias("_pieces"))
    taken = taken.join(texts.select(F.col(key).alias("_key"), F.col("size").alias("_size")), "_key")
    near = lambda i: F.get("_pieces", i)
    first = F.filter("_pieces", lambda p, i: F.coalesce(near(i - 1)["to_word"] != p["from_word"], F.lit(True)))
    last = F.filter("_pieces", lambda p, i: F.coalesce(near(i + 1)["from_word"] != p["to_word"], F.lit(True)))
    stretches = F.zip_with(first, last, lambda a, b: F.struct(a["from_word"].cast("int").alias("at"), (b["to_word"] - a["from_word"]).cast("int").alias("n")))
    taken = taken.select("_key", (F.col("_taken") == F.col("_size")).alias("_whole"), stretches.alias("_stretches"))
    # the row's own columns stay in a struct, so none of them can clash
    rows = df.select(F.col(key).alias("_key"), F.struct(*df.columns).alias("_row")).join(taken, "_key")
    own = F.col("_row")[text]
    cut = let(spaced_words(own), lambda w: F.transform(
        "_stretches", lambda s: F.btrim(F.array_join(F.slice(w, s["at"] + 1, s["n"]), ""), F.lit(BLANKS))))
    rows = rows.select("_row", F.explode(F.when(F.col("_whole"), F.array(own)).otherwise(cut)).alias("_text"))
    return rows.select(*[F.col("_text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in df.columns])
