"""How far the sources of a language differ in the words they use.

Each group of documents (language and source) has a smoothed share for every
common term of its language. Two groups differ by the sum of the absolute
differences of their shares. The terms are split into blocks. In a block, every
group's counts form a segment tree, and equal subtrees are one node, so a walk
through two trees at once prices each pair of nodes once, however often it occurs:
most terms are rare in most sources, and their counts repeat. Spark adds up the blocks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesheet.llm.columns import stored

# Terms are runs of letters A-Z and of anything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000  # shares are whole billionths
SMOOTHING = 5
TERMS_PER_BLOCK = 4096
TERMS_IN_MEMORY = 300_000


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term by group, added up as far as memory goes.
    The empty term stands for the group itself."""
    found = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in found.items():
            terms = [b"", *uses]
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([uses[t] for t in terms], pa.int64()), pa.array([docs[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = TERM.findall(text.lower())
            uses, docs = found[lang, source]
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in found.values()) > TERMS_IN_MEMORY:
            yield from rows()
    yield from rows()


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` uses of each ``term`` and the number of ``docs`` with it, by language and source."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    d = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text"))
    parts = d.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class Trees:
    """Segment trees over counts. Equal subtrees, of one tree or several, are one
    node: a leaf is (count,), another node (left, right)."""

    def __init__(self) -> None:
        self.ids: dict[tuple, int] = {}
        self.nodes: list[tuple] = []

    def node(self, *parts: int) -> int:
        at = self.ids.setdefault(parts, len(self.nodes))
        if at == len(self.nodes):
            self.nodes.append(parts)
        return at

    def tree(self, counts: list[int]) -> int:
        level = [self.node(c) for c in counts]
        while len(level) > 1:
            odd = level[len(level) & ~1:]
            level = [self.node(a, b) for a, b in zip(level[::2], level[1::2])] + odd
        return level[0]

    def distance(self, a: int, b: int, size_a: int, size_b: int) -> int:
        """Sum of the absolute differences of the shares under two trees of one shape."""
        known: dict[tuple[int, int], int] = {}

        def price(a: int, b: int) -> int:
            if (a, b) not in known:
                x, y = self.nodes[a], self.nodes[b]
                known[a, b] = (price(x[0], y[0]) + price(x[1], y[1]) if len(x) == 2 else
                               abs(SCALE * (x[0] + SMOOTHING) // size_a - SCALE * (y[0] + SMOOTHING) // size_b))
            return known[a, b]

        return price(a, b)


def _distances(block: pa.Table) -> pa.Table:
    """Distances of all sources of a language over one block of terms."""
    sizes, counts, places = {}, defaultdict(dict), {}
    for source, term, n in zip(*(block[c].to_pylist() for c in ("source", "term", "n"))):
        if term:
            counts[source][places.setdefault(term, len(places))] = n
        else:
            sizes[source] = n
    trees, sources = Trees(), sorted(sizes)
    roots = {s: trees.tree([counts[s].get(i, 0) for i in range(len(places))]) for s in sources} if places else {}
    out = []
    for i, a in enumerate(sources):
        for b in sources[:i]:
            d = trees.distance(roots[a], roots[b], sizes[a], sizes[b]) if places else 0
            out += [(a, b, d), (b, a, d)]
    a, b, d = zip(*out) if out else ((), (), ())
    lang = block["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array(a, pa.string()),
                     "item": pa.array(b, pa.string()), "value": pa.array(d, pa.int64())})


def _share(n: str, size: str) -> Column:
    return F.expr(f"1 + ({SCALE} * (cast({n} as decimal(20, 0)) + {SMOOTHING})) div {size}")


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How each source differs from the others of its language (``part`` 'pair',
    ``item`` the other source) and the ``top`` terms that it uses more than the
    language as a whole (``part`` 'term'), with the difference in billionths as
    ``value`` and its ``rank``.

    Terms found in fewer than ``min_docs`` documents of a language don't count. A
    null text, language or source is an empty one; repeated rows count each time;
    a source without terms has the smoothed shares; an empty table gives an empty
    result, and other columns are ignored.
    """
    counts = stored(count_terms(docs), "term-counts")
    common = stored(counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
                    .where(F.col("docs") >= min_docs).drop("docs"), "common-terms")
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("total") + SMOOTHING * F.count("*")).alias("lang_size"))
    used = stored(counts.drop("docs").join(common, ["lang", "term"]), "common-counts")
    size = F.coalesce("uses", F.lit(0)) + SMOOTHING * F.coalesce("terms", F.lit(0))
    groups = (counts.where("term = ''").select("lang", "source").join(langs, "lang", "left")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("uses")), ["lang", "source"], "left")
              .select("lang", "source", size.cast("long").alias("size"), "lang_size"))
    groups = stored(groups, "source-sizes")

    blocks = common.count() // TERMS_PER_BLOCK + 1
    everywhere = groups.select("lang", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "source",
                               F.lit("").alias("term"), F.col("size").alias("n"))
    leaves = used.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("long").alias("block"), "source", "term", "n")
    pairs = (leaves.unionByName(everywhere).groupBy("lang", "block")
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    more = (used.where("n > 0").join(groups, ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), (_share("n", "size") - _share("total", "lang_size")).alias("value"))
            .where("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    order = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", F.lit("pair").alias("part"), rank).select(order)
            .unionByName(more.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top).select(order)))
