"""Find benchmark items in training texts, reworded ones included.

Texts are cut into overlapping passages somewhat longer than the items. TF-IDF
vectors of passages over the items' words are projected to a latent space by a
randomised singular value decomposition, and passages with a high cosine to an
item become candidates. (Passages that could not pass the last check for want of
an item's telling words are not compared with it.) A candidate is a leak if a longest common subsequence
covers most of the item's words in order and the item's telling words (its
answer, or else its rarest words) occur in the passage.

The benchmark is a stated set of queries: it is indexed in blocks of bounded
size that travel to the tasks, and every text is searched whole within its own
row. Word frequencies and the decomposition cover all texts. A word counts once
for each different neighbourhood in which texts use it first, so that a passage
copied many times, exactly or nearly, does not make its words look common. These
counts are estimated with mergeable sketches (HyperLogLog) of fixed size.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, compress, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesheet.llm.columns import stored

PUNCTUATION = string.punctuation.encode()
REGISTERS = 128  # of each word's sketch
BAND = 16  # words whose sketches are merged together


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split()


def common_length(masks: dict[int, int], full: int, ids: list[int]) -> int:
    """Length of the longest common subsequence of an item, given as the bit
    positions of each word, and ``ids``; one addition of big integers a word."""
    rows = full
    for i in ids:
        if m := masks.get(i):
            hit = rows & m
            rows = ((rows + hit) | (rows - hit)) & full
    return (full & ~rows).bit_count()


def spread(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def add_to_sketches(sketches: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each of ``values`` to the sketch in its row."""
    h = spread(values)
    zeros = 58 - np.frexp((h >> np.uint64(7)).astype(float))[1]  # leading zeros of 57 bits, and one
    np.maximum.at(sketches.reshape(-1), rows * REGISTERS + (h % np.uint64(REGISTERS)).astype(int), zeros.astype(np.uint8))


def different(sketches: np.ndarray) -> np.ndarray:
    """About how many different values each sketch has seen."""
    m, empty = REGISTERS, (sketches == 0).sum(1)
    many = 0.7213 / (1 + 1.079 / m) * m * m / np.exp2(-sketches.astype(float)).sum(1)
    return np.where((many <= 2.5 * m) & (empty > 0), m * np.log(m / np.maximum(empty, 1)), many)


class Index:
    """The items of one block: vocabulary, weights, latent vectors and masks."""

    def __init__(self, items: list[tuple], telling_share: float = 0.3):
        self.keys = [i[0] for i in items]
        split = [plain_words(i[1]) for i in items]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for ws in split for w in ws}), 1)}
        self.items = [[self.vocabulary[w] for w in ws] for ws in split]
        self.answers = [{self.vocabulary.get(w, 0) for w in plain_words(i[2])} for i in items]
        self.telling_share = telling_share

    def read(self, sketches: np.ndarray, text: str | None) -> np.ndarray:
        """The text's words by number, 0 for those that no item has. Adds the text
        to sketch 0, and to the sketch of each known word the characters on both
        sides of its first place in the text."""
        w = plain_words(text)
        ids = np.fromiter(map(self.vocabulary.get, w, repeat(0)), np.int64, len(w))
        place, here = np.zeros(len(sketches), np.int64), np.arange(len(w))
        place[ids[::-1]] = here[::-1]
        at = np.flatnonzero((place[ids] == here) & (ids > 0))
        line = b" " * 8 + b" ".join(w) + b" " * 8
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)[7:]
        eight = np.ndarray(len(line) - 7, "<u8", line, strides=(1,))  # the eight bytes from each place on
        around = eight[blanks[at] - 7] ^ spread(eight[blanks[at + 1]])
        add_to_sketches(sketches, np.r_[0, ids[at]], np.r_[np.uint64(crc32(line) << 32 | len(w)), around])
        return ids.astype(np.int32)

    def weigh(self, documents: float, seen: np.ndarray) -> None:
        """Inverse document frequencies. Even the most common words keep some
        weight, as an item may consist of them."""
        self.idf = (np.log(np.maximum((1 + documents) / (1 + seen), 1)) + 0.1).astype(np.float32)
        self.idf[0] = 0
        for n, ids in enumerate(self.items):
            rare = sorted(set(ids), key=lambda i: (seen[i], i))
            self.answers[n] = self.answers[n] - {0} or set(rare[:max(1, round(self.telling_share * len(rare)))])
        self.asking: dict[int, list[int]] = {}  # telling word -> items
        for n, answer in enumerate(self.answers):
            for i in answer:
                self.asking.setdefault(i, []).append(n)
        self.telling = np.zeros(len(seen), bool)
        self.telling[list(self.asking)] = True

    def gram_times(self, texts: list[np.ndarray], m: np.ndarray, passage: int = 64, at_once: int = 256) -> np.ndarray:
        """A'A m, for A the TF-IDF rows of the passages of ``texts``."""
        out, m = np.zeros(m.shape), m.astype(np.float32)
        ids = np.concatenate([np.zeros(0, int), *texts])
        sizes = np.array([len(t) for t in texts], int)
        row = np.cumsum((np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) % passage == 0) - 1
        known = self.idf[ids] > 0
        ids, row = ids[known], row[known]
        column = np.zeros(len(m), int)
        for first in range(0, row[-1] + 1 if len(row) else 0, at_once):
            i, j = np.searchsorted(row, [first, first + at_once])
            words = np.flatnonzero(np.bincount(ids[i:j], minlength=len(m)))
            column[words] = np.arange(len(words))
            cells = (row[i:j] - first) * len(words) + column[ids[i:j]]
            a = np.bincount(cells, minlength=at_once * len(words)).reshape(at_once, len(words))
            a = a.astype(np.float32) * self.idf[words]
            out[words] += a.T @ (a @ m[words])
        return out

    def project(self, basis: np.ndarray) -> None:
        """Latent vectors of words and items; items of similar length share
        passages of a fitting length."""
        self.words = (self.idf[:, None] * basis).astype(np.float32)
        self.latent = np.array([self.words[ids].sum(0) for ids in self.items])
        self.latent /= np.linalg.norm(self.latent, axis=1, keepdims=True) + 1e-9
        sizes = [len(ids) for ids in self.items]
        longest = {size.bit_length(): size for size in sorted(sizes)}
        self.blocks = [-(-longest[size.bit_length()] // 2) for size in sizes]
        self.masks = []
        for ids in self.items:
            masks: dict[int, int] = {}
            for bit, i in enumerate(ids):
                masks[i] = masks.get(i, 0) | 1 << bit
            self.masks.append(masks)

    def candidates(self, ids: np.ndarray, cosine: float, answered: float) -> Iterator[tuple[int, int, int]]:
        """(item, first word, last word) of the passages near an item, among
        those that may hold enough of its telling words."""
        told = np.flatnonzero(self.telling[ids])
        which = ids[told]
        found = Counter(chain.from_iterable(map(self.asking.get, set(which.tolist()))))
        for n in (found if answered > 0 else range(len(self.items))) if len(told) else ():
            need, block = answered * len(self.answers[n]), self.blocks[n]
            if found[n] < need:
                continue
            own = told[np.isin(which, list(self.answers[n]))]
            count = np.bincount(own // block, minlength=-(-len(ids) // block) + 2)
            for i in (np.flatnonzero(count[:-2] + count[1:-1] + count[2:] >= need) * block).tolist():
                passage = self.words[ids[i:i + 3 * block]].sum(0)
                if passage @ self.latent[n] >= cosine * np.linalg.norm(passage) + 1e-6:
                    yield n, i, i + 3 * block

    def leaks(self, ids: np.ndarray, cosine: float, covered: float, answered: float) -> dict[int, tuple]:
        """item -> (share of its words in order, share of its telling words,
        first word of the passage), for the best passage of each item."""
        out: dict[int, tuple] = {}
        for n, i, j in self.candidates(ids, cosine, answered):
            passage = ids[i:j].tolist()
            told = len(self.answers[n].intersection(passage)) / len(self.answers[n])
            if told < answered:  # spares the longer check
                continue
            size = len(self.items[n])
            share = common_length(self.masks[n], (1 << size) - 1, passage) / size
            if share >= covered:
                out[n] = max(out.get(n, (0.0, 0.0, 0)), (share, told, -i))
        return out


def _fit(index: Index, docs: DataFrame, rank: int, seed: int) -> DataFrame:
    """Weighs the words and finds the latent space. Returns the texts that share a
    word with an item, as ``key`` and ``ids``: each text is split into words once."""
    size = len(index.vocabulary) + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketches = np.zeros((size, REGISTERS), np.uint8)
        for b in batches:
            ids = [index.read(sketches, t) for t in b["text"]]
            known = [i.any() for i in ids]
            yield pd.DataFrame({"key": b["key"][known], "ids": [i.tobytes() for i in compress(ids, known)], "band": -1, "sketches": None})
        bands = [(None, None, i // BAND, sketches[i:i + BAND].tobytes()) for i in range(0, size, BAND) if sketches[i:i + BAND].any()]
        yield pd.DataFrame(bands, columns=["key", "ids", "band", "sketches"])

    def merged(band: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.maximum, (np.frombuffer(x, np.uint8) for x in band["sketches"]))
        seen = different(total.reshape(-1, REGISTERS))
        return pd.DataFrame({"word": band["band"].iloc[0] * BAND + np.arange(len(seen)), "seen": seen})

    kind = docs.schema["key"].dataType.simpleString()
    both = stored(docs.mapInPandas(read, f"key {kind}, ids binary, band int, sketches binary"), "numbered-words")
    found = (both.where("band >= 0").select("band", "sketches").groupBy("band")
             .applyInPandas(merged, "word int, seen double").toPandas())
    texts = both.where("band < 0").select("key", "ids")
    count = np.zeros(size)
    count[found["word"].to_numpy(int)] = found["seen"].to_numpy(float)
    index.weigh(count[0], np.r_[0, count[1:]])

    def times(m: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out = np.zeros(m.shape)
            for b in batches:
                for i in range(0, len(b), 1000):
                    out += index.gram_times([np.frombuffer(t, np.int32) for t in b["ids"][i:i + 1000]], m)
            bands = [(i // BAND, out[i:i + BAND].tobytes()) for i in range(0, size, BAND) if out[i:i + BAND].any()]
            yield pd.DataFrame(bands, columns=["band", "rows"])

        def added(band: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"band": band["band"][:1], "rows": [sum(np.frombuffer(x) for x in band["rows"]).tobytes()]})

        out = index.gram_times([np.array(i) for i in index.items], m)
        found = texts.select("ids").mapInPandas(part, "band int, rows binary").groupBy("band").applyInPandas(added, "band int, rows binary")
        for band, rows in found.toLocalIterator():
            out[band * BAND:(band + 1) * BAND] += np.frombuffer(rows).reshape(-1, m.shape[1])
        return out

    rank = min(rank, size - 1)
    q, _ = np.linalg.qr(times(np.random.default_rng(seed).standard_normal((size, min(rank + 8, size)))))
    energy, turn = np.linalg.eigh(q.T @ times(q))
    index.project(q @ turn[:, np.argsort(-energy)[:rank]])
    return texts


def find_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", answer: str | None = None, cosine: float = 0.2, covered: float = 0.7,
               answered: float = 0.5, rank: int = 128, block_items: int = 2000, seed: int = 42) -> DataFrame:
    """One row per text and benchmark item that it holds: ``key``, ``item_key``,
    ``covered`` (share of the item's words found in order), ``answered`` (share
    of its telling words found) and ``at_word`` (where the passage begins).

    Null and empty texts and items match nothing; equal items are each reported;
    repeated rows give repeated results; an empty table on either side gives an
    empty result; other columns are ignored. ``answer`` names a column of the
    benchmark whose words must be found; without it, or where it is null, the
    rarest words of the item take its place.
    """
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = f"{key} {df.schema[key].dataType.simpleString()}, {item_key} {benchmark.schema[item_key].dataType.simpleString()}"
    schema = f"{kinds}, covered double, answered double, at_word long"
    items = benchmark.select(item_key, item_text, F.col(answer).cast("string") if answer else F.lit(None).cast("string"))
    parts = []
    for block in batched((tuple(r) for r in items.toLocalIterator()), block_items):
        index = Index([i for i in block if plain_words(i[1])])
        if not index.items:
            continue
        texts = _fit(index, docs, rank, seed)

        def search(batches: Iterator[pd.DataFrame], index: Index = index) -> Iterator[pd.DataFrame]:
            for b in batches:
                rows = [(k, index.keys[n], share, told, -i) for k, ids in zip(b["key"], b["ids"])
                        for n, (share, told, i) in index.leaks(np.frombuffer(ids, np.int32), cosine, covered, answered).items()]
                yield pd.DataFrame(rows, columns=[key, item_key, "covered", "answered", "at_word"])

        parts.append(texts.mapInPandas(search, schema))
    return reduce(DataFrame.unionByName, parts) if parts else df.sparkSession.createDataFrame([], schema)
