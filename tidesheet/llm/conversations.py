"""Repair the structure of conversations at the least cost.

A conversation should read: a system turn if any, then user and assistant in
turns, each complete and none said twice. Turns can be kept, given another role or
deleted, and empty turns can be inserted; every edit has a price. The cheapest
repair is found by depth-first branch and bound over the turns. Lower bounds of
what the remaining turns cost cut off prefixes that cannot beat the best repair
so far, and so does a table of the least cost at which each place was reached.

The search sees one letter a turn. Texts are not gathered: they pass by in order,
and the edits are applied to them one after another, so a conversation of any
length needs little memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidesheet.llm.columns import BLANKS, stored

KEEP, ROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
# What a turn is to the search: its role (s, u, a or another), in capitals if it
# is unfinished; x if it has to go.
KINDS = b"suaoSUAOx"
# Where a conversation can stand, and where the next role leads. It may end at 0 or 3.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
WANTED = (USER, USER, ASSISTANT, USER)  # where a turn of a fitting role leads
NEVER = 1 << 60


def moves(kind: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, state after it) for one turn, in the order of the letters."""
    out = [("D", DELETE, state)]
    if kind != ord("x"):
        role, extra = chr(kind).lower(), UNFINISHED * chr(kind).isupper()
        if state in NEXT[role]:
            out.append(("K", KEEP + extra, NEXT[role][state]))
        out.append(("R", ROLE + extra, WANTED[state]))
    return out


MOVES = {kind: [moves(kind, state) for state in range(4)] for kind in KINDS}


def least_costs(turns: bytes) -> array:
    """The least cost of the turns from each place on, in each state."""
    costs = array("q", [NEVER]) * (4 * len(turns) + 4)
    for i in range(len(turns), -1, -1):
        if i == len(turns):
            here = [0, NEVER, NEVER, 0]
        else:
            here = [min(c + costs[4 * i + 4 + to] for _, c, to in m) for m in MOVES[turns[i]]]
        for _ in range(2):  # at most two turns are inserted in one place
            here = [min(c, INSERT + here[WANTED[s]]) for s, c in enumerate(here)]
        costs[4 * i:4 * i + 4] = array("q", here)
    return costs


def cheapest_repair(turns: bytes) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair of ``turns`` (see ``KINDS``). Edits are
    D (delete), I (insert), K (keep) and R (change the role); among repairs of
    equal cost the one whose edits come first in the alphabet wins."""
    ahead = least_costs(turns)
    reached = array("q", [NEVER]) * len(ahead)
    best, edits = ahead[START] + 1, ""  # some repair costs less than this
    path: list[str] = []
    stack = [(0, 0, START, 0, "")]
    while stack:
        depth, i, state, cost, edit = stack.pop()
        at = 4 * i + state
        # letters are tried in order, so whoever comes later at the same cost has the later edits
        if cost >= reached[at] or cost + ahead[at] >= best:
            continue
        reached[at] = cost
        del path[depth:]
        path.append(edit)
        if i == len(turns) and state in (START, ASSISTANT):
            best, edits = cost, "".join(path)
            continue
        steps = [(i + 1, to, cost + c, e) for e, c, to in MOVES[turns[i]][state]] if i < len(turns) else []
        steps.append((i, WANTED[state], cost + INSERT, "I"))
        stack += [(depth + 1, *s) for s in sorted(steps, key=lambda s: s[3], reverse=True)]
    return best, edits


def by_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: StructType) -> DataFrame:
    """``work`` applied to the rows of each partition, which pass by one by one."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = iter(work(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))))
        while rows := list(islice(done, 1_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def _turns(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with what orders them: the number, then role and text."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(" "))
    d = df.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), blank(role).alias("role"), blank(text).alias("text"))
    return d.withColumn("said", F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))


IN_ORDER = (F.asc_nulls_first, "turn"), (F.asc, "role"), (F.asc, "said")


def _repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
    known: dict[bytes, tuple[int, str]] = {}  # many short conversations are alike
    for key, turns in groupby(rows, key=itemgetter(0)):
        kinds, faults = bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        first = last = before = None
        numbers = illegal = 0
        for _, turn, initial, fault in turns:
            faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            kinds += b"x" if fault in ("blank", "duplicate") else (initial.upper() if fault else initial).encode()
        found = known.get(bytes(kinds)) or cheapest_repair(bytes(kinds))
        if len(kinds) < 50 and len(known) < 10_000:
            known[bytes(kinds)] = found
        gaps = last - first + 1 - numbers if numbers else 0
        yield key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *found


def find_repairs(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per ``key``: ``gaps`` (turn numbers left out), turns that are
    ``blank``, ``duplicate`` (role and text were said before) or ``truncated`` (no
    ``.!?`` at the end; only the first fault of a turn counts), ``illegal``
    (neighbours whose roles may not follow each other), and the ``cost`` and the
    edits (``audit``) of the cheapest repair.

    Turns are taken by number, null first; turns of equal number by role and text.
    A null role or text counts as one space. Rows with a null key are one
    conversation, an empty table gives an empty result, and other columns are ignored.
    """
    d = _turns(df, key, turn, role, text)
    end = F.right(F.btrim("text", F.lit(BLANKS)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("key", "said").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("end") == "", "blank").when(again, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    initial = F.left("role", F.lit(1))
    d = (d.withColumn("end", end).drop("text").withColumn("fault", fault)
         .withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("o"))
         .repartition("key").sortWithinPartitions("key", *[by(c) for by, c in IN_ORDER]))
    schema = d.select("key").schema
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    found = by_rows(d.select("key", "turn", "initial", "fault"), _repairs, schema.add("audit", "string"))
    return found.withColumnRenamed("key", key)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns after the edits, which come before the turns of each key."""
    for key, turns in groupby(rows, key=itemgetter(0)):
        state, place = START, 0
        for edit in next(turns)[1]:
            _, _, role, text = next(turns) if edit != "I" else (None, None, None, "")
            if edit == "D":
                continue
            if edit == "K":
                state = NEXT[role[0]][state]
            else:
                state = WANTED[state]
                role = "user" if state == USER else "assistant"
            yield key, place, role, text
            place += 1


def repaired_turns(df: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The conversations after their ``repairs`` (see ``find_repairs``): ``key``,
    ``place`` (from 0), ``role`` and ``text``. One whose turns all go has no row."""
    none = F.lit(None).cast("string")
    turns = _turns(df, key, turn, role, text).withColumn("audit", none)
    edits = repairs.select(F.col(key).alias("key"), F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"),
                           none.alias("said"), "audit")
    d = (edits.unionByName(turns).repartition("key")
         .sortWithinPartitions("key", F.col("audit").isNull(), *[by(c) for by, c in IN_ORDER]).select("key", "audit", "role", "text"))
    schema = d.select("key").schema.add("place", "long").add("role", "string").add("text", "string")
    return by_rows(d, _edited, schema).withColumnRenamed("key", key)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, turns in groupby(rows, key=itemgetter(0)):
        digest, between = hashlib.sha256(), ""
        for _, role, text in turns:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield key, digest.hexdigest()


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines in order of ``place``."""
    d = turns.repartition(key).sortWithinPartitions(key, "place").select(key, "role", "text")
    return by_rows(d, _digests, d.select(key).schema.add("sha256", "string"))


def repair_conversations(df: DataFrame) -> DataFrame:
    """Every conversation's faults and cheapest repair, with the digest of the
    repaired text (of the empty text, if no turn is left)."""
    repairs = stored(find_repairs(df), "repairs")
    digests = conversation_digests(repaired_turns(df, repairs)).withColumnRenamed("conv_id", "key")
    sha = F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("key")), "left").select(repairs.columns + [sha])
