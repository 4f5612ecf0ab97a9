"""Conversation repair, source divergence and toxicity against brute force,
exact sums and held-out rows. All turns and texts are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

from tidesheet.llm.conversations import KINDS, cheapest_repair, find_repairs, repair_conversations, repaired_turns
from tidesheet.llm.divergence import source_divergence
from tidesheet.llm.toxicity import score_toxicity

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest_by_search(kinds):
    """Cheapest repair by trying edits in order of cost, then letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(kinds) and GOOD.fullmatch(roles):
            return cost, edits
        wanted = "a" if roles.endswith("u") else "u"
        if GOOD.fullmatch(roles) or GOOD.fullmatch(roles + "a") or roles == "s":
            heapq.heappush(heap, (cost + 3, edits + "I", i, roles + wanted))
            if i < len(kinds):
                kind, more = kinds[i].lower(), 3 * kinds[i].isupper()
                heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles))
                if kind != "x":
                    heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, roles + wanted))
                    if kind == wanted or kind == "s" and not roles:
                        heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles + kind))


def test_cheapest_repair_equals_full_search():
    rng = random.Random(5)
    for n in range(7):
        for _ in range(40):
            kinds = "".join(rng.choices(KINDS.decode(), k=n))
            assert cheapest_repair(kinds.encode()) == cheapest_by_search(kinds), kinds
    assert cheapest_repair(b"ua" * 50_000) == (0, "K" * 100_000)


def test_repair_of_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!"),
            (2, 0, "user", "Why?"), (2, 4, "user", "No end"), (2, 4, "user", "No end"), (2, 5, "assistant", " \n"),
            (3, None, None, None), (4, None, "", "Lost."), (None, 2, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, key int").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert found[1][:7] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2][:7] == (3, 1, 1, 1, 2, 14, "KRDD")
    assert found[3][:7] == (0, 1, 0, 0, 0, 4, "D") and found[4][5:7] == (4, "D") and found[None][5:7] == (3, "IK")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1][7] == sha("system:Be kind.\nuser:Hello?\nassistant:Yes!") and found[2][7] == sha("user:Why?\nassistant:No end")
    assert found[3][7] == sha("") and found[None][7] == sha("user:\nassistant:Alone.")
    left = repaired_turns(turns, find_repairs(turns)).where("conv_id = 2").orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in left] == [(0, "user", "Why?"), (1, "assistant", "No end")]
    assert repair_conversations(turns.limit(0)).count() == 0


def divergence_by_hand(docs, min_docs, top):
    uses, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
        uses[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang in seen:
        kept = [t for t in seen[lang] if seen[lang][t] >= min_docs]
        groups = {s: c for (g, s), c in uses.items() if g == lang}

        def shares(count):
            size = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // size for t in kept}

        share = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(whole[t] - share[s][t], t) for t in kept if groups[s][t] and share[s][t] > whole[t]]
            ranked = [("pair", r) for r in enumerate(sorted(pairs), 1)]
            ranked += [("term", r) for r in enumerate(sorted(terms, key=lambda x: (x[0], x[1].encode())), 1) if r[0] <= top]
            out |= {(lang, s, part, item, -value, rank) for part, (rank, (value, item)) in ranked}
    return out


def test_source_divergence(spark):
    rng = random.Random(3)
    terms = [f"{a}{b}" for a in "abcdefgéß" for b in "XyzÄ-"]
    docs = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(terms, k=rng.choice([0, 3, 40]))))
            for _ in range(300)] + [("en", "empty", None), ("xx", "only", "word"), ("en", "s1", "aX " * 50_000)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int").repartition(5)
    assert {tuple(r) for r in source_divergence(df, min_docs=8, top=6).collect()} == divergence_by_hand(docs, 8, 6)
    assert source_divergence(df.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    plain, rude = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], ["numbskull", "oafish", "dolt"]
    docs, labels = [], []
    for i in range(600):
        words, toxic = rng.choices(plain, k=60), i % 6 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(60), rng.choice(rude))
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic)))
    docs += [(600, None, ""), (601, "", ""), (602, "worda " * 100_000, ""), (602, "worda " * 100_000, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string, label string")
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(601, None)], "doc_id long, label int")
    scores = score_toxicity(df, known).collect()
    assert len(scores) == len(docs) and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.3) == (r.doc_id < 600 and r.doc_id % 6 == 0) for r in scores)
    assert {r.score for r in score_toxicity(df, known.where("label = 0")).collect()} == {0.0}
    assert score_toxicity(df.limit(0), known).count() == 0
