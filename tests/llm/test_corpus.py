"""Corpus operators against brute-force versions on small rows, with null,
empty, repeated and very long texts, empty tables and extra columns."""

import re
from collections import Counter, defaultdict
from math import isclose

import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, mix_to_weights
from tidesheet.llm.decontaminate import find_leaks
from tidesheet.llm.language_id import identify_languages
from tidesheet.llm.licenses import SENTENCES, normalised, scan_licenses
from tidesheet.llm.mixing import mix, targets
from tidesheet.llm.quality_model import score_quality
from tidesheet.llm.quality_rules import RULES, judge_texts
from tidesheet.llm.sharding import interleave
from tidesheet.llm.simhash import near_duplicates
from tidesheet.llm.url_rules import judge_urls

BLANK = re.compile(r"[\x20\x09-\x0D]+")
# made-up prose for the tests
PLAIN = ("the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions beneath a pale moon and "
         "nobody in the village notices how the river bends towards old mills where grain was once ground by hand")
DIGITS = str.maketrans("0123456789", "abcdefghij")
TEXTS = [None, "", " \n\t ", "one", "Two words", PLAIN, PLAIN.upper(), PLAIN + "\n" + PLAIN, PLAIN + " extra", PLAIN,
         "a b c a b c a b c", "Ünïcode stays one\x0bword\x0cbreak", "x y\nx y\n\nx y\nz ## $$ <b>", "word " * 30_000,
         " ".join(f"w{i}".translate(DIGITS) for i in range(30_000))]
DOCS = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, lang string, source string, shard string, score int"


def split(text):
    return [w for w in BLANK.split(text or "") if w]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_counts(docs, none):
    assert judge_texts(none).count() == 0
    for r in judge_texts(docs).collect():
        text, w = TEXTS[r.doc_id] or "", split(TEXTS[r.doc_id])
        windows = defaultdict(list)
        for i in range(len(w) - 2):
            windows[tuple(w[i:i + 3])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.kept and r.base_failed)


def test_order_of_rules_changes_nothing(docs):
    kept = {r.doc_id: r.kept for r in judge_texts(docs).collect()}
    assert kept == {r.doc_id: r.kept for r in judge_texts(docs, RULES[::-1]).collect()}
    assert kept[7] is False and kept[14] is True  # a repeated text; a long clean one


def slow_fingerprint(text):
    w = split("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), seed=42) for i in range(max(len(w) - 2, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def slow_components(fps, distance):
    root = {k: k for k in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(docs, none):
    assert near_duplicates(none).count() == 0
    fps = {i: slow_fingerprint(t) for i, t in enumerate(TEXTS)}
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.fp % 2**64 for r in found} == fps
    assert {r.doc_id: r.component_id for r in found} == slow_components(fps, 2)


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("group_limit", [2, 64])
def test_links_connect_all_close_fingerprints(spark, distance, group_limit):
    import random

    from tidesheet.llm.simhash import components, links
    rng, fps = random.Random(3), set()
    while len(fps) < 90:  # chains of fingerprints that differ in a few bits
        x = rng.getrandbits(63)
        for _ in range(9):
            fps.add(x)
            x ^= sum({1 << rng.randrange(63) for _ in range(rng.choice([1, 2, 3]))})
    df = spark.createDataFrame([(x,) for x in fps], "fp long")
    got = {r.node: r.root for r in components(links(df, distance, group_limit)).collect()}
    want = slow_components({x: x for x in fps}, distance)
    assert {x: got.get(x, x) for x in fps} == want


def test_url_rules(spark):
    urls = [None, "no scheme", "http://", "http://A.Example.ORG/es/1?x=/en/1", "https://example.org/en/12", "https://badexample.org/en/12",
            "https://x.com/fr/", "https://x.com/de", "https://x.com/de/a#b", "ftp://org", "http://org/", "http://a.b.org#/x", "https://x.com/fr/a/b"]
    urls += ["https://hot.example.org/en/1"] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block"), ("x.com", "/fr/a", "block")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: r for r in judge_urls(pages, table, default="none", rows_per_range=20).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits, default=(0, None, "none"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *want[1:])
    assert judge_urls(pages.limit(0), table).count() == 0
    assert judge_urls(pages, table.limit(0)).where("rule is not null").count() == 0


def test_mixture_meets_its_targets(spark, none):
    assert targets({"a": 10, "b": 100, None: 100}, lambda i: [100, 1, 1][i]) == {"a": 30, "b": 90, None: 90}
    rows = [(i, "w " * (i % 97), f"s{i % 4}" if i % 4 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    texts, pieces = mix(df, weight=lambda i: [1, 1, 5, 1][i], block_words=32)
    got = texts.collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mix(df.repartition(5), weight=lambda i: [1, 1, 5, 1][i], block_words=32)[0]
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again.collect()}
    assert pieces.agg(F.sum("n_words")).first()[0] == sum(taken.values())
    assert mix(none)[0].count() == mix(none)[1].count() == 0


def test_drawn_blocks_are_not_broadcast(spark):
    """Their number grows with the words, so no process may have to hold them all."""
    df = spark.createDataFrame([(i, "w " * 300, f"s{i % 3}") for i in range(60)], "doc_id long, text string, source string")
    pieces = mix(df)[1]
    assert pieces.count() > 60
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[_source#\d+, block#", plan) and not re.search(r"BroadcastHashJoin \[_source#\d+, block#", plan)


def test_small_sources_and_other_partitions(spark):
    """Sources far below a block meet their targets, and no setting changes the choice."""
    rows = [(i, "w " * 10, f"s{i % 3}") for i in range(15)] + [(i, "w " * (i % 900), "t") for i in range(100, 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    small = mix(df.where("source < 't'"), weight=lambda i: i + 1)[0]
    totals = small.groupBy("source").agg(F.sum("taken"), F.min("target")).collect()
    assert {r[0]: r[1:] for r in totals} == {"s0": (25, 25.0), "s1": (50, 50.0), "s2": (75, 75.0)}
    chosen = []
    for n in ("8", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        chosen.append({(r.doc_id, r.taken) for r in mix(df)[0].collect()})
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert chosen[0] == chosen[1]


def test_stages_on_odd_rows(spark, tmp_path):
    """Every stage takes null, empty and repeated rows, clashing columns and an empty table."""
    spark.createDataFrame([(1, "entirely other words about copper kettles singing at dawn")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, t, "en", None if i % 2 else "s", len(t or ""), 1, "x", 2) for i, t in enumerate([None, "", PLAIN, PLAIN + " " + PLAIN[::-1]])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, pass int, _size string, `_row` int"
    docs = spark.createDataFrame(rows + rows, schema)
    got = {name: stage(spark, docs, str(tmp_path)) for name, stage in STAGES[:3] + STAGES[4:]}
    got["mixing"] = mix_to_weights(spark, docs.distinct(), "")
    assert all(df.columns[:8] == docs.columns for df in got.values())
    assert sorted(r.doc_id for r in got["near duplicates"].collect()) == [0, 2, 3]
    assert got["sharding"].count() == got["benchmark decontamination"].count() == 8
    assert {r.doc_id for r in got["mixing"].collect()} == {2, 3}
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name


def test_mixture_cuts_unbroken_stretches(spark):
    """No row joins distant places of a document, and line breaks stay."""
    texts = {i: "".join(f"d{i}w{k}" + ("\n" if k % 9 == 0 else "  " if k % 5 == 0 else " ") for k in range(200 + 2000 * (i % 4 == 0)))
             for i in range(60)}
    rows = [(i, t, f"s{i % 3}", len(t)) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = mix_to_weights(spark, df, "").collect()
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in got)
    assert any(r.text != texts[r.doc_id] for r in got) and any(r.text == texts[r.doc_id] for r in got)
    taken = Counter()
    for r in got:
        taken[r.doc_id] += len(split(r.text))
    assert taken == Counter({r.doc_id: r.taken for r in mix(df)[0].collect() if r.taken})


def test_shards_hold_the_mixture(spark, none):
    rows = [(i, None if i % 10 == 0 else "hot" if i % 3 else f"s{i % 4}") for i in range(5000)]
    df = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("clash"))
    got = interleave(df, 24, rows_per_range=100).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert sorted(r.doc_id for r in got) == list(range(5000)) and len(shards) == 24
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    whole = Counter(s for _, s in rows)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        own = Counter(r.source for r in members)
        assert all(abs(own[s] - n / 24) <= 2 for s, n in whole.items())
    assert {tuple(r) for r in got} == {tuple(r) for r in interleave(df.repartition(7), 24, rows_per_range=100).collect()}
    assert interleave(none, 24).count() == 0


def test_licenses(spark, none):
    texts = [None, "", "Nothing here.", "Intro. Released under the MIT License. More.", "all RIGHTS reserved\nand so on",
             '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except\n'
             "# in compliance with the License.\nLicensed under CC BY-NC 4.0."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", F.lit("clash"))
    got = {r.doc_id: r.licenses for r in scan_licenses(df).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["all-rights-reserved"], 5: ["Apache-2.0", "CC-BY-NC-4.0"]}
    assert scan_licenses(none).count() == 0


def test_license_families(spark):
    """Usual notices of the common licences, each with its version."""
    gnu = ("This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.")
    notices = {
        "This file is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "# SPDX-License-Identifier: ISC": "ISC",
        "License: BSD 3-Clause": "BSD-3-Clause",
        "Distributed under the Simplified BSD license.": "BSD-2-Clause",
        "Licensed under GPLv2.": "GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
        "Released under the GNU General Public License, version 2 or later.": "GPL-2.0-or-later",
        gnu.format("program", "", "2"): "GPL-2.0-or-later",
        gnu.format("program", "", "3").replace(";", ":", 1).replace("; either", ", either"): "GPL-3.0-or-later",
        gnu.format("library", "Lesser ", "2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero ", "3"): "AGPL-3.0-or-later",
        "Licensed under the GNU LGPL v3.": "LGPL-3.0-only",
        "This program is released under the AGPL-3.0 licence.": "AGPL-3.0-only",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
        "Available under the Eclipse Public License 2.0.": "EPL-2.0",
        "This work is licensed under CC0 1.0 Universal.": "CC0-1.0",
        "Text is available under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
        "Licensed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "This program is not licensed under the MIT License.": None,
        "The code is under the MIT License.": "MIT",
        "He studied at a college or MIT and wrote about the Apache people.": None,
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "GPL-3.0-only",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n": "LGPL-3.0-only",
    }
    texts = [f"Some words before.\n{t}\nMore words after." for t in notices]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(df).collect()}
    assert {t: got[i] for i, t in enumerate(notices)} == {t: [k] if k else [] for t, k in notices.items()}


def test_licence_texts_in_any_wrapping(spark):
    from textwrap import fill
    want, texts = [], []
    for width in (40, 66, 79, 1000):
        for holder in ("Example Corp", "Example Corp. of Anytown", "the copyright holder", "Jane Doe"):  # made-up holders
            endorse = (f"3. Neither the name of {holder} nor the names of its contributors may be used to endorse or promote products "
                       "derived from this software without specific prior written permission.")
            bsd = fill(SENTENCES["bsd-conditions"], width)
            whole = {"MIT": fill(SENTENCES["mit-grant"], width) + "\n\n" + fill(SENTENCES["mit-notice"], width),
                     "BSD-3-Clause": bsd + "\n\n" + fill(endorse, width, subsequent_indent="   "), "BSD-2-Clause": bsd}
            for name, text in whole.items():
                want += [[name]] * 2
                texts += [text, "# " + text.replace("\n", "\n# ")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(df).collect()}
    assert {texts[i]: got[i] for i in got if got[i] != want[i]} == {}


def test_notices_of_several_licences(spark):
    texts = ["Intro.\nMIT OR Apache-2.0\nMore.", "SPDX-License-Identifier: (MIT OR Apache-2.0)",
             "Licensed under either of Apache License, Version 2.0 or the MIT license at your option."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(sorted(r.licenses)) for r in scan_licenses(df).collect()} == {("Apache-2.0", "MIT")}


def test_every_license_name_is_known(spark):
    """Each wording stands for one licence only."""
    rows = [(i, w) for i, ws in SENTENCES.items() for w in ([ws] if isinstance(ws, str) else ws)]
    df = spark.createDataFrame(rows, "id string, text string").select("id", normalised(F.col("text")).alias("text")).distinct()
    assert df.groupBy("text").count().where("count > 1").collect() == []


def test_leaks(spark, docs, none):
    item = "seven wizards quietly mix potions beneath a pale moon and nobody in the village notices"
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "entirely other words about copper kettles singing at dawn in winter")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert got == {(i, 7) for i, t in enumerate(TEXTS) if "wizards" in (t or "").lower()}
    reworded = "w " * 500 + item.replace("quietly ", "").replace("pale", "bright") + " z" * 500
    more = spark.createDataFrame([(99, reworded)] + [(i, f"filler {i}") for i in range(100, 130)], "doc_id long, text string")
    assert {r.doc_id for r in find_leaks(docs.select("doc_id", "text").union(more), bench).collect()} == {99} | {i for i, _ in got}
    assert find_leaks(none, bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("replaced", [1, 3])
@pytest.mark.parametrize("numbered", [False, True])
def test_leaks_in_many_copies(spark, replaced, numbered):
    """A reworded item is found in copies, exact or nearly so, that make up a third of the rows."""
    import random
    rng = random.Random(5)
    known = ["".join(rng.choices("aeioustrnl", k=6)) for _ in range(400)]  # made-up words
    draw = lambda n: rng.choices(known, [1 / (i + 3) for i in range(400)], k=n)
    item = draw(24)
    other = {i: f"changed{i}" for i in rng.sample(range(24), replaced)}
    copy = " ".join(draw(80) + [other.get(i, w) for i, w in enumerate(item)] + draw(80))
    rows = [(i, " ".join(draw(200))) for i in range(200)]
    rows += [(i, f"{copy} {i}" if numbered else copy) for i in range(200, 300)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(draw(24)))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert got == {(i, 1) for i in range(200, 300)}


def test_latent_space_covers_all_texts(spark):
    """One long text among thousands decides the only direction that is kept."""
    common, rare = [f"a{c}" for c in "bcdefghijklm"], "bb cc dd ee ff gg"  # made-up words
    rows = [(i, " ".join(f"{i} {w} {w} {w} {w} {w}" for w in common)) for i in range(3000)] + [(3083, f"{rare} " * 100)]
    bench = spark.createDataFrame([(1, " ".join(common)), (2, rare)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench, rank=1)
    assert {(r.doc_id, r.item_id) for r in found.where("item_id = 2").collect()} == {(3083, 2)}


def test_languages(spark, none):
    en, de = "the ships of the north sail with the tide ", "die schiffe des nordens segeln mit der flut über "
    rows = [(i, (en if i % 2 else de)[i % 7:] * (1 + i % 3), None if i % 11 == 0 else "en" if i % 2 else "de") for i in range(300)]
    rows += [(1000, None, "en"), (1001, "", "de"), (1002, "12 34 !?", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(df, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(rows) and all(got[i] == ("und", 0.0) for i in (1000, 1001, 1002))
    held = [i for i in range(300) if i % 3 == 0]
    assert sum(got[i][0] == ("en" if i % 2 else "de") for i in held) >= 0.98 * len(held)
    assert identify_languages(none, F.lit(True)).count() == 0
    assert {r.lang_pred for r in identify_languages(df, F.lit(False)).collect()} == {"und"}


def test_quality_scores(spark, none):
    rows = [(i, PLAIN[i % 50:] + (" buy cheap pills" if i % 4 == 0 else ""), "en", "shady" if i % 4 == 0 and i % 8 else "fine") for i in range(800)]
    rows += [(9001, None, None, None), (9002, "", "en", "fine")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 800, 3)] + [(1, None)], "doc_id long, good int")
    meta = spark.createDataFrame([(1, "host")], "doc_id long, host string")
    got = {r.doc_id: r.kept for r in score_quality(df, labels, meta).collect()}
    held = [i for i in range(800) if i % 3]
    assert len(got) == len(rows) and sum(got[i] == (i % 4 != 0) for i in held) >= 0.95 * len(held)
    assert score_quality(df.limit(0), labels, meta).count() == 0
    assert {r.score for r in score_quality(df, labels.limit(0), meta).collect()} == {0.5}
