"""Recognise licences in texts by their sentences.

The sentences of a text are normalised (lower case, letters and digits only)
and looked up in a table of known licence sentences. The identifiers found, in
text order, are then matched against licence rules: a rule lists the sentences
that must follow each other, other text between them allowed. Only DataFrame
functions are used.

Notices such as "This project is licensed under the MIT License - see LICENSE",
"Released under MIT" and "SPDX-License-Identifier: MIT" are brought to one
wording first, so the table needs only the names of each licence. A notice that
offers or joins several licences ("MIT OR Apache-2.0") counts for each of them.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU = {"GPL": ("GNU General Public License", "General Public License", "GNU GPL", "GPL"),
       "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "Lesser General Public License", "GNU LGPL", "LGPL"),
       "AGPL": ("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL")}
GNU_VERSIONS = (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
LATER = (" or later", "+", " or any later version", " or (at your option) any later version", " or later version")
CC_PARTS = {"BY": ("Attribution",), "NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"),
            "ND": ("NoDerivatives", "NoDerivs", "No Derivatives")}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Other licences: names without a version, and versions that follow them.
OTHERS = {
    "Apache-2.0": (("Apache License", "Apache Software License", "Apache"), ("2.0", "2")),
    "Apache-1.1": (("Apache License", "Apache Software License", "Apache"), ("1.1",)),
    "MIT": (("MIT", "MIT License (MIT)", "Expat", "MIT/Expat"), ()),
    "ISC": (("ISC",), ()),
    "BSD-3-Clause": (("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD 3-Clause \"New\" or \"Revised\""), ()),
    "BSD-2-Clause": (("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD", "BSD 2-Clause \"Simplified\""), ()),
    "0BSD": (("0BSD", "Zero-Clause BSD", "BSD Zero Clause"), ()),
    "MPL-2.0": (("Mozilla Public License", "MPL"), ("2.0", "2")),
    "MPL-1.1": (("Mozilla Public License", "MPL"), ("1.1",)),
    "EPL-2.0": (("Eclipse Public License", "EPL"), ("2.0", "2")),
    "EPL-1.0": (("Eclipse Public License", "EPL"), ("1.0", "1")),
    "CDDL-1.0": (("Common Development and Distribution License", "CDDL"), ("1.0", "1")),
    "EUPL-1.2": (("European Union Public Licence", "EUPL"), ("1.2",)),
    "Artistic-2.0": (("Artistic License", "Artistic"), ("2.0", "2")),
    "BSL-1.0": (("Boost Software License", "BSL"), ("1.0", "1")),
    "OFL-1.1": (("SIL Open Font License", "OFL"), ("1.1",)),
    "CC0-1.0": (("CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons Zero v1.0 Universal",
                 "Creative Commons CC0", "Creative Commons CC0 1.0 Universal"), ()),
    "Unlicense": (("Unlicense",), ()),
    "Zlib": (("zlib", "zlib/libpng"), ()),
}


def versioned(names: tuple[str, ...], versions: tuple[str, ...]) -> list[str]:
    """The usual ways to name a version of a licence."""
    return [n + link + v for n, link, v in product(names, (" ", "v", " v", " v. ", " version "), versions)] + [
        f"version {v} of the {n}" for n, v in product(names, versions)]


def license_names() -> dict[str, list[str]]:
    """The names of each licence, by its SPDX identifier."""
    out = {k: versioned(names, versions) if versions else list(names) for k, (names, versions) in OTHERS.items()}
    for family, v in GNU_VERSIONS:
        names = versioned(GNU[family], (v, v.removesuffix(".0")))
        out[f"{family}-{v}-only"] = names + [f"{n} only" for n in names]
        out[f"{family}-{v}-or-later"] = [n + later for n, later in product(names, LATER)]
    for kind, v in product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), CC_VERSIONS):
        long = ["Creative Commons " + "-".join(p) for p in product(*(CC_PARTS[k] for k in kind.split("-")))]
        out[f"CC-{kind}-{v}"] = [n + f" {v}" + place for n, place in product([f"CC {kind}", f"Creative Commons {kind}", *long],
                                                                          ("", " International", " Unported", " Generic"))]
    return out


def gnu_grant(family: str, version: str) -> str:
    return (f"you can redistribute it and/or modify it under the terms of the {GNU[family][0]} as published by the Free "
            f"Software Foundation, either version {version} of the License, or (at your option) any later version.")


# The identifiers of notices that name a licence; others are the licence's own.
NOTICES = {"Apache-2.0": "apache-2", "GPL-3.0-only": "gpl-3", "MIT": "mit", "CC-BY-4.0": "cc-by-4", "CC-BY-SA-4.0": "cc-by-sa-4",
           "CC-BY-NC-4.0": "cc-by-nc-4"}
NAMES = license_names()
GRANTS = {f"{f}-{v}-or-later": (f"{f}-{v}-grant".lower() if (f, v) != ("GPL", "3.0") else "gpl-free", gnu_grant(f, v.removesuffix(".0")))
          for f, v in GNU_VERSIONS}

# The first lines of the licences' own texts.
TITLES = {
    "GPL-2.0-only": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0-only": ("GNU General Public License Version 3, 29 June 2007",),
    "LGPL-2.0-only": ("GNU Library General Public License Version 2, June 1991",),
    "LGPL-2.1-only": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0-only": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "AGPL-3.0-only": ("GNU Affero General Public License Version 3, 19 November 2007",),
    "Apache-2.0": ("Apache License Version 2.0, January 2004",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "EPL-2.0": ("Eclipse Public License - v 2.0",),
}

# Known licence sentences by identifier, each in one or more wordings.
SENTENCES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-2-compliance": "you may not use this file except in compliance with the License.",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, "
                      "are permitted provided that the following conditions are met:",
    "bsd-endorse": tuple(f"{who} may be used to endorse or promote products derived from this software without specific prior "
                         "written permission."
                         for who in ("Neither the name of the holder nor the names of its contributors", "The name of the holder not")),
    "isc-grant": tuple(f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby "
                       "granted, provided that the above copyright notice and this permission notice appear in all copies."
                       for both in ("and/or", "and")),
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "mpl-2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl-2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                   "which is available at",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
} | dict(GRANTS.values()) | {
    NOTICES.get(k, k.lower()): (*(f"Licensed under {n}." for n in names), *TITLES.get(k, ())) for k, names in NAMES.items()}

# (licence, sentences in order, sentence that rules it out if there is one).
RULES = (
    ("Apache-2.0", ("apache-2-header", "apache-2-compliance")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-conditions",), "bsd-endorse"),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("MPL-2.0", ("mpl-2-form",)),
    ("EPL-2.0", ("epl-2-terms",)),
    ("Unlicense", ("unlicense-grant",)),
    *((k, (i,)) for k, (i, _) in GRANTS.items()),
    *((k, (NOTICES.get(k, k.lower()),)) for k in NAMES),
    ("all-rights-reserved", ("all-rights-reserved",)),
)

# A text with none of these, nor a word of each known sentence, holds no notice.
OPENINGS = ("license", "released", "distributed", "published", "available", "provided", "is under ", "are under ")
EXPRESSION = r"^\W*([\w.+-]+(?: (?:OR|AND) [\w.+-]+)+)\W*$"  # "MIT OR Apache-2.0" on a line of its own
NOTICE = (r"^(?:(?:(?:this|the|all|our|text|code|content) (?:[\p{L}\p{N}]+ ){0,5}?(?:is|are) (?:dual )?)?(?:licensed|released|distributed|published|"
          r"available|made available|provided) under |(?:this|the|all|our|text|code|content) (?:[\p{L}\p{N}]+ ){0,5}?(?:is|are) under |"
          r"(?:spdx license identifier|license) )(?:either (?:of )?)?(?:the )?(?:terms of )?(?:the |an? )?"
          r"(.+?)(?: license)?(?: at your option)?(?: see .*)?$")
HOLDERS = r"^(?:\d )?neither the names? of .+? n?or the names of (?:its|their|any|other|the|\s)+ ?contributors "
HOLDER = r"^(?:\d )?the names? of (?:(?!may ).)+ may not be used to endorse "
FIRST_WORDS = sorted({"".join(c if c.isalnum() else " " for c in n).split()[0].lower() for names in NAMES.values() for n in names})
ANOTHER = rf" (?:or|and) (?:the |an? )?(?=(?:{'|'.join(FIRST_WORDS)})\b)"
# Words in known sentences that begin with a capital though no sentence begins there.
CAPITALS = sorted({w for ws in SENTENCES.values() for s in ([ws] if isinstance(ws, str) else ws)
                   for w in "".join(c if c.isalpha() else " " for c in s).split()[1:] if w[0].isupper()} | {"GENERAL", "PUBLIC", "LICENSE", "Licence"})
COMPANY = r"(?<=\b(?:Inc|Corp|Ltd|Co)\.)"
JOINED = (r"(?:(?<=[^\n]{20})(?:(?<![.!?;:])|" + COMPANY + r"(?=\s+[a-z]))|(?<=\b(?i:licen[sc]e))|(?<=\b(?:of|the|an?|by|under|to|and|or|for|in|this)))"
          r"\r?\n(?:--|[ \t#*/;%>|])*(?=[a-z(\"“'‘]|(?:" + "|".join(CAPITALS) + r")\b)(?!Licen[sc]e:)"
          r"|(?<=\b(?:of|the|under))[ \t]*\r?\n(?:--|[ \t#*/;%>|])*(?=\S)"
          r"|(?<=[Nn]either the names? of [^;:]{0,100})\s*\r?\n(?:--|[ \t#*/;%>|])*")


def normalised(sentence: Column) -> Column:
    """Lower-case words; notices that name a licence begin with "licensed under" and
    end with its name, and the holder whose name must not be used is "the holder"."""
    named = F.regexp_replace(sentence, EXPRESSION, "License: $1")
    plain = F.replace(F.replace(F.lower(named), F.lit("licence"), F.lit("license")), F.lit("+"), F.lit(" plus "))
    bare = F.btrim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    bare = F.regexp_replace(bare, HOLDERS, "neither the name of the holder nor the names of its contributors ")
    return F.regexp_replace(F.regexp_replace(bare, HOLDER, "the name of the holder not may be used to endorse "), NOTICE, "licensed under $1")


def named_apart(sentence: Column) -> Column:
    """The normalised sentence and, if it is a notice that names several licences, a
    notice for each."""
    parts = F.transform(F.split(F.substring(sentence, len("licensed under ") + 1, 1 << 20), ANOTHER),
                        lambda p: F.concat(F.lit("licensed under "), F.regexp_replace(p, " license$", "")))
    return F.when(F.startswith(sentence, F.lit("licensed under ")) & sentence.rlike(ANOTHER), F.array_distinct(F.concat(F.array(sentence), parts))
                  ).otherwise(F.array(sentence))


def sentences(text: Column) -> Column:
    """Sentences end at a line break or at ``.!?;:`` before a blank. A sentence goes
    on in the next line after a word such as "of" or "the", and after a line of 20
    characters or more without such an end if the next begins in lower case, with a
    quote or with a word that known sentences write with a capital. "License:",
    "v.", "Inc." before lower case and the like do not end a sentence."""
    return F.split(F.regexp_replace(text, JOINED, " "),
                   r"(?<=[.!?;:])(?<!Foundation;|Identifier:|License:|Licence:|\bv\.)(?!" + COMPANY + r"\s+[a-z])\s+|\n")


def anchors(known: list[str]) -> list[str]:
    """Few words such that every known sentence holds one of them."""
    left, out = ["".join(c if c.isalnum() else " " for c in s.lower().replace("licence", "license")) for s in known], []
    while left:
        count = Counter(w for s in left for w in set(s.split()))
        word = max(count, key=lambda w: (len(w) > 5, count[w], len(w), w))
        out.append(word)
        left = [s for s in left if word not in s]
    return out


def scan_licenses(df: DataFrame, known: dict[str, str | tuple[str, ...]] = SENTENCES, rules: tuple = RULES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per distinct ``key``: ``licenses`` in the order of ``rules`` and
    ``sentence_ids`` in text order, both empty if none was found.

    Null and empty texts hold no licence. Rows that share a key count as one
    document. An empty table gives an empty result; other columns are ignored.
    """
    spark = df.sparkSession
    wordings = [(k, w) for k, ws in known.items() for w in ([ws] if isinstance(ws, str) else ws)]
    table = spark.createDataFrame(wordings, "id string, sentence string").select("id", normalised(F.col("sentence")).alias("sentence")).distinct()
    low = F.replace(F.lower(F.col(text)), F.lit("licence"), F.lit("license"))
    telling = [*OPENINGS, *anchors([w for _, w in wordings if not w.startswith("Licensed under ")])]
    likely = df.where(reduce(lambda a, b: a | b, [F.contains(low, F.lit(w)) for w in telling]) | F.col(text).rlike(" (?:OR|AND) "))
    found = (likely.select(key, F.posexplode(sentences(F.col(text))).alias("at", "sentence"))
             .select(key, "at", F.explode(named_apart(normalised(F.col("sentence")))).alias("sentence")).join(F.broadcast(table), "sentence")
             .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("at", "id"))).alias("found")))
    ids = F.transform("found", lambda s: s["id"])
    line = F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|"))
    fits = lambda seq: line.contains(f"|{seq[0]}|") if len(seq) == 1 else line.rlike(r"\|" + r"\|(.*\|)?".join(seq) + r"\|")
    names = F.array_distinct(F.array_compact(F.array(*[
        F.when(reduce(lambda a, b: a & ~fits([b]), unless, fits(seq)), name) for name, seq, *unless in rules])))
    found = found.select(key, names.alias("licenses"), ids.alias("sentence_ids"))
    none = F.array().cast("array<string>")
    return (df.select(key).distinct().join(found, key, "left")
            .select(key, F.coalesce("licenses", none).alias("licenses"), F.coalesce("sentence_ids", none).alias("sentence_ids")))
