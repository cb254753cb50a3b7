"""Finds license notices in documents, also where they were edited or re-wrapped.

Notices and documents are compared as sets of five-word shingles. Overlapping
windows of a document, about as long as a notice, get a MinHash band for each of
24 hash functions; a window that shares a band with a notice is checked by how
many of the notice's shingles it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The usual notices of common licenses: one-line forms, file headers and the opening or
#: permission paragraphs of full texts.
NOTICES = {
    "AGPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied."
    ),
    "Apache-2.0 line": "Licensed under the Apache License, Version 2.0.",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "BSD line": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-4.0 line": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-4.0 line": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-SA-4.0 line": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide. This software is distributed without any warranty."
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"
    ),
    "GPL-2.0 line": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0-or-later": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    ),
    "GPL-3.0 line": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.1-or-later": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions"
    ),
    "MIT line": "Released under the MIT License.",
    "MIT licensed line": "Licensed under the MIT License.",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software."
    ),
}

#: Shingles of a text that are searched together.
SECTION = 512
SIZE, BANDS = 5, 24


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    """A hash for each run of five words; none for fewer words."""
    out = F.transform(words, lambda x: F.xxhash64(x))
    for k in range(2, SIZE + 1):
        later = F.slice(words, k, F.greatest(F.size(words), F.lit(1)))
        out = F.zip_with(out, later, lambda a, b: F.xxhash64(a, b))
    return F.slice(out, 1, F.greatest(F.size(words) - SIZE + 1, F.lit(0)))


def _bands(shingles: Column) -> Column:
    """The least hash of a set under each hash function, tagged with the function."""

    def least(k: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(k))))

    return F.array(*[F.struct(F.lit(k).alias("k"), least(k).alias("h")) for k in range(BANDS)])


def needed_words(notices: dict[str, str], least: float) -> list[str]:
    """Words of which a text must hold at least one to match any notice.

    For each notice they are in more than ``1 - least`` of its shingles, so a text
    without them cannot hold enough of the rest.
    """
    out: set[str] = set()
    for text in notices.values():
        words = re.findall(r"[^\W_]+", text.lower())
        grams = {tuple(words[i : i + SIZE]) for i in range(len(words) - SIZE + 1)}
        left = set(grams)
        while grams and len(grams) - len(left) <= (1 - least) * len(grams):
            counts = Counter(w for g in left for w in set(g))
            known = [w for w in counts if w in out and counts[w]]
            best = max(known or counts, key=lambda w: (len(w) > 5, counts[w], w))  # long words are rare in other texts
            out.add(best)
            left = {g for g in left if best not in g}
    return sorted(out)


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """Notices that documents hold: ``doc_id``, ``license``, ``contained`` and ``at_word``.

    ``contained`` is the share of the notice's shingles found, at least ``least``;
    ``at_word`` is the word (from 0) where the best window begins. Case and
    punctuation do not count. Each document and notice come once, whatever the
    number of copies in the text. Where notices differ in few words, as those of a
    license's versions do, only the one that fits a place best is given. Notices with
    fewer than five words are refused.
    Null and empty texts, and an empty table, give no rows; repeated rows count
    once. The list of notices is small by nature and is sent to every task.
    """
    notices = NOTICES if notices is None else notices
    spark = docs.sparkSession
    known = spark.createDataFrame(list(notices.items()), "license string, notice string")
    known = known.select("license", F.array_distinct(_shingles(_words(F.col("notice")))).alias("notice"))
    rows = known.collect()
    if short := [r["license"] for r in rows if not r["notice"]]:
        raise ValueError(f"notices with fewer than {SIZE} words: {short}")

    needed = [F.lit(word) for word in needed_words(notices, least)]
    # an array of one, so that the text is put in lower case once for all words
    may = F.exists(F.array(F.lower("text")), lambda text: reduce(or_, [F.contains(text, word) for word in needed]))
    vocabulary = F.array(*[F.lit(x) for x in sorted({x for r in rows for x in r["notice"]})])
    found = docs.where(may).select("doc_id", _shingles(_words(F.col("text"))).alias("all"))
    found = found.where(F.arrays_overlap("all", vocabulary))

    # a window holds any stretch of its notice's length whole: steps are a third of that length
    spans = sorted({(len(r["notice"]), max(1, len(r["notice"]) // 3)) for r in rows})
    # texts are cut into sections that reach as far as their windows, so work grows with a text's length
    longest = max(n for n, _ in spans)
    before, after = longest // 2, 3 * longest

    def section(low: Column) -> Column:
        base = F.greatest(low - before, F.lit(0))
        high = F.least(low + SECTION, F.size("all"))
        part = F.slice("all", base + 1, F.lit(before + SECTION + after))
        return F.struct(low.alias("low"), high.alias("high"), base.alias("base"), part.alias("part"))

    lows = F.sequence(F.lit(0), F.size("all") - 1, F.lit(SECTION))
    parts = found.select("doc_id", F.explode(F.transform(lows, section)).alias("s")).select("doc_id", "s.*")
    parts = parts.where(F.arrays_overlap("part", vocabulary))

    def cut(n: int, step: int) -> Column:
        first = F.ceil(F.col("low") / step).cast("int") * step
        places = F.when(first < F.col("high"), F.sequence(first, F.col("high") - 1, F.lit(step)))

        def window(at: Column) -> Column:
            # what is checked reaches half a notice further, for texts with words put in
            near = F.slice("part", F.greatest(at - n // 2, F.lit(0)) - F.col("base") + 1, F.lit(2 * n + step))
            own = F.slice("part", at - F.col("base") + 1, F.lit(n + step))
            return F.struct(F.lit(n).alias("n"), at.alias("at"), own.alias("window"), near.alias("near"))

        return F.coalesce(F.transform(places, window), F.array())

    each = parts.select("doc_id", F.explode(F.flatten(F.array(*[cut(*x) for x in spans]))).alias("w")).select("doc_id", "w.*")
    each = each.where(F.arrays_overlap("near", vocabulary))
    each = each.select("doc_id", "n", "at", "near", F.explode(_bands(F.col("window"))).alias("band"))
    bands = known.select("license", "notice", F.size("notice").alias("n"), F.explode(_bands(F.col("notice"))).alias("band"))
    hits = each.join(F.broadcast(bands), ["n", "band"])  # 24 rows for each notice
    share = F.size(F.array_intersect("near", "notice")) / F.size("notice")
    hits = hits.select("doc_id", "license", share.alias("contained"), "at", "n").where(F.col("contained") >= least)
    best = F.max(F.struct("contained", (-F.col("at")).alias("back"), "n"))
    out = hits.groupBy("doc_id", "license").agg(best.alias("best"))
    out = out.select("doc_id", "license", "best.contained", (-F.col("best.back")).alias("at_word"), "best.n")
    # at most one row for each notice meets here
    rivals = F.collect_list(F.struct("contained", "at_word", "n")).over(Window.partitionBy("doc_id"))

    def fits_better(x: Column) -> Column:
        here = F.abs(x["at_word"] - F.col("at_word")) <= F.col("n") / 2
        return here & (x["contained"] > F.col("contained")) & (x["n"] >= F.col("n") * least)

    out = out.withColumn("rivals", rivals).where(~F.exists("rivals", fits_better))
    return out.select("doc_id", "license", "contained", "at_word")
