"""License notices in texts, by MinHash bands over windows and exact containment.

Texts are read as overlapping windows as long as each license template.  A
window and a template whose MinHash signatures agree in a band are
compared: the window must hold at least 80% of the template's five-word
shingles.  A band can only agree where the window holds the template's least
shingle of that band, so signatures are computed for the windows around such
shingles; all others can't be retrieved.  Licenses share much of their wording, so
the same words count only for the template that they hold most of.  Everything is
a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS, MIN_CONTAINMENT = 5, 0.8
#: A window of a template's length that holds 80% of its shingles has a Jaccard
#: similarity of 2/3 with it.  With bands of one row, some band agrees with
#: probability 1 - (1/3)**16, which is above 0.9999999.
BANDS = 16

_GNU = ("it under the terms of the GNU {} as published by the Free Software Foundation, either version {}, or (at your "
        "option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
_BSD_CLAUSES = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
                "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
                "this list of conditions and the following disclaimer in the documentation and/or other materials "
                "provided with the distribution. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission.")

#: SPDX license names and notices under which texts are released.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Available under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under Apache License 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0-or-later", _GNU.format("General Public License", "3 of the License")),
    ("GPL-2.0-or-later", _GNU.format("General Public License", "2 of the License")),
    ("GPL-1.0-or-later", _GNU.format("General Public License", "1")),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", "3 of the License")),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License", "2.1 of the License")),
    ("LGPL-2.0-or-later", _GNU.format("Library General Public License", "2 of the License")),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License", "3 of the License")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CLAUSES),
    ("BSD-3-Clause", _BSD + _BSD_CLAUSES + "3. " + _BSD_NAMES),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(words: Column) -> Column:
    """A hash for the five words from each position on; fewer words at the end."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]))


def band_minima(window: Column) -> Column:
    """The window's least shingle under each of the signature's random orders."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.array_min(F.transform(
        window, lambda h: F.struct(F.xxhash64(h, k).alias("order"), h.alias("shingle"))))["shingle"])


def template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Shingles and signature of each template; a template needs five words or more."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, text string")
    words = rows.select("template", "license", words_of(F.col("text")).alias("words"))
    whole = words.select("template", "license", F.slice(
        shingles(F.col("words")), F.lit(1), F.size("words") - SHINGLE_WORDS + 1).alias("wanted"))
    return whole.withColumn("signature", band_minima(F.col("wanted")))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) and license found in its text.

    Returns doc_id, license, containment (the best window's share of the
    template's shingles), start_word (the window's first word; the earliest such
    window) and n_words.  Texts without a notice have no row; repeated rows of
    ``docs`` are each reported.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(  # a row for each template given
        template_table(spark, templates or TEMPLATES).toArrow())
    anchors = {}
    for row in known.collect():
        for least in set(row["signature"]):
            anchors.setdefault(least, []).append((row["template"], row["wanted"].index(least)))
    sizes = {row["template"]: len(row["wanted"]) for row in known.collect()}
    place = lambda t, at: F.struct(F.lit(t).alias("template"), F.lit(at).alias("at"))
    lookup = F.create_map(*[x for least, places in anchors.items()
                            for x in (F.lit(least), F.array(*[place(*p) for p in places]))])
    least_ones = F.array(*[F.lit(least) for least in anchors])
    read = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # With a row number beside them, the shingles are made before the filter and only once.
    read = read.select("doc_id", F.monotonically_increasing_id().alias("row"),
                       shingles(F.col("words")).alias("shingles"))
    read = read.filter(F.arrays_overlap("shingles", least_ones))
    hits = F.filter(F.transform("shingles", lambda h, i: F.struct(h.alias("h"), i.alias("i"))),
                    lambda x: F.array_contains(least_ones, x["h"]))
    # A window is one number, start * templates + template, because distinct numbers are found by hashing.
    windows = F.array_distinct(F.flatten(F.transform(hits, lambda x: F.transform(
        F.element_at(lookup, x["h"]), lambda a: F.greatest(x["i"] - a["at"], F.lit(0)).cast("long") * len(sizes)
        + a["template"]))))
    n_wanted = F.array(*[F.lit(sizes[t]) for t in range(len(sizes))])

    def window(template: Column, start: Column) -> Column:
        return F.struct(template.alias("template"), start.alias("start"),
                        F.slice("shingles", start + 1, F.get(n_wanted, template)).alias("window"))

    # Each window is cut out before the rows are multiplied, so that a row carries no more than its own.
    cut_out = F.transform(windows, lambda w: window((w % len(sizes)).cast("int"), F.floor(w / len(sizes)).cast("int")))
    found = read.select("doc_id", "row", F.explode(cut_out).alias("w")).select("doc_id", "row", "w.*")
    found = found.join(F.broadcast(known), "template")
    agrees = F.exists(F.zip_with(band_minima(F.col("window")), "signature", lambda a, b: a == b), lambda same: same)
    held = found.filter(agrees).withColumn("held", F.array_intersect("wanted", "window"))
    sure = held.withColumn("containment", F.size("held") / F.size(F.array_distinct("wanted"))).filter(
        F.col("containment") >= MIN_CONTAINMENT)
    match = F.struct("license", "containment", "start", F.size("wanted").alias("n"), "held")
    longest = max(sizes.values())
    around = Window.partitionBy("doc_id", "row").orderBy("start").rangeBetween(-longest, longest)
    near = sure.select("doc_id", "row", "start", match.alias("m")).withColumn("near", F.collect_list("m").over(around))
    beaten = lambda a: F.exists("near", lambda b: (
        (a["license"] != b["license"]) & (F.size(b["held"]) > F.size(a["held"])) & (a["start"] < b["start"] + b["n"])
        & (b["start"] < a["start"] + a["n"]) & F.arrays_overlap(a["held"], b["held"])))
    left = near.filter(~beaten(F.col("m"))).select("doc_id", "row", "m.*")
    best = F.max(F.struct("containment", (-F.col("start")).alias("back"), "n")).alias("best")
    return left.groupBy("doc_id", "row", "license").agg(best).select(
        "doc_id", "license", F.col("best.containment").alias("containment"),
        (-F.col("best.back")).cast("long").alias("start_word"),
        (F.col("best.n") + SHINGLE_WORDS - 1).cast("long").alias("n_words"))
