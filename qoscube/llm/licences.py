"""Licence notices in documents, paragraph by paragraph.

A logistic regression over the notices' words and word pairs tells licence families apart from each other and
from ordinary text. Long paragraphs are read in overlapping windows, so that the words around a notice
don't drown it. The model and how sure it must be come from all windows of the documents. What passes
is compared with the known notices by word triples, and every family whose notice is there counts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.llm.texts import documents, text_of
from qoscube.session import checkpoint_root

#: SPDX identifiers of each licence family.
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "GPL": ("GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "MPL": ("MPL-2.0",),
    "ISC": ("ISC",),
    "Boost": ("BSL-1.0",),
    "Eclipse": ("EPL-1.0", "EPL-2.0"),
    "Creative Commons": ("CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"),
    "Public domain": ("Unlicense", "CC0-1.0"),
}
#: What headings, notices and paragraphs of each licence family say, as published with the licences.
TEXTS = {
    "MIT": (
        "MIT License",
        "The MIT License (MIT)",
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    "Apache": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Released under the Apache License 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "GPL": (
        "GNU GENERAL PUBLIC LICENSE",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
    ),
    "LGPL": (
        "GNU LESSER GENERAL PUBLIC LICENSE",
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ),
    "AGPL": (
        "GNU AFFERO GENERAL PUBLIC LICENSE",
        "Licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "BSD": (
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "Licensed under the 3-Clause BSD License",
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    "MPL": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "ISC": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    ),
    "Boost": (
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\")",
    ),
    "Eclipse": (
        "Eclipse Public License - v 2.0",
        "Licensed under the Eclipse Public License, version 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "Creative Commons": (
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "Public domain": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or "
        "as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 Universal",
    ),
}
NOTICES = {family: (*texts, *(f"SPDX-License-Identifier: {name}" for name in SPDX_IDS[family])) for family, texts in TEXTS.items()}
FAMILIES = ("unknown", *NOTICES)

#: Words of a paragraph that are classified at once, and how far the next such window is.
WINDOW, STEP = 40, 30
#: Share of ordinary paragraphs that may pass for a licence before the comparison with notices.
FALSE_SHARE = 0.001
#: Least share of word triples in common, of the shorter of paragraph and notice.
OVERLAP = 0.6


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def runs(of: Column, size: int) -> Column:
    """Runs of ``size`` words, joined by blanks; a shorter text gives one run of all its words."""
    last = F.greatest(F.lit(1), F.size(of) - (size - 1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.concat_ws(" ", *[F.get(of, i + (k - 1)) for k in range(size)]))


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with words: ``id``, its number from 0 and its ``words``."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_of(text_col), r"\R")).alias("paragraph", "line"))
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).select("id", "paragraph", words(F.col("line")).alias("words"))


def windows(of: Column) -> Column:
    """Overlapping runs of ``WINDOW`` words that cover all words."""
    last = F.greatest(F.lit(0), F.size(of) - (WINDOW - STEP + 1))
    return F.transform(F.sequence(F.lit(0), last, F.lit(STEP)), lambda i: F.slice(of, i + 1, WINDOW))


def followed(first: str, words: str, by: int) -> Column:
    """Each item of ``first`` with the item of ``words`` that is ``by`` places further on; null if either is."""
    return F.zip_with(first, F.slice(words, by + 1, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))


def marked(rows: DataFrame) -> DataFrame:
    """Add ``features``: which words and word pairs of the notices occur in ``words``.

    Also add ``own`` and ``pairs``, the words and word pairs in their places, with null for words that no notice has.
    """
    known = [r["words"] for r in notices(rows.sparkSession).select("words").collect()]
    single = sorted({w for n in known for w in n})
    double = sorted({f"{a} {b}" for n in known for a, b in zip(n, n[1:])})
    placed = rows.withColumn("own", F.transform("words", lambda w: F.when(w.isin(single), w))) \
        .withColumn("pairs", followed("own", "own", 1)).withColumn("terms", F.array_compact(F.concat("own", "pairs")))
    return CountVectorizerModel.from_vocabulary(single + double, "terms", "features", binary=True).transform(placed).drop("terms")


def notices(spark: SparkSession) -> DataFrame:
    """The known notices: ``label`` (the family's place in ``FAMILIES``), ``words`` and ``triples``."""
    rows = F.array(*[F.struct(F.lit(i).alias("label"), words(F.lit(n)).alias("words"))
                     for i, family in enumerate(FAMILIES[1:], 1) for n in NOTICES[family]])
    return spark.range(1).select(F.explode(rows).alias("n")).select("n.*").withColumn("triples", F.array_distinct(runs(F.col("words"), 3)))


def examples(spark: SparkSession) -> DataFrame:
    """Notices and their halves, alone and between ordinary words, as ``label`` and ``words``."""
    whole = notices(spark).select("label", "words")
    half = F.ceil(F.size("words") / 2).cast("int")
    parts = whole.where(F.size("words") >= 16).select("label", F.explode(F.array(F.slice("words", F.lit(1), half), F.slice("words", half, half))).alias("words"))
    around = F.array(*map(F.lit, ("this", "work", "is", "and", "the", "project")))
    return whole.union(parts).union(whole.select("label", F.concat(around, "words")))


def fit(found: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the least probability of a licence, from the ``words`` of all windows.

    Those that hold triples of a notice don't count as ordinary. Windows with the same features are one row, weighted by
    their number, which gives the same model.
    """
    spark = found.sparkSession
    known = sorted({t for r in notices(spark).select("triples").collect() for t in r["triples"]})
    triple = F.exists(followed("pairs", "own", 2), lambda t: F.coalesce(t.isin(known), F.lit(False)))
    short = (F.size("words") < 3) & F.array_join("words", " ").isin(known)
    ordinary = marked(found).groupBy("features").agg(F.count(F.when(~(short | triple), 1)).cast("double").alias("n")).checkpoint().where("n > 0")
    notice = marked(examples(spark).coalesce(1)).select("features", "label").checkpoint()
    weight = (ordinary.agg(F.sum("n")).first()[0] or 1.0) / notice.count()
    model = LogisticRegression(maxIter=30, regParam=1e-4, weightCol="n", family="multinomial").fit(
        ordinary.select("features", F.lit(0).alias("label"), "n").union(notice.withColumn("n", F.lit(weight))))
    # Rounded, so that few values are counted however many windows there are.
    sure = F.round(1 - vector_to_array("probability")[0], 4)
    least = model.transform(ordinary).agg(F.percentile(sure, F.lit(1 - FALSE_SHARE), F.col("n").cast("bigint"))).first()[0]
    return model, min(0.9, max(0.3, least or 0.0))


def noticed(passed: DataFrame) -> DataFrame:
    """Families whose notices stand in windows (``words``, ``p`` by family): ``label``, ``probability`` and ``similarity``.

    Notices of different families share passages. Where two lie over each other, the one with more triples there counts.
    """
    known = notices(passed.sparkSession).select("label", "triples", F.size("triples").alias("n"))
    each = passed.withColumn("window", F.monotonically_increasing_id()).withColumn("own", runs(F.col("words"), 3)) \
        .crossJoin(F.broadcast(known)).where(F.arrays_overlap("own", "triples")) \
        .withColumn("similarity", F.size(F.array_intersect("own", "triples")) / F.least(F.size(F.array_distinct("own")), "n")) \
        .withColumn("hits", F.transform("own", lambda x, i: F.when(F.array_contains(F.col("triples"), x), i)))
    # The stretch as long as the notice that has most of its triples.
    stretches = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("own") - F.col("n") + 1)),
                            lambda i: F.array_compact(F.slice("hits", i, F.col("n"))))
    best = F.array_max(F.transform(stretches, lambda h: F.struct(F.size(h).alias("shared"), h.alias("at"))))
    placed = each.withColumn("best", best).select(
        "window", "line", "id", "paragraph", F.struct(
            "label", "similarity", F.get("p", F.col("label")).alias("probability"), F.col("best.shared").alias("shared"),
            F.array_min("best.at").alias("start"), (F.array_max("best.at") + 3).alias("end")).alias("notice"))

    def hidden(x: Column, y: Column) -> Column:
        both = F.least(x["end"], y["end"]) - F.greatest(x["start"], y["start"])
        return (x["label"] != y["label"]) & (2 * both > F.least(x["end"] - x["start"], y["end"] - y["start"])) \
            & (F.struct(y["shared"], y["probability"]) > F.struct(x["shared"], x["probability"]))

    return placed.groupBy("window", "line", "id", "paragraph").agg(F.collect_list("notice").alias("all")) \
        .select("line", "id", "paragraph", F.explode(F.filter("all", lambda x: (x["similarity"] >= OVERLAP) & ~F.exists(
            "all", lambda y: hidden(x, y)))).alias("notice")).select("line", "id", "paragraph", "notice.*")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices: ``id_col``, ``paragraph`` (line number from 0), ``family``, ``probability``, ``similarity``.

    A paragraph gives one row for each family in it, and none without a known family; neither do null or empty texts.
    Repeated rows are reported each time. Other columns of ``docs`` aren't read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    parts = paragraphs(docs, id_col, text_col).withColumn("line", F.monotonically_increasing_id()) \
        .select("line", "id", "paragraph", F.explode(windows(F.col("words"))).alias("words"))
    model, least = fit(parts.select("words"))
    # A generator, unlike a filter, doesn't have the model run twice.
    passed = model.transform(marked(parts)).select("line", "id", "paragraph", "words", F.explode(F.filter(
        F.array(vector_to_array("probability")), lambda p: 1 - p[0] >= least)).alias("p"))
    return noticed(passed).groupBy("line", "id", "paragraph", "label").agg(
        F.max("probability").alias("probability"), F.max("similarity").alias("similarity")).select(
            F.col("id").alias(id_col), "paragraph", F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("label") + 1).alias("family"),
            "probability", "similarity")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(documents(spark, base_dir))
