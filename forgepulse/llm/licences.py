"""Find licence notices in text and name their families.

A multinomial logistic regression over hashed word pairs is trained on notices
of every family against ordinary paragraphs, which hold no template, and against
sentences that deny a licence. A paragraph counts as a notice only if its probability is above that of 99 in 100 held-out
ordinary paragraphs, and if it holds most of the word pairs of one of the
family's templates.

Only DataFrame operations touch the documents. The model is a small table of
word pairs and weights, and a paragraph's score is the sum over a join with it.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import materialize

#: SPDX identifiers, usual names and longer notices of every family.
LICENCES = {
    "agpl": (["AGPL-3.0-only", "AGPL-3.0-or-later"], ["the GNU Affero General Public License", "the AGPL"], [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ]),
    "apache-2.0": (["Apache-2.0"], ["the Apache License, Version 2.0"], [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ]),
    "bsd": (["BSD-2-Clause", "BSD-3-Clause"], ["the BSD License", "a BSD-style license"], [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ]),
    "gpl": (["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"], ["the GNU General Public License", "the GNU General Public License, version 3", "the GPL"], [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ]),
    "lgpl": (["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-or-later"], ["the GNU Lesser General Public License", "the LGPL"], [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ]),
    "mit": (["MIT"], ["the MIT License"], [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ]),
    "mpl-2.0": (["MPL-2.0"], ["the Mozilla Public License, v. 2.0"], [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ]),
}
#: Conditions that Creative Commons licences add to attribution: short and long.
CC_CONDITIONS = [("", ""), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"), ("-NC", "-NonCommercial"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives")]
LICENCES |= {
    f"cc-by{short.lower()}": ([f"CC-BY{short}-4.0"], [f"CC BY{short} 4.0", f"a Creative Commons Attribution{long} 4.0 International License"], [])
    for short, long in CC_CONDITIONS
}

#: How a sentence puts something under a licence.
GRANTS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under")
TEMPLATES = {
    family: [f"SPDX-License-Identifier: {i}" for i in ids] + [f"{grant} {name}." for name in names for grant in GRANTS] + notices
    for family, (ids, names, notices) in LICENCES.items()
}
#: The same sentences denied, which are no notices.
DENIALS = [
    re.sub("(licensed|released|distributed) under", r"not \1 under", f"{grant} {name}.", flags=re.IGNORECASE)
    for _, names, _ in LICENCES.values() for name in names for grant in GRANTS
]
NONE = "none"


def word_pairs(text: Column) -> Column:
    """Neighbouring words of a text, without case and punctuation, as an array of (word, next)."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def _hashed(text: Column) -> Column:
    pairs = F.filter(word_pairs(text), lambda p: p["next"].isNotNull())
    return F.transform(pairs, lambda p: F.xxhash64(p["word"], p["next"]).cast("string"))


#: A blank line ends a paragraph. So does a line that ends in anything but a letter, a digit or a sign
#: found within sentences; after those, the sentence goes on in the next line.
PARAGRAPH_END = r"""(?:\r?\n){2,}|(?<![\p{L}\p{N},;:()"'/-][ \t\r]?)\n"""


def paragraphs(docs: DataFrame) -> DataFrame:
    """row (a number for every document), doc_id, paragraph (from 0) and its text; blank ones are left out."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    split = numbered.select("row", "doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text"))
    return split.filter(F.trim("text") != "")


class LicenceModel:
    """Weights of word pairs for every family, the probability to reach, and the templates' word pairs."""

    def __init__(self, spark: SparkSession, ordinary: DataFrame, overlap: float):
        """``ordinary`` holds a bounded number of paragraphs (``text``) to tell notices from.

        Those with a share of ``overlap`` of a template's word pairs are left out.
        """
        notices = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
        notices = spark.createDataFrame(notices, "family string, text string").withColumn("pairs", _hashed(F.col("text")))
        denials = spark.createDataFrame([(NONE, text) for text in DENIALS], "family string, text string").withColumn("pairs", _hashed(F.col("text")))
        taught = notices.unionByName(denials)
        counter = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(taught)
        self.families = [NONE, *TEMPLATES]
        label = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")).cast("double") - 1
        plain = ordinary.select(F.lit(NONE).alias("family"), "text", _hashed(F.col("text")).alias("pairs"))
        # an ordinary paragraph is not one that repeats a template
        known = F.array(*map(F.lit, counter.vocabulary))
        plain = plain.filter(F.size(F.array_intersect("pairs", known)) * 2 <= F.size("pairs"))
        pairs = notices.select("family", F.monotonically_increasing_id().alias("template"), F.array_distinct("pairs").alias("pairs"))
        pairs = pairs.select("family", "template", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
        self.templates = pairs.withColumn("pair", F.col("pair").cast("long"))
        shared = plain.select("text", F.explode(F.array_distinct("pairs")).alias("pair")).distinct().join(F.broadcast(pairs), "pair")
        shared = shared.groupBy("text", "template", "size").agg(F.count(F.lit(1)).alias("held"))
        plain = plain.join(shared.filter(F.col("held") >= overlap * F.col("size")), "text", "left_anti")
        plain = plain.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(2)) == 0)
        # every notice counts repeatedly, so that families aren't lost among ordinary paragraphs
        often = taught.withColumn("held", F.lit(False)).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy")
        empty = spark.createDataFrame([(NONE, "", [], False)], "family string, text string, pairs array<string>, held boolean")
        data = counter.transform(often.unionByName(plain).unionByName(empty)).withColumn("label", label)
        data = materialize(data.select("label", "features", "held").coalesce(1), "licence-training")  # a bounded number of rows
        model = LogisticRegression(regParam=0.001, family="multinomial").fit(data.filter("not held"))
        weights = model.coefficientMatrix.toArray().T.tolist()
        self.bias = model.interceptVector.toArray().tolist()
        self.weights = spark.createDataFrame(
            [(int(pair), w) for pair, w in zip(counter.vocabulary, weights)], "pair long, weights array<double>"
        )
        held = model.transform(data.filter("held")).select((1 - vector_to_array("probability")[0]).alias("p")).agg(F.percentile("p", F.lit(0.99))).first()[0]
        self.least = max(0.5, held or 0.0)


def find_licences(docs: DataFrame, ordinary_rows: int = 2000, overlap: float = 0.6) -> DataFrame:
    """Licence notices of all documents.

    ``docs`` needs doc_id and text. Output, one row for every paragraph that is a
    notice: doc_id, paragraph (from 0; it may run over several lines), family, probability
    and overlap, the share of the best template's word pairs that it holds. Null
    and blank texts have none; repeated rows are reported each time. About
    ``ordinary_rows`` paragraphs of the documents, drawn at random, stand for
    ordinary text in training; everything is scanned.
    """
    spark = docs.sparkSession
    rows = docs.count()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < (1 << 20) * min(1.0, ordinary_rows / 10 / max(rows, 1))
    sample = paragraphs(docs.filter(drawn)).select("text").orderBy(F.xxhash64("text")).limit(ordinary_rows)
    model = LicenceModel(spark, materialize(sample, "licence-ordinary"), overlap)

    scanned = paragraphs(docs)
    pairs = scanned.select("row", "doc_id", "paragraph", F.inline(word_pairs(F.col("text"))).alias("word", "next"))
    pairs = pairs.filter(F.col("next").isNotNull()).select("row", "doc_id", "paragraph", F.xxhash64("word", "next").alias("pair"))
    known = pairs.join(F.broadcast(model.weights), "pair").groupBy("row", "doc_id", "paragraph").agg(F.collect_set(F.struct("pair", "weights")).alias("known"))
    def score(family: int) -> Column:
        return F.aggregate("known", F.lit(model.bias[family]), lambda sum_, k: sum_ + k["weights"][family])

    scored = known.withColumn("odds", F.array(*(F.exp(score(f)) for f in range(len(model.families)))))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    best = F.array_max(F.slice("odds", 2, len(TEMPLATES)))
    families = F.array(*map(F.lit, model.families))
    scored = scored.select(
        "row", "doc_id", "paragraph", (1 - F.col("odds")[0] / total).alias("probability"),
        F.get(families, (F.array_position("odds", best) - 1).cast("int")).alias("family"), F.transform("known", lambda k: k["pair"]).alias("pairs"),
    )
    likely = scored.filter(F.col("probability") > model.least).withColumn("pair", F.explode("pairs")).drop("pairs")
    found = likely.join(F.broadcast(model.templates), ["family", "pair"])
    found = found.groupBy("row", "doc_id", "paragraph", "family", "probability", "template", "size").agg(F.count(F.lit(1)).alias("held"))
    found = found.groupBy("row", "doc_id", "paragraph", "family", "probability").agg(F.max(F.col("held") / F.col("size")).alias("overlap"))
    return found.filter(F.col("overlap") >= overlap).drop("row")
