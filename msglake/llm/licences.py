"""Finds licence notices and full licence texts in documents.

Documents and templates are normalised to plain words. Every run of words in a
document is compared with every template by the Dice coefficient over their
word bigrams. A coefficient bounds how many of a template's bigrams may be
missing, so most documents are ruled out by their words alone. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The sentence that opens the full text of a Creative Commons licence.
_CC_OPENING = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
               "this Creative Commons {} 4.0 International Public License (\"Public License\").")

# Short notices by which works state their licence, by licence identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
                "option) any later version."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  _CC_OPENING.format("Attribution")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                  _CC_OPENING.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                  _CC_OPENING.format("Attribution-NonCommercial")],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}


def notices(spark: SparkSession) -> DataFrame:
    """The short notices and full licence texts as templates: licence, text."""
    full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"))
            for f in resources.files("msglake.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return spark.createDataFrame([*((k, t) for k, texts in NOTICES.items() for t in texts), *full], "licence string, text string")


def _normalised(column: str) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]+", " "))


def _telling(words: list[str], missing: int) -> set[str]:
    """Words, long ones first, that are in more than ``missing`` of the bigrams, so that every match has one of them."""
    out, grams = set(), list(zip(words, words[1:]))
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(grams) < len(words) - 1 - missing:
            break
        out.add(word)
        grams = [g for g in grams if word not in g]
    return out


def _passages(docs: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """For each place where a passage like a template begins, its best end: doc_id, copy, licence, score, first, last, line, last_line."""
    spark = docs.sparkSession
    rows, telling = [], set()
    for number, (licence, text) in enumerate(sorted(map(tuple, templates.select("licence", _normalised("text")).distinct()
                                                        .where("licence is not null").dropna().collect()))):
        words = text.split(" ")
        size = len(words) - 1
        if size:
            # With 2 * common >= least * (a + b) and common <= min(a, b), a bounds what is common, and b.
            common, longest = math.ceil(size * least / (2 - least) - 1e-9), math.floor(size * (2 - least) / least + 1e-9)
            telling |= _telling(words, size - common)
            rows += [(licence, number, size, common, longest, f"{a} {b}", n) for (a, b), n in Counter(zip(words, words[1:])).items()]
    known = spark.createDataFrame(rows, "licence string, template int, size int, common int, longest int, gram string, often int")
    signs = spark.createDataFrame([(sorted(telling),)], "signs array<string>")

    likely = (docs.select("doc_id", "text").crossJoin(F.broadcast(signs))
              .where(F.arrays_overlap(F.split(_normalised("text"), " "), "signs"))
              .select("doc_id", F.xxhash64("text").alias("copy"), "text").dropDuplicates(["doc_id", "copy"]))
    text = ["doc_id", "copy"]
    order = Window.partitionBy(*text).orderBy("line", "at")
    grams = (likely.select(*text, F.posexplode(F.split("text", "\n")).alias("line", "passage"))
             .select(*text, "line", F.posexplode(F.split(_normalised("passage"), " ")).alias("at", "word")).where("word <> ''")
             .select(*text, "line", F.row_number().over(order).alias("pos"), F.lead("line").over(order).alias("last_line"),
                     F.concat_ws(" ", "word", F.lead("word").over(order)).alias("gram")))
    hits = grams.join(F.broadcast(known), "gram")
    own = [*text, "template"]
    # A text without enough of a template's bigrams has no passage with enough of them.
    enough = (hits.groupBy(*own, "gram", "often", "common").agg(F.count("*").alias("n"))
              .groupBy(*own, "common").agg(F.sum(F.least("n", "often")).alias("all")).where("all >= common").select(*own))
    hits = hits.join(enough, own, "left_semi")
    # The best passage begins with a common bigram. The one before it is not common, or comes again too often to count.
    by_place, from_end = Window.partitionBy(*own).orderBy("pos"), Window.partitionBy(*own, "gram").orderBy(F.desc("pos"))
    hits = (hits.withColumn("spare", F.row_number().over(from_end) > F.col("often"))
            .withColumn("begins", F.coalesce((F.lag("pos").over(by_place) < F.col("pos") - 1) | F.lag("spare").over(by_place), F.lit(True)))
            .withColumn("part", F.floor(F.col("pos") / F.col("longest"))).drop("spare"))
    starts = (hits.where("begins").select(*own, F.col("pos").alias("first"), "line", F.explode(F.expr("array(part, part + 1)")).alias("part")))
    place = [*own, "first"]
    inside = (hits.drop("line").withColumnRenamed("last_line", "end_line").join(starts, [*own, "part"])
              .where("pos >= first and pos < first + longest")
              .withColumn("nth", F.row_number().over(Window.partitionBy(*place, "gram").orderBy("pos")))
              .withColumn("shared", F.sum(F.expr("int(nth <= often)")).over(Window.partitionBy(*place).orderBy("pos")))
              .withColumn("score", 2 * F.col("shared") / (F.col("pos") - F.col("first") + 1 + F.col("size"))))
    return (inside.where(F.col("score") >= least).groupBy(*place, "licence", "line")
            .agg(F.max(F.struct("score", (-F.col("pos")).alias("end"), "end_line")).alias("m"))
            .select("doc_id", "copy", "licence", "m.score", "first", (-F.col("m.end")).alias("last"), "line", F.col("m.end_line").alias("last_line")))


def _best_fitting(passages: DataFrame) -> DataFrame:
    """The passages that fit at least as well as any other on half of their words or more."""
    word = Window.partitionBy("doc_id", "copy", "word")
    return (passages.withColumn("word", F.explode(F.sequence("first", "last")))
            .withColumn("best", F.col("score") == F.max("score").over(word))
            .groupBy(*passages.columns).agg(F.avg(F.col("best").cast("int")).alias("share"))
            .where("share >= 0.5").select(*passages.columns))


def scan(docs: DataFrame, templates: DataFrame, least: float = 0.9) -> DataFrame:
    """Licences stated in ``docs`` (doc_id, text) by ``templates`` (licence, text).

    Compares every run of words, also across line ends. Returns a row for each
    document and licence whose best passage has a Dice coefficient of at least
    ``least``: doc_id, licence, score, and ``line`` (from 0; null if the passage
    has several lines). Where passages overlap, only the best-fitting licence
    counts, as the notices of two versions differ in a word. Case, punctuation and white space do not count;
    repeated bigrams count as often as both sides have them. Templates of fewer
    than two words match nothing, as do nulls. Repeated doc_ids count as one
    document.
    """
    return (_best_fitting(_passages(docs, templates, least)).groupBy("doc_id", "licence")
            .agg(F.max(F.struct("score", (-F.col("line")).alias("line"), (-F.col("last_line")).alias("last"))).alias("m"))
            .select("doc_id", "licence", "m.score", F.when(F.col("m.line") == F.col("m.last"), -F.col("m.line")).alias("line")))
