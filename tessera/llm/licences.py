"""Licence notices in documents, found by a trained classifier of paragraphs.

Paragraphs may be long and hold several notices. A classifier therefore judges passages: the words around
neighbouring word pairs that some notice has. Line breaks and comment marks do not part a notice.

The classifier, a multinomial logistic regression over hashed words and word pairs, tells licence families from
ordinary passages. It learns from every passage of the corpus: ordinary ones are the class ``unknown``, which also has
sentences that only speak of a licence, and the words around each ordinary passage are set around a notice or such a sentence.
One third of the ordinary passages is kept apart and sets the probability that a family must reach, so that at most a
given share of them would pass. A comparison with the family's notice confirms.

Only DataFrame functions and Spark's own models are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UNKNOWN = "unknown"
#: Names of licences in running text by family; "gpl" and "lgpl" stand for notices without a version.
NAMES = {
    "apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "mit": ["MIT License", "MIT licence", "terms of the MIT license"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause"],
    "isc": ["ISC License", "ISC licence"],
    "gpl": ["GNU General Public License", "GNU GPL"],
    "gpl-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "gpl-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"],
    "lgpl-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "lgpl-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "GNU LGPL version 3", "LGPLv3", "LGPL-3.0"],
    "agpl-3.0": ["GNU Affero General Public License", "GNU Affero General Public License version 3", "GNU AGPL version 3", "AGPLv3", "AGPL-3.0"],
    "mpl-2.0": ["Mozilla Public License 2.0", "Mozilla Public License version 2.0", "MPL 2.0", "MPL-2.0"],
    "epl-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "EPL-1.0"],
    "epl-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "EPL-2.0"],
    "cc-by-4.0": ["Creative Commons Attribution 4.0 International License", "CC-BY-4.0"],
    "cc-by-sa-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"],
    "cc-by-nc-4.0": ["CC-BY-NC-4.0"],
}
#: Usual notices by family; a family may have several.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "you may not use this file except in compliance with the Apache License"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Use of this source code is governed by a BSD-style license"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright, CC0 1.0 Universal"),
    ("all-rights-reserved", "Copyright. All rights reserved."),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("gpl-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("lgpl-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("epl-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("unlicense", "dedicated to the public domain under the Unlicense"),
    *[(family, f"under the {name}" if " " in name else f"under {name}") for family, names in NAMES.items() for name in names],
    *[(family, f"SPDX-License-Identifier: {name}") for family, names in NAMES.items() for name in names if " " not in name and "-" in name],
    *[(name.lower(), f"SPDX-License-Identifier: {name}") for name in ("MIT", "ISC", "Unlicense", "CC0-1.0")],
]
#: Words before a notice that starts with "under".
VERBS = ["", "licensed", "released", "distributed", "available", "published", "and/or modify it", "is provided", "can be used"]
#: Sentences that speak of a licence and grant nothing.
MENTIONS = [
    "will not release this under the {}", "we do not publish it under the {}", "is not licensed under the {}", "was never distributed under the {}",
    "cannot be released under the {}", "refused to license it under the {}", "no longer available under the {}", "used to be under the {}",
    "would have been under the {} if", "whether it should be released under the {}", "projects under the {} are often", "most packages released under the {} have",
    "the {} is popular with", "the {} is", "the {} has", "people like the {} because", "the {} was written by", "the {} allows people to", "the {} does not say", "an article about the {}", "the history of the {}",
    "differs from the {} in", "unlike the {} it", "compared the {} with others", "what the {} means for", "a lawyer explains the {}", "chose another licence than the {}",
    "rather than the {}", "questions about the {}", "reading the {} takes", "the author of the {}", "dislikes the {} because", "courts have looked at the {}",
]
#: Beginnings that turn "release it under" a licence, or another of these deeds, into such a sentence.
DOUBTS = ["we will not", "they would never", "nobody would", "few people", "do not", "you cannot", "refused to", "if they were to", "why would anyone", "should we"]
DEEDS = ["release it", "license a work", "publish anything", "distribute the code"]
MENTIONS += [f"{doubt} {deed} under the {{}}" for doubt in DOUBTS for deed in DEEDS]
#: Words between two of a notice's pairs in one passage, and words taken along on either side.
GAP, AROUND = 8, 8
FEATURES = 1 << 14
#: Weights in training of each notice, each sentence about a licence, and all ordinary passages together.
NOTICE_WEIGHT, MENTION_WEIGHT, ORDINARY_WEIGHT = 240.0, 3.0, 4000.0
#: Ordinary passages at least, if there are any, whose words are set around each of these sentences.
FRAMES = 5
#: Examples of a training task.
TASK_EXAMPLES = 50_000


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    """Hashes of the lower-case words.

    ASCII characters other than letters, digits, stops and hyphens part words, and so do stops before them.
    """
    words = F.array_remove(F.split(F.lower(text), r"[.-]*(?:[\x00-,/:-@\[-`{-\x7f]+|$)"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def terms(text: Column) -> Column:
    """Hashes of the words and of pairs of neighbouring words: first all words, then all pairs."""
    return _with_pairs(_words(text))


def _with_pairs(words: Column) -> Column:
    return _bound(words, lambda h: F.concat(h, _pairs(h)))


def _pairs(words: Column) -> Column:
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text`` for every paragraph with a word; null texts have none.

    A paragraph ends at a blank line, or at a line end after a full stop, question mark or exclamation mark.
    """
    parts = F.split(F.col("text").cast("string"), r"\n[ \t\r]*+\n|(?<=[.!?])[ \t\r]*+\n")
    return docs.select(F.col("doc_id").cast("long"), F.posexplode(parts).alias("paragraph", "text")).filter(F.col("text").rlike(r"[^\s]"))


def _passages(words: Column, known_pairs: Column) -> Column:
    """``word, before, until, terms`` of each passage around pairs of a notice, from the hashes of a paragraph's words.

    ``word`` is the place of its first word. The pairs follow ``before`` words and end with the passage's word ``until``.
    """

    def near(pairs: Column) -> Column:
        known = F.array_intersect(pairs, known_pairs)
        return _bound(known, lambda some: F.filter(F.transform(pairs, lambda pair, i: F.when(F.array_contains(some, pair), i)), lambda i: i.isNotNull()))

    def spans(places: Column) -> Column:
        starts = F.filter(places, lambda p, k: F.coalesce(p - F.get(places, k - 1) > GAP, F.lit(True)))
        ends = F.filter(places, lambda p, k: F.coalesce(F.get(places, k + 1) - p > GAP, F.lit(True)))
        return F.zip_with(starts, ends, lambda a, b: F.struct(F.greatest(a - AROUND, F.lit(0)).alias("start"), a.alias("first"), (b + 2).alias("last")))

    placed = _bound(_bound(_pairs(words), near), spans)
    cut = lambda span: F.slice(words, span["start"] + 1, span["last"] + AROUND - span["start"])
    places = lambda span: (span["start"].alias("word"), (span["first"] - span["start"]).alias("before"), (span["last"] - span["start"]).alias("until"))
    return F.transform(placed, lambda span: F.struct(*places(span), _with_pairs(cut(span)).alias("terms")))


def _found_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, word, before, until, terms`` of every passage in all documents."""
    notices = _notices(docs.sparkSession).select(terms(F.col("notice")).alias("known"))
    pairs = notices.select(F.explode(F.slice("known", F.floor(F.size("known") / 2).cast("int") + 2, F.size("known"))).alias("pair"))
    known_pairs = F.lit([row.pair for row in pairs.distinct().collect()])
    found = F.explode(_bound(_words(F.col("text")), lambda words: _passages(words, known_pairs)))
    return paragraphs(docs).select("doc_id", "paragraph", found.alias("passage")).select("doc_id", "paragraph", "passage.*")


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, its classes in order, the least probability for all families together, and the terms it looks at."""

    classifier: LogisticRegressionModel
    families: list[str]
    least_probability: float
    vocabulary: list[int]


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "family string, notice string")


def _telling(found: Column, vocabulary: list[int]) -> Column:
    """The terms of the vocabulary that are among ``found``, in the vocabulary's order."""
    # one text is a much smaller expression than thousands of numbers
    known = F.split(F.lit(" ".join(map(str, vocabulary))), " ").cast("array<long>")
    return F.array_intersect(known, found)


def _vectors(texts: DataFrame) -> DataFrame:
    """Texts with their ``terms``, as vectors in ``features``."""
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(texts)


def _templates() -> list[tuple[str, str, float]]:
    """``family, sentence, weight`` of the notices, and of sentences that only speak of a licence.

    All notices have the same weight, which those that start with "under" share among the verbs before them.
    """
    verbs = lambda notice: VERBS if notice.startswith("under ") else [""]
    granted = [(family, f"{verb} {notice}", NOTICE_WEIGHT / len(verbs(notice))) for family, notice in NOTICES for verb in verbs(notice)]
    names = [name for some in NAMES.values() for name in some if " " in name]
    return granted + [(UNKNOWN, mention.format(name), MENTION_WEIGHT) for name in names for mention in MENTIONS]


def _ordinary(passages: DataFrame) -> DataFrame:
    """Passages that hold less than half of the terms of every notice."""
    notices = _notices(passages.sparkSession).select(terms(F.col("notice")).alias("known")).agg(F.collect_set("known").alias("notices"), F.array_distinct(F.flatten(F.collect_list("known"))).alias("all_known"))
    alike = lambda shared: F.exists("notices", lambda known: (F.size(known) <= 2 * F.size(shared)) & (2 * F.size(F.array_intersect(shared, known)) >= F.size(known)))
    return passages.join(F.broadcast(notices)).filter(~_bound(F.array_intersect("terms", "all_known"), alike)).drop("notices", "all_known")


def train_licences(docs: DataFrame, false_share: float = 0.001) -> LicenceModel:
    """Learn from the notices and from every passage of all documents.

    Passages that hold half of a notice's terms are not ordinary. Equal passages count as often as they occur, and all
    ordinary ones together weigh no more than ``ORDINARY_WEIGHT``, so that notices keep their weight in a large corpus.
    Without any ordinary passage, the notices stand alone and any family above one half passes.
    """
    spark = docs.sparkSession
    passages = _found_passages(docs).groupBy("before", "until", "terms").agg(F.count("*").alias("n"))
    ordinary = _ordinary(passages).withColumn("part", F.pmod(F.xxhash64("terms"), F.lit(3))).cache()
    learned, held_out = ordinary.filter("part < 2"), ordinary.filter("part = 2")

    templates = _templates()
    rows = [(i, *template) for i, template in enumerate(templates)]
    sentences = spark.createDataFrame(rows, "template long, family string, sentence string, weight double").withColumn("words", _words(F.col("sentence")))
    n_lent = ordinary.count()
    # in a small corpus each ordinary passage lends its words to sentences of all kinds, so that no word marks one of them
    times = min(len(templates), max(1, round(FRAMES * len(templates) / max(n_lent, 1))))
    steps = F.explode(F.lit([i * len(templates) // times for i in range(times)])).alias("step")
    lent = ordinary.select("*", steps).withColumn("template", F.pmod(F.xxhash64("before", "until", "terms") + F.col("step"), F.lit(len(templates))))
    n_words = F.floor((F.size("terms") + 1) / 2).cast("int")
    around = F.concat(F.slice("terms", F.lit(1), F.col("before")), "words", F.slice("terms", F.col("until") + 1, n_words - F.col("until")))
    framed = lent.join(F.broadcast(sentences), "template").select("family", "weight", _with_pairs(around).alias("terms"))
    alone = sentences.select("family", "weight", _with_pairs(F.col("words")).alias("terms"))
    frames = 1 + n_lent * times / len(templates)
    n_learned = learned.agg(F.sum("n")).first()[0] or 0
    examples = alone.unionByName(framed).withColumn("weight", F.col("weight") / frames)
    examples = examples.unionByName(learned.select(F.lit(UNKNOWN).alias("family"), (F.col("n") * min(1.0, ORDINARY_WEIGHT / max(n_learned, 1))).alias("weight"), "terms"))

    # only terms of these sentences can tell notices from other passages; examples that are equal in them become one
    vocabulary = [row.term for row in alone.select(F.explode("terms").alias("term")).distinct().collect()]
    examples = examples.groupBy("family", _telling(F.col("terms"), vocabulary).alias("terms")).agg(F.sum("weight").alias("weight")).cache()
    # in every step each task sends all coefficients, so a task gets many examples
    tasks = 2 + examples.count() // TASK_EXAMPLES

    families = [UNKNOWN, *sorted({family for family, _ in NOTICES})]
    label = F.array_position(F.lit(families), F.col("family")) - 1
    vectors = _vectors(examples).select("features", label.cast("double").alias("label"), "weight")
    classifier = LogisticRegression(maxIter=60, regParam=0.0003, family="multinomial", weightCol="weight").fit(vectors.coalesce(tasks))
    classifier.setRawPredictionCol("").setPredictionCol("")

    # rounded, so that one table of counts holds the probabilities of any number of passages
    any_family = F.round(1 - F.get(vector_to_array("probability"), F.lit(0)), 5)
    judged = held_out.groupBy(_telling(F.col("terms"), vocabulary).alias("terms")).agg(F.sum("n").alias("n"))
    reached = classifier.transform(_vectors(judged)).agg(F.percentile(any_family, 1 - false_share, F.col("n"))).first()[0]
    examples.unpersist()
    ordinary.unpersist()
    return LicenceModel(classifier, families, max(0.5, reached or 0.0), vocabulary)


def find_licences(docs: DataFrame, model: LicenceModel, least_likeness: float = 0.6) -> DataFrame:
    """``doc_id, paragraph, word, family, probability, likeness`` for each passage with a licence notice.

    ``paragraph`` counts the document's paragraphs from zero, ``word`` is the passage's first word there, and
    ``likeness`` the share of the notice's terms that the passage holds. Null and empty texts have no paragraphs,
    repeated rows give repeated finds, and other columns are ignored.

    Words alone are at most 4/7 of a notice's terms. A likeness above that takes a pair of neighbouring words as well,
    so only passages around a pair from a notice are scored.
    """
    if least_likeness <= 4 / 7:
        raise ValueError("least_likeness must be above 4/7")
    notices = _notices(docs.sparkSession).select("family", terms(F.col("notice")).alias("known"))
    found = _found_passages(docs).select("doc_id", "paragraph", "word", F.col("terms").alias("all_terms"), _telling(F.col("terms"), model.vocabulary).alias("terms"))
    scored = model.classifier.transform(_vectors(found)).drop("terms").withColumnRenamed("all_terms", "terms")
    # one generated row each, so that the filters below do not score a passage again
    chances = scored.select("doc_id", "paragraph", "word", "terms", F.explode(F.array(vector_to_array("probability"))).alias("chances"))
    # similar families share the probability of a notice, so together they decide whether there is one
    named = chances.withColumn("probability", F.array_max(F.slice("chances", 2, len(model.families))))
    named = named.withColumn("family", F.get(F.lit(model.families), (F.array_position("chances", F.col("probability")) - 1).cast("int")))
    likely = named.filter(1 - F.get("chances", F.lit(0)) >= model.least_probability)
    known = notices.groupBy("family").agg(F.collect_list("known").alias("known"))
    likeness = F.array_max(F.transform("known", lambda k: F.size(F.array_intersect("terms", k)) / F.size(k)))
    likely = likely.join(F.broadcast(known), "family").withColumn("likeness", likeness).filter(F.col("likeness") >= least_likeness)
    return likely.select("doc_id", "paragraph", "word", "family", "probability", "likeness")
