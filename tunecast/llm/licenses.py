"""License scans: which passages are license notices, and of which family.

A logistic regression over hashed word pairs and single words is trained on notices of each
family, varied by leaving words out, and on the ordinary passages of all documents. How sure
it must be is calibrated on those it was not trained on, so that at most a small share of
ordinary ones passes; everything below counts as unknown. Only words and pairs of the notices
are looked at, so ordinary passages that share the same ones are counted and learnt as one. A passing passage must also
share enough words with one of its family's notices.

A notice may be wrapped over lines and stand beside other text. Passages are therefore the
stretches of lines, up to the next blank one, that share enough words with any notice; of
those that overlap, the most similar and then the shortest counts. Other stretches could
not be confirmed and are not classified, except lines that speak of licenses.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus

FEATURES = 1 << 12
UNKNOWN = "unknown"
# How much all ordinary passages together weigh in training, against one varied notice.
ORDINARY_WEIGHT = 2000.0
FALSE_SHARE = 0.001
LEAST_SIMILARITY = 0.6
VARIATIONS = 24
# Usual wordings of short notices, by family.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL": ["Licensed under the GNU Lesser General Public License.", "This library is free software under the terms of the GNU Lesser General Public License"],
    "BSD": ["Licensed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted under this license"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    # Sentences that speak of licenses without granting one.
    UNKNOWN: ["A driving licence is required for this job.", "The license plate was stolen last night.", "Her fishing license expired in May.", "Permission was granted by the city council to build the library."],
}
_ANCHOR = "(?i)licen[sc]e|permission is hereby"
# Words of the notices that tell least about a text.
_COMMON = {"a", "and", "any", "are", "as", "by", "can", "except", "file", "form", "free", "in", "is", "it", "may", "not", "of", "or", "person", "subject", "the", "this", "to", "under", "use", "with", "without", "work", "you"}


def _words(text: str) -> str:
    return f"filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}.-]+'), w -> w <> '')"


def notices(spark: SparkSession) -> DataFrame:
    """The listed notices as rows of ``family`` and ``notice``."""
    return spark.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts], "family string, notice string")


def _literal(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{word}'" for word in words) + ")"


def _wordings() -> list[list[str]]:
    """The distinct words of each notice that grants a license, as ``_words`` splits them."""
    texts = [text for family, texts in NOTICES.items() if family != UNKNOWN for text in texts]
    return [list(dict.fromkeys(filter(None, re.split("[^a-z0-9.-]+", text.lower())))) for text in texts]


def _grams(text: str) -> str:
    """SQL for the words and word pairs of ``text`` that a listed notice has, in order and once each."""
    known = set()
    for words in ([w for w in re.split("[^a-z0-9.-]+", t.lower()) if w] for texts in NOTICES.values() for t in texts):
        known.update(words, map(" ".join, zip(words, words[1:])))
    pairs = "transform(slice(words, 2, size(words)), (w, k) -> concat(words[k], ' ', w))"
    found = f"array_sort(array_intersect({_literal(sorted(known))}, concat(words, {pairs})))"
    return f"transform(array({_words(text)}), words -> {found})[0]"


def _telling_words() -> list[str]:
    """Words of which every text that shares enough words with a notice has one.

    A text that has k of a notice's n words lacks n - k, so it has one of any n - k + 1.
    """
    found = set()
    for words in _wordings():
        lacking = len(words) - math.ceil(LEAST_SIMILARITY * len(words) - 1e-9)
        found.update(sorted(words, key=lambda w: (w in _COMMON, -len(w), w))[:lacking + 1])
    return sorted(found)


def _similarity(words: str) -> str:
    """SQL for the largest share of a notice's words that the array ``words`` holds."""
    wordings = ", ".join(_literal(words) for words in _wordings())
    return f"array_max(transform(array({wordings}), n -> size(array_intersect(n, {words})) / size(n)))"


def license_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of the first line and joined lines of each passage to classify."""
    wordings = _wordings()
    vocabulary = _literal(sorted({word for words in wordings for word in words}))
    # A wrapped notice has a word or more in each line.
    longest = max(map(len, wordings))
    telling = "|".join(map(re.escape, _telling_words()))
    held = docs.where(F.col("text").rlike(f"{_ANCHOR}|(?<![\\p{{L}}\\p{{N}}.-])(?:{telling})(?![\\p{{L}}\\p{{N}}.-])"))
    # Each array(x) with a transform over it names x, so that x is worked out once.
    known = f"transform(lines, line -> struct(trim(BOTH ' \t\r' FROM line) = '' AS blank, array_intersect({_words('line')}, {vocabulary}) AS words))"
    ends = f"filter(sequence(i, least(i + {longest - 1}, size(known) - 1)), j -> size(known[j].words) > 0 AND NOT exists(slice(known, i + 1, j - i + 1), x -> x.blank))"
    shared = _similarity("flatten(transform(slice(known, i + 1, j - i + 1), x -> x.words))")
    stretches = f"""flatten(transform(filter(sequence(0, size(known) - 1), i -> size(known[i].words) > 0),
        i -> transform({ends}, j -> struct(-{shared} AS unlike, j - i AS more, i AS first, j AS last))))"""
    apart = "NOT exists(chosen, c -> c.first <= x.last AND x.first <= c.last)"
    best = f"""aggregate(array_sort(filter({stretches}, x -> x.unlike <= -{LEAST_SIMILARITY}D)), CAST(array() AS array<struct<first: int, last: int>>),
        (chosen, x) -> IF({apart}, concat(chosen, array(struct(x.first AS first, x.last AS last))), chosen))"""
    alone = f"""transform(filter(sequence(0, size(lines) - 1), i -> lines[i] RLIKE '{_ANCHOR}' AND NOT exists(chosen, c -> i BETWEEN c.first AND c.last)),
        i -> struct(i AS first, i AS last))"""
    passages = f"""flatten(transform(array(split(text, '\n')), lines -> flatten(transform(array({known}), known -> flatten(transform(array({best}), chosen ->
        transform(concat(chosen, {alone}), c -> struct(c.first AS paragraph, array_join(slice(lines, c.first + 1, c.last - c.first + 1), ' ') AS content))))))))"""
    return held.select("doc_id", F.expr(f"inline({passages})"))


def ordinary_passages(docs: DataFrame) -> DataFrame:
    """Every document's stretches of one to four lines that are no notices, as ``grams`` and their number ``n``.

    Stretches follow each other without a gap, so that each line counts once.
    """
    stretches = """transform(array(split(text, '\n')), lines -> transform(sequence(0, 4 * ceil(size(lines) / 10) - 1),
        k -> array_join(slice(lines, CAST(k div 4 * 10 + array(1, 2, 4, 7)[k % 4] AS INT), CAST(k % 4 + 1 AS INT)), ' ')))[0]"""
    passages = docs.where("text IS NOT NULL").select(F.explode(F.expr(stretches)).alias("content"))
    counted = passages.where(f"trim(content) <> '' AND NOT content RLIKE '{_ANCHOR}'").groupBy(F.expr(_grams("content")).alias("grams")).agg(
        F.count("*").alias("n"))
    # Written first, so that the filter compares each kind of passage and not every passage.
    counted = counted.checkpoint()
    return counted.where(f"{_similarity('grams')} < {LEAST_SIMILARITY}D")


def fit_classifier(docs: DataFrame) -> tuple[PipelineModel, float]:
    """Train on varied notices and ordinary passages; returns the model and the least probability that counts."""
    spark = docs.sparkSession
    varied = notices(spark).selectExpr("family", f"explode(sequence(1, {VARIATIONS})) AS variation", f"{_words('notice')} AS words").selectExpr(
        "family", "array_join(filter(words, (w, k) -> variation = 1 OR pmod(xxhash64(w, k, variation), 8) > 0), ' ') AS content").selectExpr(
        "family", f"{_grams('content')} AS grams", "1D AS weight")
    plain = ordinary_passages(docs).withColumn("held_out", F.pmod(F.xxhash64("grams"), F.lit(2)) == 0).checkpoint()
    passages = {r["held_out"]: r["n"] for r in plain.groupBy("held_out").agg(F.sum("n").alias("n")).collect()}
    learnt = plain.where("NOT held_out").select(
        F.lit(UNKNOWN).alias("family"), "grams", (F.col("n") * (ORDINARY_WEIGHT / passages.get(False, 1))).alias("weight"))
    families = ", ".join(f"'{family}'" for family in NOTICES)
    steps = [
        SQLTransformer(statement=f"SELECT *, CAST(array_position(array({families}), family) - 1 AS DOUBLE) AS label FROM __THIS__"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(maxIter=40, regParam=0.001, family="multinomial", weightCol="weight"),
    ]
    model = Pipeline(stages=steps).fit(varied.unionByName(learnt))
    # Passages taken for a notice, by probability in steps of a ten-thousandth.
    unsure = most_likely(model, plain.where("held_out")).where(F.col("family") != UNKNOWN)
    steps_up = unsure.groupBy(F.ceil(F.col("probability") * 10000).alias("step")).agg(F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    allowed, least = FALSE_SHARE * passages.get(True, 0), 0.0
    for row in steps_up:
        allowed -= row["n"]
        if allowed < 0:
            least = row["step"] / 10000
            break
    return model, max(0.5, least)


def most_likely(model: PipelineModel, passages: DataFrame) -> DataFrame:
    """The rows, which have their ``grams``, with their most probable ``family`` and its ``probability``."""
    columns = [c for c in passages.columns if c not in ("family", "grams")]
    scored = model.transform(passages.select(*columns, "grams", F.lit(UNKNOWN).alias("family")))
    families = ", ".join(f"'{family}'" for family in NOTICES)
    return scored.select(*columns, F.expr(f"array({families})[CAST(prediction AS INT)]").alias("family"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices of ``docs``: ``doc_id``, ``paragraph``, family, probability and similarity.

    ``paragraph`` is the number of the line a notice starts in. A passage that speaks of
    licenses but is not sure enough, or too unlike its family's notices, has family
    ``unknown``. Other texts, and null texts, give no rows.
    """
    model, least = fit_classifier(docs)
    judged = most_likely(model, license_passages(docs).withColumn("grams", F.expr(_grams("content"))))
    # One row of notices per family, so the join adds no rows.
    known = notices(docs.sparkSession).where(F.col("family") != UNKNOWN).groupBy("family").agg(F.expr(f"collect_list({_words('notice')})").alias("wordings"))
    compared = judged.join(F.broadcast(known), "family", "left").withColumn("words", F.expr(_words("content")))
    share = "size(array_intersect(n, words)) / size(array_distinct(n))"
    similarity = F.expr(f"coalesce(array_max(transform(wordings, n -> {share})), 0D)")
    sure = (F.col("probability") >= least) & (F.col("similarity") >= LEAST_SIMILARITY)
    return compared.withColumn("similarity", similarity).where(sure | F.col("content").rlike(_ANCHOR)).select(
        "doc_id", "paragraph", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "similarity")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(read_corpus(spark, data_dir, "documents"))
