"""Find licence notices in documents and name the licence family.

A multinomial logistic regression on hashed word n-grams classifies every paragraph of every
text.  A paragraph is a line, together with lines that carry on its sentence.  The classifier is
trained from the templates below, whole and in parts, against ordinary paragraphs and general
legal talk, which form the class ``unknown``.  How far its probabilities can be trusted is
measured on templates and paragraphs that a first fit has not seen; a paragraph whose
calibrated probability stays below ``CERTAIN`` is unknown, unless it holds a template of the
predicted family nearly whole.  A prediction is confirmed when the paragraph
shares enough word pairs with a template of its family.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed

UNKNOWN = "unknown"
CERTAIN = 0.7
LEAST_SHARED = 0.5
NEARLY_WHOLE = 0.8  # share of a template's word pairs
ORDINARY_PARAGRAPHS = 2_000  # bound on the ordinary paragraphs that the classifier is fitted to
# Paragraphs with these may be notices, so they don't teach what ordinary text looks like.
NOTICE_WORDS = r"licen[sc]|copyright|spdx|creative commons|\bcc0?\b|hereby granted|redistribution and use"
TEMPERATURES = (0.25, 0.5, 1.0, 2.0, 4.0)

# Short notices by licence family, in the wording that the licences' stewards recommend.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is available under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Distributed under the terms of the GNU GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "bsd": [
        "This software is released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Licensed under the two-clause BSD license.",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under CC BY-SA 4.0."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available under CC BY-NC-SA 4.0 for non-commercial use."],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright to this work under CC0 1.0.",
        "Dedicated to the public domain under CC0."],
    UNKNOWN: [
        "All rights reserved.", "See the terms of use for this site.", "Her driving license was issued last year.",
        "The license fee is due in March.", "This page is available in other languages.",
        "Version 2.0 of the program was released in May.", "The work of the commission is under way.",
        "Permission to enter the building is granted by the office.", "The general public may visit the foundation."],
}


def words(paragraph: Column) -> Column:
    """Lower-case words and numbers, with dots and hyphens inside them kept."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"))


def _pairs(tokens: Column) -> Column:
    """The distinct word pairs of a paragraph; one word alone pairs with nothing."""
    following = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.array_distinct(F.filter(F.arrays_zip(tokens.alias("a"), following.alias("b")), lambda p: p["b"].isNotNull()))


def _templates(spark: SparkSession) -> DataFrame:
    """family, paragraph and held_back: every third template of a family, with all parts made of it."""
    rows = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(text).alias("paragraph"), F.lit(k % 3 == 2).alias("held_back"))
                     for family, texts in TEMPLATES.items() for k, text in enumerate(texts)])
    return spark.range(1).select(F.explode(rows).alias("row")).select("row.*")


def _examples(templates: DataFrame, ordinary: DataFrame) -> DataFrame:
    """Labelled token lists: whole templates, their parts, templates amid other words, and ordinary text."""
    known = templates.select("family", "held_back", words(F.col("paragraph")).alias("tokens"))
    size = F.size("tokens")
    parts = known.select("family", "held_back", F.explode(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda k: F.slice(
        F.col("tokens"), F.when(k % 2 == 0, 1).otherwise(F.greatest(F.lit(1), F.floor(size * k / 20).cast("int"))),
        F.greatest(F.lit(3), (size - F.floor(size * k / 12)).cast("int"))))).alias("tokens"))
    held_back = F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0
    others = ordinary.select(F.lit(UNKNOWN).alias("family"), held_back.alias("held_back"), words(F.col("paragraph")).alias("tokens"))
    return known.union(parts).union(others).where(F.size("tokens") > 0)


class LicenceModel:
    """The fitted classifier with its calibration."""

    def __init__(self, model: PipelineModel, families: list[str], temperature: float):
        self.model, self.families, self.temperature = model, families, temperature

    def predicted(self, tokens: DataFrame) -> DataFrame:
        """Add family and probability to rows with a ``tokens`` column."""
        scores = F.transform(vector_to_array("scores"), lambda s: s / self.temperature)
        chances = F.transform(scores, lambda s: F.exp(s - F.array_max("_scores")))
        best = F.array_max("_scores")
        return (self.model.transform(tokens).withColumn("_scores", scores)
                .withColumn("family", F.array(*map(F.lit, self.families))[F.array_position("_scores", best).cast("int") - 1])
                .withColumn("probability", 1 / F.aggregate(chances, F.lit(0.0), lambda a, b: a + b))
                .drop("_scores", "scores", "features", "pairs", "one", "two", "chances", "prediction"))


def train(paragraphs: DataFrame) -> LicenceModel:
    """Fit the classifier to the templates and a bounded sample of ordinary ``paragraphs``.

    A first fit leaves out the held-back examples, which then show how sure it should be; the
    final one learns from all.  The sample is drawn by a hash from the whole table.
    """
    spark = paragraphs.sparkSession
    templates = _templates(spark)
    named = F.lower("paragraph").rlike(NOTICE_WORDS)
    ordinary = (paragraphs.where(~named).orderBy(F.xxhash64("doc_id", "paragraph_no", "paragraph")).limit(ORDINARY_PARAGRAPHS)
                .select("paragraph"))
    families = list(TEMPLATES)
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    examples = checkpointed(_examples(templates, ordinary).withColumn("label", label.cast("double")).coalesce(2))
    steps = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="one", numFeatures=1 << 13, binary=True),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        HashingTF(inputCol="pairs", outputCol="two", numFeatures=1 << 13, binary=True),
        VectorAssembler(inputCols=["one", "two"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.003, maxIter=40, standardization=False,
                           rawPredictionCol="scores", probabilityCol="chances"),
    ])
    scored = steps.fit(examples.where("NOT held_back")).transform(examples.where("held_back")).withColumn("s", vector_to_array("scores"))
    losses = []
    for t in TEMPERATURES:
        top = F.array_max("s")
        total = F.aggregate("s", F.lit(0.0), lambda a, s: a + F.exp((s - top) / t))
        own = (F.element_at("s", F.col("label").cast("int") + 1) - top) / t
        losses.append(F.avg(F.log(total) - own).alias(f"t{len(losses)}"))
    loss = scored.agg(*losses).first()
    best = min(range(len(TEMPERATURES)), key=lambda k: math.inf if loss[k] is None else loss[k])
    return LicenceModel(steps.fit(examples), families, TEMPERATURES[best])


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph_no (from 0) and paragraph for each paragraph of every text with anything in it.

    A line that begins in lower case after one without closing punctuation belongs to its paragraph.
    """
    text = F.regexp_replace("text", r"(?<=[^\s.!?:;])[ \t]*\R[ \t]*(?=\p{Ll})", " ")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(text, r"\R")))
            .toDF("doc_id", "paragraph_no", "paragraph").where("paragraph RLIKE '\\\\S'"))


def licence_notices(docs: DataFrame) -> DataFrame:
    """The licence notices of all documents: doc_id, paragraph_no, family, probability, shared, confirmed.

    Null and empty texts have none.  Repeated rows give repeated notices.  ``shared`` is the
    largest share of a family template's word pairs, or of the paragraph's, found in both.
    """
    paragraphs = paragraphs_of(docs)
    model = train(paragraphs)
    found = (model.predicted(paragraphs.withColumn("tokens", words(F.col("paragraph"))))
             .where(F.col("family") != UNKNOWN))
    pairs = _pairs(F.col("tokens"))
    templates = F.create_map(*[x for family, texts in TEMPLATES.items() for x in (
        F.lit(family), F.array(*[_pairs(words(F.lit(text))) for text in texts]))])
    shares = F.transform(templates[F.col("family")], lambda t: F.size(F.array_intersect(t, pairs))
                         / F.greatest(F.lit(1), F.least(F.size(t), F.size(pairs))))
    held = F.array_max(F.transform(templates[F.col("family")], lambda t: F.size(F.array_intersect(t, pairs))
                                   / F.greatest(F.lit(1), F.size(t))))
    found = found.where((F.col("probability") >= CERTAIN) | (held >= NEARLY_WHOLE))
    return (found.withColumn("shared", F.array_max(shares)).withColumn("confirmed", F.col("shared") >= LEAST_SHARED)
            .select("doc_id", "paragraph_no", "family", "probability", "shared", "confirmed"))
