"""Finding licence notices in documents with a classifier of paragraphs.

Logistic regression over hashed word n-grams tells licence families from each other and from any other text.  It
learns from the notices below and from paragraphs of the corpus.  How sure it must be is set on all paragraphs of the
corpus that name no licence, and a notice counts as confirmed if it also shares most word pairs with a notice of its family.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.llm.quality import let
from railbird.session import checkpoint_root, scratch_path

UNKNOWN = "unknown"
#: Customary notices by licence family, as projects put them on their files.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public domain": ["This is free and unencumbered software released into the public domain.", "Dedicated to the public domain under CC0 1.0."],
}
#: Made-up sentences that use the same words for other things.
OTHER = [
    "You need a driving license to rent a car here.",
    "The software was released in version 2.0 last year.",
    "Permission to enter the building is granted at the front desk.",
    "The general public may visit the library free of charge.",
    "The work is under way and the source of the river was found.",
    "Creative people share their work in common spaces.",
]
FAMILIES = [UNKNOWN, *NOTICES]
#: Words of which every notice has one.
HINT = r"(?i)licen[cs]e|permission|redistribut|domain"
#: What stands around the text of a line in a comment, and white space.
COMMENT_MARKS = r"^\s*(?:(?:[/*#;%!<>\"'-]+|(?i:rem|dnl)(?=\s|$))\s*)?|\s*(?:\*+/|-->|\*+)?\s*$"
#: Text that names a licence, in whatever words and of whatever family.
NAMED = (
    r"(?i)licen[cs]ed\s+under|\bcc[ -]?(by|0)\b|creative\s+commons|public\s+domain|terms\s+of\s+(the|an?)\s.{0,60}licen[cs]e"
    r"|\b(apache|mit|bsd|isc|gnu|general\s+public|[al]?gpl|mozilla|mpl|eupl|eclipse|artistic|boost)\b.{0,40}\blicen[cs]e"
)


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, text, words)``: the lines of whole texts that have words, numbered from 0.

    A notice that is wrapped over several lines is one paragraph with the number of its first line.
    """
    plain = lambda lines: F.transform(lines, lambda line, i: F.struct(i.alias("paragraph"), line.alias("text")))

    def joined(lines: Column) -> Column:
        def parts(notices: Column) -> Column:
            inside = lambda line: F.exists(notices, lambda n: (n["first"] <= line["paragraph"]) & (line["paragraph"] < n["first"] + n["lines"]))
            whole = F.transform(notices, lambda n: F.struct(n["first"].alias("paragraph"), n["text"].alias("text")))
            return F.concat(F.filter(plain(lines), lambda line: ~inside(line)), whole)

        return let(wrapped_notices(lines), parts)

    lines = F.split("text", "\n")
    found = F.when(F.col("text").rlike(HINT), let(lines, joined)).otherwise(plain(lines))
    return with_words(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.inline(found)))


def wrapped_notices(lines: Column, max_lines: int = 8) -> Column:
    """Neighbouring lines that together share more word pairs with a notice than any of them alone.

    Comment marks are taken off first, and blank lines end a paragraph.  Of spans that overlap, the one most like a
    notice stays, the shortest of several.
    """

    def spans(clean: Column) -> Column:
        def from_line(line: Column, i: Column) -> Column:
            longest = F.least(F.lit(max_lines), F.size(clean) - i)
            own = F.transform(F.sequence(F.lit(1), longest), lambda n: F.struct(i.alias("first"), n.alias("lines"), F.slice(clean, i + 1, n).alias("parts")))
            return F.filter(own, lambda s: ~F.array_contains(s["parts"], ""))

        return F.flatten(F.transform(clean, from_line))

    def rated(span: Column) -> Column:
        text = F.array_join(span["parts"], " ")
        share = let(words_of(text), lambda words: F.greatest(*[similarity(words, f) for f in NOTICES]))
        return F.struct((-share).alias("rank"), span["lines"].alias("lines"), span["first"].alias("first"), text.alias("text"))

    def apart(ordered: Column) -> Column:
        meets = lambda a, b: (a["first"] < b["first"] + b["lines"]) & (b["first"] < a["first"] + a["lines"])
        return F.aggregate(ordered, F.slice(ordered, 1, 0), lambda kept, s: F.when(F.exists(kept, lambda k: meets(k, s)), kept).otherwise(F.concat(kept, F.array(s))))

    clean = F.transform(lines, lambda line: F.regexp_replace(line, COMMENT_MARKS, ""))
    likely = F.filter(let(clean, spans), lambda s: F.array_join(s["parts"], " ").rlike(HINT))
    ordered = F.sort_array(F.filter(F.transform(likely, rated), lambda s: s["rank"] <= -0.5))
    return F.filter(let(ordered, apart), lambda s: s["lines"] > 1)


def words_of(text: Column) -> Column:
    """The lower-case words (letters and digits) of a text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def with_words(lines: DataFrame) -> DataFrame:
    """Adds the words of each text and drops texts without any."""
    return lines.withColumn("words", words_of(F.col("text"))).where(F.size("words") > 0)


def word_pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def names_no_licence() -> Column:
    """Whether a paragraph neither names a licence nor shares most word pairs with a notice."""
    alike = F.greatest(*[similarity(F.col("words"), f) for f in NOTICES]) >= 0.5
    # Spark prepares the shared parts of the comparison for every row unless a branch holds them.
    return ~F.col("text").rlike(NAMED) & ~F.when(F.col("text").rlike(HINT), alike).otherwise(False)


def fit_classifier(docs: DataFrame, max_samples: int = 400, features: int = 1 << 12) -> PipelineModel:
    """The classifier of paragraphs.

    Other text is learned from the paragraphs of at most ``max_samples`` documents, those with the smallest hashes of
    their ids, without those that name a licence.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    known = [(float(i), text) for i, family in enumerate(NOTICES, 1) for text in NOTICES[family]]
    examples = with_words(spark.createDataFrame(known + [(0.0, text) for text in OTHER], "label double, text string")).withColumn("weight", F.lit(20.0))
    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_samples)
    sample = paragraphs(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    others = sample.where(names_no_licence()).coalesce(1).checkpoint()
    rows = examples.unionByName(others.select(F.lit(0.0).alias("label"), "text", "words", F.lit(1.0).alias("weight")))
    rows = rows.coalesce(1)  # a few thousand short rows: one task makes the many passes over them cheap
    return Pipeline(
        stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="one"),
            HashingTF(numFeatures=features, binary=True, inputCol="pairs", outputCol="two"),
            VectorAssembler(inputCols=["one", "two"], outputCol="features"),
            LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, weightCol="weight"),
        ]
    ).fit(rows)


def score_paragraphs(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Every paragraph with its likeliest family, how likely that is, and whether it is surely ``other`` text.

    ``surest`` is the largest probability of a licence family.  Texts are kept only where a family is the likeliest.
    """
    scored = model.transform(paragraphs(docs)).withColumn("chances", vector_to_array("probability"))
    family = F.get(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int"))
    return scored.select(
        "doc_id", "paragraph", F.when(F.col("prediction") > 0, F.col("text")).alias("text"), family.alias("family"),
        F.array_max(F.slice("chances", 2, len(NOTICES))).alias("surest"), names_no_licence().alias("other"),
    )


def belief_threshold(scored: DataFrame) -> float:
    """The probability that at most one in 1000 paragraphs of other text exceeds, over all of them, and 0.5 at least."""
    return max(0.5, scored.where("other").agg(F.percentile_approx("surest", 0.999)).first()[0] or 0.0)


def fit_licences(docs: DataFrame, max_samples: int = 400, features: int = 1 << 12) -> tuple[PipelineModel, float]:
    """The classifier, and the probability from which a family is believed."""
    model = fit_classifier(docs, max_samples, features)
    return model, belief_threshold(score_paragraphs(docs, model))


def similarity(words: Column, family: str) -> Column:
    """The largest share of a notice's word pairs that the words hold, over the family's notices."""
    scores = []
    for notice in NOTICES[family]:
        own = word_pairs(words_of(F.lit(notice)))
        scores.append(F.size(F.array_intersect(word_pairs(words), own)) / F.size(F.array_distinct(own)))
    return F.greatest(*scores) if len(scores) > 1 else scores[0]


def find_licences(docs: DataFrame, model: PipelineModel, threshold: float, min_similarity: float = 0.6) -> DataFrame:
    """One row per paragraph that is taken for a licence notice, over whole texts.

    ``family`` is the likeliest family, of probability ``probability`` at least ``threshold``; ``similarity`` is the
    largest share of word pairs of one of its notices that the paragraph holds, and ``confirmed`` says whether that
    is ``min_similarity`` or more.

    Nothing is shuffled.  Null and empty texts have no paragraphs; a null ``doc_id`` stays null; repeated rows are
    reported each.  Other columns of ``docs`` are not read.
    """
    return believed(score_paragraphs(docs, model), threshold, min_similarity)


def believed(scored: DataFrame, threshold: float, min_similarity: float = 0.6) -> DataFrame:
    """The scored paragraphs that are taken for notices, as ``find_licences`` returns them."""
    found = with_words(scored.where((F.col("family") != UNKNOWN) & (F.col("surest") >= threshold)))
    shared = F.coalesce(*[F.when(F.col("family") == f, similarity(F.col("words"), f)) for f in NOTICES])
    found = found.select("doc_id", "paragraph", "text", "family", F.col("surest").alias("probability"), shared.alias("similarity"))
    return found.withColumn("confirmed", F.col("similarity") >= min_similarity)


def fit_and_find_licences(docs: DataFrame) -> DataFrame:
    """``find_licences`` with a classifier and threshold from the same documents; each paragraph is scored once."""
    saved = scratch_path(docs.sparkSession, "paragraphs")
    score_paragraphs(docs, fit_classifier(docs)).write.parquet(saved)
    scored = docs.sparkSession.read.parquet(saved)
    return believed(scored, belief_threshold(scored))
