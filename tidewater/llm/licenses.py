"""Find licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression on hashed word n-grams names the licence family of a paragraph. It
is trained on the notices below and on ordinary paragraphs of the corpus. A prediction counts as
confirmed only if enough of a notice of that family stands in the paragraph; a paragraph about
licensing that no family claims with enough certainty is 'unknown'.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import store

# Usual short notices of common licences.
NOTICES = {
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Licensed under the BSD 3-Clause License."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all-rights-reserved": ["Copyright. All rights reserved."],
}
FAMILIES = ["none", *NOTICES]
# A paragraph with one of these words is about licensing, whether or not a notice is found in it.
ABOUT = r"(?i)licen[sc]|copyright|permi(ssion|tted)|redistribut"
FEATURES = 4096
ORDINARY = 2000    # corpus paragraphs that train the class 'none'; the sample has this size at most
CONFIRMED = 0.6    # share of a notice's word pairs that must stand in the paragraph
FALSE_ALARMS = 0.01  # share of ordinary paragraphs that may pass as a licence when the limit is set


def notice_words(notice: str) -> list[str]:
    """The words of a notice, cut as :func:`words` cuts them."""
    return [w for w in re.split(r"[^a-z0-9.]+|[.](?![0-9])", notice.lower()) if w]


def notice_pairs(notice: str) -> list[str]:
    """The distinct word pairs of a notice."""
    w = notice_words(notice)
    return sorted({f"{a} {b}" for a, b in zip(w, w[1:])})


def telling_pairs() -> str:
    """A pattern that matches every lower-case text that holds CONFIRMED or more of a notice.

    Such a text lacks only so many of the notice's pairs, so it has one of any larger choice of them.
    The longest are chosen, as these are rare in other texts.
    """
    chosen = set()
    for notice in sum(NOTICES.values(), []):
        pairs = notice_pairs(notice)
        need = sum(k / len(pairs) < CONFIRMED for k in range(len(pairs)))
        chosen.update(sorted(pairs, key=len)[need - 1:])
    between = r"(?:[^\p{L}\p{N}.]|[.](?!\p{N}))+"
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(between.join(map(re.escape, p.split())) for p in sorted(chosen)) + ")"


REACH = max(len(notice_words(t)) for texts in NOTICES.values() for t in texts) - 1  # words from a notice's first to its last


def words(c: str) -> Column:
    return F.array_remove(F.split(F.lower(c), r"[^\p{L}\p{N}.]+|[.](?!\p{N})"), "")


def with_grams(rows: DataFrame, w: Column | None = None) -> DataFrame:
    """Add the paragraph's words, or those given, (w), and these with their pairs (grams), in lower case."""
    return rows.withColumn("w", words("paragraph") if w is None else w).withColumn("grams", F.expr(
        "concat(w, transform(slice(w, 1, greatest(size(w) - 1, 0)), (x, i) -> concat(x, ' ', w[i + 1])))"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, paragraph, before, after) of every line of every whole text; a null text has none.

    ``before`` and ``after`` are the neighbouring lines that a notice wrapped over several lines can
    reach from this one. They end at a line without words.
    """
    lines = docs.select("doc_id", F.split("text", "\n").alias("lines"))
    near = f"""transform(lines, (p, i) -> struct(i as line, p as paragraph,
        concat(array_join(slice(lines, greatest(i - {REACH}, 0) + 1, least(i, {REACH})), '\n'), '\n') as before,
        concat('\n', array_join(slice(lines, i + 2, {REACH}), '\n')) as after))"""
    blank = r"[^\p{L}\p{N}\n]*+"
    return lines.select("doc_id", F.explode(F.expr(near)).alias("x")).select(
        "doc_id", "x.line", "x.paragraph",
        F.element_at(F.split("x.before", rf"(?<![^\n]){blank}\n"), -1).alias("before"),
        F.element_at(F.split("x.after", rf"\n{blank}(?=\n|\z)"), 1).alias("after"))


def training_rows(spark: SparkSession, ordinary: DataFrame) -> DataFrame:
    """(label, grams): each notice whole, with a word left out and within other words; ordinary paragraphs."""
    notices = spark.createDataFrame([(float(k), t) for k, f in enumerate(FAMILIES) if k for t in NOTICES[f]], "label double, paragraph string")
    words = notices.withColumn("w", F.split("paragraph", " "))
    less = words.select("label", F.explode(F.expr(
        "transform(sequence(0, size(w)), i -> array_join(filter(w, (x, k) -> k != i), ' '))")).alias("paragraph"))
    around = less.join(ordinary.limit(5).select(F.substring("paragraph", 1, 60).alias("p")), how="left").select(
        "label", F.concat_ws(" ", "p", "paragraph", "p").alias("paragraph"))
    none = ordinary.select(F.lit(0.0).alias("label"), "paragraph")
    return with_grams(less.union(around).union(none)).select("label", "grams")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per line about licensing: doc_id, line, family, probability, overlap, confirmed.

    ``family`` is the classifier's, or 'unknown' where no family is certain enough or the notice text
    doesn't confirm it. ``overlap`` is the share of that family's closest notice found in the line.
    A line that holds only part of a notice is judged together with the lines around it if the notice
    runs on across the line's end or start, so each line of a wrapped notice names its family. Null
    and empty texts give no rows; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    telling = telling_pairs()

    def likely(c: Column) -> Column:
        return c.rlike(ABOUT) | F.lower(c).rlike(telling)

    lines = paragraphs(docs.select("doc_id", "text").where(likely(F.col("text"))))
    next_word = F.regexp_extract("after", r"^[^\p{L}\p{N}]*+[\p{L}\p{N}.]*+", 0)
    about = store(lines.where(F.col("paragraph").rlike(ABOUT) | F.lower(F.concat("paragraph", next_word)).rlike(telling)),
                  "licence-lines")
    ordinary = store(docs.select(F.substring_index("text", "\n", 2).alias("paragraph"), F.xxhash64("text").alias("h"))
                     .where(~likely(F.col("paragraph"))).orderBy("h").limit(ORDINARY).select("paragraph"), "ordinary")
    tf = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    train = store(training_rows(spark, ordinary), "training")
    model = LogisticRegression(regParam=0.001, maxIter=20, family="multinomial").fit(tf.transform(train))

    def classified(rows: DataFrame) -> DataFrame:
        p = model.transform(tf.transform(rows)).withColumn("p", vector_to_array("probability"))
        return p.withColumn("best", F.array_max(F.expr("slice(p, 2, size(p) - 1)"))).withColumn(
            "family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("p", F.col("best")).cast("int")))

    limit = classified(with_grams(ordinary)).agg(F.percentile("best", F.lit(1 - FALSE_ALARMS))).first()[0]
    limit = max(limit or 0.0, 0.5)

    def overlap(grams: str) -> Column:
        shares = []
        for family, pairs in ((f, notice_pairs(t)) for f, texts in NOTICES.items() for t in texts):
            found = F.size(F.array_intersect(grams, F.array(*map(F.lit, pairs)))) / len(pairs)
            shares.append(F.when(F.col("family") == family, found).otherwise(0.0))
        return F.greatest(*shares)

    def judged(rows: DataFrame) -> DataFrame:
        return classified(rows).withColumn("overlap", overlap("grams")).withColumn(
            "confirmed", (F.col("best") >= limit) & (F.col("overlap") >= CONFIRMED))

    verdict = F.struct("family", "best", "overlap", "confirmed")
    alone = judged(with_grams(about)).select("doc_id", "line", "paragraph", "before", "after", F.col("w").alias("own"), verdict.alias("alone"))
    sides = (alone.withColumn("b", words("before")).withColumn("a", words("after"))
             .withColumn("b", F.expr(f"slice(b, greatest(size(b) - {REACH}, 0) + 1, {REACH})"))
             .withColumn("a", F.slice("a", 1, REACH))
             .withColumn("across", F.expr("array(get(b, size(b) - 1) || ' ' || get(own, 0), get(own, size(own) - 1) || ' ' || get(a, 0))")))
    rows = judged(with_grams(sides, F.concat("b", "own", "a")))
    wrapped = ~F.col("alone.confirmed") & F.col("confirmed") & (overlap("across") > 0)
    rows = rows.select("doc_id", "line", "paragraph", F.when(wrapped, verdict).otherwise(F.col("alone")).alias("v"))
    return (rows.where(F.col("v.confirmed") | F.col("paragraph").rlike(ABOUT))
            .select("doc_id", "line", F.when(F.col("v.confirmed"), F.col("v.family")).otherwise("unknown").alias("family"),
                    F.col("v.best").alias("probability"), "v.overlap", "v.confirmed"))
