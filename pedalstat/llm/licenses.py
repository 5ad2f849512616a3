"""Licence texts in documents, by votes on diagonals.

Every run of ``GRAM`` words of a document is joined to the places where the
licence passages hold the same run. A hit at word ``i`` of the document and word
``j`` of a passage votes for the diagonal ``i - j``: a copied passage lays all its
hits on one diagonal, and an inserted or missing word moves the rest to the next
one. Neighbouring diagonals are merged, and a merged span counts if it holds
enough of its passage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.llm.texts import text_id

GRAM = 4
#: Share of a passage's runs that a span must hold, and how far apart merged diagonals may lie.
LEAST_SHARE = 0.6
NEIGHBOUR = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence outright, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Passages by which common licences are known, by label: how they open, what they grant and what they disclaim.
PASSAGES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "Released under the MIT License",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version",
        "This work is licensed under the GNU General Public License, version 3",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0"],
    # The grant that all licences of the family share.
    "cc": [
        "Subject to the terms and conditions of this Public License, the Licensor hereby grants You a worldwide, royalty-free, "
        "non-sublicensable, non-exclusive, irrevocable license to exercise the Licensed Rights in the Licensed Material",
    ],
}


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def gram(words: Column, at: Column) -> Column:
    """Hash of the ``GRAM`` words from place ``at``; null where fewer are left."""
    return F.when(at + GRAM <= F.size(words), F.xxhash64(*(F.get(words, at + k) for k in range(GRAM))))


def phrase_label(words: Column, at: Column) -> Column:
    """Label of the phrase that starts at a place, else null."""

    def starts(phrase: str) -> Column:
        return reduce(Column.__and__, (F.get(words, at + k) == w for k, w in enumerate(phrase.split())))

    return F.coalesce(*(F.when(starts(phrase), label) for phrase, label in PHRASES.items()))


def passage_grams(spark: SparkSession) -> DataFrame:
    """``(gram, passage, label, place, grams)``: every run of every passage, a few hundred rows."""
    passages = [(label, text) for label, texts in PASSAGES.items() for text in texts]
    rows = [F.struct(F.lit(i).alias("passage"), F.lit(p[0]).alias("label"), F.lit(p[1]).alias("text")) for i, p in enumerate(passages)]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    worded = table.select("passage", "label", words_of(F.col("text")).alias("words"))
    placed = worded.select("*", F.posexplode("words").alias("place", "word"))
    return placed.select(
        gram(F.col("words"), F.col("place")).alias("gram"), "passage", "label", "place", (F.size("words") - GRAM + 1).alias("grams")
    ).where("gram IS NOT NULL")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of each document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``. ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are the smallest and largest of them (words count from 0; null
    without one), ``labels`` adds those of the spans found and ``score`` is the
    largest share of a passage that a span holds. A null or empty text has no words.
    Rows equal in ``doc_id`` and text are one document and give one row; an id on
    several texts gives a row for each. Other columns are not read.
    """
    at, words = F.col("at"), F.col("words")
    worded = docs.select("doc_id", text_id("text").alias("text_id"), words_of(F.col("text")).alias("words"))
    runs = worded.select("*", F.posexplode_outer("words").alias("at", "word")).select(
        "doc_id",
        "text_id",
        F.coalesce(at, F.lit(0)).alias("at"),
        F.size(words).alias("n_words"),
        phrase_label(words, at).alias("base"),
        gram(words, at).alias("gram"),
    )
    # The first word's row stays, so that documents without a hit keep a row.
    # The passages are fixed, so their table is broadcast whatever the documents are.
    hits = runs.join(F.broadcast(passage_grams(docs.sparkSession)), "gram", "left").where("at = 0 OR base IS NOT NULL OR passage IS NOT NULL")

    document = ["doc_id", "text_id"]
    diagonals = hits.groupBy(*document, "passage", "label", "grams", (at - F.col("place")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"),
        F.collect_set("place").alias("places"),
        F.collect_set(F.when(F.col("base").isNotNull(), F.struct("at", "base"))).alias("bases"),
    )
    line = Window.partitionBy(*document, "passage").orderBy("diagonal")
    starts = F.when(F.col("diagonal") - F.lag("diagonal").over(line) <= NEIGHBOUR, 0).otherwise(1)
    spans = diagonals.withColumn("starts", starts).withColumn("span", F.sum("starts").over(line))
    spans = spans.groupBy(*document, "passage", "label", "grams", "span").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
        F.flatten(F.collect_list("bases")).alias("bases"),
    )
    share = F.coalesce(F.col("held") / F.col("grams"), F.lit(0.0))
    found = spans.groupBy(*document).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("bases"))).alias("bases"),
        F.collect_set(F.when(share >= LEAST_SHARE, F.col("label"))).alias("spans"),
        F.max(share).alias("score"),
    )
    base_labels = F.array_distinct(F.col("bases.base"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("bases").cast("long").alias("n_base"),
        F.array_min("bases.at").cast("long").alias("first_word"),
        F.array_max("bases.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, "spans")), ",").alias("labels"),
        "score",
    )
