"""Finds license notices in documents, word for word or changed a little.

All pairs of neighbouring words of a text are hashed and joined to the places
where they stand in known notices. A pair at word ``p`` of the text and word ``q``
of a notice votes for the diagonal ``p - q``, where the notice would start.
Diagonals next to each other, as an added or missing word leaves them, are merged,
and a span counts once enough of the notice's pairs were found in it at about the
notice's length. A phrase must stand there word for word.

Words are runs of letters, digits and all characters beyond ASCII, in lower case. A null or empty text has no words and no spans. Repeated rows and
ids give a row each.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN, KRA = "\u212a", "\u0138"


class Notice(NamedTuple):
    """A text to look for, of two words or more, and the label it stands for."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Notice("mit", "mit license", True),
    Notice("apache", "apache license", True),
    Notice("gpl", "general public license", True),
)
# Sentences that software and documents carry to name their license.
NOTICES = (
    Notice("mit", "Released under the MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)

# Share of a notice's word pairs that a span must hold, and words added or missing in a row.
LEAST_FOUND = 0.6
SLACK = 3
# Word pairs of notices that are sent to every task; more are joined by key.
BROADCAST_PAIRS = 1_000_000
# Stands for the document itself among its pairs.
_ITSELF = 1 << 62


def words(text: Column) -> Column:
    """The words of a text in order."""
    # The Kelvin sign is the only other character whose lower case is a letter of ASCII.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit(KRA)))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _pairs(found: Column) -> Column:
    """Hashes of all neighbouring words; the place in the array is the first word's."""
    return F.zip_with(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _notice_pairs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """``pair, notice, label, exact, pairs, at``: where each word pair stands in the notices."""
    rows = [F.struct(F.lit(k).alias("notice"), F.lit(n.label).alias("label"), F.lit(n.exact).alias("exact"), F.lit(n.text).alias("text")) for k, n in enumerate(notices)]
    listed = spark.range(1).select(F.inline(F.array(*rows))).withColumn("found", _pairs(words(F.col("text"))))
    return listed.select("notice", "label", "exact", F.size("found").alias("pairs"), F.posexplode("found").alias("at", "pair"))


def find_notices(documents: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """``doc_id, n_words, spans`` of each document.

    ``spans`` lists ``label, exact, first_word, last_word, share``: the notices
    found, with the places of their first and last word and the share of their
    word pairs that is there.
    """
    known = _notice_pairs(documents.sparkSession, notices)
    # Every document also brings one pair of its own, so that those without a notice stay.
    itself = documents.sparkSession.range(1).select(F.lit(_ITSELF).alias("pair"), F.lit(None).cast("int").alias("notice"), F.lit("").alias("label"), F.lit(False).alias("exact"), F.lit(0).alias("pairs"), F.lit(-1).alias("at"))
    known = known.select(*itself.columns).union(itself)
    if sum(len(n.text) for n in notices) <= BROADCAST_PAIRS:
        known = F.broadcast(known)

    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("words"))
    # Counted before the pairs are exploded, so that the words don't go along with each pair.
    counted = texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.array_append(_pairs(F.col("words")), F.lit(_ITSELF)).alias("found"))
    pairs = counted.select("doc_id", "row", "n_words", F.posexplode("found").alias("place", "word_pair"))
    document = ["row", "doc_id", "n_words"]
    votes = pairs.join(known, F.col("word_pair") == F.col("pair")).select(*document, "notice", "label", "exact", "pairs", "at", (F.col("place") - F.col("at")).alias("diagonal"))

    # Dealt by document once; all further steps keep to that.
    notice = [*document, "notice", "label", "exact", "pairs"]
    diagonals = votes.repartition("row").groupBy(*notice, "diagonal").agg(F.collect_set("at").alias("at"))
    before = F.lag("diagonal").over(Window.partitionBy(*notice).orderBy("diagonal"))
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - before > SLACK), F.lit(True))
    starts = diagonals.withColumn("starts", apart.cast("int"))
    merged = starts.withColumn("span", F.sum("starts").over(Window.partitionBy(*notice).orderBy("diagonal")))
    spans = merged.groupBy(*notice, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"),
        F.min(F.col("diagonal") + F.array_min("at")).cast("long").alias("first_word"),
        (F.max(F.col("diagonal") + F.array_max("at")) + 1).cast("long").alias("last_word"),
    )
    share = F.col("found") / F.col("pairs")
    length = F.col("last_word") - F.col("first_word")
    there = F.when(F.col("exact"), share == 1).otherwise((share >= LEAST_FOUND) & (length * LEAST_FOUND <= F.col("pairs") + SLACK))
    span = F.when(F.col("notice").isNotNull() & there, F.struct("label", "exact", "first_word", "last_word", share.alias("share")))
    return spans.groupBy(*document).agg(F.sort_array(F.collect_list(span)).alias("spans")).drop("row")
