"""Licence notices in texts, by a positional index of rare licence words.

The index lists where the rare words of each notice stand in it. How rare a word is gets counted over
all documents. One pass over a text finds the places of its rare licence words. Each place, less the
word's position in a notice, tells where that notice would begin; places that agree are intersected.
Only there the mandatory key phrases are compared, and the rest of the notice, most of which must stand
at its place too. Everything runs as DataFrame functions, row by row, without a shuffle of texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.session import load_table

# Label and text of notices that are one key phrase, as lower-case words. The first group is always reported on its own.
BASE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
MORE_PHRASES = (
    ("agpl-3", "gnu affero general public license version 3"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "apache license 2"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2", "mozilla public license version 2"),
    ("unlicense", "free and unencumbered software released into the public domain"),
)
_GNU_HEADER = (
    "this program is free software you can redistribute it and or modify it under the terms of the {name} as published by "
    "the free software foundation either version {version} of the license or at your option any later version"
)
# Label, text and key phrases of notices that head the files of a project. Words outside of the key phrases may differ.
FILE_HEADERS = tuple(
    (label, _GNU_HEADER.format(name=name, version=version), (name, f"version {version} of the license"))
    for label, name, version in (
        ("agpl-3", "gnu affero general public license", "3"),
        ("gpl-2", "gnu general public license", "2"),
        ("gpl-3", "gnu general public license", "3"),
        ("lgpl", "gnu lesser general public license", "2 1"),
        ("lgpl", "gnu lesser general public license", "3"),
    )
) + (
    (
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        ("apache license version 2 0",),
    ),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at",
        ("mozilla public license v 2 0",),
    ),
)
# So much of a notice's words must stand at their places.
LEAST_AGREEING = 0.6
# Runs of ASCII characters other than letters and digits part words.
_PARTING = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """The words of a text in order, with A-Z as a-z, and an empty one before and after if a mark stands there.

    The Kelvin sign is the one other character with a plain ASCII letter as its lower case, so
    another letter takes its place.
    """
    return F.split(F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ"))), _PARTING)


def _word_weights(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each licence word over all documents (one row a word reaches the driver)."""
    listed = F.array(*map(F.lit, vocabulary))
    counts = docs.select(F.explode(F.array_union(F.array_intersect(_words(text), listed), F.array(F.lit("")))).alias("word")).groupBy("word").count()
    found = {row["word"]: row["count"] for row in counts.collect()}
    return {word: math.log((1 + found.get("", 0)) / (1 + found.get(word, 0))) + 1e-3 for word in vocabulary}


@dataclass(frozen=True)
class Notice:
    """A notice's label, words and key phrases; positions count from the first word of the first key phrase."""

    label: str
    words: tuple[str, ...]
    keys: tuple[tuple[int, tuple[str, ...]], ...]
    first: int
    is_base: bool = False

    @staticmethod
    def of(label: str, text: str, phrases: tuple[str, ...] = (), is_base: bool = False) -> Notice:
        words = tuple(text.split())
        keys = [tuple(phrase.split()) for phrase in phrases or (text,)]
        starts = [next(i for i in range(len(words)) if words[i: i + len(key)] == key) for key in keys]
        return Notice(label, words, tuple((start - starts[0], key) for start, key in zip(starts, keys)), starts[0], is_base)

    def postings(self, weights: dict[str, float]) -> list[tuple[str, int]]:
        """The two rarest words of the key phrases, each with its position."""
        each = [(word, at + i) for at, key in self.keys for i, word in enumerate(key)]
        return sorted(each, key=lambda posting: (-weights[posting[0]], posting[1]))[:2]


NOTICES = (
    *(Notice.of(*notice, is_base=True) for notice in BASE_PHRASES),
    *(Notice.of(*notice) for notice in MORE_PHRASES + FILE_HEADERS),
)


def _places(words: Column, rare: Column, notice: Notice, weights: dict[str, float]) -> Column:
    """Positions in `words` of the first key phrase of `notice`; `rare` holds the positions of all indexed words."""

    def begins(word: str, at: int) -> Column:
        return F.transform(F.filter(rare, lambda i: F.get(words, i) == word), lambda i: i - at)

    def confirmed(i: Column) -> Column:
        found = i >= 0
        for at, key in notice.keys:
            found &= F.slice(words, F.greatest(i + at, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))
        if len(notice.words) > len(notice.keys[0][1]):
            ahead = F.array(*map(F.lit, notice.words))
            agree = F.filter(F.transform(ahead, lambda word, at: F.get(words, i + at - notice.first) == word), lambda same: same)
            found &= F.size(agree) >= LEAST_AGREEING * len(notice.words)
        return found

    return F.filter(F.array_intersect(*(begins(*posting) for posting in notice.postings(weights))), confirmed)


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every text.

    Returns per input row: the id, n_words, n_base (places of the base phrases), first_word and
    last_word (smallest and largest position of those, from 0; null without any), base_labels and
    labels (of the base phrases, and of all notices; distinct, sorted, joined by commas, empty without any)
    and score: 0 without a notice, and nearer to 1 the rarer the words of the phrases found are.

    Null and empty texts have no words. Rows are judged one by one, so repeated rows give repeated
    results, and other columns are ignored.
    """
    weights = _word_weights(docs, text_column, sorted({word for notice in NOTICES for _, key in notice.keys for word in key}))
    postings = [notice.postings(weights) for notice in NOTICES]
    rarest = sorted({first for (first, _), _ in postings})
    indexed = sorted({word for posting in postings for word, _ in posting})
    words = F.col("words")
    split = docs.select(F.col(id_column).alias("id"), _words(text_column).alias("words"))
    ahead = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    after = F.when(F.element_at("words", -1) == "", 1).otherwise(0)
    split = split.select(
        "id", ahead.alias("ahead"), F.greatest(F.size("words") - ahead - after, F.lit(0)).cast("bigint").alias("n_words"),
        # Most texts hold none of the rarest words, and their words are not looked at again.
        F.when(F.arrays_overlap("words", F.array(*map(F.lit, rarest))), words).alias("words"),
    )
    rare = F.array_compact(F.transform(words, lambda word, i: F.when(word.isin(indexed), i)))
    found = split.withColumn("rare", F.when(words.isNotNull(), rare)).select(
        "id", "ahead", "n_words",
        *(F.when(words.isNotNull(), _places(words, F.col("rare"), notice, weights)).alias(f"places_{i}") for i, notice in enumerate(NOTICES)),
    )
    is_there = [F.coalesce(F.size(f"places_{i}") > 0, F.lit(False)) for i in range(len(NOTICES))]

    def labels(chosen: list[int]) -> Column:
        named = F.array(*(F.when(is_there[i], F.lit(NOTICES[i].label)) for i in chosen))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    base = [i for i, notice in enumerate(NOTICES) if notice.is_base]
    starts = F.flatten(F.array(*(F.coalesce(F.col(f"places_{i}"), F.array().cast("array<int>")) for i in base)))
    rarity = [sum(weights[word] for _, key in notice.keys for word in key) for notice in NOTICES]
    weight = sum((F.when(there, value).otherwise(0.0) for there, value in zip(is_there, rarity)), F.lit(0.0))
    return found.withColumn("starts", starts).select(
        F.col("id").alias(id_column),
        "n_words",
        F.size("starts").cast("bigint").alias("n_base"),
        (F.array_min("starts") - F.col("ahead")).cast("bigint").alias("first_word"),
        (F.array_max("starts") - F.col("ahead")).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(list(range(len(NOTICES)))).alias("labels"),
        (1 - F.exp(-weight / 4)).alias("score"),
    )


def license_notices_job(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of the `documents` table."""
    return license_notices(load_table(spark, tables, "documents"))
