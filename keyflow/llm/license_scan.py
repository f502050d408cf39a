"""Find license names and license notices in whole texts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices that licenses ask to be put on a work, by the label that a match gives.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files, to deal in the Software without restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _places(phrase: str, label: str) -> Column:
    """(position from 0, label) wherever the phrase's words stand one after another in ``words``."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & F.coalesce(F.get(F.col("words"), i + k) == part, F.lit(False))
        return same

    at = F.filter(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))), here)
    return F.transform(at, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Add ``n_words`` and ``places``, an array of (position, label) of every phrase found.

    Only texts that hold the last word of a phrase are cut into words; the others are
    only counted. A null text has no words.
    """
    last = "|".join(sorted({p.split()[-1] for p in phrases}))
    maybe = F.coalesce(F.col("text").rlike(f"(?i)(?:{last})"), F.lit(False))
    found = [_places(phrase, label) for phrase, label in phrases.items()]
    words = F.when(maybe, words_of(F.col("text"))).otherwise(F.array().cast("array<string>"))
    return (
        docs.withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long"))
        .withColumn("words", F.explode(F.array(words)))  # computed once, though used by every phrase
        .withColumn("places", F.flatten(F.array(*found)))
        .drop("words")
    )


def _windows(size: int, rare: list[str]) -> Column:
    """Stretches of twice ``size`` words that hold a rare word, by the rare words' places in ``marks``.

    They start every half ``size``, so a notice stands whole in one of them even if
    half as many words are added to it.
    """
    step = (size + 1) // 2

    def around(mark: Column) -> Column:
        first = F.floor((mark["at"] - 2 * size) / step) + 1
        return F.sequence(F.greatest(first, F.lit(0)).cast("int"), F.floor(mark["at"] / step).cast("int"))

    starts = F.array_distinct(F.flatten(F.transform(F.filter("marks", lambda mark: mark["word"].isin(rare)), around)))
    return F.transform(starts, lambda k: F.struct(
        F.lit(size).alias("size"), F.slice("words", k * step + 1, F.lit(2 * size)).alias("block")))


def notice_blocks(docs: DataFrame, id_col: str, notices: dict[str, str], containment: float) -> DataFrame:
    """Every text block that holds at least ``containment`` of a notice's distinct words.

    A block is a stretch of twice as many words as the notice has, across line breaks, as notices
    are mostly wrapped. This is an exact set-similarity join: the notices' words are ordered
    by how many texts hold them, rarest first, and a block can only reach the threshold
    if it holds one of the first words of the notice (prefix filter), has enough of the
    notices' words (length filter) and has enough of them left after the first match
    (positional filter). What passes is compared in full. Returns the id, ``label``,
    ``block`` (its words) and ``share`` of the notice's words found.
    """
    spark = docs.sparkSession
    tokens = spark.createDataFrame(list(notices.items()), "label string, notice string").select(
        "label", F.size(words_of(F.col("notice"))).alias("size"), F.array_distinct(words_of(F.col("notice"))).alias("tokens")
    ).collect()
    vocabulary = sorted({t for row in tokens for t in row.tokens})
    known = F.lit(vocabulary)

    counted = dict(
        docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("token"))
        .groupBy("token").count().collect()  # a row per word of the notices
    )
    order = {t: n for n, t in enumerate(sorted(vocabulary, key=lambda t: (counted.get(t, 0), t)))}

    prefixes = []
    for row in tokens:
        ranked = sorted(row.tokens, key=order.get)
        needed = math.ceil(containment * len(ranked) - 1e-9)
        for place, token in enumerate(ranked[: len(ranked) - needed + 1]):
            prefixes.append((row.label, row.size, ranked, needed, place, token))
    prefix = spark.createDataFrame(
        prefixes, "label string, size int, notice array<string>, needed int, place int, token string"
    )
    first = sorted({p[5] for p in prefixes})
    marks = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x["word"].isin(first))
    windows = [_windows(size, sorted({p[5] for p in prefixes if p[1] == size})) for size in sorted({p[1] for p in prefixes})]
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ordered = F.transform(
        F.array_sort(F.transform("held", lambda t: F.struct(ranks[t].alias("rank"), t.alias("token")))), lambda x: x["token"]
    )
    left_here = F.size("ordered") - F.col("nth")
    left_there = F.size("notice") - F.col("place")
    share = F.size(F.array_intersect("ordered", "notice")) / F.size("notice")
    return (
        docs.where(F.col("text").rlike(f"(?i)(?:{'|'.join(first)})"))
        .select(id_col, F.explode(F.array(words_of(F.col("text")))).alias("words"))  # computed once, though used by every size
        .select(id_col, "words", F.explode(F.array(marks)).alias("marks"))
        .select(id_col, F.explode(F.concat(*windows)).alias("window"))
        .select(id_col, "window.*", F.array_intersect("window.block", known).alias("held"))
        .where(F.size("held") >= min(p[3] for p in prefixes))
        .withColumn("ordered", ordered)
        .select(id_col, "size", "block", "ordered", F.posexplode("ordered").alias("nth", "token"))
        .join(F.broadcast(prefix), ["size", "token"])
        .where((F.size("ordered") >= F.col("needed")) & (F.least(left_here, left_there) + F.col("place") >= F.col("needed")))
        .withColumn("share", share)
        .where(F.col("share") >= containment - 1e-9)
        .select(id_col, "label", "block", "share")
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, containment: float = 0.9) -> DataFrame:
    """License names and notices of every document.

    Returns the id column, ``n_words``, ``places`` (position and label of every phrase),
    ``labels`` (of phrases and of notices found in some block, distinct and sorted) and
    ``score``, the largest share of a notice's words found in one block, from the threshold
    up, else 1 where a phrase was found and 0 where none was. A null or empty text gives
    no words, places or labels. Rows with one id share the notices found in any of them.
    """
    docs = docs.select(id_col, "text")
    notes = (
        notice_blocks(docs, id_col, notices, containment)
        .groupBy(F.col(id_col).alias("noted_id"))
        .agg(F.collect_set("label").alias("noted"), F.max("share").alias("share"))
    )
    named = phrase_places(docs, phrases).drop("text")
    return (
        named.join(notes, F.col(id_col).eqNullSafe(F.col("noted_id")), "left")
        .withColumn("labels", F.array_sort(F.array_union(
            F.transform("places", lambda p: p["label"]), F.coalesce("noted", F.array().cast("array<string>")))))
        .withColumn("score", F.coalesce("share", F.when(F.size("places") > 0, 1.0).otherwise(0.0)))
        .select(id_col, "n_words", "places", "labels", "score")
    )
