"""Licence notices in documents, by a positional index of rare words.

Notices, the ones below or the caller's own, are indexed by word and position.  A word's weight is its
inverse document frequency over the whole corpus, so the rarest licence words
lead.  A document's licence words are looked up in the index; each hit says
where the notice would have to begin, and hits that agree on that place add up.
A notice is found where enough of its weight stands at the right relative
positions and its key phrase stands there in full.

Besides, three phrases count wherever their words follow one another.

Texts are read in lower case (A-Z only); words are runs of letters, digits and
non-ASCII characters.  Null texts count as empty.  DataFrame functions only.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import read_table, stored, text_or_empty

#: Everything between words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that give a label by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, notice, and the phrase of it that must stand in full.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person obtaining a copy"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Common words, which the index leaves out unless a key phrase needs them.
COMMON = "a and any are as by for free in is it of or that the this to use with without".split()
#: Share of a notice's weight that has to stand in place.
ENOUGH = 0.6


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, NO_WORD), lambda w: w != "")


def _phrase_places(words: Column) -> Column:
    """Start and label of every place where a phrase stands."""

    def at(word: Column, i: Column) -> Column:
        place = F.lit(None)
        for phrase, label in PHRASES.items():
            *before, last = phrase.split()
            here = word == last
            for k, other in enumerate(reversed(before), 1):
                here = here & (i >= k) & (F.get(words, i - k) == other)
            place = F.when(here, F.struct((i - len(before)).cast("long").alias("start"), F.lit(label).alias("label"))).otherwise(place)
        return place

    return F.filter(F.transform(words, at), lambda x: x.isNotNull())


def _plain_words(text: str) -> list[str]:
    """The words of one notice, by the same rule as those of documents."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return [w for w in re.split(NO_WORD, lower) if w]


def _index(notices: Sequence[tuple[str, str, str]]) -> list[tuple[int, str, str, int, bool]]:
    """Postings: notice, label, word, position, and whether the key phrase needs it."""
    rows = []
    for n, (label, notice, key) in enumerate(notices):
        words, phrase = _plain_words(notice), _plain_words(key)
        first = next((i for i in range(len(words)) if phrase and words[i : i + len(phrase)] == phrase), None)
        if first is None:
            raise ValueError(f"the notice for {label!r} doesn't hold its key phrase {key!r}")
        if set(phrase) <= set(COMMON):
            raise ValueError(f"the key phrase {key!r} for {label!r} has common words only")
        for i, word in enumerate(words):
            needed = first <= i < first + len(phrase)
            if needed or word not in COMMON:
                rows.append((n, label, word, i, needed))
    return rows


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """One row for each document: its phrases, its labels, and how surely a notice stands in it.

    ``notices`` lists label, text and key phrase of each notice to look for, in any
    case and punctuation.  Their index is sent to all tasks, so it should hold
    licence texts, not a corpus.  Without notices only the three phrases count.
    """
    spark, postings = docs.sparkSession, _index(notices)
    rare = sorted({word for _, _, word, _, _ in postings if word not in COMMON})
    common = sorted({word for _, _, word, _, _ in postings if word in COMMON})
    text = text_or_empty()
    # A notice needs at least one of its rare words; without any, nothing else is looked at.
    some = F.arrays_overlap("words", F.array(*map(F.lit, rare)).cast("array<string>"))
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    listed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.cast("long").alias("place"))), lambda x: x["word"].isin(rare + common))
    scanned = stored(
        docs.select("doc_id", words_of(text).alias("words")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
            F.when(F.array_contains("words", "license"), _phrase_places(F.col("words"))).otherwise(none).alias("base"),
            F.when(some, listed).alias("hits"),
        ),
        "license_words",
    )
    hits = scanned.where("hits is not null").select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    documents = F.lit(scanned.count())
    frequency = hits.groupBy("row", "word").count().groupBy("word").agg(F.count("*").alias("n"))
    index = spark.createDataFrame(postings, "notice int, label string, word string, at int, needed boolean")
    weight = F.log((documents + 1) / (F.coalesce("n", F.lit(0)) + 0.5))
    weighed = stored(index.join(frequency, "word", "left").withColumn("weight", F.greatest(weight, F.lit(0.05))), "license_index")
    wanted = weighed.groupBy("notice").agg(F.sum("weight").alias("all_weight"), F.count_if("needed").alias("all_needed"))
    found = (
        hits.join(F.broadcast(weighed), "word")
        .groupBy("row", "notice", "label", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.sum("weight").alias("weight"), F.count_if("needed").alias("n_needed"))
        .join(F.broadcast(wanted), "notice")
        .where((F.col("n_needed") == F.col("all_needed")) & (F.col("weight") >= ENOUGH * F.col("all_weight")))
        .groupBy("row").agg(F.collect_set("label").alias("found"), F.max(F.col("weight") / F.col("all_weight")).alias("found_score"))
    )
    starts, base = F.col("base.start"), F.array_sort(F.array_distinct("base.label"))
    return scanned.drop("hits").join(found, "row", "left").select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce(F.least("found_score", F.lit(1.0)), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
