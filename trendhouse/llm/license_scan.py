"""Search for licence notices by their rarest words.

1. Each text's words are reduced to postings: places and words of the licence
   vocabulary only. The texts are read once for this.
2. Document frequencies of that vocabulary over all texts give its words' IDF.
3. A phrase is looked up by its rarest word. In texts that have it, the places
   of all its words, each less its offset in the phrase, are intersected: what
   is left are the places where the phrase stands.
4. Longer notices are templates, held as postings of their highest-IDF words. A
   text's places of these words, each less the word's offset in the template, are
   counted by template and start. Where enough of a template's IDF agrees on one
   start, and its mandatory key phrase stands in full within the template's reach,
   the licence is reported, even if other words of the notice were altered.
5. The score is the largest share of IDF found in place, of a phrase around its
   rarest word or of a reported template.

A-Z are lower-cased; a word is a run of ASCII letters and digits and of any
characters beyond ASCII. Missing and empty texts have no words.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, free_name, stored


class Phrase(NamedTuple):
    words: str
    label: str
    #: Whether the phrase counts as a plain licence statement.
    base: bool = False


PHRASES = (
    Phrase("under the mit license", "mit", True),
    Phrase("apache license version 2", "apache-2", True),
    Phrase("cc by nc", "cc-by-nc", True),
    Phrase("permission is hereby granted free of charge", "mit"),
    Phrase("licensed under the apache license", "apache-2"),
    Phrase("redistribution and use in source and binary forms", "bsd"),
    Phrase("gnu general public license", "gpl"),
    Phrase("gnu lesser general public license", "lgpl"),
    Phrase("mozilla public license", "mpl"),
    Phrase("creative commons attribution noncommercial", "cc-by-nc"),
    Phrase("spdx license identifier", "spdx"),
)


class Template(NamedTuple):
    words: str
    label: str
    #: Stands in every notice of this licence.
    key: str


#: Opening sentences of common licences and of their notices.
TEMPLATES = (
    Template("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction", "mit", "without restriction"),
    Template("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
             "provided that the above copyright notice and this permission notice appear in all copies", "isc", "without fee"),
    Template("redistribution and use in source and binary forms with or without modification are permitted provided that the "
             "following conditions are met", "bsd", "binary forms"),
    Template("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
             "license you may obtain a copy of the license at", "apache-2", "apache license"),
    Template("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
             "license as published by the free software foundation", "gpl", "gnu general public"),
    Template("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
             "public license as published by the free software foundation", "lgpl", "gnu lesser general public"),
    Template("this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
             "distributed with this file you can obtain one at", "mpl", "mozilla public"),
    Template("this work is licensed under a creative commons attribution noncommercial 4 0 international license to view a copy of "
             "this license visit", "cc-by-nc", "attribution noncommercial"),
    Template("this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
             "compile sell or distribute this software", "unlicense", "public domain"),
)
#: Only words of so many letters or more are looked up in templates; shorter ones say little.
LONG_WORD = 5
#: Share of a template's looked-up IDF that has to agree on one start. A word put in or left out parts a notice in two.
AGREEING = 0.45
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """A text's words; an empty string may stand before the first and after the last."""
    return F.split(F.translate(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), UPPER, LOWER), BETWEEN)


def add_postings(docs: DataFrame, text_column: str, vocabulary: list[str], n_words: str, postings: str) -> DataFrame:
    """``docs`` with the number of words and the array of (place, word) of words in ``vocabulary``."""
    found = free_name(docs, "found")
    lead = F.when(F.get(found, F.lit(0)) == "", 1).otherwise(0)
    trail = F.when((F.size(found) > 1) & (F.element_at(found, -1) == ""), 1).otherwise(0)
    places = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.get(F.col(found), i).isin(vocabulary))
    return (docs.withColumn(found, words(text_column))
            .withColumn(n_words, (F.size(found) - lead - trail).cast("long"))
            .withColumn(postings, F.transform(places, lambda i: F.struct((i - lead).alias("place"), F.get(F.col(found), i).alias("word"))))
            .drop(found))


def rarity(docs: DataFrame, postings: str, vocabulary: list[str]) -> dict[str, float]:
    """IDF of each word of ``vocabulary`` over all of ``docs``."""
    counts = (docs.select(F.explode(F.array_distinct(F.transform(postings, lambda p: p["word"]))).alias("word"))
              .groupBy("word").count())
    total, seen = docs.count(), {row["word"]: row["count"] for row in counts.collect()}  # a row for each vocabulary word
    return {word: math.log1p((1 + total) / (1 + seen.get(word, 0))) for word in vocabulary}


def _places(postings: str, word: str, offset: int) -> Column:
    """Where a phrase would start if ``word``, its word number ``offset``, belongs to it."""
    return F.transform(F.filter(postings, lambda p: p["word"] == word), lambda p: p["place"] - offset)


def phrase_starts(postings: str, phrase: str, idf: dict[str, float]) -> tuple[Column, Column]:
    """Places where ``phrase`` starts, and the best share of its IDF found in place."""
    parts = sorted(enumerate(phrase.split()), key=lambda part: -idf[part[1]])
    near = F.array_distinct(_places(postings, parts[0][1], parts[0][0]))
    agreeing = [F.array_intersect(near, _places(postings, word, offset)) for offset, word in parts[1:]]
    starts = reduce(F.array_intersect, agreeing, near)
    total = sum(idf[word] for _, word in parts)
    shares = F.transform(near, lambda start: reduce(
        lambda a, b: a + b, (F.when(F.array_contains(found, start), idf[word] / total).otherwise(0.0)
                             for found, (_, word) in zip(agreeing, parts[1:])), F.lit(idf[parts[0][1]] / total)))
    present = F.exists(postings, lambda p: p["word"] == parts[0][1])
    return (F.when(present, starts).otherwise(F.array().cast("array<int>")),
            F.when(present, F.when(F.size(starts) > 0, 1.0).otherwise(F.least(F.lit(1.0), F.array_max(shares)))).otherwise(0.0))


def template_index(templates: tuple[Template, ...], idf: dict[str, float]) -> list[tuple[str, int, int, float]]:
    """Postings (word, template, offset, share of the template's IDF) of each template's rarer half of long words."""
    index = []
    for number, template in enumerate(templates):
        places = [(word, offset) for offset, word in enumerate(template.words.split()) if len(word) >= LONG_WORD]
        distinct = sorted({word for word, _ in places}, key=lambda word: (-idf[word], word))
        rare = set(distinct[:len(distinct) // 2 + 1])
        total = sum(idf[word] for word, _ in places if word in rare)
        index += [(word, number, offset, idf[word] / total) for word, offset in places if word in rare]
    return index


def template_starts(posted: DataFrame, row: str, postings: str, templates: tuple[Template, ...], idf: dict[str, float],
                    agreeing: float = AGREEING) -> DataFrame:
    """For each ``row`` with any, the array ``_near`` of (template, start, share) where enough of a template agrees on one start."""
    index = posted.sparkSession.createDataFrame(template_index(templates, idf), "word string, template int, offset int, share double")
    found = (posted.select(row, F.explode(postings).alias("_p")).select(row, F.col("_p.place").alias("_place"), F.col("_p.word").alias("word"))
             .join(F.broadcast(index), "word"))  # a few rows for each template
    return (found.groupBy(row, "template", (F.col("_place") - F.col("offset")).alias("start")).agg(F.sum("share").alias("share"))
            .where(F.col("share") >= agreeing)
            .groupBy(row).agg(F.collect_list(F.struct("template", "start", "share")).alias("_near")))


def scan_licenses(docs: DataFrame, text_column: str = "text", phrases: tuple[Phrase, ...] = PHRASES,
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``docs`` without the text, with n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of base phrases; first_word and last_word are the
    smallest and largest of them, null without any. Labels are distinct,
    sorted and joined by commas. Other columns of ``docs`` are kept, repeated rows
    too, but it must not have columns of the names above.
    """
    plain = docs.select(text_column, F.struct(*(c for c in docs.columns if c != text_column), F.lit(None).alias("_")).alias("_rest"),
                        F.monotonically_increasing_id().alias("_row"))
    vocabulary = sorted({word for phrase in phrases for word in phrase.words.split()} |
                        {word for t in templates for word in [*t.key.split(), *(w for w in t.words.split() if len(w) >= LONG_WORD)]})
    posted = stored(add_postings(plain, text_column, vocabulary, "n_words", "_postings").drop(text_column), "postings")
    idf = rarity(posted, "_postings", vocabulary)
    found = [phrase_starts("_postings", phrase.words, idf) for phrase in phrases]
    names, keys = [f"_starts_{k}" for k in range(len(phrases))], [f"_keys_{k}" for k in range(len(templates))]
    placed = posted.select(
        "_row", "_rest", "n_words", *(starts.alias(name) for name, (starts, _) in zip(names, found)),
        *(phrase_starts("_postings", t.key, idf)[0].alias(name) for name, t in zip(keys, templates)),
        F.greatest(*(share for _, share in found)).alias("_score"))
    placed = placed.join(template_starts(posted, "_row", "_postings", templates, idf), "_row", "left")

    def verified(number: int) -> Column:
        """Starts of a template that have its key phrase in reach."""
        reach = len(templates[number].words.split())
        return F.filter("_near", lambda t: (t["template"] == number) & F.exists(
            keys[number], lambda key: key.between(t["start"] - 1, t["start"] + reach)))

    notices = F.coalesce(F.concat(*map(verified, range(len(templates)))), F.array())
    base = F.concat(*(name for name, phrase in zip(names, phrases) if phrase.base))

    def labels(those: list[tuple[str, Phrase]], more: Column | None = None) -> Column:
        stated = F.array_compact(F.array(*(F.when(F.size(name) > 0, F.lit(phrase.label)) for name, phrase in those)))
        return F.array_join(F.array_sort(F.array_distinct(stated if more is None else F.concat(stated, more))), ",")

    every = list(zip(names, phrases))
    label_of = F.array(*(F.lit(t.label) for t in templates))
    return placed.withColumn("_notices", notices).select(
        *(F.col("_rest")[c].alias(c) for c in docs.columns if c != text_column), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels([x for x in every if x[1].base]).alias("base_labels"),
        labels(every, F.transform("_notices", lambda t: F.get(label_of, t["template"]))).alias("labels"),
        F.least(F.lit(1.0), F.greatest("_score", F.array_max(F.transform("_notices", lambda t: t["share"])))).alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(documents(spark, folder).select("doc_id", "text"))
