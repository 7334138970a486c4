"""License notices in texts, by an exact set-similarity join.

A text's words are cut into overlapping blocks of twice the length of a template
(``BLOCK_STEP`` words at least), so that any notice of that length lies whole in one.
A block matches a template when it holds at least ``CONTAINED`` of its distinct words.

Comparing every block with every template is avoided by filters that lose no
match. All template words are ranked by how often they occur in the corpus,
rarest first. Of ``n`` distinct words ``need`` must be found, so a match has at least
one of the ``n - need + 1`` rarest: only blocks around these prefix words are looked
at. A block shorter than ``need`` is passed over, and as the words before the prefix
word are left out of the count, a place too far down the ranking cannot match.

Words are runs of letters, digits and non-ASCII characters, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of a template's distinct words that a block must hold.
CONTAINED = 0.8
BLOCK_STEP = 32

#: Phrases that name a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Characteristic sentences of public licenses, and their labels.
TEMPLATES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "gpl-notice": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-notice": "this work is licensed under a creative commons attribution license",
}

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The words of a text, each with one space before and after it."""
    joined = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NO_WORD, " ")
    return F.concat(F.lit(" "), F.trim(joined), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices of each document.

    Returns ``doc_id, n_words, n_base`` (places of ``PHRASES``), ``first_word``
    and ``last_word`` (the first and last of these places, counted in words from
    0), ``base_labels``, ``labels`` (with those of matching templates, sorted)
    and ``score``, the largest share of a template found in a matching block, 0
    without one. A NULL or empty text has no words and no labels. Repeated rows
    each get a row; other columns are ignored.
    """
    notices = find_notices(docs, templates or TEMPLATES)
    text = F.col("spaced")
    phrase = "|".join(PHRASES)
    pieces = F.when(text.rlike(f" (?:{phrase}) "), F.split(text, f"(?<= )(?=(?:{phrase}) )"))
    lower = F.lower(F.coalesce("text", F.lit("")))
    # Only a text with the last word of a phrase is worth rewriting.
    spaced = F.when(_any(F.contains(lower, F.lit(p.split()[-1])) for p in PHRASES), _spaced(F.col("text")))
    last = F.col("pieces")[F.size("pieces") - 1]
    found = [F.when(F.contains(text, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]
    based = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.regexp_count(lower, F.lit(_WORD)).alias("n_words"), spaced.alias("spaced"))
        .select("doc_id", "text_key", "n_words", "spaced", pieces.alias("pieces"), F.array_compact(F.array(*found)).alias("base"))
        .select(
            "doc_id", "text_key",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce(F.size("pieces") - 1, F.lit(0)).cast("long").alias("n_base"),
            (_spaces(F.col("pieces")[0]) - 1).cast("long").alias("first_word"),
            (_spaces(text) - _spaces(last) - 1).cast("long").alias("last_word"),
            F.array_sort("base").alias("base"),
        )
    )
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    # Repeated ids may have different texts, and some documents have no id.
    noticed = notices.withColumnsRenamed({"doc_id": "noticed_id", "text_key": "noticed_text"})
    same = F.col("doc_id").eqNullSafe(F.col("noticed_id")) & (F.col("text_key") == F.col("noticed_text"))
    return based.join(noticed, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def find_notices(docs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """``doc_id, text_key, found`` (labels) ``, score`` for documents with a block that
    matches a template."""
    ranked = _ranked_prefixes(docs, templates)
    prefix_words = sorted({word for _, word, *_ in ranked})
    # The templates are a fixed short list, so their words can be broadcast.
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(
        ranked, "label string, word string, need int, size int, rest array<string>, step int"))
    # Not a filter, which would lower the text again for each of the words.
    promising = _any(F.contains(F.lower("text"), F.lit(word)) for word in prefix_words)
    words = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.when(promising, F.split(F.trim(_spaced(F.col("text"))), " ")).alias("words"))
    start = F.explode(F.array(*(
        F.greatest(F.lit(0), (F.floor(F.col("at") / F.col("step")) - back) * F.col("step")) for back in (0, 1))))
    held = F.size(F.array_intersect("rest", "block"))
    return (
        words.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("at", "word"))
        .join(prefixes, "word")
        .select("doc_id", "text_key", "words", "label", "need", "size", "rest", "step", start.alias("start"))
        .select("doc_id", "text_key", "label", "need", "size", "rest",
                F.slice("words", F.col("start").cast("int") + 1, 2 * F.col("step")).alias("block"))
        .filter(F.size("block") >= F.col("need"))
        .select("doc_id", "text_key", "label", "need", (held / F.col("size")).alias("share"), held.alias("held"))
        .filter("held >= need")
        .groupBy("doc_id", "text_key").agg(F.collect_set("label").alias("found"), F.max("share").alias("score"))
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _ranked_prefixes(docs: DataFrame, templates: dict[str, str]) -> list[tuple[str, str, int, int, list[str], int]]:
    """``label, word, need, size, rest, step`` for the prefix words of each template.

    One pass counts the template words in all texts; one number for each comes
    back. ``rest`` is the ranking from the word on.
    """
    spark = docs.sparkSession
    vocabulary = sorted({word for text in templates.values() for word in text.split()})
    counted = (
        docs.select(F.explode_outer(F.split(F.lower("text"), _NO_WORD)).alias("word"))
        .join(F.broadcast(spark.createDataFrame([(word,) for word in vocabulary], "word string")), "word")
        .groupBy("word").count().collect()
    )
    frequency = dict.fromkeys(vocabulary, 0) | {row["word"]: row["count"] for row in counted}
    found = []
    for label, text in templates.items():
        ranking = sorted(set(text.split()), key=lambda word: (frequency[word], word))
        need = ceil(len(ranking) * CONTAINED)
        for place, word in enumerate(ranking[:len(ranking) - need + 1]):
            found.append((label, word, need, len(ranking), ranking[place:], max(BLOCK_STEP, len(text.split()))))
    return found


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents of a data set."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
