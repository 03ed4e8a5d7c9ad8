"""Detect license notices using only DataFrame functions.

Key phrases are matched word for word. Longer notices are often reworded or rewrapped, so they are matched with an
exact set containment join between text blocks and templates, using the prefix, length and positional filters of
Xiao et al. (2008).

Documents are read and tokenized once. Frequency counts and joins run on checkpointed document features, in which
each block retains only the words in the template vocabulary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_of, pushdown_barrier
from skytally.llm.tables import (
    ROW_KEY,
    row_key,
    checkpoint_and_clean_shuffles,
    text_or_empty,
)
from skytally.llm.words import split_words, words_of
from skytally.operators.joins import join_lookup

# Maps key phrases to license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps sentences from common license notices to license labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
    " with the License": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This work is licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation": "gpl",
    "GNU Affero General Public License": "agpl",
    "GNU Lesser General Public License": "lgpl",
    "Licensed under the MIT License": "mit",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

# Split blocks at blank lines or where a sentence ends at a line break, so wrapped sentences stay intact.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_percent: int = 85,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places``, ``matches``, ``labels`` and ``score`` per document.

    ``places`` holds the start index (``word``) and ``label`` of each phrase occurrence. ``matches`` holds the
    ``block``, ``template``, ``label`` and ``containment`` for each block containing at least ``min_percent`` of a
    template's distinct words. ``labels`` is the sorted union of the labels from both. ``score`` is the highest
    containment, 1 if a phrase matches, or 0 if nothing matches.

    Null and empty texts have no words and no matches. Each input row produces one output row, including duplicates
    and rows with a null id. Only the ``doc_id`` and ``text`` columns are read.
    """
    word_sets = [set(split_words(template)) for template in templates]
    if not word_sets or not all(word_sets) or not 0 < min_percent <= 100:
        raise ValueError(
            "There must be templates, each with a word, and min_percent must lie in 1 to 100."
        )
    doc_features = checkpoint_and_clean_shuffles(
        extract_document_features(docs, phrases, set().union(*word_sets))
    )
    matches = (
        _match_templates(doc_features, word_sets, list(templates.values()), min_percent)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("block", "template", "label", "containment"))
            ).alias("matches")
        )
    )
    labels = F.sort_array(F.array_union("places.label", "matches.label"))
    score = F.greatest(
        F.array_max("matches.containment"), (F.size("places") > 0).cast("double")
    )
    return (
        join_lookup(doc_features.drop("blocks"), matches, ROW_KEY, "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .select(
            "doc_id",
            "n_words",
            "places",
            "matches",
            labels.alias("labels"),
            score.alias("score"),
        )
    )


def extract_document_features(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: set[str]
) -> DataFrame:
    """Return each document's ``n_words``, ``places`` and ``blocks`` (the distinct vocabulary words per block)."""

    def filter_to_vocabulary(words: Column) -> Column:
        return F.array_distinct(
            F.filter(words, lambda word: word.isin(sorted(vocabulary)))
        )

    blocks = F.transform(F.split(text_or_empty(), _BLOCK_END_PATTERN), words_of)
    return (
        docs.select(pushdown_barrier("doc_id", *row_key(), blocks.alias("blocks")))
        .select("*", pushdown_barrier(F.flatten("blocks").alias("words")))
        .select(
            "doc_id",
            *ROW_KEY,
            F.size("words").cast("bigint").alias("n_words"),
            _phrase_positions(phrases).alias("places"),
            F.transform("blocks", filter_to_vocabulary).alias("blocks"),
        )
    )


def _match_templates(
    doc_features: DataFrame,
    word_sets: Sequence[set[str]],
    labels: Sequence[str],
    min_percent: int,
) -> DataFrame:
    """Return each ``block`` and ``template`` pair, with its ``label``, whose ``containment`` reaches ``min_percent``.

    Both sides are word sets sorted by corpus frequency, rarest first. If two sets overlap in ``needed`` words, each
    has at least that many words from the first shared word onward. It is therefore enough to index the template
    prefixes and to verify a block only against templates whose rare words appear early enough in it.
    """
    vocabulary = _sort_by_frequency(doc_features, set().union(*word_sets))
    entries = []
    for template_id, (word_set, label) in enumerate(zip(word_sets, labels)):
        words = [word for word in vocabulary if word in word_set]
        min_overlap = -(-min_percent * len(words) // 100)
        entries += [
            (word, template_id, label, words, min_overlap)
            for word in words[: len(words) - min_overlap + 1]
        ]
    prefix_index = _literal_table(
        doc_features,
        entries,
        ["token", "template", "label", "template_tokens", "needed"],
    )
    global_min_overlap = min(entry[-1] for entry in entries)

    # array_intersect preserves the order of its first argument.
    tokens = F.array_intersect(F.lit(vocabulary), "words")
    blocks = (
        doc_features.select(*ROW_KEY, F.posexplode("blocks").alias("block", "words"))
        .filter(F.size("words") >= global_min_overlap)
        .select(pushdown_barrier(*ROW_KEY, "block", tokens.alias("tokens")))
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - global_min_overlap + 1)
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    shared_tokens = F.when(
        length_filter & positional_filter,
        F.array_intersect("template_tokens", "tokens"),
    )
    containment = F.size("shared") / F.size("template_tokens")
    return (
        blocks.select("*", F.posexplode(prefix).alias("position", "token"))
        .join(F.broadcast(prefix_index), "token")
        .withColumn("shared", shared_tokens)
        .filter(
            (F.get("shared", 0) == F.col("token"))
            & (F.size("shared") >= F.col("needed"))
        )
        .select(
            *ROW_KEY, "block", "template", "label", containment.alias("containment")
        )
    )


def _sort_by_frequency(doc_features: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by the number of blocks containing them, rarest first. No other words can match."""
    occurrences = doc_features.select(F.explode(F.flatten("blocks")).alias("token"))
    counts = dict(occurrences.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _literal_table(
    df: DataFrame, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Build a DataFrame of literals in ``df``'s session. Unlike ``createDataFrame``, this needs no Python workers."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for value, name in zip(row, column_names)))
        for row in rows
    )
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def _phrase_positions(phrases: Mapping[str, str]) -> Column:
    """Return the start index (``word``) and ``label`` of each phrase match in the ``words`` column, in text order."""
    empty = F.array().cast("array<struct<word:bigint,label:string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size("words")),
            lambda start: all_of(
                F.get("words", start + offset) == word
                for offset, word in enumerate(phrase)
            ),
        )
        matches = F.transform(
            starts,
            lambda i: F.struct(
                i.cast("bigint").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(
            all_of(F.array_contains("words", word) for word in phrase), matches
        ).otherwise(empty)

    return F.sort_array(
        F.concat(
            empty,
            *(find_phrase(split_words(text), label) for text, label in phrases.items()),
        )
    )
