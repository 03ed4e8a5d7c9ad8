"""Detect and remove benchmark contamination in training documents using only DataFrame functions.

The word n-grams of the benchmark items are hashed and broadcast. Each sliding window of each document is looked up
during the scan, so only the hits are shuffled for verification against the actual n-grams.

Documents and items with null or empty text have no words and produce no hits. Each document row is evaluated
independently, regardless of its id. Items with a null id produce hits but are omitted from ``item_ids``, and
duplicate items count once. An empty benchmark produces no hits.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.spans import merge_spans, span, total_length
from skytally.llm.tables import (
    ROW_KEY,
    row_key,
    checkpoint_and_clean_shuffles,
    row_struct,
    replace_text,
)
from skytally.llm.words import words_of
from skytally.operators.joins import join_lookup
from skytally.sources.folders import join_path, scratch_folder

# A window is hashed in full only if its first few words match an n-gram's prefix.
_PREFIX_WORDS = 3
# Zero-width match at the start of each word in the original-case text.
_WORD_START_PATTERN = "(?<=[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])(?=[A-Za-z0-9\u0080-\U0010ffff])"


def scan_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_percent: int = 5,
    max_broadcast_hashes: int = 2_000_000,
) -> DataFrame:
    """Return ``row``, ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` per document.

    An n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter. ``n_hit`` counts the
    words covered by a matching n-gram, and ``spans`` holds their contiguous ranges (``start``, ``stop``). A document
    is contaminated if it has hits covering at least ``min_percent`` of its words. A benchmark with more than
    ``max_broadcast_hashes`` n-grams is broadcast in shards, with one document scan per shard.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        ngrams = checkpoint_and_clean_shuffles(
            _ngrams(benchmark, width), join_path(scratch, "ngrams")
        )
        count, min_len = ngrams.agg(F.count("*"), F.min(F.size("phrase"))).first()
        prefix_len = min(min_len or width, _PREFIX_WORDS)
        n_shards = max(1, math.ceil(count / max_broadcast_hashes))
        shards = (
            ngrams.filter(F.pmod(F.xxhash64("phrase"), F.lit(n_shards)) == i)
            for i in range(n_shards)
        )
        scans = [
            checkpoint_and_clean_shuffles(
                _scan_candidates(docs, shard, prefix_len),
                join_path(scratch, f"scan-{i}"),
            )
            for i, shard in enumerate(shards)
        ]
        verified_hits = checkpoint_and_clean_shuffles(
            _verify_candidates(reduce(DataFrame.union, scans), ngrams)
        )

    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return (
        join_lookup(
            docs.select(row_struct(), "doc_id", *row_key()), verified_hits, ROW_KEY
        )
        .select(
            "row",
            "doc_id",
            "n_words",
            total_length(F.col("spans")).alias("n_hit"),
            "spans",
            "item_ids",
        )
        .withColumn("contaminated", is_contaminated)
    )


def drop_contaminated(scanned_docs: DataFrame) -> DataFrame:
    """Return the original rows of the documents that :func:`scan_contamination` did not flag as contaminated."""
    return scanned_docs.filter(~F.col("contaminated")).select("row.*")


def remove_hit_spans(scanned_docs: DataFrame) -> DataFrame:
    """Return all documents from :func:`scan_contamination`, removing matched words and their trailing punctuation."""

    def is_outside_hit_spans(_: Column, index: Column) -> Column:
        return ~F.exists(
            "spans",
            lambda hit_span: (index > hit_span["start"]) & (index <= hit_span["stop"]),
        )

    # Prepend a space so that segment 0 is always the text before the first word.
    segments = F.split(F.concat(F.lit(" "), "row.text"), _WORD_START_PATTERN)
    cleaned_text = F.substr(
        F.array_join(F.filter(segments, is_outside_hit_spans), ""), F.lit(2)
    )
    return replace_text(scanned_docs, cleaned_text, changed=F.col("n_hit") > 0)


def _ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct n-grams (``phrase``) of each ``item_id``."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    )
    phrase = F.slice("words", F.col("start"), width)
    return (
        items.withColumn("start", starts)
        .select("item_id", phrase.alias("phrase"))
        .distinct()
    )


def _scan_candidates(docs: DataFrame, ngrams: DataFrame, prefix_len: int) -> DataFrame:
    """Return ``start`` and ``phrase`` for each window matching an n-gram hash, with at least one row per document."""

    def hash_prefix(words_col: str, start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words_col, start + offset) for offset in range(prefix_len))
        )

    prefixes = ngrams.select(
        hash_prefix("phrase", F.lit(0)).alias("opening"),
        F.size("phrase").alias("width"),
    )
    hashes = ngrams.select(F.xxhash64("phrase").alias("hash"))
    window = F.slice("words", F.col("start") + 1, F.col("width"))
    is_hit = F.col("hash").isNotNull()
    return (
        docs.select(*row_key(), words_of(F.col("text")).alias("words"))
        .select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("start"))
        .join(
            F.broadcast(prefixes.distinct()),
            hash_prefix("words", F.col("start")) == F.col("opening"),
            "left",
        )
        .join(
            F.broadcast(hashes.distinct()), F.xxhash64(window) == F.col("hash"), "left"
        )
        .filter(is_hit | (F.col("start") == 0))
        .select(
            *ROW_KEY,
            F.size("words").alias("n_words"),
            "start",
            F.when(is_hit, window).alias("phrase"),
        )
    )


def _verify_candidates(candidates: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Verify candidates by exact n-gram match and return ``n_words``, ``spans`` and ``item_ids`` per document."""
    window = span(F.col("start"), F.col("start") + F.size("phrase"))
    hits = candidates.join(ngrams, "phrase").select(
        *ROW_KEY, window.alias("window"), "item_id"
    )
    word_counts = candidates.filter(F.col("start") == 0).select(*ROW_KEY, "n_words")
    return (
        hits.unionByName(word_counts, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.collect_set("window").alias("windows"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select(
            *ROW_KEY,
            "n_words",
            merge_spans(F.col("windows")).alias("spans"),
            "item_ids",
        )
    )
