"""Tests for benchmark decontamination against a brute-force n-gram search."""

import hashlib
from collections import Counter

import pyarrow as pa

from skytally.llm.decontamination import (
    drop_contaminated,
    remove_hit_spans,
    scan_contamination,
)
from skytally.llm.queries import benchmark_overlap
from tests.llm.support import (
    collect_multiset,
    documents,
    split_phrase_words,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def make_benchmark_table(items):
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )


def reference_overlap(doc_id, text, items):
    words = split_phrase_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_phrase_words(item)
        width = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids |= {str(item_id)} - {"None"}
    digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(hit_positions),
        len(matched_ids),
        digest,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_benchmark_overlap_matches_brute_force_search(spark, tmp_path):
    item_words = generate_text("item", 40).split()
    short_item = generate_text("twenty", 20)
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[10:30])),
        (3, short_item),
        (3, short_item),
        (4, "Élan vital"),
    ]
    items += [(5, "zero"), (6, None), (7, "?"), (None, "an item without any id")]
    rows = with_edge_case_rows(
        [
            f"{generate_text(start, 9)} {', '.join(item_words[start : start + size]).upper()}"
            for start in range(0, 28, 3)
            for size in (12, 13, 25)
        ]
        + [
            f"{short_item} {generate_text(1, 380)}",
            f"{generate_text(1, 381)} {short_item}",
            f"{generate_text(2, 40_000)} {short_item} {short_item}",
        ]
        + [
            "Élan-VITAL!",
            "élan vital",
            "zero zero x zero",
            "zeros",
            "Élan",
            "An item without any id.",
        ]
    )
    data_dir = write_corpus(
        tmp_path, documents=documents(rows), benchmark=make_benchmark_table(items)
    )
    assert collect_multiset(benchmark_overlap(spark, data_dir)) == Counter(
        reference_overlap(*row, items) for row in rows
    )


def test_removes_contaminated_documents_or_spans_with_chunked_benchmark(spark):
    clean_rows = [(2, "Nothing, here"), (2, "Nothing, here"), (None, None), (3, "")]
    docs = spark.createDataFrame(
        documents([(0, "(Keep) One, TWO three! Stay. a b"), (1, "a-b c"), *clean_rows])
    )
    benchmark = spark.createDataFrame(
        make_benchmark_table([(0, "one two three"), (1, "a b")])
    )
    scanned_docs = scan_contamination(docs, benchmark, width=2, max_broadcast_hashes=2)
    assert collect_multiset(drop_contaminated(scanned_docs)) == collect_multiset(
        spark.createDataFrame(documents(clean_rows))
    )
    expected_docs = documents([(0, "(Keep) Stay. "), (1, "c"), *clean_rows])
    assert collect_multiset(remove_hit_spans(scanned_docs)) == collect_multiset(
        spark.createDataFrame(expected_docs)
    )
    assert collect_multiset(
        drop_contaminated(scan_contamination(docs, benchmark.limit(0)))
    ) == collect_multiset(docs)
