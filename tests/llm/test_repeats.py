"""Test the column-wise BWT index against a naive suffix sort and repeated spans against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from skytally.llm.arrays import text_bytes
from skytally.llm.collection_bwt import index_collection, work_files
from skytally.llm.queries import repeated_passages
from skytally.llm.repeats import find_repeated_spans, remove_repeated_spans
from tests.llm.support import (
    collect_multiset,
    documents,
    generate_text,
    records,
    reference_repeat_masks,
    with_edge_case_rows,
    write_corpus,
)


def edges(mask):
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()


@examples(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=12).map(bytes),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([1, 5, 1000]),
)
def test_index_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    work_dir = tmp_path_factory.mktemp("index")
    with work_files(str(work_dir)) as files:
        index = index_collection(*text_bytes(pa.array(strings)), files, block_rows)
    assert not list(work_dir.iterdir())

    rows = index.suffix_rows(np.array([len(string) + 1 for string in strings]))
    splits = [
        (string[:i], string[i:]) for string in strings for i in range(len(string) + 1)
    ]
    prefixes, suffixes = zip(*(split for _, split in sorted(zip(rows, splits))))
    assert sorted(rows) == list(range(len(rows))) and list(suffixes) == sorted(suffixes)
    assert all(
        symbol == prefix[-1] for symbol, prefix in zip(index.bwt, prefixes) if prefix
    )
    assert index.lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_removes_exactly_the_bytes_in_repeated_windows(spark, tmp_path):
    passage = generate_text("passage", 70, "cc")
    long_text = generate_text("long", 90_000)
    other_text = generate_text("other", 200)
    rows = with_edge_case_rows(
        [
            f"{generate_text(seed, 5, 'cc')}{passage}{generate_text(-seed, 5, 'cc')}"
            for seed in range(700)
        ]
        + [
            long_text,
            long_text[65_400:65_700],
            long_text[-200:],
            "ab" * 5000,
            "z" * 200,
            "y" * 201,
            generate_text("twice", 60) * 2,
        ]
        + [
            f"1{other_text[:199]}1",
            f"2{other_text[:199]}2",
            f"3{other_text[300:500]}3",
            f"4{other_text[300:500]}4",
        ]
        + [other_text[600:750], "", "", other_text[750:900], other_text[600:900]]
    )
    expected = Counter()
    for (doc_id, text), mask in zip(
        rows, reference_repeat_masks([text for _, text in rows])
    ):
        retained_bytes = np.frombuffer((text or "").encode(), np.uint8)[~mask]
        expected[
            doc_id,
            len(mask),
            mask.sum(),
            len(edges(mask)) // 2,
            hashlib.sha256(retained_bytes).hexdigest(),
        ] += 1
    assert (
        collect_multiset(
            repeated_passages(spark, write_corpus(tmp_path, documents=documents(rows)))
        )
        == expected
    )


def test_handles_dense_short_repeats_and_split_multibyte_characters(spark):
    rng = random.Random(3)
    rows = with_edge_case_rows(
        ["".join(rng.choices("aéè€😀😁", k=rng.randrange(200))) for _ in range(150)]
    )
    masks = reference_repeat_masks([text for _, text in rows], 17)
    spans_df = find_repeated_spans(
        spark.createDataFrame(documents(rows)), min_bytes=17, max_variants=6
    )
    spans = [
        (
            row["row"]["doc_id"],
            *(boundary for span in row["spans"] for boundary in span.values()),
        )
        for row in records(spans_df)
    ]
    assert Counter(spans) == Counter(
        (doc_id, *edges(mask)) for (doc_id, _), mask in zip(rows, masks)
    )

    expected_rows = []
    for (doc_id, text), mask in zip(rows, masks):
        boundaries = edges(~mask)
        fragments = [
            text.encode()[start:stop].decode(errors="ignore")
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        expected_rows += (
            [(doc_id, "".join(fragments))]
            if fragments
            else [] if mask.any() else [(doc_id, text)]
        )
    cleaned_df = remove_repeated_spans(spans_df)
    assert cleaned_df.columns == documents([]).column_names
    assert collect_multiset(cleaned_df, "doc_id", "text") == Counter(expected_rows)
    assert cleaned_df.filter("n_chars <> length(text) OR spans <> 'spans'").isEmpty()
