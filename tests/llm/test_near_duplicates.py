"""Test MinHash signatures against theoretical collision rates and near-duplicate groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm import near_duplicates
from skytally.llm.minhash import (
    SimilarityConfig,
    band_buckets,
    shingle_sets,
    minhash_signatures,
)
from skytally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    collect_multiset,
    documents,
    generate_text,
    shingles,
    reference_components,
    with_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = ["a", "A", "é", "É", "\0", "b" * 17, *" \t\x0c\x1c"]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def expected_groups(rows):
    component_ids = reference_components(rows)
    return Counter(
        (
            doc_id,
            len(shingles(text)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


@given(
    st.lists(st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_shingle_hashes_preserve_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    hashed_sets = [set(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
    reference_sets = [shingles(text) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("n_shingles", [4, 40, 2000])
def test_signature_collision_rate_matches_jaccard_similarity_at_threshold(n_shingles):
    word_lists = [
        [f"{pair}-{word}" for word in range(n_shingles + 4)] for pair in range(200)
    ]
    texts = [
        " ".join(words[start:])
        for words in word_lists
        for start in (0, n_shingles // 4)
    ]
    hashed_sets = shingle_sets(pa.array(texts), 5)
    signatures = minhash_signatures(*hashed_sets, 320)
    buckets = band_buckets(*hashed_sets, SimilarityConfig())
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.01)
    assert (
        (buckets[::2] == buckets[1::2]).sum(axis=1).min()
        > SimilarityConfig().spare_bands()
        == 2
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_per_group(spark):
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 30_000)
    window_words = generate_text("drift", 400).split()
    rows = with_edge_case_rows(
        [apply_random_edits(base_text, seed, seed % 6) for seed in range(90)]
        + [f"{passage} {generate_text(seed, 8 + seed)}" for seed in range(60)]
        + [
            " ".join(window_words[start : start + 100])
            for start in random.Random(0).sample(range(0, 300, 12), 25)
        ]
        + [
            long_text,
            apply_random_edits(long_text, 0, 50),
            base_text.upper(),
            "a b",
            "A\tb",
            "a b c d e f g",
            "a b c d e f g h",
            "",
            "",
        ]
    )
    docs = spark.createDataFrame(documents(rows))
    groups_df = near_duplicate_groups(docs, tile_shingles=2000)
    expected = expected_groups(rows)
    assert collect_multiset(groups_df) == expected

    retained_ids = {doc_id for doc_id, _, _, is_kept in expected if is_kept}
    expected_docs = documents({row for row in rows if row[0] in retained_ids})
    assert collect_multiset(drop_near_duplicates(docs, groups_df)) == Counter(
        tuple(row.values()) for row in expected_docs.to_pylist()
    )


def test_links_similar_members_when_neither_matches_star_centre(spark):
    # With a single band of one row, nearly all texts hash to the bucket of the shared passage.
    passage = generate_text("passage", 3000)
    rows = list(
        enumerate(
            f"{passage} {generate_text((n + 1) // 2, 40)} end{n}" for n in range(9)
        )
    )
    similarity = SimilarityConfig(min_percent=99, n_bands=1, band_rows=1)
    groups_df = near_duplicate_groups(
        spark.createDataFrame(documents(rows)), similarity
    )
    assert collect_multiset(groups_df, "doc_id", "component_id") == Counter(
        enumerate([0, 1, 1, 3, 3, 5, 5, 7, 7])
    )


def test_avoids_all_pairs_comparison_for_docs_sharing_only_a_template(
    spark, monkeypatch
):
    template = generate_text("template", 100)
    centre_counts = []
    original_confirm = near_duplicates._confirm
    suffixes = [[f"{doc_id}-{word}" for word in range(20)] for doc_id in range(1500)]
    rows = list(
        enumerate(
            " ".join([template, *suffix])
            for suffix in [*suffixes, [*suffixes[7], "more"]]
        )
    )

    def confirm_spy(stars, **kwargs):
        centre_counts.append(stars.filter("is_centre").count())
        return original_confirm(stars, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    groups_df = near_duplicate_groups(
        spark.createDataFrame(documents(rows)), tile_shingles=2000
    )
    assert collect_multiset(groups_df.filter("NOT kept"), "doc_id", "component_id") == {
        (1500, 7): 1
    }
    assert sum(centre_counts) < 200


def test_pruning_large_star_preserves_all_similar_pairs(spark, tmp_path):
    rng = random.Random(1)
    template = generate_text("template", 100).split()
    texts = [
        " ".join(
            [*template[rng.randrange(12) :], generate_text(n % 70, rng.randrange(30))]
        )
        for n in range(100)
    ]
    doc_shingles = [shingles(text) for text in texts]
    components = [0 if n < 30 else n for n in range(100)]
    star_rows = [
        (0, n, len(doc_shingles[n]), components[n], is_centre)
        for n in range(100)
        for is_centre in {False, n >= 30}
    ]
    stars_df = spark.createDataFrame(
        star_rows,
        "star long, doc_id long, n_shingles long, component long, is_centre boolean",
    )
    docs = spark.createDataFrame(documents(enumerate(texts))).select("doc_id", "text")
    pruned_df = near_duplicates._prune_candidates(
        stars_df, docs, SimilarityConfig(), 500, str(tmp_path)
    )
    members = collect_multiset(pruned_df, "star", "doc_id", "is_centre")
    candidate_pairs = {
        frozenset((a, b))
        for star, a, is_centre in members
        for b in range(100)
        if is_centre and members[star, b, False]
    }
    pairs = {frozenset(pair) for pair in combinations(range(100), 2) if max(pair) >= 30}
    similar_pairs = {
        frozenset((a, b))
        for a, b in pairs
        if 4 * len(doc_shingles[a] & doc_shingles[b])
        >= 3 * len(doc_shingles[a] | doc_shingles[b])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs & pairs < pairs
