"""Test top-k search against brute-force inner products and check that score bounds prune effectively."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skytally.llm.search import (
    build_block_index,
    find_candidates,
    quantize,
    search_segment,
    search_top_k,
)
from tests.llm.support import collect_multiset


def embeddings(rows):
    ids, vectors = zip(*rows)
    return pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
            "terms": ids,
            "score": ids,
        }
    )


def reference_top_k(rows, queries, k):
    for query_id, query in queries:
        negated_scores = [
            (
                -sum(
                    math.floor(256 * a) * math.floor(256 * b)
                    for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(negated_scores)[:k], 1)
        )


def test_top_k_is_exact_with_ties_and_edge_case_vectors(spark):
    rows = list(
        enumerate((np.random.default_rng(0).integers(-2, 3, (300, 4)) / 200).tolist())
    )
    rows += [rows[7], rows[10], (310, []), (320, [0.5]), (330, [0.0] * 9)]
    rows += [(340, [4e6 + 0.004, 1.0]), (341, [4e6 + 0.004])]
    invalid_rows = [
        (350, None),
        (360, [1.0, None]),
        (370, [math.nan]),
        (380, [-math.inf]),
        (390, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = quantize(spark.createDataFrame(embeddings(rows + invalid_rows)))
    index_df = build_block_index(vectors_df, block_rows=7, segment_rows=100)
    top_k_df = search_top_k(
        index_df, vectors_df.filter("vec_id % 10 = 0"), 5, batch_queries=12
    )
    assert collect_multiset(top_k_df) == Counter(
        reference_top_k(
            rows, {n: vector for n, vector in rows if n % 10 == 0}.items(), 5
        )
    )
    assert (
        search_top_k(index_df, vectors_df.filter("vec_id = 0"), 1000).count()
        == len(rows) - 1
    )


def make_sparse_rows():
    rng = np.random.default_rng(1)
    matrix = np.eye(32)[rng.integers(0, 32, 2000)] * rng.uniform(0.5, 1, (2000, 1))
    matrix += rng.uniform(0, 0.02, (2000, 32))
    return list(enumerate(matrix.tolist()))


def test_prunes_most_blocks_for_sparse_vectors(spark):
    rows = make_sparse_rows()
    vectors_df = quantize(spark.createDataFrame(embeddings(rows)))
    blocks = build_block_index(vectors_df, block_rows=16).toArrow()
    queries = (
        vectors_df.filter("vec_id < 10").withColumn("query_hash", F.lit(0)).toArrow()
    )
    top_k, n_scored = search_segment(blocks, queries, 3)
    assert n_scored < 0.1 * 10 * len(blocks)
    assert {(row["query_id"], row["vec_id"]) for row in top_k.to_pylist()} == {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_top_k(rows, rows[:10], 3)
    }
    assert search_segment(blocks, queries, 3, to_beat=2 * 256**2)[1] == 0


def test_score_threshold_from_first_segment_prunes_other_segments(spark):
    rows = make_sparse_rows()
    vectors_df = quantize(spark.createDataFrame(embeddings(rows)))
    index_df = build_block_index(vectors_df, block_rows=16, segment_rows=100)
    candidates = collect_multiset(
        find_candidates(
            index_df, vectors_df.filter("vec_id < 50"), 3, batch_queries=20
        ),
        "query_id",
        "vec_id",
    )
    assert {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_top_k(rows, rows[:50], 3)
    } <= set(candidates)
    # Without the shared threshold, each of the 20 segments would return three candidates per query.
    assert candidates.total() < 0.2 * 20 * 50 * 3


def test_breaks_ties_by_id_across_segments(spark):
    rows = [(vec_id, [0.5, -0.25]) for vec_id in range(200)]
    vectors_df = quantize(spark.createDataFrame(embeddings(rows)))
    index_df = build_block_index(vectors_df, block_rows=8, segment_rows=40)
    assert collect_multiset(
        search_top_k(index_df, vectors_df.filter("vec_id % 9 = 0"), 2)
    ) == Counter(reference_top_k(rows, rows[::9], 2))
