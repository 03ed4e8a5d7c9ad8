"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto 2024).

Each vector component is treated as a term. The index splits the documents into blocks and stores each term's maximum
and minimum per block, along with a forward index of the block's vectors. Summed over a query's terms, these give an
upper bound on the block's scores. A query scans blocks by descending bound until one falls below its k-th score.

Blocks are grouped into segments, which are searched in parallel. A query first searches the segment that holds the
most similar vectors, then uses that k-th score as the threshold in all others, so they prune from their first block.
Sparse or clustered vectors prune well; for dense vectors without structure nearly every block has to be scored.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import pushdown_barrier
from skytally.llm.arrays import run_start_mask, concat_ranges
from skytally.llm.tables import checkpoint_and_clean_shuffles
from skytally.llm.workers import Batches, map_batches, ship_package
from skytally.operators.joins import join_lookup

_BLOCK_SCHEMA = "vec_ids array<bigint>, leads array<bigint>, maxima array<bigint>, minima array<bigint>, forward array<bigint>"
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component ``x`` of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``terms``.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if the norm is so
    large (2**31 after scaling) that a score could overflow 64 bits. No other columns are read.
    """

    def apply_scale(x: Column) -> Column:
        return x.cast("double") * scale

    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + apply_scale(x) * apply_scale(x)
    )
    return embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    ).select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda x: F.floor(apply_scale(x))).alias("terms"),
    )


def build_block_index(
    vectors: DataFrame, block_rows: int = 128, segment_rows: int = 8192
) -> DataFrame:
    """Store the output of :func:`quantize` as blocks, in segments of about ``segment_rows`` rows that fit in one task.

    Documents are range-partitioned by ``lead`` (the largest-magnitude term and its sign) and then by id. This
    co-locates similar vectors and keeps the bounds tight.
    """
    keyed_vectors = vectors.select(
        pushdown_barrier("vec_id", "terms", _dominant_term())
    )
    n_segments = max(1, math.ceil(vectors.count() / segment_rows))
    sorted_vectors = keyed_vectors.repartitionByRange(
        n_segments, "lead", "vec_id"
    ).sortWithinPartitions("lead", "vec_id")
    blocks = map_batches(
        sorted_vectors, partial(_build_blocks, block_rows=block_rows), _BLOCK_SCHEMA
    )
    return checkpoint_and_clean_shuffles(
        blocks.withColumn("segment", F.spark_partition_id())
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, batch_queries: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries also come from :func:`quantize`, and never match a document with their own id. They run against each
    segment in batches of about ``batch_queries``, and the results are merged. Ties go to the smaller ``vec_id``, and
    shorter vectors are zero-padded. Duplicate documents match once per row. Queries are deduplicated, but different
    vectors with the same id are ranked separately. If either input is empty, so is the output.
    """
    candidates = find_candidates(index, queries, k, batch_queries)
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_candidates(
    index: DataFrame, queries: DataFrame, k: int, batch_queries: int
) -> DataFrame:
    """Return each query's top ``k`` per segment, excluding hits below the k-th score in its first segment."""
    last_segment = index.agg(F.max("segment")).first()[0] or 0
    queries = checkpoint_and_clean_shuffles(
        _with_first_segment(queries, index, last_segment)
    )
    batch_counts = queries.groupBy("segment").agg(
        F.ceil(F.count("*") / batch_queries).alias("n_batches")
    )
    blocks, routed_queries = (
        join_lookup(df, batch_counts, ["segment"]) for df in (index, queries)
    )
    initial_hits = checkpoint_and_clean_shuffles(
        _search_segments(
            blocks, routed_queries.withColumn("to_beat", F.lit(_NO_SCORE)), k
        )
    )

    # Subtract 1 because an equal score can still win the tie-break on id.
    to_beat = F.when(F.count("*") == k, F.min("score") - 1).alias("to_beat")
    thresholds = initial_hits.groupBy(
        F.col("query_id").alias("vec_id"), "query_hash"
    ).agg(to_beat)
    other_segments = F.array_remove(
        F.sequence(F.lit(0), F.lit(last_segment)), F.col("segment")
    )
    n_batches = F.lit(max(1, math.ceil(queries.count() / batch_queries)))
    routed_queries = (
        queries.join(thresholds, ["vec_id", "query_hash"], "left")
        .withColumns(
            {"to_beat": F.coalesce("to_beat", F.lit(_NO_SCORE)), "n_batches": n_batches}
        )
        .withColumn("segment", F.explode(other_segments))
    )
    return initial_hits.union(
        _search_segments(index.withColumn("n_batches", n_batches), routed_queries, k)
    )


def search_segment(
    blocks: pa.Table, queries: pa.Table, k: int, to_beat: np.ndarray | int = _NO_SCORE
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` hits above ``to_beat``, and the number of (query, block) pairs scored.

    Each query scans the blocks in its own order. Queries advance together in rounds of doubling size, so that all
    queries reaching the same block in a round share one matrix multiplication.
    """
    width = int(
        max(
            _list_lengths(blocks["maxima"]).max(initial=0),
            _list_lengths(queries["terms"]).max(initial=0),
        )
    )
    terms, maxima, minima = (
        _to_padded_matrix(lists, width)
        for lists in (queries["terms"], blocks["maxima"], blocks["minima"])
    )
    query_ids = queries["vec_id"].to_numpy()
    weights = terms.astype(float)
    bounds = np.maximum(weights, 0) @ maxima.T + np.minimum(weights, 0) @ minima.T
    # Doubles are exact, and much faster, while no sum can reach 2**53. Beyond that, pad the bounds for rounding error.
    max_abs_sum = (
        np.abs(weights) @ np.maximum(maxima, -minima).max(axis=0, initial=0)
    ).max(initial=0)
    terms, bounds = (
        (weights, bounds)
        if max_abs_sum < 2**52
        else (terms, bounds + max_abs_sum * width * 2.0**-50)
    )

    to_beat = np.reshape(to_beat, (-1, 1))
    best_scores = np.full((len(terms), k), to_beat)
    best_ids = np.zeros((len(terms), k), np.int64)
    block_order = np.argsort(-bounds, axis=1)
    active = np.arange(len(terms))
    depth = 0
    n_scored = 0
    while depth < len(blocks) and len(active):
        round_blocks = block_order[active, depth : 2 * depth + 1]
        by_block = np.argsort(round_blocks, axis=None)
        block_idx = round_blocks.ravel()[by_block]
        query_idx = active[by_block // round_blocks.shape[1]]
        run_starts = np.flatnonzero(run_start_mask(block_idx))
        for block, rows in zip(
            block_idx[run_starts], np.split(query_idx, run_starts[1:])
        ):
            rows = rows[bounds[rows, block] >= best_scores[rows, -1]]
            n_scored += len(rows)
            ids = blocks["vec_ids"][block].values.to_numpy()
            block_vectors = (
                blocks["forward"][block]
                .values.to_numpy()
                .reshape(len(ids), -1)
                .astype(terms.dtype)
            )
            scores = (terms[rows, : block_vectors.shape[1]] @ block_vectors.T).astype(
                np.int64
            )
            scores[query_ids[rows, None] == ids] = _NO_SCORE
            _merge_top_k(best_scores, best_ids, rows, scores, ids)
        active = active[bounds[active, round_blocks[:, -1]] >= best_scores[active, -1]]
        depth = 2 * depth + 1

    rows, ranks = np.nonzero(best_scores > to_beat)
    query_columns = {
        "query_id": query_ids[rows],
        "query_hash": queries["query_hash"].to_numpy()[rows],
    }
    return (
        pa.table(
            query_columns
            | {"vec_id": best_ids[rows, ranks], "score": best_scores[rows, ranks]}
        ),
        n_scored,
    )


def _dominant_term() -> Column:
    """Encode the index and sign of the largest-magnitude value in ``terms`` as an integer; -1 for an empty vector."""

    def build_sort_key(x: Column, term_idx: Column) -> Column:
        return F.struct(
            F.abs(x).alias("size"),
            (2 * term_idx + (x > 0).cast("bigint")).alias("lead"),
        )

    return F.coalesce(
        F.array_max(F.transform("terms", build_sort_key))["lead"], F.lit(-1)
    ).alias("lead")


def _with_first_segment(
    queries: DataFrame, index: DataFrame, last_segment: int
) -> DataFrame:
    """Deduplicate queries and hash each to a segment that contains its ``lead``, or to any segment if none does."""
    segment_ranges = (
        index.select(F.explode("leads").alias("lead"), "segment")
        .groupBy("lead")
        .agg(F.min("segment").alias("first"), F.max("segment").alias("last"))
    )
    first = F.zeroifnull("first")
    last = F.coalesce("last", F.lit(last_segment))
    segment = (first + F.pmod(F.hash("vec_id", "terms"), last - first + 1)).alias(
        "segment"
    )
    queries = (
        queries.select("vec_id", "terms")
        .distinct()
        .select("*", pushdown_barrier(_dominant_term()))
    )
    query_hash = F.xxhash64("vec_id", "terms").alias("query_hash")
    return join_lookup(queries, segment_ranges, ["lead"], "left").select(
        "vec_id", "terms", query_hash, segment
    )


def _search_segments(blocks: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each ``segment`` for the queries routed to it, in ``n_batches`` tasks (a column of both inputs)."""
    ship_package(blocks.sparkSession)
    n_batches = F.col("n_batches").cast("bigint")
    blocks = blocks.withColumn("batch", F.explode(F.sequence(F.lit(0), n_batches - 1)))
    queries = queries.withColumn("batch", F.pmod("query_hash", n_batches))

    def search(segment: pa.Table, batch: pa.Table) -> pa.Table:
        return search_segment(segment, batch, k, batch["to_beat"].to_numpy())[0]

    blocks, queries = (
        df.drop("n_batches").groupBy("segment", "batch") for df in (blocks, queries)
    )
    return blocks.cogroup(queries).applyInArrow(
        search, "query_id bigint, query_hash bigint, vec_id bigint, score bigint"
    )


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge one block's scores into the top k of the queries in ``rows``, in place and preserving rank order."""
    k = best_scores.shape[1]
    hit_rows, hit_columns = np.nonzero(scores >= best_scores[rows, -1:])
    updated_rows = np.unique(rows[hit_rows])
    query_idx = np.append(np.repeat(updated_rows, k), rows[hit_rows])
    all_scores = np.append(best_scores[updated_rows], scores[hit_rows, hit_columns])
    all_ids = np.append(best_ids[updated_rows], ids[hit_columns])
    order = np.lexsort((all_ids, -all_scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
    ]
    best_scores[updated_rows], best_ids[updated_rows] = (
        all_scores[top_k_idx],
        all_ids[top_k_idx],
    )


def _build_blocks(batches: Batches, block_rows: int) -> Batches:
    for batch in batches:
        blocks = [
            batch[start : start + block_rows]
            for start in range(0, len(batch), block_rows)
        ]
        matrices = [
            _to_padded_matrix(block["terms"], int(_list_lengths(block["terms"]).max()))
            for block in blocks
        ]
        columns = {
            "vec_ids": [block["vec_id"].to_numpy() for block in blocks],
            "leads": [np.unique(block["lead"].to_numpy()) for block in blocks],
            "maxima": [matrix.max(axis=0) for matrix in matrices],
            "minima": [matrix.min(axis=0) for matrix in matrices],
            "forward": [matrix.ravel() for matrix in matrices],
        }
        yield pa.record_batch(
            {
                name: pa.array(lists, pa.list_(pa.int64()))
                for name, lists in columns.items()
            }
        )


def _list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(lists), width), np.int64)
    matrix.ravel()[
        concat_ranges(width * np.arange(len(lists)), _list_lengths(lists))
    ] = pc.list_flatten(lists).to_numpy()
    return matrix
