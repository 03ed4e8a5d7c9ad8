"""Pack tokenised documents into fixed-capacity training sequences, avoiding unnecessary splits and padding.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan identifies each piece by
its length and its rank within that length, and is joined back to the pieces.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import byte_strings, lengths_to_offsets, concat_ranges
from skytally.llm.numbering import with_group_row_number
from skytally.llm.packing_plan import Placement, plan_packing
from skytally.llm.tables import row_struct
from skytally.llm.tokens import encode_documents
from skytally.llm.workers import Batches, map_batches


def split_into_pieces(
    docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields only the end id. Every row is treated as a
    separate document, including duplicates and rows with a null id. Only ``doc_id`` and ``text`` are read.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        partial(
            _tokenize_and_split, tokenizer=tokenizer, end_id=end_id, capacity=capacity
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int, n_groups: int = 256) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    The input needs ``doc_id``, ``piece`` and ``length`` and is scanned three times, so materialise it first. Ties
    in length are broken by document and piece, and the n pieces of each length are ranked in parallel across sqrt(n)
    buckets. Empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns are overwritten; all
    others are preserved.
    """
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}.")
        counts[length] = count
    placements = np.array(plan_packing(counts, capacity, n_groups), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )

    n_buckets_by_length = F.from_json(
        F.lit(str(np.ceil(np.sqrt(counts)).astype(int).tolist())), "array<int>"
    )
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), n_buckets_by_length[F.col("length")])
    bucketed = pieces.select(row_struct(), "length", bucket.alias("lane"))
    ranked = with_group_row_number(
        bucketed, "length", "lane", ["row.doc_id", "row.piece"], "rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("offset + (rank - first_rank) % per_sequence * length")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter(
            (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("stop_rank"))
        )
        .select(
            F.col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` needed for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int
) -> Batches:
    for doc_ids, token_ids, doc_lengths in encode_documents(
        batches, tokenizer.value, end_id
    ):
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": byte_strings(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )
