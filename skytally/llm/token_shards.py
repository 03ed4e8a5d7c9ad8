"""Store a corpus as token ids in wavelet matrices, and read, count and find tokens in them.

A shard is a single-row Parquet file with the ids and lengths of consecutive documents and the wavelet matrix of their
tokens. Spark writes the files, so any file system is supported and a lost executor leaves no partial files. Each task
writes one ``run`` of shards. Runs are in ascending ``doc_id`` order; ``run_start`` is a shard's token offset in its run.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import byte_strings, lengths_to_offsets, chunk_slices
from skytally.llm.tables import checkpoint_and_clean_shuffles
from skytally.llm.tokens import encode_documents
from skytally.llm.wavelet import WaveletMatrix
from skytally.llm.workers import Batches, map_batches

_SHARD_SCHEMA = "run int, run_start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary"
_TOKENS_PER_BATCH = 1 << 18


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> None:
    """Write each document's token ids and ``end_id`` to shards in a new folder, in ascending ``doc_id`` order.

    A shard is closed after the document that brings it to ``shard_tokens``. Null or empty text is encoded as just
    ``end_id``. Null ids sort first, and rows with duplicate ids are all written, ordered by text hash. Empty input
    produces no shards. Only the ``doc_id`` and ``text`` columns are read.
    """
    sort_cols = ["doc_id", "text_hash"]
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    shards = map_batches(
        keyed_docs.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        partial(
            _build_shards, tokenizer=tokenizer, end_id=end_id, shard_tokens=shard_tokens
        ),
        _SHARD_SCHEMA.removeprefix("run int, "),
    )
    writer = shards.select(F.spark_partition_id().alias("run"), "*").write
    writer.options(maxRecordsPerFile=1, **{"parquet.enable.dictionary": False}).parquet(
        path
    )


def open_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards at ``path`` and add ``start``, the number of tokens in all preceding shards."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    # One row per write task. Checkpointing gives Spark the size statistics it needs to choose a join strategy.
    runs = shards.groupBy("run").agg(F.sum("n_tokens").alias("n_tokens"))
    preceding_tokens = F.sum("n_tokens").over(Window.orderBy("run")) - F.col("n_tokens")
    run_offsets = checkpoint_and_clean_shuffles(
        runs.select("run", preceding_tokens.alias("start"))
    )
    return (
        shards.join(run_offsets, "run")
        .withColumn("start", F.col("start") + F.col("run_start"))
        .drop("run", "run_start")
    )


def read_documents(shards: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

    def decode_documents(shard: _Shard) -> Iterator[dict]:
        token_ids = shard.matrix.decode()
        lengths = np.diff(shard.offsets)
        for doc_slice in chunk_slices(lengths, _TOKENS_PER_BATCH):
            batch_token_ids = token_ids[
                shard.offsets[doc_slice.start] : shard.offsets[doc_slice.stop]
            ].astype("<u4")
            yield {
                "doc_id": shard.doc_ids[doc_slice],
                "start": shard.start + shard.offsets[doc_slice],
                "n_tokens": lengths[doc_slice],
                "ids": byte_strings(
                    batch_token_ids, lengths_to_offsets(lengths[doc_slice])
                ),
            }

    return _map_shards(
        shards,
        decode_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_tokens(shards: DataFrame, start: int, stop: int) -> DataFrame:
    """Return ``position`` and ``token`` for the corpus range ``[start, stop)``, decoding only that range."""

    def decode_range(shard: _Shard) -> Iterator[dict]:
        end = min(stop - shard.start, len(shard.matrix))
        for batch_start in range(max(start - shard.start, 0), end, _TOKENS_PER_BATCH):
            positions = np.arange(
                batch_start, min(batch_start + _TOKENS_PER_BATCH, end)
            )
            yield {
                "position": shard.start + positions,
                "token": shard.matrix.access(positions).astype(np.int64),
            }

    overlapping_shards = shards.filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return _map_shards(
        overlapping_shards, decode_range, "position bigint, token bigint"
    )


def count_tokens(shards: DataFrame, tokens: Sequence[int]) -> DataFrame:
    """Count ``occurrences`` of the given tokens per ``doc_id`` and ``token`` using only rank queries; omit zeros."""

    def count_in_shard(shard: _Shard) -> Iterator[dict]:
        for token in set(tokens):
            occurrences = np.diff(shard.matrix.rank(token, shard.offsets))
            doc_idx = np.flatnonzero(occurrences)
            token_column = np.full(len(doc_idx), token)
            yield {
                "doc_id": shard.doc_ids.take(doc_idx),
                "token": token_column,
                "occurrences": occurrences[doc_idx],
            }

    return _map_shards(
        shards, count_in_shard, "doc_id bigint, token bigint, occurrences bigint"
    )


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Return the ``doc_id``, document ``offset`` and corpus ``position`` of each occurrence of ``token``."""

    def find_in_shard(shard: _Shard) -> Iterator[dict]:
        n_matches = int(shard.matrix.rank(token, shard.offsets[-1:])[0])
        for batch_start in range(0, n_matches, _TOKENS_PER_BATCH):
            positions = shard.matrix.select(
                token,
                np.arange(batch_start, min(batch_start + _TOKENS_PER_BATCH, n_matches)),
            )
            doc_idx = np.searchsorted(shard.offsets, positions, "right") - 1
            offsets = positions - shard.offsets[doc_idx]
            yield {
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": offsets,
                "position": shard.start + positions,
            }

    return _map_shards(
        shards, find_in_shard, "doc_id bigint, offset bigint, position bigint"
    )


def _map_shards(
    shards: DataFrame, read_shard: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, doc_ids, lengths, matrix_bytes in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix.from_bytes(matrix_bytes.as_py())
                yield from map(
                    pa.record_batch,
                    read_shard(_Shard(start.as_py(), doc_ids.values, offsets, matrix)),
                )

    return map_batches(
        shards.select("start", "doc_ids", "lengths", "matrix"), read_partition, schema
    )


def _build_shards(
    batches: Batches, tokenizer: Broadcast, end_id: int, shard_tokens: int
) -> Batches:
    run_start = 0
    for chunks in _group_into_shards(
        encode_documents(batches, tokenizer.value, end_id), shard_tokens
    ):
        doc_ids, token_ids, lengths = zip(*chunks)
        matrix = WaveletMatrix.of(np.concatenate(token_ids))
        doc_ids = pa.concat_arrays(doc_ids)
        yield pa.record_batch(
            {
                "run_start": [run_start],
                "n_tokens": [len(matrix)],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [np.concatenate(lengths)],
                "matrix": [matrix.to_bytes()],
            }
        )
        run_start += len(matrix)


def _group_into_shards(
    encoded_batches: Iterator[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Split and regroup batches of encoded documents into one list of chunks per shard."""
    chunks, capacity = [], shard_tokens
    for doc_ids, token_ids, lengths in encoded_batches:
        while len(lengths):
            n_docs = int(np.searchsorted(np.cumsum(lengths), capacity)) + 1
            n_tokens = int(lengths[:n_docs].sum())
            chunks.append((doc_ids[:n_docs], token_ids[:n_tokens], lengths[:n_docs]))
            doc_ids = doc_ids[n_docs:]
            token_ids = token_ids[n_tokens:]
            lengths = lengths[n_docs:]
            capacity = capacity - n_tokens
            if capacity <= 0:
                yield chunks
                chunks, capacity = [], shard_tokens
    if chunks:
        yield chunks
