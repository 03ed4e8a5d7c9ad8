"""Exact substring deduplication (Lee et al. 2022) using suffix indexes that are built column by column.

A window is a substring of ``min_bytes`` bytes. A single index of the whole corpus would need one pass over all the
data per byte of the longest document. Instead, the corpus is split into short overlapping pieces, partitioned so that
equal windows always land in the same collection, and each collection is indexed independently:

1. A window's anchor is its minimizer: the substring of a fixed shorter length with the smallest hash. Equal windows
   have equal anchors, and a piece is a run of consecutive windows that share an anchor.
2. A piece with a unique anchor has no repeated window. The remaining pieces are candidates, and identical ones are
   counted and indexed once. Pieces of a skewed anchor are split further, on longer anchors, to spread the load.
3. Each task builds the Burrows-Wheeler transform and longest common prefix (LCP) array of its collections
   (:mod:`skytally.llm.collection_bwt`) and uses them to find the candidate windows that occur only once.

Pieces are compared by 128-bit hash; the index compares bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import evaluate_once
from skytally.llm.arrays import (
    SubstringHashes,
    run_start_mask,
    concat_ranges,
    text_bytes,
)
from skytally.llm.collection_bwt import index_collection, work_files
from skytally.llm.spans import merge_spans, span, total_length
from skytally.llm.tables import (
    ROW_KEY,
    row_key,
    checkpoint_and_clean_shuffles,
    row_struct,
    replace_text,
)
from skytally.llm.workers import Batches, map_batches
from skytally.operators.joins import join_lookup
from skytally.sources.folders import join_path, scratch_folder

# Maximum difference in bytes between window and anchor length, for normal and for skewed anchors.
_SLACK, _CROWDED_SLACK = 63, 3
_WINDOWS_PER_CHUNK = 1 << 16
_PIECES_PER_COLLECTION = 1 << 14
_PIECE_SCHEMA = "row_id bigint, row_version int, start int, n_windows int, lead int, copies int, anchor bigint, digest bigint"
# Matches a partial UTF-8 character at the start or end of bytes decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]{1,3}|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, max_variants: int = 512
) -> DataFrame:
    """Return each document's ``row`` and the ``spans`` of UTF-8 bytes covered by windows that also occur elsewhere.

    Matching windows may overlap or be in the same document, but no window crosses a document boundary. An anchor is
    skewed if it has more than ``max_variants`` distinct pieces. Index files are written to the shared folder, which
    PyArrow must be able to open from the executors (e.g. a mounted folder, HDFS, S3 or GCS).

    Text that is null or shorter than a window has no spans. Every row is a separate document regardless of its id,
    so duplicate rows match each other. Empty input produces empty output.
    """
    slack = min(_SLACK, min_bytes // 2)
    texts = docs.select(*row_key(), F.col("text").cast("binary"))
    with scratch_folder(docs.sparkSession) as scratch:
        pieces = map_batches(
            texts,
            partial(_split_pieces, min_bytes=min_bytes, slack=slack),
            _PIECE_SCHEMA,
        )
        shared_anchors = (
            pieces.groupBy("anchor")
            .agg(F.sum("copies").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        shared_anchors = checkpoint_and_clean_shuffles(
            shared_anchors.select("anchor"), join_path(scratch, "anchors")
        )
        candidates = checkpoint_and_clean_shuffles(
            pieces.join(shared_anchors, "anchor", "semi"),
            join_path(scratch, "suspects"),
        )

        index_strings = _build_index_strings(
            _ambiguous_pieces(candidates, slack, max_variants), texts, min_bytes
        )
        unique_runs = map_batches(
            index_strings.repartition("anchor").sortWithinPartitions("anchor"),
            partial(_find_unique_windows, folder=scratch),
            "row_id bigint, row_version int, start bigint, stop bigint",
        )
        spans_by_doc = checkpoint_and_clean_shuffles(
            _repeated_spans(
                candidates,
                checkpoint_and_clean_shuffles(
                    unique_runs, join_path(scratch, "unique")
                ),
                min_bytes,
            )
        )
    docs_with_spans = join_lookup(
        docs.select(row_struct(), *row_key()), spans_by_doc, ROW_KEY, "left"
    )
    return docs_with_spans.select("row", F.coalesce("spans", F.array()).alias("spans"))


def remaining_bytes() -> Column:
    """Return the bytes outside the spans of a :func:`find_repeated_spans` row. They may not be valid UTF-8."""
    return F.array_join(_remaining_runs().cast("array<string>"), "").cast("binary")


def remove_repeated_spans(docs_with_spans: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, along with any characters split by a span boundary.

    Documents covered entirely by a span are dropped, and documents without spans are unchanged.
    """

    def strip_partial_chars(run: Column) -> Column:
        return F.encode(
            F.regexp_replace(F.decode(run, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""),
            "ISO-8859-1",
        )

    has_spans = F.size("spans") > 0
    docs_with_spans = docs_with_spans.filter(
        ~has_spans | (total_length(F.col("spans")) < F.octet_length("row.text"))
    )
    text = F.array_join(
        F.transform(_remaining_runs(), strip_partial_chars).cast("array<string>"), ""
    )
    return replace_text(docs_with_spans, text, has_spans)


def _remaining_runs() -> Column:
    def slice_between_spans(content: Column) -> Column:
        starts = F.array_prepend("spans.stop", 0)
        stops = F.array_append("spans.start", F.length(content))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substr(content, start + 1, stop - start),
        )

    return evaluate_once(
        F.coalesce("row.text", F.lit("")).cast("binary"), slice_between_spans
    )


def _split_pieces(batches: Batches, min_bytes: int, slack: int) -> Batches:
    """Yield each piece's location, its anchor's byte offset (``lead``), and the anchor and piece hashes.

    Consecutive identical pieces, as found in periodic text, are collapsed into one row with a ``copies`` count.
    """
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        chunk_starts = range(0, len(data) - min_bytes + 1, _WINDOWS_PER_CHUNK)
        for i in range(0, len(chunk_starts), 8):
            chunk_pieces = [
                _extract_chunk_pieces(data, offsets, start, min_bytes, slack)
                for start in chunk_starts[i : i + 8]
            ]
            doc_idx, *int_columns, anchor, digest = map(
                np.concatenate, zip(*chunk_pieces)
            )
            run_starts = np.flatnonzero(run_start_mask(doc_idx, anchor, digest))
            int_columns = [column[run_starts] for column in int_columns] + [
                np.diff(run_starts, append=len(doc_idx))
            ]
            yield pa.record_batch(
                batch.select(ROW_KEY).take(doc_idx[run_starts]).columns
                + [column.astype(np.int32) for column in int_columns]
                + [
                    anchor[run_starts].view(np.int64),
                    digest[run_starts].view(np.int64),
                ],
                names=[field.split()[0] for field in _PIECE_SCHEMA.split(", ")],
            )


def _extract_chunk_pieces(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, min_bytes: int, slack: int
) -> tuple:
    """Return the document index, start, window count, lead, anchor and digest of each piece in a chunk of windows."""
    hashes = SubstringHashes(
        data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + min_bytes - 1]
    )
    minimizers = hashes.of_windows(min_bytes - slack)
    # Replace the low 32 bits of each hash with its position, so the sliding minimum also gives the argmin.
    minimizers.view("<u4")[::2] = np.arange(len(minimizers), dtype=np.uint32)
    lookahead = 0
    while step := min(lookahead + 1, slack - lookahead):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        lookahead = lookahead + step

    is_piece_start = run_start_mask(minimizers)
    doc_offsets = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [chunk_start, chunk_start + len(minimizers) + min_bytes]
                )
            )
        ]
        - chunk_start
    )
    for boundaries in (doc_offsets, doc_offsets - min_bytes + 1):
        is_piece_start[
            boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]
        ] = True
    starts = np.flatnonzero(is_piece_start)
    n_windows = np.diff(starts, append=len(minimizers))
    doc_idx = np.searchsorted(offsets, chunk_start + starts, "right") - 1
    fits_in_doc = chunk_start + starts + min_bytes <= offsets[doc_idx + 1]
    doc_idx = doc_idx[fits_in_doc]
    starts = starts[fits_in_doc]
    n_windows = n_windows[fits_in_doc]
    anchor_starts = minimizers[starts].astype(np.uint32).astype(np.int64)
    anchor = hashes.of(anchor_starts, anchor_starts + min_bytes - slack)
    digest = hashes.of(starts, starts + n_windows + min_bytes - 1)
    return (
        doc_idx,
        chunk_start + starts - offsets[doc_idx],
        n_windows,
        anchor_starts - starts,
        anchor,
        digest,
    )


def _ambiguous_pieces(
    candidates: DataFrame, slack: int, max_variants: int
) -> DataFrame:
    """Return one location per distinct piece, with its ``copies`` count and the ``slack`` to index it with.

    Anchors whose pieces are all duplicated are skipped, since none of their windows can be unique.
    """
    location_cols = [*ROW_KEY, "start", "n_windows", "lead"]
    variants = candidates.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), F.min(F.struct(*location_cols)).alias("place")
    )
    anchor_slack = F.when(
        F.count("*") > max_variants, min(slack, _CROWDED_SLACK)
    ).otherwise(slack)
    anchors = variants.groupBy("anchor").agg(
        anchor_slack.alias("slack"), F.min("copies").alias("fewest")
    )
    return join_lookup(
        variants, anchors.filter(F.col("fewest") == 1), ["anchor"]
    ).select("place.*", "copies", "slack")


def _build_index_strings(
    ambiguous_pieces: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Represent each distinct piece as its ``anchor`` hash and its ``flanks``, the bytes before and after the anchor.

    Each piece is first split into parts by grouping its windows on ``lead // (slack + 1)``. All windows of a part
    contain an anchor of ``min_bytes - slack`` bytes, and equal windows still have equal anchors.
    """
    pieces_by_doc = ambiguous_pieces.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "n_windows", "lead", "copies", "slack")).alias(
            "pieces"
        )
    )

    def with_content(text: Column) -> Column:
        def extract_content(piece: Column) -> Column:
            return F.substr(
                text, piece["start"] + 1, piece["n_windows"] + min_bytes - 1
            )

        return F.transform(
            "pieces", lambda piece: piece.withField("content", extract_content(piece))
        )

    pieces = join_lookup(texts, pieces_by_doc, ROW_KEY).select(
        *ROW_KEY, F.inline(evaluate_once(F.col("text"), with_content))
    )
    lead = F.col("lead")
    slack = F.col("slack")
    shift = F.col("shift")
    min_lead = lead - F.col("n_windows") + 1
    shifts = F.sequence(min_lead - min_lead % (slack + 1), lead, slack + 1)
    left_length = F.least(lead - shift, slack)
    right_length = slack - F.greatest(min_lead - shift, F.lit(0))
    anchor_start = lead - shift + 1
    anchor_length = min_bytes - slack
    left_flank = F.substr("content", anchor_start - left_length, left_length)
    right_flank = F.substr("content", anchor_start + anchor_length, right_length)
    parts = pieces.withColumn("shift", F.explode(shifts)).select(
        F.unhex(F.md5(F.substr("content", anchor_start, anchor_length))).alias(
            "anchor"
        ),
        F.concat(left_flank, right_flank).alias("flanks"),
        left_length.alias("lead"),
        "slack",
        "copies",
        F.struct(
            *ROW_KEY, (F.col("start") + lead - shift - left_length).alias("start")
        ).alias("place"),
    )
    # Pieces from duplicate rows are overcounted here, which is harmless because they are not unique anyway.
    return (
        parts.groupBy("anchor", "flanks", "lead", "slack")
        .agg((F.sum("copies") == 1).alias("is_single"), F.min("place").alias("place"))
        .select("anchor", "flanks", "lead", "slack", "is_single", "place.*")
    )


def _find_unique_windows(batches: Batches, folder: str) -> Batches:
    for collection in _rebatch_by_anchor(batches):
        with work_files(folder) as filesystem:
            unique_runs = _unique_windows(collection, filesystem)
        yield unique_runs


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into batches of bounded size, keeping each anchor's pieces in one batch."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        if len(buffer) >= _PIECES_PER_COLLECTION:
            if (
                last_anchor_start := buffer["anchor"]
                .index(buffer["anchor"][-1])
                .as_py()
            ):
                yield buffer[:last_anchor_start]
                buffer = buffer[last_anchor_start:]
    if buffer:
        yield buffer


def _unique_windows(
    pieces: pa.RecordBatch, filesystem: fs.FileSystem
) -> pa.RecordBatch:
    """Return the runs of windows that occur only once, as ``start`` and ``stop`` offsets in their documents.

    Without its anchor, a window is ``slack`` bytes of its piece's flanks. Two windows are equal if no LCP value
    between their suffixes is below ``slack`` and they have the same anchor at the same offset.
    """
    data, offsets = text_bytes(pieces["flanks"])
    index = index_collection(data, offsets, filesystem)
    slacks = pieces["slack"].to_numpy()
    n_windows = np.diff(offsets) - slacks + 1
    suffix_rows = index.suffix_rows(n_windows)
    piece_idx = np.repeat(np.arange(len(pieces)), n_windows)
    window_offsets = concat_ranges(np.zeros_like(n_windows), n_windows)

    lcp_intervals = np.empty(len(suffix_rows), np.int64)
    for slack in np.unique(slacks):
        has_slack = (slacks == slack)[piece_idx]
        lcp_intervals[has_slack] = np.cumsum(index.lcp < slack, dtype=np.int32)[
            suffix_rows[has_slack]
        ]
    anchor_ids = pieces["anchor"].dictionary_encode().indices.to_numpy()
    leads = pieces["lead"].to_numpy()
    window_keys = (
        (lcp_intervals * len(pieces) + anchor_ids[piece_idx]) * (_SLACK + 1)
        + leads[piece_idx]
        - window_offsets
    )
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)

    unique_idx = np.flatnonzero(
        (counts[inverse] == 1)
        & pieces["is_single"].to_numpy(zero_copy_only=False)[piece_idx]
    )
    run_starts = np.flatnonzero(
        run_start_mask(piece_idx[unique_idx], unique_idx - np.arange(len(unique_idx)))
    )
    runs = pieces.select([*ROW_KEY, "start"]).take(piece_idx[unique_idx[run_starts]])
    starts = runs["start"].to_numpy() + window_offsets[unique_idx[run_starts]]
    stops = starts + np.diff(run_starts, append=len(unique_idx))
    return pa.record_batch(
        [*runs.columns[:-1], starts, stops], names=[*ROW_KEY, "start", "stop"]
    )


def _repeated_spans(
    candidates: DataFrame, unique_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the ``spans`` of each document that are covered by non-unique candidate windows.

    Unique runs are contained in candidate runs, so their difference starts or stops exactly where an odd number of
    the four endpoint kinds (candidate start and stop, unique start and stop) coincide.
    """

    def unpivot_endpoints(runs: DataFrame, kind: int) -> DataFrame:
        endpoints = F.stack(
            F.lit(2),
            F.lit(kind),
            F.col("start").cast("int"),
            F.lit(2 * kind),
            F.col("stop").cast("int"),
        )
        return runs.select(*ROW_KEY, endpoints.alias("kind", "point"))

    candidate_runs = candidates.withColumn(
        "stop", F.col("start") + F.col("n_windows") * F.col("copies")
    )
    starts, stops = (
        F.filter("points", lambda _, index: index % 2 == parity) for parity in (0, 1)
    )
    byte_spans = F.zip_with(
        starts, stops, lambda start, stop: span(start, stop + min_bytes - 1)
    )
    return (
        unpivot_endpoints(candidate_runs, 1)
        .union(unpivot_endpoints(unique_runs, 4))
        .groupBy(*ROW_KEY, "point")
        .agg(F.bit_count(F.bit_or("kind")).alias("n_kinds"))
        .filter(F.col("n_kinds") % 2 == 1)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .select(*ROW_KEY, merge_spans(byte_spans).alias("spans"))
    )
