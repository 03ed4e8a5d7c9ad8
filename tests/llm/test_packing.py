"""Test packing plans against bounds and best-fit decreasing, and packed documents against tokenizer output."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from skytally.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from skytally.llm.packing_plan import plan_packing
from skytally.llm.queries import PACKING_TOKENIZER, packed_pieces
from skytally.llm.tables import checkpoint_and_clean_shuffles
from skytally.llm.tokens import broadcast_tokenizer
from tests.llm.support import (
    checksum,
    documents,
    generate_text,
    records,
    token_ids,
    with_edge_case_rows,
    write_corpus,
)


def count_sequences(pieces, capacity):
    """Count the sequences in (sequence, offset, length) tuples, asserting there are no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence] <= capacity - length
        sequence_lengths[sequence] += length
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, n_groups=256):
    plan = plan_packing(
        np.bincount(lengths, minlength=capacity + 1), capacity, n_groups
    )
    placements = [
        (p, rank - p.first_rank)
        for p in plan
        for rank in range(p.first_rank, p.stop_rank)
    ]
    expected_ranks = sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    assert sorted((p.length, p.first_rank + n) for p, n in placements) == expected_ranks
    pieces = [
        (
            p.first_sequence + n // p.per_sequence,
            p.offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p, n in placements
    ]
    return count_sequences(pieces, capacity)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@examples(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1),
    st.sampled_from([1, 3, 256]),
)
def test_plan_assigns_each_piece_exactly_once(counts, n_groups):
    count_planned_sequences(list(Counter(counts).elements()), 40, n_groups)


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    # An optimal packing uses 300 sequences. Rounding one group's length up from 30 to 40 adds one more.
    lengths = [40] * 300 + [30] * 600
    assert (
        count_planned_sequences(lengths, 100),
        best_fit_decreasing(lengths, 100),
    ) == (301, 350)


def test_padding_overhead_is_below_a_tenth_of_a_percent_for_typical_lengths():
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1.0, 30_000).astype(int) % 4096 + 1
    ).tolist()
    assert count_planned_sequences(lengths, 4096) < 1.001 * sum(lengths) / 4096


def test_plan_size_is_bounded_for_large_piece_counts():
    counts = np.random.default_rng(2).integers(10**7, 10**8, 4097)
    assert len(plan_packing(counts, 4096)) < 40_000


def test_packed_pieces_match_tokenizer_output(spark, tmp_path):
    long_texts = [generate_text("long", 20_000), "a " * 4095, "a " * 4096]
    rows = with_edge_case_rows(
        [generate_text(seed, 20 * seed) for seed in range(60)] + long_texts
    )
    actual = records(
        packed_pieces(spark, write_corpus(tmp_path, documents=documents(rows)))
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*token_ids(PACKING_TOKENIZER, text), 1]
        pieces = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected.update(
            (doc_id, n, 4096 * n, len(piece), checksum(piece))
            for n, piece in enumerate(pieces)
        )
    assert Counter(tuple(row.values())[:5] for row in actual) == expected
    n_sequences = count_sequences(
        [(row["sequence_id"], row["offset"], row["length"]) for row in actual], 4096
    )
    assert (
        n_sequences <= best_fit_decreasing([row["length"] for row in actual], 4096) + 1
    )


def test_assembled_sequences_concatenate_pieces_in_order(spark):
    docs = spark.createDataFrame(
        documents((doc_id, "b " * (doc_id % 2 * 3 + 2)) for doc_id in range(40))
    )
    pieces_df = checkpoint_and_clean_shuffles(
        split_into_pieces(docs, broadcast_tokenizer(spark, PACKING_TOKENIZER), 1, 9)
    )
    sequences = records(assemble_sequences(pack_pieces(pieces_df, 9)))
    assert sorted(doc_id for row in sequences for doc_id in row["doc_ids"]) == list(
        range(40)
    )
    for row in sequences:
        assert [*row["offsets"][1:], 9] == (
            np.flatnonzero(np.frombuffer(row["ids"], "<u4") == 1) + 1
        ).tolist()
    with pytest.raises(ValueError, match="20 pieces"):
        pack_pieces(pieces_df, 5)
