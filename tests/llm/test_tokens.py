"""Test per-word encoding, wavelet matrices and token shard round trips."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from skytally.llm import token_shards
from skytally.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER, stored_tokens
from skytally.llm.tokens import WordEncoder, broadcast_tokenizer
from skytally.llm.wavelet import WaveletMatrix
from tests.llm import support
from tests.llm.support import (
    collect_multiset,
    checksum,
    documents,
    generate_text,
    records,
    token_ids,
    with_edge_case_rows,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "a",
    "The",
    "'s",
    "1",
    ".",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "\u0301",
    "Σ",
    "İ",
    "ß",
    "Я",
    "ʼ",
    ",",
    "!",
    "<",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = WordEncoder(support.tokenizer_definition(name))
    edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
        "".join
    )

    @examples(max_examples=1000, deadline=None)
    @given(st.lists(edge_case_texts | st.text() | st.none(), max_size=6))
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            token_ids(name, text) for text in texts
        ]

    assert_encodings_match()


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")]))
    assert WordEncoder(tokenizer.to_str()).encode(pa.array(["q q"]))[0].tolist() == [
        2,
        0,
    ]


@examples(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(0, 6) | st.integers(0, 70_000), min_size=1, max_size=60),
    st.sampled_from([1, 37, 512]),
)
def test_wavelet_matrix_access_rank_and_select_match_numpy(pattern, n_repeats):
    ids = np.array(pattern * n_repeats, np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids.tolist()
    )
    for token in (pattern[0], pattern[-1], 70_001):
        positions = np.flatnonzero(ids == token)
        assert matrix.rank(token, np.arange(len(ids) + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_wavelet_matrix_size_is_close_to_entropy():
    ids = (np.random.default_rng(0).zipf(1.3, 400_000) % 2000).astype(np.uint32)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    matrix = WaveletMatrix.of(ids)
    assert (
        8 * len(matrix.to_bytes()) / len(ids)
        < 1.2 * -(probabilities * np.log2(probabilities)).sum()
    )
    assert (matrix.decode() == ids).all()


def test_stored_tokens_round_trip_in_doc_id_order(spark, tmp_path):
    rows = with_edge_case_rows(
        [generate_text(seed, 30) for seed in range(40)]
        + [generate_text("long", 40_000)]
    )
    actual = sorted(
        records(
            stored_tokens(spark, write_corpus(tmp_path, documents=documents(rows)))
        ),
        key=_start,
    )
    expected = [
        (doc_id, [*token_ids(STORAGE_TOKENIZER, text), 2]) for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in actual
    ) == Counter((doc_id, len(ids), checksum(ids)) for doc_id, ids in expected)
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *np.cumsum([row["n_tokens"] for row in actual[:-1]]),
    ]


def test_reads_counts_and_finds_tokens_across_shards(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    texts = [generate_text(seed, 40) for seed in range(30)]
    path = str(tmp_path / "shards")
    docs = spark.createDataFrame(documents(enumerate(texts)))
    token_shards.write_token_shards(
        docs, path, broadcast_tokenizer(spark, STORAGE_TOKENIZER), 2, shard_tokens=250
    )
    shards_df = token_shards.open_token_shards(spark, path)
    assert len(list((tmp_path / "shards").glob("*.parquet"))) == shards_df.count() > 6

    tokens_by_doc = [[*token_ids(STORAGE_TOKENIZER, text), 2] for text in texts]
    stream = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(tokens_by_doc)
        for offset, token in enumerate(ids)
    ]
    most_common_token = Counter(token for *_, token in stream).most_common(1)[0][0]
    assert collect_multiset(token_shards.read_tokens(shards_df, 200, 900)) == Counter(
        (position, stream[position][2]) for position in range(200, 900)
    )
    assert collect_multiset(
        token_shards.count_tokens(shards_df, [most_common_token, 2, 50_000])
    ) == Counter(
        (*pair, count)
        for pair, count in Counter(
            (d, t) for d, _, t in stream if t in (most_common_token, 2)
        ).items()
    )
    assert collect_multiset(
        token_shards.find_token(shards_df, most_common_token)
    ) == Counter(
        (doc_id, offset, position)
        for position, (doc_id, offset, token) in enumerate(stream)
        if token == most_common_token
    )


def _start(row):
    return row["start"]
