"""Test the five pipeline stages end to end on injected bad records and empty input, and individually on edge cases."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from skytally.llm.queries import PACKING_TOKENIZER
from skytally.llm.tables import read_corpus_table
from tests.llm.support import (
    collect_multiset,
    checksum,
    documents,
    generate_text,
    token_ids,
    with_edge_case_rows,
    write_corpus,
)

BENCHMARK_ITEM = generate_text("item", 20)
BENCHMARK = pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 150, ("aa", "bb")[doc_id % 2])
        for doc_id in range(30)
    }
    shared_passage = f"[{generate_text('passage', 60)}]"
    unique_prefixes = {
        40: generate_text(40, 150) + "1",
        41: generate_text(41, 150) + "2",
    }
    bad_rows = [
        (30, "123 456"),
        (31, None),
        (32, clean_texts[0]),
        (33, clean_texts[1] + " more"),
        (34, f"{generate_text(34, 100)} {BENCHMARK_ITEM}"),
    ]
    rows = [
        (doc_id, text, ("aa", "bb")[doc_id % 2]) for doc_id, text in clean_texts.items()
    ]
    rows += [
        *bad_rows,
        rows[5],
        *((doc_id, text + shared_passage) for doc_id, text in unique_prefixes.items()),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=documents(rows), benchmark=BENCHMARK)
    )
    assert collect_multiset(packed_df, "doc_id", "ids_crc32") == Counter(
        (doc_id, checksum([*token_ids(PACKING_TOKENIZER, text), 1]))
        for doc_id, text in (clean_texts | unique_prefixes).items()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (*row, "aa") for row in with_edge_case_rows([generate_text("long", 20_000)])
    ]
    data_dir = write_corpus(tmp_path, documents=documents(rows), benchmark=BENCHMARK)
    docs = read_corpus_table(spark, data_dir, "documents")
    result_df = stage(spark, docs, data_dir)
    if name == "best_fit_packing":
        assert collect_multiset(
            result_df.filter("piece = 0"), "doc_id"
        ) == collect_multiset(docs, "doc_id")
        return
    expected_by_stage = {
        "language_id": [row for row in rows if any(map(str.isalpha, row[1] or ""))],
        "minhash_near_dedup": set(rows),
        "suffix_array_dedup": [row for row in rows if rows.count(row) == 1],
        "decontamination": rows,
    }
    assert result_df.dtypes == docs.dtypes
    assert collect_multiset(result_df) == Counter(
        tuple(row.values()) for row in documents(expected_by_stage[name]).to_pylist()
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert not collect_multiset(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=documents([]), benchmark=BENCHMARK)
        )
    )
