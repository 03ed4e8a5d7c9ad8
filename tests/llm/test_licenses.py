"""Test license phrase positions against hand-computed values and the filtered join against brute-force matching."""

import random
from collections import Counter

import pytest

from skytally.llm.licenses import PHRASES, extract_document_features, scan_licenses
from skytally.llm.queries import license_labels
from skytally.llm.tables import read_corpus_table
from tests.llm.support import (
    collect_multiset,
    documents,
    split_phrase_words,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def test_phrase_positions_and_labels(spark, tmp_path):
    wrapped_mit_text = "Permission is hereby granted, free of charge, to any\nperson getting a copy of this software"
    cases = {
        "x CC-BY. All\nRIGHTS, reserved; cc by": (
            3,
            1,
            6,
            "cc-by,reserved",
            "cc-by,reserved",
            1.0,
        ),
        "Licensed under CC BY-NC 4.0.": (1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        f"{generate_text(0, 30_000)}.\nGeneral Public License": (
            1,
            30_000,
            30_000,
            "gpl",
            "gpl",
            1.0,
        ),
        f"{wrapped_mit_text}\nand associated documentation files": (
            0,
            None,
            None,
            "",
            "mit",
            18 / 19,
        ),
        "Released under the.\nMIT License\n\nacc by ccé by": (
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
    }
    rows = with_edge_case_rows(list(cases))
    data_dir = write_corpus(tmp_path, documents=documents(rows + rows[:2]))
    labels_df = license_labels(spark, data_dir)
    no_match = (0, None, None, "", "", 0.0)
    assert collect_multiset(labels_df) == Counter(
        (n, len(split_phrase_words(text)), *cases.get(text, no_match))
        for n, text in rows + rows[:2]
    )
    plans = get_physical_plan(labels_df) + get_physical_plan(
        extract_document_features(
            read_corpus_table(spark, data_dir, "documents"), PHRASES, {"cc"}
        )
    )
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop", "Cartesian")
    )
    assert not any(data_dir in path for path in labels_df.inputFiles())


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_filtered_join_matches_brute_force(spark, min_percent):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(16)]

    def generate_phrase():
        return " ".join(rng.choices(words, range(1, 17), k=rng.randint(2, 14)))

    templates = {generate_phrase(): "label" for _ in range(12)}
    blocks = [[generate_phrase() for _ in range(4)] for _ in range(80)]
    docs = spark.createDataFrame(
        documents(
            (doc_id, "\n\n".join(doc_blocks))
            for doc_id, doc_blocks in enumerate(blocks)
        )
    )
    expected = Counter(
        (doc_id, block_index, template_index)
        for doc_id, doc_blocks in enumerate(blocks)
        for block_index, block in enumerate(doc_blocks)
        for template_index, template in enumerate(
            set(text.split()) for text in templates
        )
        if 100 * len(template & set(block.split())) >= min_percent * len(template)
    )
    matches_df = scan_licenses(docs, {}, templates, min_percent).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert (
        expected
        and collect_multiset(matches_df, "doc_id", "block", "template") == expected
    )


@pytest.mark.parametrize(
    "templates, min_percent",
    [({}, 85), ({"?!": "label"}, 85), ({"some words": "label"}, 0)],
)
def test_rejects_invalid_templates_and_thresholds(spark, templates, min_percent):
    with pytest.raises(ValueError):
        scan_licenses(
            spark.createDataFrame(documents([])), PHRASES, templates, min_percent
        )
