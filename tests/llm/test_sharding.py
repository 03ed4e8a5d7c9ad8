"""Test rendezvous hashing properties and contiguous slot assignment."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.llm.queries import document_shards
from skytally.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    get_physical_plan,
    generate_text,
    records,
    with_edge_case_rows,
    write_corpus,
)


def test_shard_sizes_match_weights_and_rebalancing_moves_only_affected_keys(spark):
    weights = {0: 1.0, 1: 1.0, 5: 2.0, 9: 4.0}
    layouts = [
        weights,
        weights | {3: 2.0},
        {0: 1.0, 5: 2.0, 9: 4.0},
        weights | {0: 3.0},
    ]
    assignments = collect_multiset(
        spark.range(40_000),
        *(
            rendezvous_shard(F.col("id"), w).alias(str(n))
            for n, w in enumerate(layouts)
        ),
    )
    for layout_index, layout in enumerate(layouts):
        shard_sizes = Counter(shards[layout_index] for shards in assignments.elements())
        assert shard_sizes == pytest.approx(
            {s: 40_000 * w / sum(layout.values()) for s, w in layout.items()}, rel=0.05
        )
    for before, after_add, after_remove, after_reweight in assignments:
        assert (
            after_add in (before, 3)
            and (after_remove == before or before == 1)
            and after_reweight in (before, 0)
        )


def test_physical_plan_does_not_grow_with_shard_count(spark):
    few_shards_df, many_shards_df = (
        assign_shards(spark.range(300), uniform_shard_weights(n_shards), key="id")
        for n_shards in (2, 5000)
    )
    assert get_physical_plan(many_shards_df).count("xxhash64") == get_physical_plan(
        few_shards_df
    ).count("xxhash64")
    assert len(collect_multiset(many_shards_df, "shard")) > 270


def test_slots_are_contiguous_and_shard_depends_only_on_doc_id(spark, tmp_path):
    rows = with_edge_case_rows(["copy"] * 500 + [generate_text(0, 30_000)])
    actual = records(
        document_shards(spark, write_corpus(tmp_path, documents=documents(rows)))
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(content) + 16, zlib.crc32(content), "key")
        for doc_id, content in contents
    )
    assert Counter(tuple(row.values())[:4] for row in actual) == expected
    shard_sizes = Counter(row["shard"] for row in actual)
    assert sorted((row["shard"], row["slot"]) for row in actual) == [
        (s, n) for s in range(40) for n in range(shard_sizes[s])
    ]
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == len(dict(rows))
    assert {
        row["grown_shard"] for row in actual if row["grown_shard"] != row["shard"]
    } == {40}


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    docs = spark.createDataFrame(documents((doc_id, "text") for doc_id in range(50)))
    sharded_df = assign_shards(
        docs.withColumn("slot", F.lit("old")), uniform_shard_weights(2), lanes=3
    )
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(docs)
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots = pq.read_table(tmp_path / "shards" / "shard=1")["slot"].to_pylist()
    assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), weights)
