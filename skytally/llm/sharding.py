"""Stable sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005)."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import pushdown_barrier, evaluate_once
from skytally.llm.numbering import with_group_row_number
from skytally.llm.tables import row_struct


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key, determined only by the key and the weights. Null is treated like any other key.

    Each shard derives an exponentially distributed score from the hash of key and shard, with its weight as the rate.
    The lowest score wins, and ties go to the smaller shard id. Shards therefore receive keys in proportion to their
    weights, and adding, removing or reweighting one shard moves keys only to or from that shard.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite."
        )

    # Two array constants keep the plan and the generated code the same size for any number of shards.
    shards = F.from_json(F.lit(json.dumps(sorted(weights))), "array<int>")
    rates = F.from_json(
        F.lit(json.dumps([weights[shard] for shard in sorted(weights)])),
        "array<double>",
    )

    def score_shard(shard: Column, rate: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / 2.0**52
        return -F.log(uniform) / rate

    def select_shard(scores: Column) -> Column:
        return F.element_at(
            shards, F.array_position(scores, F.array_min(scores)).cast("int")
        )

    return evaluate_once(F.zip_with(shards, rates, score_shard), select_shard)


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    lanes: int = 1024,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based row number within the shard.

    Slots are ordered by the key hash, so each shard is also deterministically shuffled. A shard is numbered in
    ``lanes`` buckets in parallel. Rows with the same key, including null, share a shard and get distinct slots; for
    skewed keys, pass ``tie_breakers`` columns to spread their rows across the buckets. Empty input produces empty
    output. Existing ``shard`` and ``slot`` columns are replaced, and all other columns are preserved.
    """
    df = df.select(
        pushdown_barrier(rendezvous_shard(F.col(key), weights).alias("shard")),
        F.xxhash64(key, *tie_breakers).alias("key_hash"),
        row_struct(),
    )
    df = df.withColumn("lane", F.pmod("key_hash", F.lit(lanes)))
    numbered_df = with_group_row_number(df, "shard", "lane", ["key_hash"], "slot")
    updated_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered_df.select(updated_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as a new table, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
