"""Modularity-based community detection on undirected graphs, represented as weighted edges in both directions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.graphs import Graph, connected_components, is_self_message
from skytally.operators.joins import join_lookup
from skytally.sources.tables import IterationCheckpoint, materialize

# Maximum iterations before switching between node moves and community merges, even if the phase has not converged.
_STEPS_PER_PHASE = 7


def find_communities(graph: Graph, min_gain: float = 0.01) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, using a parallel variant of the Louvain method.

    Alternates between moving single nodes and whole communities to the neighbouring community with the highest
    modularity gain, until moving communities gains less than ``min_gain``. Each community is connected and labelled
    with its smallest node. Moves are decided by integer weights and hashes, so the result is independent of
    partitioning.
    """
    degrees = graph.edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    with IterationCheckpoint() as checkpoint:
        members, [total_weight] = checkpoint.store_measured(
            degrees.withColumn("community", F.col("node")), F.sum("degree")
        )
        for phase in count(step=2):
            members, _ = _move_nodes(
                graph, members, total_weight or 1, min_gain, phase, checkpoint
            )
            members, gain = _merge_communities(
                graph, members, total_weight or 1, min_gain, phase + 1, checkpoint
            )
            if not gain or gain < min_gain:
                break
        intra_edges = _with_endpoint_communities(graph, members).filter(
            F.col("src_community") == F.col("dst_community")
        )
        components = members.join(connected_components(intra_edges), "node", "left")
        return materialize(
            components.select(
                "node", "degree", F.coalesce("component", "node").alias("community")
            )
        )


def modularity(graph: Graph, members: DataFrame) -> float:
    """Return the intra-community fraction of edge weight minus that expected at random, or 0 for an empty graph."""
    same_community = F.col("src_community").eqNullSafe(F.col("dst_community"))
    communities = (
        _with_endpoint_communities(graph, members)
        .groupBy("src_community")
        .agg(
            F.sum("weight").alias("degree"),
            F.sum(F.col("weight") * same_community.cast("int")).alias("inside"),
        )
    )
    total, internal, sum_squares = communities.agg(
        F.sum("degree"), F.sum("inside"), F.sum(F.pow("degree", 2))
    ).first()
    return internal / total - sum_squares / total**2 if total else 0.0


def _move_nodes(
    graph: Graph,
    members: DataFrame,
    total_weight: int,
    min_gain: float,
    phase: int,
    checkpoint: IterationCheckpoint,
) -> tuple[DataFrame, float]:
    """Move nodes greedily until the estimated gain is below ``min_gain``; return the best assignment and its gain.

    Each iteration freezes a different quarter of the nodes to stop pairs from swapping indefinitely. A node's
    ``affinity`` to a community is its edge weight to the members minus the weight expected at random. Up to a
    constant, the nodes' affinities to their current communities sum to the modularity, so the job that checkpoints
    the next moves also scores the previous ones. Degrees and candidates are reduced with aggregations, so neither
    a large community nor a high-degree node skews a single task.
    """
    is_current = F.col("choice") == F.col("community")
    degree_excluding_node = F.col("community_degree") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    affinity = (
        F.zeroifnull("weight") - F.col("degree") / total_weight * degree_excluding_node
    )
    can_move = F.pmod(F.xxhash64("node", "step"), F.lit(4)) != 0
    move_aggs = [
        F.min_by(
            "choice",
            F.struct(~(is_current | can_move), -affinity, ~is_current, "choice"),
        ).alias("choice"),
        F.max(F.when(is_current, affinity)).alias("own_fit"),
        F.max(affinity).alias("best_fit"),
    ]
    metrics = [
        _deterministic_sum(F.col("own_fit")),
        _deterministic_sum(2 * (F.col("best_fit") - F.col("own_fit"))),
    ]
    weight = F.sum("weight").alias("weight")
    community_degree = F.sum("degree").alias("community_degree")

    members = members.withColumns(
        {"best": F.col("community"), "step": F.lit(phase * _STEPS_PER_PHASE)}
    )
    scores = []
    for _ in range(_STEPS_PER_PHASE):
        link_weights = (
            graph.spread(members.select("node", "community"))
            .groupBy("node", "community")
            .agg(weight)
        )
        link_weights = join_lookup(
            link_weights,
            members.groupBy("community").agg(community_degree),
            ["community"],
        )
        candidates = join_lookup(
            link_weights.withColumnRenamed("community", "choice"), members, ["node"]
        )
        moves, sums = checkpoint.store_measured(
            candidates.groupBy(members.columns).agg(*move_aggs), *metrics
        )
        score, estimated_gain = (float(value) / total_weight for value in sums)
        best_col = (
            "community" if all(score > previous for previous in scores) else "best"
        )
        members = moves.selectExpr(
            "node",
            "degree",
            "choice AS community",
            f"{best_col} AS best",
            "step + 1 AS step",
        )
        scores.append(score)
        if not estimated_gain or estimated_gain < min_gain:
            break
    return (
        members.selectExpr("node", "degree", "best AS community"),
        max(scores) - scores[0],
    )


def _merge_communities(
    graph: Graph,
    members: DataFrame,
    total_weight: int,
    min_gain: float,
    phase: int,
    checkpoint: IterationCheckpoint,
) -> tuple[DataFrame, float]:
    """Merge communities by moving the nodes of a coarsened graph that has one node per community."""
    coarse_edges = (
        _with_endpoint_communities(graph, members)
        .filter(F.col("src_community") != F.col("dst_community"))
        .groupBy(
            F.col("src_community").alias("src"), F.col("dst_community").alias("dst")
        )
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = (
        members.groupBy("community")
        .agg(F.sum("degree").alias("degree"))
        .withColumn("node", F.col("community"))
    )
    with IterationCheckpoint() as edge_checkpoint, IterationCheckpoint() as node_checkpoint:
        coarse = Graph(coarse_edges, edge_checkpoint.store)
        moved, gain = _move_nodes(
            coarse,
            node_checkpoint.store(nodes),
            total_weight,
            min_gain,
            phase,
            node_checkpoint,
        )
        merge_targets = moved.select("node", "community").toDF("community", "joins")
        merged = join_lookup(members, merge_targets, ["community"], "left")
        return (
            checkpoint.store(
                merged.select(
                    "node",
                    "degree",
                    F.coalesce("joins", "community").alias("community"),
                )
            ),
            gain,
        )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is independent of row order."""
    return F.zeroifnull(F.sum(value.cast("decimal(28, 9)")))


def _with_endpoint_communities(graph: Graph, members: DataFrame) -> DataFrame:
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = edges.join(
            members.select("node", "community").toDF(endpoint, f"{endpoint}_community"),
            endpoint,
        )
    return edges
