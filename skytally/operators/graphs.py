"""Iterative graph algorithms implemented as joins and aggregations over edges with ``src`` and ``dst`` columns."""

from collections.abc import Callable, Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_of
from skytally.operators.joins import join_lookup
from skytally.sources.tables import IterationCheckpoint, materialize

# Iterations per Spark job. Each job checkpoints its result and checks for convergence.
_STEPS_PER_PASS = 8


class Graph:
    """A materialized, deduplicated edge list without self-loops, used for message passing between nodes.

    Spark picks the join strategy from the materialized size. Iterations within a job reuse one broadcast or shuffle
    of the edges. Unlike a cached partitioning, that shuffle can be split where a high-degree node causes skew.
    """

    def __init__(
        self, edges: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
    ):
        # Store each edge along with a self-loop, with null attributes, at each of its endpoints.
        with_loops = edges.withColumn(
            "_loop", F.explode(F.array(F.lit(None), "src", "dst"))
        )
        endpoints = (
            F.coalesce("_loop", endpoint).alias(endpoint) for endpoint in ("src", "dst")
        )
        attributes = (
            F.when(F.isnull("_loop"), F.col(name)).alias(name)
            for name in edges.drop("src", "dst").columns
        )
        self._links = store(with_loops.select(*endpoints, *attributes).distinct())
        self.edges = self._links.filter(~is_self_message())

    def nodes(self) -> DataFrame:
        """Return every distinct edge endpoint as ``node``."""
        return self._links.filter(is_self_message()).select(F.col("src").alias("node"))

    def spread(self, states: DataFrame, has_news: Column | bool = True) -> DataFrame:
        """Send each ``node``'s state to itself and, where ``has_news`` is true, along its outgoing edges.

        The result includes the edge columns, with ``node`` set to the receiver. Self-messages let an iteration
        reference ``states`` only once, so the query plan grows linearly when iterations are chained.
        """
        loop_flags = F.explode(
            F.when(F.lit(has_news), F.lit([True, False])).otherwise(F.lit([True]))
        )
        messages = states.withColumnRenamed("node", "src").withColumn(
            "_is_loop", loop_flags
        )
        delivered = join_lookup(
            self._links.withColumn("_is_loop", is_self_message()),
            messages,
            ["src", "_is_loop"],
        )
        return delivered.drop("_is_loop").withColumn("node", F.col("dst"))


def is_self_message() -> Column:
    """Return a predicate matching the :meth:`Graph.spread` messages that a node sends to itself."""
    return F.col("src") == F.col("dst")


def shortest_path_costs(
    graph: Graph, sources: DataFrame, cost_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute the minimum of each cost for every node reachable from ``sources``, using Bellman-Ford.

    ``sources`` has ``node`` and one column per cost. ``cost_exprs`` computes each cost at an edge's destination from
    the sender's costs and the edge columns, or null if the edge cannot be traversed. Runs until no cost improves.
    """
    prev = {name: F.min(F.when(is_self_message(), F.col(name))) for name in cost_exprs}
    best = {
        name: F.least(prev[name], F.min(F.when(~is_self_message(), expr)))
        for name, expr in cost_exprs.items()
    }
    improved = ~all_of(best[name].eqNullSafe(prev[name]) for name in cost_exprs)
    updates = [
        *(cost.alias(name) for name, cost in best.items()),
        improved.alias("improved"),
    ]

    states = sources.withColumn("improved", F.lit(True))
    with IterationCheckpoint() as checkpoint:
        while True:
            for _ in range(_STEPS_PER_PASS):
                states = (
                    graph.spread(states, F.col("improved"))
                    .groupBy("node")
                    .agg(*updates)
                    .dropna()
                )
            states, [n_improved] = checkpoint.store_measured(
                states, F.count_if("improved")
            )
            if not n_improved:
                return materialize(states.drop("improved"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges with a ``weight``, to within a relative ``tolerance``.

    Iterates ``visits = 1 + damping * inflow``. The solution is proportional to PageRank even with dangling
    nodes, and the relative error is bounded by the largest residual of the last iteration. Reduced rank
    extrapolation after each pass cuts the number of iterations by more than half. Falls back to plain
    fixed-point iteration if extrapolation ever converges more slowly.
    """
    outflows = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transition_weight = damping * F.col("weight") / F.col("outflow")
    graph = Graph(
        join_lookup(edges, outflows, ["src"]).select(
            "src", "dst", transition_weight.alias("share")
        )
    )
    iterates = [f"visits_{step}" for step in range(_STEPS_PER_PASS + 1)]
    history = [
        F.max(F.when(is_self_message(), F.col(name))).alias(name) for name in iterates
    ]
    inflows = [F.zeroifnull(F.sum(F.col(name) * F.col("share"))) for name in iterates]
    residuals = [
        F.col(current) - F.col(previous)
        for previous, current in zip(iterates, iterates[1:])
    ]
    inner_product_aggs = [
        F.zeroifnull(F.sum(a * b))
        for a, b in combinations_with_replacement(residuals, 2)
    ]
    max_residual = F.zeroifnull(F.max(F.abs(residuals[-1])))

    states, estimate = graph.nodes(), F.lit(1.0)
    prev_residual_norm, extrapolating = np.inf, True
    with IterationCheckpoint() as checkpoint:
        while True:
            states = states.select("node", estimate.alias(iterates[0]))
            for step, name in enumerate(iterates[1:]):
                states = (
                    graph.spread(states)
                    .groupBy("node")
                    .agg(*history[: step + 1], (1 + inflows[step]).alias(name))
                )
            states, (total, error, *inner_products) = checkpoint.store_measured(
                states, F.sum(iterates[-1]), max_residual, *inner_product_aggs
            )
            if not total or error <= tolerance:
                return materialize(
                    states.select(
                        "node", (F.col(iterates[-1]) / F.lit(total)).alias("score")
                    )
                )
            residual_norm = inner_products[-1] ** 0.5
            extrapolating = (
                extrapolating
                and residual_norm <= prev_residual_norm * damping**_STEPS_PER_PASS
            )
            weights = (
                _anderson_weights(inner_products)
                if extrapolating
                else np.eye(_STEPS_PER_PASS)[-1]
            )
            estimate = sum(
                F.col(name) * float(weight)
                for name, weight in zip(iterates[1:], weights)
            )
            prev_residual_norm = residual_norm


def _anderson_weights(inner_products: list[float]) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of the residuals."""
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram[np.triu_indices(_STEPS_PER_PASS)] = inner_products
    gram += np.triu(gram, 1).T
    weights = np.linalg.solve(
        gram + 1e-13 * np.diag(np.diag(gram)), np.ones(_STEPS_PER_PASS)
    )
    return weights / weights.sum()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which reduce each component to a
    star centred on its smallest node. The number of iterations is logarithmic in the component's diameter.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    both_directions = F.stack(F.lit(2), high, low, low, high).alias("node", "other")
    neighbour_aggs = [
        F.least("node", F.min("other")).alias("component"),
        F.count("*").alias("n_links"),
    ]
    unconverged_count = F.count_if(
        (F.col("component") != F.col("node")) & (F.col("n_links") > 1)
    )

    links = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    ).filter(high != low)
    with IterationCheckpoint() as link_checkpoint, IterationCheckpoint() as node_checkpoint:
        while True:
            links = link_checkpoint.store(links.distinct())
            nodes = links.select(both_directions).groupBy("node").agg(*neighbour_aggs)
            nodes, [n_unconverged] = node_checkpoint.store_measured(
                nodes, unconverged_count
            )
            if not n_unconverged:
                return materialize(nodes.drop("n_links"))
            links = join_lookup(links, nodes.withColumnRenamed("node", "low"), ["low"])
            links = links.select(high, F.col("component").alias("low"))
            links = join_lookup(
                links, links.groupBy(high).agg(F.min(low).alias("lowest")), ["high"]
            )
            links = links.select(
                F.when(low == lowest, high).otherwise(low).alias("high"),
                lowest.alias("low"),
            )
