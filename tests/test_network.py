"""Tests for graph jobs on topologies that need many iterations, and with broadcast joins disabled."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skytally.catalog import JOBS
from skytally.operators import graphs
from skytally.operators.communities import find_communities
from skytally.plans.flights_sql import LATEST_FLIGHTS, HAS_DISTINCT_AIRPORTS
from skytally.sources.folders import count_paths, get_shared_folder
from skytally.sources.tables import IterationCheckpoint
from tests.support import (
    START_TS,
    assert_matches_sql,
    make_leg,
    read_metrics,
    query_rows,
    get_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

EXACT_JOBS = [
    "airport_hub_rank",
    "airline_network_components",
    "shortest_routes_from_hub",
    "earliest_arrival_from_hub",
]


@pytest.fixture(scope="module")
def long_chain(tmp_path_factory):
    """Write tables for a single-airline chain of 70 airports, in random code order, that ends in a cycle."""
    codes = [f"A{i:02d}" for i in range(70)]
    random.Random(6).shuffle(codes)
    edges = [(codes[0], codes[1]), *zip(codes, codes[1:]), (codes[-1], codes[50])]
    records = []
    for i, edge in enumerate(edges):
        scheduled = {
            "departure": str(START_TS + 3600 * i),
            "arrival": str(START_TS + 3600 * i + 1800),
        }
        records.append(
            make_leg(
                i, *edge, airline_icao="AAA", time_details={"scheduled": scheduled}
            )
        )
    airports = [
        {"airport_iata": code, "lat": float(i), "lng": 0.0}
        for i, code in enumerate(codes)
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"), flight_records=records, airports=airports
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_graph_jobs_fully_traverse_long_chains(spark, long_chain, name):
    result_df = JOBS[name](spark, long_chain)
    assert result_df.count() >= 69
    assert_matches_sql(result_df, long_chain, get_reference_sql(JOBS[name]))


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_graph_jobs_match_sql_with_auto_broadcast_disabled(
    spark, settings, awkward, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        JOBS[name](spark, awkward), awkward, get_reference_sql(JOBS[name])
    )


def test_superstep_uses_multiple_partitions_and_only_active_nodes_send_messages(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    graph = graphs.Graph(spark.range(100).selectExpr("id AS src", "id + 1 AS dst"))
    messages_df = graph.spread(graph.nodes(), has_news=F.col("src") < 10)
    assert len(set(collect_sorted_tuples(messages_df, F.spark_partition_id()))) > 1
    assert collect_sorted_tuples(
        messages_df.filter(~graphs.is_self_message()), "node"
    ) == [(node,) for node in range(1, 11)]


def test_iterative_algorithms_clean_up_intermediate_checkpoints(spark):
    edges_df = spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
    graph = graphs.Graph(edges_df)
    source_df = spark.range(1).selectExpr("id AS node", "id AS legs")
    initial_path_count = count_paths(spark, get_shared_folder(spark), "skytally/*")
    assert (
        graphs.shortest_path_costs(graph, source_df, {"legs": F.col("legs") + 1})
        .filter("node = legs")
        .count()
        == 21
    )
    assert graphs.connected_components(edges_df).filter("component = 0").count() == 21
    assert (
        count_paths(spark, get_shared_folder(spark), "skytally/*")
        == initial_path_count + 2
    )


def modularity(flights, membership):
    degrees = Counter(
        membership.get(airport) for flight in flights for airport in flight
    )
    internal_edge_count = sum(
        membership.get(src) == membership.get(dst) for src, dst in flights
    )
    return internal_edge_count / len(flights) - sum(
        (degree / 2 / len(flights)) ** 2 for degree in degrees.values()
    )


@pytest.mark.parametrize("tables", ["large_sample", "awkward", "long_chain"])
def test_communities_are_connected_and_meet_continent_modularity_baseline(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    routes_sql = f"SELECT origin_airport_iata, destination_airport_iata FROM {LATEST_FLIGHTS} WHERE {HAS_DISTINCT_AIRPORTS}"
    flights = [tuple(row.values()) for row in query_rows(data_dir, routes_sql)]
    continents_sql = "SELECT airport_iata, split_part(nullif(timezone_name, 'N/A'), '/', 1) FROM airports"
    continents = dict(row.values() for row in query_rows(data_dir, continents_sql))
    rows = collect_sorted_tuples(
        JOBS["airport_communities"](spark, data_dir, str(tmp_path))
    )
    membership = {airport: label for airport, _, label in rows}
    assert [row[:2] for row in rows] == sorted(
        Counter(airport for flight in flights for airport in flight).items()
    )

    neighbours = defaultdict(set)
    for src, dst in flights:
        if membership[src] == membership[dst]:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    for label in set(membership.values()):
        visited = {label}
        while (
            frontier := set().union(*(neighbours[airport] for airport in visited))
            - visited
        ):
            visited |= frontier
        assert label == min(visited) and visited == {
            airport for airport in membership if membership[airport] == label
        }

    expected = {
        "modularity": modularity(flights, membership),
        "continent_modularity": modularity(flights, continents),
    }
    assert read_metrics(tmp_path / "airport_communities") == pytest.approx(expected)
    assert expected["modularity"] >= max(expected["continent_modularity"], 0)


def test_communities_do_not_depend_on_partitioning(spark, settings, sample):
    baseline = collect_sorted_tuples(JOBS["airport_communities"](spark, sample))
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_tuples(JOBS["airport_communities"](spark, sample)) == baseline


def test_community_detection_uses_no_window_functions(spark, monkeypatch):
    plans = []
    original_store = IterationCheckpoint.store

    def recording_store(checkpoint, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_store(checkpoint, df)

    monkeypatch.setattr(IterationCheckpoint, "store", recording_store)
    edges_df = spark.range(2, 42).selectExpr(
        "id AS src", "id % 2 AS dst", "1L AS weight"
    )
    membership_df = find_communities(
        graphs.Graph(edges_df.union(edges_df.select("dst", "src", "weight")))
    )
    assert collect_sorted_tuples(membership_df, "node", "community") == [
        (node, node % 2) for node in range(42)
    ]
    assert plans and not any("Window" in plan for plan in plans)
