"""Route network analysis: hub ranking, connected components, shortest paths and community detection.

Flights are first aggregated into routes, so graph size is bounded by the number of airports. The exception is the
earliest-arrival graph, whose edges are timetable entries and grow with the archive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import continent_of, is_present, null_if_missing
from skytally.operators.communities import find_communities, modularity
from skytally.operators.graphs import (
    Graph,
    connected_components,
    shortest_path_costs,
    page_rank,
)
from skytally.operators.joins import join_lookup
from skytally.operators.ranking import most_frequent
from skytally.plans.flights import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    read_latest_flights,
    has_distinct_airports,
    read_airports_with_coordinates,
    read_scheduled_flights,
    with_airport_coordinates,
)
from skytally.sources.folders import resolve_output_folder
from skytally.sources.metrics import report_metrics
from skytally.sources.tables import materialize, read_table


def airport_hub_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by flight count."""
    routes = materialize(
        _build_route_edges(
            read_latest_flights(spark, data_dir, *ROUTE_COLUMNS).filter(
                has_distinct_airports()
            )
        )
    )
    traffic = (
        routes.unpivot(["weight"], ["src", "dst"], "end", "node")
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("end") == "dst", F.col("weight")).otherwise(0)).alias(
                "inbound_flights"
            ),
            F.sum(F.when(F.col("end") == "src", F.col("weight")).otherwise(0)).alias(
                "outbound_flights"
            ),
        )
    )
    return (
        page_rank(routes, damping)
        .join(traffic, "node")
        .withColumnRenamed("node", "airport_iata")
    )


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's network, labelled by their smallest airport code."""
    flights = read_latest_flights(spark, data_dir, "airline_icao", *ROUTE_COLUMNS)
    src, dst = (
        F.struct("airline_icao", F.col(column).alias("airport_iata"))
        for column in ROUTE_COLUMNS
    )
    edges = flights.filter(has_distinct_airports() & is_present("airline_icao")).select(
        src.alias("src"), dst.alias("dst")
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(
        F.count("*").alias("component_airports")
    )
    return join_lookup(components, sizes, ["component"]).select(
        "node.*",
        F.col("component.airport_iata").alias("component"),
        "component_airports",
    )


def shortest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fewest legs and the shortest distance from the busiest airport to every reachable airport."""
    flights = read_latest_flights(spark, data_dir, *ROUTE_COLUMNS).filter(
        F.col(ORIGIN) != F.col(DESTINATION)
    )
    routes = with_airport_coordinates(
        flights.groupBy(*ROUTE_COLUMNS).count(),
        read_airports_with_coordinates(spark, data_dir),
    )
    graph = Graph(
        routes.select(*ROUTE_COLUMNS, "count", "direct_km").toDF(
            "src", "dst", "weight", "km"
        )
    )
    hub = _busiest_origin(graph)
    source_node = graph.nodes().filter(F.col("node") == hub)
    path_costs = shortest_path_costs(
        graph,
        source_node.withColumns(
            {"fewest_legs": F.lit(0).cast("bigint"), "shortest_km": F.lit(0.0)}
        ),
        {
            "fewest_legs": F.col("fewest_legs") + 1,
            "shortest_km": F.col("shortest_km") + F.col("km"),
        },
    )
    return path_costs.select(
        F.col("node").alias("airport_iata"),
        hub.alias("hub_iata"),
        "fewest_legs",
        "shortest_km",
    )


def earliest_arrival_from_hub(
    spark: SparkSession, data_dir: str, connection_seconds: int = 1800
) -> DataFrame:
    """Compute the earliest scheduled arrival at every other airport reachable from the busiest airport."""
    timetable = (
        read_scheduled_flights(spark, data_dir)
        .groupBy(*ROUTE_COLUMNS, "departure")
        .agg(F.min("arrival"), F.count("*"))
    )
    graph = Graph(timetable.toDF("src", "dst", "departure", "arrival", "weight"))
    hub = _busiest_origin(graph)
    source_node = graph.nodes().filter(F.col("node") == hub)
    can_connect = F.col("departure") >= F.col("earliest_arrival") + connection_seconds
    path_costs = shortest_path_costs(
        graph,
        source_node.withColumn(
            "earliest_arrival", F.lit(-connection_seconds).cast("bigint")
        ),
        {"earliest_arrival": F.when(can_connect, F.col("arrival"))},
    )
    return path_costs.filter(F.col("node") != hub).select(
        F.col("node").alias("airport_iata"), hub.alias("hub_iata"), "earliest_arrival"
    )


def airport_communities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect airport communities from traffic, as an alternative to continents derived from timezone names.

    The modularity of both groupings is reported in ``airport_communities/metrics``.
    """
    flights = read_latest_flights(spark, data_dir, *ROUTE_COLUMNS).filter(
        has_distinct_airports()
    )
    symmetric_edges = F.array(
        F.struct(*ROUTE_COLUMNS),
        F.struct(F.col(DESTINATION).alias(ORIGIN), F.col(ORIGIN).alias(DESTINATION)),
    )
    graph = Graph(_build_route_edges(flights.select(F.inline(symmetric_edges))))
    communities = find_communities(graph)

    continents = read_table(spark, data_dir, "airports").select(
        F.col("airport_iata").alias("node"),
        continent_of(null_if_missing("timezone_name")).alias("community"),
    )
    report_metrics(
        spark,
        resolve_output_folder(spark, output_dir, "airport_communities"),
        modularity=modularity(graph, communities),
        continent_modularity=modularity(
            graph, graph.nodes().join(continents, "node", "left")
        ),
    )
    return communities.toDF("airport_iata", "flights", "community")


def _build_route_edges(flights: DataFrame) -> DataFrame:
    return flights.groupBy(*ROUTE_COLUMNS).count().toDF("src", "dst", "weight")


def _busiest_origin(graph: Graph) -> Column:
    """Return the airport with the most departures as a literal column, or null if the graph is empty."""
    departures = graph.edges.groupBy("src").agg(F.sum("weight").alias("flights"))
    return F.lit(departures.agg(most_frequent("src", "flights")).first()[0]).cast(
        "string"
    )
