"""Airport and route jobs: rankings, detours, hourly traffic and inference of missing origins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.geo import great_circle_km
from skytally.functions.text import (
    continent_of,
    epoch_time,
    is_present,
    null_if_missing,
)
from skytally.functions.times import HOUR, floor_to, from_epoch
from skytally.functions.trails import is_on_globe, route_km, track
from skytally.operators.proximity import (
    spatial_axes,
    explode_neighbour_cells,
    with_grid_cell,
)
from skytally.operators.ranking import first_per_key, top_n_with_ties
from skytally.operators.sequences import exact_percentiles
from skytally.plans.flights import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    read_latest_flights,
    has_distinct_airports,
    read_airports_with_coordinates,
    with_airport_coordinates,
)


def busiest_routes_by_continent(
    spark: SparkSession, data_dir: str, ranks: int = 5
) -> DataFrame:
    """Return the busiest routes per origin continent, with counts of competing airlines and return flights."""
    flights = read_latest_flights(
        spark,
        data_dir,
        *ROUTE_COLUMNS,
        continent=continent_of(null_if_missing("origin_airport_timezone_name")),
        airline=null_if_missing("airline_icao"),
    )
    routes = (
        flights.filter(has_distinct_airports() & F.col("continent").isNotNull())
        .groupBy("continent", *ROUTE_COLUMNS)
        .agg(F.count("*").alias("count"), F.count_distinct("airline").alias("airlines"))
    )
    # Both directions of a route share one small window partition, which avoids a self-join.
    pair_window = Window.partitionBy("airport_pair")
    is_forward = F.col(ORIGIN) < F.col(DESTINATION)
    forward_count, reverse_count = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).over(pair_window)
        for condition in (is_forward, ~is_forward)
    )
    routes_with_returns = routes.withColumn(
        "airport_pair", F.sort_array(F.array(*ROUTE_COLUMNS))
    ).withColumn(
        "return_flights", F.when(is_forward, reverse_count).otherwise(forward_count)
    )
    return top_n_with_ties(routes_with_returns, ["continent"], "count", ranks).select(
        "continent", *ROUTE_COLUMNS, "count", "airlines", "rank", "return_flights"
    )


def route_detour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of median flown distance to direct distance per route, for completed flights."""
    has_arrived = epoch_time("time_details.real.arrival").isNotNull()
    flights = read_latest_flights(
        spark, data_dir, *ROUTE_COLUMNS, flown_km=F.when(has_arrived, route_km())
    )
    completed_flights = flights.filter(
        (F.col("flown_km") > 0) & (F.col(ORIGIN) != F.col(DESTINATION))
    )
    routes = exact_percentiles(
        completed_flights, ROUTE_COLUMNS, "flown_km", {"median_flown_km": 0.5}
    )
    return with_airport_coordinates(
        routes, read_airports_with_coordinates(spark, data_dir)
    ).select(
        *ROUTE_COLUMNS,
        F.col("count").alias("flights"),
        "median_flown_km",
        "direct_km",
        F.try_divide("median_flown_km", "direct_km").alias("detour_ratio"),
    )


def airport_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual departures and arrivals per airport and hour, with a running total of net departures."""
    movements = (
        F.struct(
            null_if_missing(airport_column).alias("airport_iata"),
            from_epoch(floor_to(epoch_time(f"time_details.real.{event}"), HOUR)).alias(
                "hour_start"
            ),
            F.lit(event == "departure").alias("departs"),
        )
        for airport_column, event in ((ORIGIN, "departure"), (DESTINATION, "arrival"))
    )
    flights = read_latest_flights(spark, data_dir, *ROUTE_COLUMNS, "time_details")
    hourly_counts = (
        flights.select(F.inline(F.array(*movements)))
        .dropna()
        .groupBy("airport_iata", "hour_start")
        .agg(
            F.count_if("departs").alias("departures"),
            F.count_if(~F.col("departs")).alias("arrivals"),
        )
    )
    airport_window = Window.partitionBy("airport_iata").orderBy("hour_start")
    return hourly_counts.withColumn(
        "running_difference",
        F.sum(F.col("departures") - F.col("arrivals")).over(airport_window),
    )


def infer_missing_origin(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """For each flight with a missing origin, find the nearest airport within ``radius_km`` of its trail's start.

    The result includes the airport's timezone, from which the flight's continent can be derived.
    """
    start_point = F.when(
        ~is_present(ORIGIN), F.get(track("lat", "lng", where=is_on_globe), 0)
    )
    flights = read_latest_flights(spark, data_dir, ORIGIN, start=start_point).filter(
        ~is_present(ORIGIN)
    )
    cell_km = 4 * radius_km
    trail_starts = with_grid_cell(
        flights, spatial_axes("start.lat", "start.lng", radius_km, cell_km)
    )
    airports = explode_neighbour_cells(
        read_airports_with_coordinates(spark, data_dir),
        spatial_axes("lat", "lng", radius_km, cell_km),
    )

    distance = great_circle_km("start.lat", "start.lng", "lat", "lng")
    candidates = trail_starts.join(
        airports,
        (trail_starts["cell"] == airports["cell"]) & (distance <= radius_km),
        "left",
    )
    candidate_distances = candidates.select(
        "flight_id", "airport_iata", "timezone_name", distance.alias("distance_km")
    )
    return first_per_key(
        candidate_distances, ["flight_id"], ["distance_km", "airport_iata"]
    )
