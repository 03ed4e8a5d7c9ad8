"""Flight operations analysis: diversions, delay propagation, connections and route competition."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.geo import great_circle_km
from skytally.functions.text import (
    normalize_airport_code,
    epoch_time,
    is_present,
    null_if_missing,
)
from skytally.functions.times import DAY, HOUR, MINUTE, floor_to
from skytally.operators.ranking import most_frequent
from skytally.plans.flights import (
    DESTINATION,
    LATE_THRESHOLD_SECONDS,
    ORIGIN,
    ROUTE_COLUMNS,
    read_flights_with_previous_leg,
    read_latest_flights,
    has_distinct_airports,
    read_airports_with_coordinates,
    read_scheduled_flights,
)
from skytally.sources.tables import read_table


def flight_diversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose first and last known destinations differ, with the distance between the two airports.

    ``noticed_at`` is the time of the first capture with the new destination. ``turned_back`` is true if the last
    such capture has the same origin and destination. Case and padding differences in airport codes are ignored.
    """
    capture_order = F.struct("captured_at", "record_id")
    destinations = (
        read_table(spark, data_dir, "flight_records")
        .withColumns(
            {column: normalize_airport_code(column) for column in ROUTE_COLUMNS}
        )
        .filter(F.col(DESTINATION).isNotNull())
        .groupBy("flight_id", DESTINATION)
        .agg(
            F.min(capture_order).alias("first"),
            F.max(capture_order).alias("last"),
            F.max_by(ORIGIN, capture_order).alias(ORIGIN),
        )
    )
    diversions = (
        destinations.groupBy("flight_id")
        .agg(
            F.min_by(DESTINATION, "first").alias("planned_iata"),
            F.max_by(DESTINATION, "last").alias("diverted_iata"),
            F.max_by("first.captured_at", "last").alias("noticed_at"),
            F.max_by(F.col(DESTINATION).eqNullSafe(F.col(ORIGIN)), "last").alias(
                "turned_back"
            ),
        )
        .filter(F.col("planned_iata") != F.col("diverted_iata"))
    )
    airports = read_airports_with_coordinates(spark, data_dir).select(
        "airport_iata", F.struct("lat", "lng")
    )
    distance = great_circle_km(
        "planned.lat", "planned.lng", "diverted.lat", "diverted.lng"
    )
    return (
        diversions.join(
            airports.toDF("planned_iata", "planned"), "planned_iata", "left"
        )
        .join(airports.toDF("diverted_iata", "diverted"), "diverted_iata", "left")
        .select(*diversions.columns, distance.alias("apart_km"))
    )


def delay_propagation(
    spark: SparkSession, data_dir: str, turnaround_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute how much of each airline's departure delay is inherited from the aircraft's previous leg.

    Only flights departing from the previous leg's destination are included. The inherited delay is the time by
    which the previous arrival plus the minimum turnaround exceeds the scheduled departure, capped at the flight's
    own delay. A knock-on departure is a late one that would have been on time without the inherited delay.
    """
    flights = read_flights_with_previous_leg(
        spark,
        data_dir,
        airline_icao=null_if_missing("airline_icao"),
        due=epoch_time("time_details.scheduled.departure"),
    )
    follows_previous_leg = (
        F.col("origin") == F.col("previous.destination")
    ) & F.isnotnull("previous.arrival")
    delay = F.greatest(F.col("departure") - F.col("due"), F.lit(0))
    overrun = F.col("previous.arrival") + turnaround_seconds - F.col("due")
    inherited_delay = F.least(F.greatest(overrun, F.lit(0)), delay)
    is_late = delay > LATE_THRESHOLD_SECONDS
    return (
        flights.filter(
            follows_previous_leg & F.isnotnull("airline_icao") & F.isnotnull("due")
        )
        .groupBy("airline_icao")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late).alias("late_departures"),
            F.count_if(
                is_late & (delay - inherited_delay <= LATE_THRESHOLD_SECONDS)
            ).alias("knock_on_departures"),
            F.sum(delay).alias("delay_seconds"),
            F.sum(inherited_delay).alias("inherited_seconds"),
        )
        .withColumn(
            "inherited_share", F.try_divide("inherited_seconds", "delay_seconds")
        )
    )


def airport_connections(
    spark: SparkSession,
    data_dir: str,
    min_wait_seconds: int = 30 * MINUTE,
    max_wait_seconds: int = 4 * HOUR,
) -> DataFrame:
    """Count the possible connections between scheduled arrivals and departures at each airport.

    A hub has too many such pairs to enumerate, so this uses a sweep line. Each departure emits start and end events
    for the interval of arrival times that can connect to it, and each arrival counts the open intervals. Events are
    aggregated per second and accumulated per day; an interval that crosses midnight is added to both days.
    """
    interval_start = F.col("departure") - max_wait_seconds
    interval_end = F.col("departure") - min_wait_seconds + 1

    def build_event(
        airport_column: str, event_time: Column, delta: int, start: Column, end: Column
    ) -> Column:
        days = F.sequence(floor_to(start, DAY), floor_to(end, DAY), F.lit(DAY))
        fields = {
            "airport_iata": F.col(airport_column),
            "days": days,
            "second": event_time,
            "change": F.lit(delta),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    arrival = F.col("arrival")
    events = F.array(
        build_event(DESTINATION, arrival, 0, arrival, arrival),
        build_event(ORIGIN, interval_start, 1, interval_start, interval_end),
        build_event(ORIGIN, interval_end, -1, interval_end, interval_end),
    )
    starts_in_day = (F.col("change") == 1) & (F.col("second") >= F.col("day"))
    open_intervals = F.sum("change").over(
        Window.partitionBy("airport_iata", "day").orderBy("second")
    )
    return (
        read_scheduled_flights(spark, data_dir)
        .select(F.inline(events))
        .withColumn("day", F.explode("days"))
        .groupBy("airport_iata", "day", "second")
        .agg(
            F.count_if(F.col("change") == 0).alias("arrivals"),
            F.count_if(starts_in_day).alias("departures"),
            F.sum("change").alias("change"),
        )
        .withColumn("onward_flights", open_intervals)
        .groupBy("airport_iata")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("departures").alias("departures"),
            F.sum(F.col("arrivals") * F.col("onward_flights")).alias("connections"),
            F.sum(
                F.when(F.col("onward_flights") > 0, F.col("arrivals")).otherwise(0)
            ).alias("connected_arrivals"),
        )
    )


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize airline market share for each airport pair, counting flights in both directions.

    ``concentration`` is the Herfindahl-Hirschman index, the sum of the squared shares: 1 for a monopoly and
    1/n for n airlines with equal shares. Ties for the leading airline are broken by the smallest ICAO code.
    """
    flights = read_latest_flights(spark, data_dir, "airline_icao", *ROUTE_COLUMNS)
    total = F.sum("count")
    return (
        flights.filter(has_distinct_airports() & is_present("airline_icao"))
        .groupBy(
            F.least(*ROUTE_COLUMNS).alias("first_iata"),
            F.greatest(*ROUTE_COLUMNS).alias("second_iata"),
            "airline_icao",
        )
        .count()
        .groupBy("first_iata", "second_iata")
        .agg(
            total.alias("flights"),
            F.count("*").alias("airlines"),
            most_frequent("airline_icao", "count").alias("leader_icao"),
            (F.max("count") / total).alias("leader_share"),
            (F.sum(F.pow("count", 2)) / F.pow(total, 2)).alias("concentration"),
        )
    )
