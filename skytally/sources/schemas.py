"""Explicit schemas for the input tables. No job uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


TRAIL_POINT = _struct(
    alt=_DOUBLE, hd=_DOUBLE, lat=_DOUBLE, lng=_DOUBLE, spd=_DOUBLE, ts=_LONG
)

_DEPARTURE_ARRIVAL = _struct(departure=_TEXT, arrival=_TEXT)
_PREVIOUS_FLIGHT = _struct(
    flight_id=_TEXT, route=_struct(origin=_TEXT, destination=_TEXT), departure=_LONG
)

# JSON response body of a flight details request.
FLIGHT_DETAILS = _struct(
    airline_name=_TEXT,
    aircraft_model=_TEXT,
    origin_airport_name=_TEXT,
    origin_airport_timezone_name=_TEXT,
    origin_airport_country_code=_TEXT,
    destination_airport_name=_TEXT,
    destination_airport_timezone_name=_TEXT,
    destination_airport_country_code=_TEXT,
    status_text=_TEXT,
    aircraft_history=ArrayType(_PREVIOUS_FLIGHT),
    aircraft_images=ArrayType(_struct(src=_TEXT, width=_LONG)),
    time_details=_struct(scheduled=_DEPARTURE_ARRIVAL, real=_DEPARTURE_ARRIVAL),
    trail=ArrayType(TRAIL_POINT),
)

# Raw archive: one record per flight capture, combining the flight list entry with its details.
FLIGHT_RECORDS = _struct(
    record_id=_LONG,
    flight_id=_TEXT,
    captured_at=_TIME,
    stored_at=_TIME,
    registration=_TEXT,
    callsign=_TEXT,
    airline_icao=_TEXT,
    origin_airport_iata=_TEXT,
    destination_airport_iata=_TEXT,
    altitude=_TEXT,
    ground_speed=_TEXT,
    on_ground=_TEXT,
    **{field.name: field.dataType for field in FLIGHT_DETAILS},
)

# The list of flights in the current snapshot.
LIVE_FLIGHTS = _struct(
    flight_id=_TEXT,
    captured_at=_TIME,
    registration=_TEXT,
    callsign=_TEXT,
    airline_icao=_TEXT,
    origin_airport_iata=_TEXT,
    destination_airport_iata=_TEXT,
    altitude=_INT,
    ground_speed=_INT,
    on_ground=_INT,
)

# One row per flight details request in the current snapshot, with the raw response body.
DETAIL_RESPONSES = _struct(
    response_id=_LONG, flight_id=_TEXT, fetched_at=_TIME, http_status=_INT, body=_TEXT
)

# Feed of individual position reports.
POSITION_REPORTS = _struct(
    report_id=_LONG,
    flight_id=_TEXT,
    seen_at=_TIME,
    received_at=_TIME,
    registration=_TEXT,
    airline_icao=_TEXT,
    origin_airport_iata=_TEXT,
    destination_airport_iata=_TEXT,
    lat=_DOUBLE,
    lng=_DOUBLE,
    alt=_DOUBLE,
    spd=_DOUBLE,
    hd=_DOUBLE,
    on_ground=_INT,
)

AIRLINES = _struct(airline_icao=_TEXT, airline_name=_TEXT, country_code=_TEXT)

AIRPORTS = _struct(
    airport_iata=_TEXT,
    airport_name=_TEXT,
    country_code=_TEXT,
    timezone_name=_TEXT,
    lat=_DOUBLE,
    lng=_DOUBLE,
)

TABLE_SCHEMAS = {
    "flight_records": FLIGHT_RECORDS,
    "live_flights": LIVE_FLIGHTS,
    "detail_responses": DETAIL_RESPONSES,
    "position_reports": POSITION_REPORTS,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
}
