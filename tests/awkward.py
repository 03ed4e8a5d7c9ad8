"""Random tables sampled from small pools of edge-case values, so that ties and boundary values are common.

All data is synthetic, including the malformed JSON and invalid numbers.
"""

import json
import random

from tests.support import START_TS, at, record, make_report

TEXTS = [
    None,
    "N/A",
    "",
    " ",
    "None",
    " pad ",
    'a,"b"',
    "c\\",
    "l1\nl2",
    "l1\r\nl2",
    "r\r",
    "é",
    "é",
    "😀",
    "￮",
]
AIRLINES = [None, "N/A", "", "None", "AAA", "AAA", "aaa", "BBB", "BBB", "😀", "￮"]
MODELS = [
    None,
    "N/A",
    "",
    " Lead 1",
    "Solo",
    "Acme 1",
    "Acme 2",
    "Acme 2",
    "Van Wing 3",
    "N/A 4",
    "Tab\t5",
]
TIMEZONES = [
    None,
    "N/A",
    "",
    "UTC",
    "N/Z",
    "ALL/x",
    "Europe/A",
    "Europe/B",
    "Europe/B",
    "America/X/Y",
    "/Edge",
]
COUNTRIES = [None, "N/A", "", "ALL", "XA", "XA", "XB"]
REGISTRATIONS = [None, "N/A", "", "R1", "R1", "R2", "r2", "R3"]
SPEEDS = [None, "N/A", "", "410", " 410 ", "410.5", "410 kt", "-1", "+.5", "5.", "1e2"]
SPEEDS += ["1e999", "NaN", "7d", "\t7", "8\n", "0x1p3"]
BAD_TIMES = [None, "N/A", "", "0", " 5 ", "+7", "-1", "12.7", "1e3", "\t5", "5\n", "٣"]
BAD_TIMES += ["9" * 19, "1741478400000", "0" * 30]

# Airports on both sides of the antimeridian, near a pole, at identical coordinates, and with missing values.
AIRPORT_COORDINATES = {
    "AAA": (10.0, 179.95),
    "BBB": (10.0, -179.9),
    "CCC": (89.95, 0.0),
    "DDD": (-10.0, -0.05),
    "EEE": (0.0, 0.0),
    "FFF": (0.0, 0.0),
    "GGG": (None, 5.0),
    "": (45.0, 45.0),
    "N/A": (46.0, 46.0),
}
AIRPORT_CODES = [*AIRPORT_COORDINATES, None, None, "ZZZ"]
EDGE_COORDINATES = [
    (10.0, 180.0),
    (10.0, -180.0),
    (90.0, 0.0),
    (89.99, 170.0),
    (0.0, 0.0),
    (-0.5, -0.5),
    (91.0, 181.0),
]
# Gaps in seconds at and adjacent to every threshold the jobs use.
GAP_SECONDS = [0, 0, 1, 15, 16, 60, 60, 120, 121, 300, 899, 900, 1200, 1201, 1800, 1801]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    flight_ids = [f"{i:x}" for i in range(150)] + ["1e3", "1000", "007"]
    return {
        "flight_records": _with_duplicates(
            rng, [_random_record(rng, i, flight_ids) for i in range(400)]
        ),
        "live_flights": _with_duplicates(
            rng, [_random_live_flight(rng, flight_ids[100:]) for _ in range(90)]
        ),
        "detail_responses": [
            _random_response(rng, i, flight_ids[90:145]) for i in range(160)
        ],
        "position_reports": _with_duplicates(
            rng, _random_reports(rng, flight_ids[:25])
        ),
        "airlines": [
            {
                "airline_icao": code,
                "airline_name": rng.choice(TEXTS),
                "country_code": country,
            }
            for code, country in [
                ("AAA", "XA"),
                ("BBB", "XA"),
                ("", ""),
                ("N/A", "XB"),
                ("None", "N/A"),
                ("aaa", None),
            ]
        ],
        "airports": [
            {
                "airport_iata": code,
                "timezone_name": rng.choice(TIMEZONES),
                "lat": lat,
                "lng": lng,
            }
            for code, (lat, lng) in AIRPORT_COORDINATES.items()
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_position(rng):
    lat, lng = rng.choice(EDGE_COORDINATES)
    if rng.random() < 0.8:
        lat = lat + rng.uniform(-0.04, 0.04)
        lng = lng + rng.uniform(-0.04, 0.04)
    position = {
        "lat": lat,
        "lng": lng,
        "alt": rng.choice(
            [
                -10.0,
                0.0,
                300.0,
                9999.0,
                10000.0,
                10300.0,
                10999.0,
                11000.0,
                15999.5,
                16000.0,
            ]
        ),
        "spd": float(rng.randrange(500)),
    }
    return {name: _maybe_null(rng, value) for name, value in position.items()}


def _random_trail(rng):
    ts = START_TS + rng.choice([0, 60, 7])
    heading = 0.0
    points = []
    is_circling = rng.random() < 0.3
    turn_angles = (
        rng.choice([[90, 120, 179], [-90, -180, -150]])
        if is_circling
        else [0, 10, -10, 180]
    )
    for _ in range(rng.choice([0, 1, 2, 5, 12, 20])):
        ts += rng.choice([30, 60, 60, 120, 120, 121] if is_circling else GAP_SECONDS)
        heading = (heading + rng.choice(turn_angles)) % 360
        points.append(
            _maybe_null(
                rng,
                {
                    **_random_position(rng),
                    "hd": _maybe_null(rng, heading),
                    "ts": _maybe_null(rng, ts),
                },
            )
        )
    points.reverse()
    if rng.random() < 0.3:
        rng.shuffle(points)
    return _maybe_null(rng, points)


def _random_details(rng):
    def random_time():
        valid_time = rng.choice(["{}", "{}", " {} "]).format(
            START_TS + 900 * rng.randrange(24) + rng.choice([0, 0, 1])
        )
        return valid_time if rng.random() < 0.75 else rng.choice(BAD_TIMES)

    def random_flight_times():
        return _maybe_null(rng, {"departure": random_time(), "arrival": random_time()})

    route = _maybe_null(
        rng,
        {"origin": rng.choice(AIRPORT_CODES), "destination": rng.choice(AIRPORT_CODES)},
    )
    previous_flight = {
        "flight_id": _maybe_null(rng, "00ff"),
        "route": route,
        "departure": _maybe_null(rng, -5),
    }
    details = {
        "airline_name": rng.choice(TEXTS),
        "aircraft_model": rng.choice(MODELS),
        "status_text": rng.choice(TEXTS),
        "aircraft_history": _maybe_null(
            rng, [_maybe_null(rng, previous_flight)] * rng.randrange(3)
        ),
        "aircraft_images": _maybe_null(
            rng,
            [
                _maybe_null(
                    rng, {"src": rng.choice(TEXTS), "width": _maybe_null(rng, 64)}
                )
            ],
        ),
        "time_details": _maybe_null(
            rng, {"scheduled": random_flight_times(), "real": random_flight_times()}
        ),
        "trail": _random_trail(rng),
    }
    for endpoint in ("origin", "destination"):
        for field, pool in (
            ("name", TEXTS),
            ("timezone_name", TIMEZONES),
            ("country_code", COUNTRIES),
        ):
            details[f"{endpoint}_airport_{field}"] = rng.choice(pool)
    return details


def _random_identifiers(rng):
    return {
        "registration": rng.choice(REGISTRATIONS),
        "airline_icao": rng.choice(AIRLINES),
        "origin_airport_iata": rng.choice(AIRPORT_CODES),
        "destination_airport_iata": rng.choice(AIRPORT_CODES),
    }


def _random_record(rng, record_id, flight_ids):
    captured_offset = rng.choice([-2, 0, 0, 0, 1, 9]) * 86400 + 300 * rng.randrange(
        -1, 40
    )
    return record(
        record_id,
        flight_ids[0] if rng.random() < 1 / 3 else rng.choice(flight_ids),
        captured_offset,
        stored=captured_offset + rng.choice([0, 0, 0, 86400]),
        callsign=rng.choice(TEXTS),
        altitude=rng.choice(SPEEDS),
        ground_speed=rng.choice(SPEEDS),
        on_ground=rng.choice(["0", "0", "0", "0", "1", "1", " 0", "N/A", None]),
        **_random_identifiers(rng),
        **_random_details(rng),
    )


def _random_live_flight(rng, flight_ids):
    return {
        "flight_id": rng.choice(flight_ids),
        "captured_at": at(rng.choice([-1800, -1, 0, 1])),
        "altitude": _maybe_null(rng, -5),
        "ground_speed": _maybe_null(rng, rng.randrange(500)),
        "on_ground": rng.choice([0, 0, 0, 1, 2, None]),
        **_random_identifiers(rng),
    }


def _random_response(rng, response_id, flight_ids):
    details = {
        name: value
        for name, value in _random_details(rng).items()
        if rng.random() < 0.9
    }
    details["unknown"] = {"trail": [1, {"airline_name": "nested"}]}
    if rng.random() < 0.3:
        details["time_details"] = {"real": {"departure": START_TS, "arrival": -3}}
        details["trail"] = [{"lat": 1, "lng": 2, "ts": 3}, None, {"lat": 2.5, "lng": 2}]
    valid_body = json.dumps(
        details, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "<html>",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body[:40],
        valid_body + "x",
        valid_body + valid_body,
    ]
    return {
        "response_id": response_id,
        "flight_id": rng.choice(flight_ids),
        "fetched_at": at(rng.choice([-1801, -1, 0, 0, 60, 1799, 1800, 1801, 9000])),
        "http_status": rng.choice([200, 200, 402, 500, None]),
        "body": rng.choice(
            [valid_body, valid_body, valid_body, f" \n{valid_body}\t", "{}"]
            if rng.random() < 0.55
            else invalid_bodies
        ),
    }


def _random_reports(rng, flight_ids):
    rows = []
    for flight_id in flight_ids:
        seen_offset = rng.choice([-7200, -900, 0, 2700])
        for _ in range(
            400 if flight_id == flight_ids[0] else rng.choice([1, 2, 30, 60])
        ):
            seen_offset += rng.choice(
                GAP_SECONDS[:8] if flight_id == flight_ids[0] else GAP_SECONDS
            )
            fields = {
                **_random_identifiers(rng),
                **_random_position(rng),
                "on_ground": rng.choice([0, 0, 0, 0, 1, 1, 2, None]),
            }
            rows.append(
                make_report(
                    0,
                    flight_id,
                    seen_offset,
                    delay=rng.choice([-5, 1, 1, 1, 1800, 1801]),
                    **fields,
                )
            )
    rng.shuffle(rows)
    return [{**row, "report_id": report_id} for report_id, row in enumerate(rows)]
