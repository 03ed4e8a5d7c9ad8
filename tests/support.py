"""Helpers for building small test tables and comparing results."""

import io
import itertools
import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 9)
START_TS = int(START.replace(tzinfo=UTC).timestamp())
KM_PER_DEGREE = 6371 * math.pi / 180


def at(seconds):
    return START + timedelta(seconds=seconds)


def record(record_id, flight_id=None, captured=0, stored=None, **fields):
    """Build a raw record. Omitted fields default to null."""
    stored = captured if stored is None else stored
    id_fields = {"record_id": record_id, "flight_id": flight_id or f"f{record_id}"}
    return {**id_fields, "captured_at": at(captured), "stored_at": at(stored), **fields}


def make_leg(record_id, origin, destination, **fields):
    return record(
        record_id,
        origin_airport_iata=origin,
        destination_airport_iata=destination,
        **fields,
    )


def make_time_details(scheduled, real=None):
    """Build scheduled and real time details from (departure, arrival) pairs in minutes after midnight."""

    def to_timestamps(minutes):
        return {
            event: str(START_TS + 60 * minute)
            for event, minute in zip(("departure", "arrival"), minutes)
        }

    return {
        "scheduled": to_timestamps(scheduled),
        "real": to_timestamps(real or scheduled),
    }


def make_report(report_id, flight_id, seen, delay=0, **fields):
    """Build a position report. Omitted fields default to null."""
    timestamps = {"seen_at": at(seen), "received_at": at(seen + delay)}
    return {"report_id": report_id, "flight_id": flight_id, **timestamps, **fields}


def listed(flight_id, captured=0, **fields):
    """Build a live flight list entry. Omitted fields default to null."""
    return {"flight_id": flight_id, "captured_at": at(captured), **fields}


def make_response(response_id, flight_id, fetched=0, body="{}", status=200):
    """Build a flight detail API response, serializing the body as JSON unless it is a string or None."""
    body_text = body if isinstance(body, str | None) else json.dumps(body)
    metadata = {
        "response_id": response_id,
        "flight_id": flight_id,
        "fetched_at": at(fetched),
    }
    return {**metadata, "http_status": status, "body": body_text}


def append_input_file(folder, name, rows):
    """Append a Parquet file to a table. Unlike the sample data, it uses multiple row groups to mimic large tables."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        table, table_dir / "_landing", row_group_size=max(table.num_rows // 4, 1)
    )
    (table_dir / "_landing").rename(path)


def corrupt_files(files):
    """Simulate corruption by zeroing files while preserving size and mtime, so any job that reads one fails."""
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_tables(folder, **tables):
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def query_arrow_table(data_dir, sql):
    """Run a DuckDB query over the input tables and return the result as an Arrow table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def query_rows(data_dir, sql):
    return query_arrow_table(data_dir, sql).to_pylist()


def get_reference_sql(job):
    """Return the job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def get_physical_plan(df):
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_metrics(folder):
    (metrics_file,) = Path(folder, "metrics").glob("*.json")
    return json.loads(metrics_file.read_text())


def distance_km(lat1, lng1, lat2, lng2):
    """Compute great-circle distance from chord length, independently of the library's formula."""
    chord = math.dist(unit_vector(lat1, lng1), unit_vector(lat2, lng2))
    return 2 * 6371 * math.asin(min(chord / 2, 1))


def unit_vector(lat, lng):
    lat, lng = math.radians(lat), math.radians(lng)
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = query_arrow_table(data_dir, sql)
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got {str(actual_row)[:1500]}\nexpected {str(expected_row)[:1500]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_type(dtype):
    if pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    if pa.types.is_list(dtype) or pa.types.is_large_list(dtype):
        return [_normalize_type(dtype.value_type)]
    return str(dtype).removeprefix("large_")


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, round(value, 3)
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _is_close(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=5e-8, abs_tol=1e-9)
    return got == wanted


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def fail_on_calls(monkeypatch, module, name, *call_numbers):
    """Patch a function to raise Stopped on the given calls (1-based), before any side effects occur."""
    original = getattr(module, name)
    call_counter = itertools.count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) in call_numbers:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, fail_or_delegate)
