"""Tests for lossless text format round trips and idempotent batch writes to stored tables."""

import itertools
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.catalog import JOBS
from skytally.sources.csv_files import read_csv, write_csv
from skytally.sources.day_log import DayPartitionedLog
from skytally.sources.folders import find_paths, get_shared_folder, touch
from skytally.sources.json_objects import with_json_object
from skytally.sources.merged_table import MergedTable
from skytally.sources.tables import materialize, read_table, temporary_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    get_reference_sql,
    collect_sorted_tuples,
)

SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "\x00",
    "#",
    "﻿",
    " ",
    "x",
    "😀",
]
EDGE_CASE_TEXTS = [
    None,
    "null",
    "N/A",
    "long\n" * 50_000,
    *(
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    ),
]


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    rows = [(text, i, 0.1 * i or None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    input_df = spark.createDataFrame(
        rows, "first string, number long, real double, last string"
    )
    write_csv(input_df, str(tmp_path / "csv"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "csv"), input_df.schema)
    ) == collect_sorted_tuples(input_df)


def test_json_parser_accepts_only_a_single_well_formed_object(spark):
    # The malformed payloads are synthetic.
    valid_json = '{"name": "a\\u00e9\\n", "other": [1, {"name": null}, -2.5e3, true], "inner": {"n": 1}}'
    payloads = [valid_json[:i] for i in range(len(valid_json) + 1)]
    payloads += [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    payloads += [
        valid_json + suffix
        for suffix in (
            " \r\n",
            "x",
            "}",
            "]",
            "]}",
            ",",
            ",{}",
            valid_json,
            ',{"_seal":1}]}',
            "\x00",
        )
    ]
    payloads += [
        "{'name': 'a'}",
        '{"x": NaN}',
        '{"x": 01}',
        '{"x": 1,}',
        '{"x": "\t"}',
        '{"x": "\\q"}',
        "{x: 1}",
    ]
    payloads += [
        '{"x": 1 /* note */}',
        f"[{valid_json}]",
        "null",
        "7",
        '"text"',
        "{}",
        '{"_seal": "mine"}',
        '{"_seal": 5}',
    ]
    payloads += ['{}],"items":[{"name": "a"}', '{}],"items":[{},{"name": "a"}']

    def parse_strict(payload):
        def reject_constant(constant):
            raise ValueError(constant)

        try:
            value = json.loads(payload, parse_constant=reject_constant)
        except ValueError:
            return payload, False, None
        return (
            (payload, True, value.get("name"))
            if isinstance(value, dict)
            else (payload, False, None)
        )

    input_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "text string"
    )
    parsed_df = with_json_object(
        input_df,
        "text",
        StructType.fromDDL("name string, inner struct<n: long>"),
        "parsed",
    )
    assert collect_sorted_tuples(
        parsed_df, "text", F.isnotnull("parsed"), "parsed.name"
    ) == sorted(map(parse_strict, payloads))


@pytest.mark.parametrize(
    ("compact_every", "batches", "in_use"),
    [(3, 8, {3, 6, 7, 8}), (2, 5, {4, 5}), (1, 3, {3})],
)
def test_merged_table_matches_reference_dict_after_upserts_deletes_and_compaction(
    spark, tmp_path, compact_every, batches, in_use
):
    table = MergedTable(
        spark, str(tmp_path), "id long, value long", ["id"], compact_every
    )
    expected = {}
    assert table.read().count() == 0
    for batch_id in range(batches):
        deleted_ids, upserted_ids = range(batch_id - 1, batch_id + 2), range(
            batch_id, 12, 3
        )
        updates_df = spark.range(
            upserted_ids.start, upserted_ids.stop, upserted_ids.step
        ).withColumn("value", F.col("id") * 0 + batch_id)
        table.merge(
            batch_id,
            updates_df,
            replacing=spark.range(deleted_ids.start, deleted_ids.stop),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_ids
        } | dict.fromkeys(upserted_ids, batch_id)
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert collect_sorted_tuples(table.read(matching=spark.range(9))) == [
        row for row in sorted(expected.items()) if row[0] < 9
    ]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        f"version={version}" for version in in_use
    }


def test_writer_deletes_only_its_own_superseded_versions_after_retention(
    spark, tmp_path
):
    for batch_ids in (range(1), range(1, 7)):
        table = MergedTable(spark, str(tmp_path), "id long", ["id"], compact_every=1)
        for batch_id in batch_ids:
            table.merge(batch_id, spark.range(batch_id, batch_id + 1))
    assert sorted(int(folder.name[8:]) for folder in tmp_path.glob("version=*")) == [
        1,
        4,
        5,
        6,
        7,
    ]
    assert table.read().count() == 7


def test_merged_table_skips_duplicate_batch_and_recovers_from_failed_batch(
    spark, tmp_path
):
    table = MergedTable(spark, str(tmp_path), "id long, value string", ["id"])
    table.merge("first", spark.range(2).withColumn("value", F.lit("old")))
    table.merge("first", spark.range(2).withColumn("value", F.lit("repeated")))
    with pytest.raises(PySparkException, match="lost"):
        table.merge(
            "second",
            spark.range(2).withColumn("value", F.raise_error("lost").cast("string")),
        )
    assert (table.batches(), collect_sorted_tuples(table.read())) == (
        ["first"],
        [(0, "old"), (1, "old")],
    )
    table.merge("second", spark.range(1).withColumn("value", F.lit("new")))
    assert collect_sorted_tuples(table.read()) == [(0, "new"), (1, "old")]


def test_day_log_prunes_partitions_by_day_and_batch(spark, tmp_path):
    log = DayPartitionedLog(str(tmp_path), F.col("ts"))
    input_df = spark.range(5).withColumn("ts", F.col("id") * 86400)
    for batch_id in (0, 1, 1):
        assert log.append(batch_id, input_df).count() == 5
    result_df = log.earlier(
        1,
        spark.createDataFrame([(86400, 172800)], "since long, until long"),
        input_df.schema,
    )
    assert collect_sorted_tuples(result_df, "id") == [(1,), (2,)]
    scanned_partitions = {
        tuple(path.split("/")[-3:-1]) for path in result_df.inputFiles()
    }
    assert scanned_partitions == {
        ("day=1970-01-02", "batch=0"),
        ("day=1970-01-03", "batch=0"),
    }
    assert log.read(spark, input_df.schema).count() == 10


@pytest.mark.parametrize("name", ["busiest_airline", "stream_clean_records"])
def test_jobs_read_partition_columns_from_paths(spark, awkward, tmp_path, name):
    records_df = read_table(spark, awkward, "flight_records")
    records_df.write.parquet(
        f"{tmp_path}/flight_records.parquet", partitionBy="on_ground"
    )
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path)).drop("on_ground"),
        awkward,
        _without_on_ground(name),
    )


def _without_on_ground(job_name):
    # Exclude the partition column because Spark writes empty-string partition values as null.
    return f"SELECT COLUMNS(lambda name: name <> 'on_ground') FROM ({get_reference_sql(JOBS[job_name])})"


def test_read_table_rejects_undiscoverable_partition_layout(spark, tmp_path):
    (tmp_path / "flight_records.parquet" / "2025" / "03" / "on_ground=0").mkdir(
        parents=True
    )
    with pytest.raises(ValueError, match="column=value"):
        read_table(spark, str(tmp_path), "flight_records")


def test_temporary_table_cleans_up_only_its_own_folder_on_failure(spark):
    materialized_df = materialize(spark.range(2))
    with pytest.raises(Stopped), temporary_table(spark.range(3)) as temp_df:
        folder = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert folder.exists() and temp_df.count() == 3
        raise Stopped
    assert not folder.exists()
    assert materialized_df.count() == 2


def test_find_paths_escapes_glob_characters_in_base_path(spark, tmp_path):
    folder = str(tmp_path / "run [1] {a,b}")
    assert find_paths(spark, folder, "*") == []
    touch(spark, f"{folder}/marker")
    assert find_paths(spark, folder, "*") == [f"file:{folder}/marker"]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
