"""Tests for CLI argument parsing, job execution and spark-submit."""

import json
import os
import re
import shutil
import subprocess
import sys
from pathlib import Path

import pyspark
import pytest

import skytally
from skytally.catalog import JOBS
from skytally.cli import main, parse_arguments, run_job
from tests.support import collect_sorted_tuples

PACKAGE_DIR = Path(skytally.__file__).parent
FOLDER_ARGS = ["--input", "in", "--output", "out"]


def test_cli_arguments_override_config_file(tmp_path):
    config_path = tmp_path / "settings.json"
    config_path.write_text(
        json.dumps(
            {"input": "a", "output": "b", "options": {"step": 60, "max_gap_seconds": 5}}
        )
    )
    args = parse_arguments(
        [
            "resample_trails",
            "--config",
            str(config_path),
            "--output",
            "c",
            "--set",
            "step=120",
        ]
    )
    assert (args.input, args.output, args.options) == (
        "a",
        "c",
        {"step": 120, "max_gap_seconds": 5},
    )


def test_string_options_are_not_coerced():
    assert parse_arguments(
        ["clean_flight_records", *FOLDER_ARGS, "--set", "null_text=0"]
    ).options == {"null_text": "0"}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", *FOLDER_ARGS], "there is no job"),
        (["--input", "in"], "give --input and --output"),
        (
            ["resample_trails", *FOLDER_ARGS, "--set", "stride=5"],
            "has no option 'stride'",
        ),
        (["resample_trails", *FOLDER_ARGS, "--set", "step=often"], "takes a number"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        parse_arguments(arguments)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "No such file"),
        ('{"input": ', "is not JSON"),
        ('{"output/": "out"}', "no other keys"),
        ('{"options": {"days_per_pass": 1.5}}', "takes a number (int)"),
    ],
)
def test_invalid_config_file_is_reported(tmp_path, capsys, content, complaint):
    path = tmp_path / "settings.json"
    if content:
        path.write_text(content)
    with pytest.raises(SystemExit):
        parse_arguments(
            [
                "backfill_daily_reports",
                "--input",
                "in",
                "--output",
                "out",
                "--config",
                str(path),
            ]
        )
    assert complaint in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    main(["--list"])
    assert re.findall(r"^\w+", capsys.readouterr().out, re.MULTILINE) == list(JOBS)
    assert set(JOBS) <= set(
        re.findall(r"`(\w+)`", (PACKAGE_DIR.parent / "README.md").read_text())
    )


def test_run_job_writes_result_when_job_does_not(spark, awkward, tmp_path):
    result_df = run_job(
        spark, "busiest_routes_by_continent", awkward, str(tmp_path), ranks=1
    )
    stored_df = spark.read.parquet(
        str(tmp_path / "busiest_routes_by_continent.parquet")
    )
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(result_df)
    assert set(collect_sorted_tuples(stored_df, "rank")) == {(1,)}


def test_zipped_package_runs_with_spark_submit(awkward, tmp_path):
    zip_path = shutil.make_archive(
        str(tmp_path / "skytally"), "zip", PACKAGE_DIR.parent, PACKAGE_DIR.name
    )
    submit_cmd = [
        Path(pyspark.__file__).parent / "bin" / "spark-submit",
        "--master",
        "local[4]",
        "--py-files",
        zip_path,
    ]
    for setting in (
        "spark.ui.enabled=false",
        "spark.sql.shuffle.partitions=4",
        f"spark.checkpoint.dir={tmp_path}",
    ):
        submit_cmd += ["--conf", setting]
    job_args = [
        PACKAGE_DIR / "__main__.py",
        "--input",
        awkward,
        "--output",
        tmp_path / "out",
    ]
    env = os.environ | {"PYSPARK_PYTHON": sys.executable}
    result = subprocess.run(
        [*submit_cmd, *job_args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stdout + result.stderr
    assert len(list(tmp_path.glob("out/*/*.csv"))) == 10
    assert "Snapshot run finished" in result.stdout + result.stderr
