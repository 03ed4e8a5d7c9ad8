"""Running a job from the command line or through ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skytally.catalog import JOBS
from skytally.sources.folders import join_path
from skytally.sources.tables import write_table

log = logging.getLogger(__name__)

# Recording the Python call site of every column expression takes longer than building the expression.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_CONTEXT_PARAMS = ("spark", "data_dir", "output_dir")


def run_job(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: str, **options: Any
) -> DataFrame:
    """Run a job, write all of its output under ``output_dir``, and return its result.

    If the job does not write its own output, the result is saved as ``<output_dir>/<job_name>.parquet``.
    """
    job = JOBS[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, **options)
    return write_table(
        job(spark, data_dir, **options), join_path(output_dir, f"{job_name}.parquet")
    )


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return a job's options and their default values."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in _CONTEXT_PARAMS
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the job name, directories and options from the command line, falling back to the config file."""
    parser = argparse.ArgumentParser(
        prog="skytally", description="Air-traffic analytics on Spark."
    )
    parser.add_argument(
        "job", nargs="?", default="snapshot_etl_run", help="default: %(default)s"
    )
    parser.add_argument("--input", help="folder that holds the input tables")
    parser.add_argument("--output", help="folder to write to")
    parser.add_argument(
        "--config", type=Path, help='JSON file with "input", "output" and "options"'
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set an option of the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print the first rows of the result",
    )
    parser.add_argument(
        "--list", action="store_true", help="describe the jobs and their options"
    )
    args = parser.parse_args(argv)
    if args.list:
        return args
    if args.job not in JOBS:
        parser.error(f"there is no job {args.job!r}; see --list")

    try:
        settings = _read_settings(args.config) if args.config else {}
        args.options = _resolve_options(args.job, settings.get("options", {}), args.set)
    except (OSError, ValueError) as exc:
        parser.error(str(exc))
    args.input = args.input or settings.get("input")
    args.output = args.output or settings.get("output")
    if not args.input or not args.output:
        parser.error("give --input and --output, or a --config file that names them")
    return args


def _read_settings(path: Path) -> dict[str, Any]:
    try:
        settings = json.loads(path.read_text(encoding="utf-8"))
    except json.JSONDecodeError as exc:
        raise ValueError(f"{path} is not JSON: {exc}") from exc
    if not isinstance(settings, dict) or set(settings) - {"input", "output", "options"}:
        raise ValueError(
            f'{path} must hold an object with no other keys than "input", "output" and "options"'
        )
    return settings


def _resolve_options(
    job_name: str, file_options: dict[str, Any], overrides: Sequence[str]
) -> dict[str, Any]:
    """Merge config file options with command-line overrides, casting each value to the type of its default."""
    defaults = get_job_options(JOBS[job_name])
    raw_options = file_options | {
        name: text
        for name, _, text in (override.partition("=") for override in overrides)
    }
    options = {}
    for name, value in raw_options.items():
        if name not in defaults:
            raise ValueError(
                f"{job_name} has no option {name!r}; it takes {sorted(defaults)}"
            )
        option_type = int if defaults[name] is None else type(defaults[name])
        try:
            options[name] = defaults[name] if value is None else option_type(str(value))
        except ValueError as exc:
            raise ValueError(
                f"{name} takes a number ({option_type.__name__}), not {value!r}"
            ) from exc
    return options


def describe_jobs() -> str:
    """Return a listing of every job with its options and the first line of its docstring."""
    entries = []
    for name, job in JOBS.items():
        options = "".join(
            f" [{option}={default}]" for option, default in get_job_options(job).items()
        )
        entries.append(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(entries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master, the resources and ``spark.checkpoint.dir`` come from the submission."""
    args = parse_arguments(argv)
    if args.list:
        print(describe_jobs())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    with SparkSession.builder.appName(f"skytally {args.job}").config(
        map=SESSION_SETTINGS
    ).getOrCreate() as spark:
        log.info(
            "Running %s as application %s", args.job, spark.sparkContext.applicationId
        )
        result = run_job(spark, args.job, args.input, args.output, **args.options)
        if args.show:
            result.show(args.show)
        log.info("Finished %s; its output is in %s", args.job, args.output)
