"""Shared streaming helpers for running micro-batches and routing late reports to a separate table."""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame

from skytally.functions.times import MINUTE, seconds_between, to_epoch
from skytally.sources.day_log import DayPartitionedLog
from skytally.sources.folders import join_path

FILES_PER_BATCH = 1000

# A report is late if it is received more than this long after its event time.
MAX_DELAY_SECONDS = 30 * MINUTE


class Sink(NamedTuple):
    """A streaming DataFrame and its ``foreachBatch`` handler."""

    stream: DataFrame
    process: Callable[[DataFrame, int], None]
    name: str = "results"
    output_mode: str = "append"


def run_batches(folder: str, poll_seconds: int | None, *sinks: Sink) -> None:
    """Run one streaming query per sink concurrently. If any query fails, stop the others.

    Each query checkpoints under ``folder`` and replays its uncommitted batch on restart.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        queries = []
        for sink in sinks:
            writer = sink.stream.writeStream.outputMode(sink.output_mode).foreachBatch(
                sink.process
            )
            query = writer.trigger(**trigger).start(
                checkpointLocation=join_path(folder, "checkpoints", sink.name)
            )
            stack.callback(query.stop)
            queries.append(query)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def split_late_reports(reports: DataFrame, folder: str) -> tuple[DataFrame, Sink]:
    """Return the on-time reports and a sink that appends deduplicated late reports to ``late_reports``.

    Late reports are handled by a separate query so that the main query scans only the columns it needs.
    """
    is_late = seconds_between("seen_at", "received_at") > MAX_DELAY_SECONDS
    late_report_log = DayPartitionedLog(
        join_path(folder, "late_reports"), to_epoch("seen_at")
    )

    def write_late_reports(batch: DataFrame, batch_id: int) -> None:
        late_report_log.append_new(batch_id, batch.distinct(), ["report_id"])

    return reports.filter(~is_late), Sink(
        reports.filter(is_late), write_late_reports, "late_reports"
    )
