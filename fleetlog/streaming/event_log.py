"""Captured log lines appended to a typed event log as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlog.sources.event_log import load_event_logs
from fleetlog.streaming.lines import new_lines, remember, run_over_lines
from fleetlog.streaming.versions import versions, write_version


def append_lines(spark: SparkSession, batch: DataFrame, batch_id: int, lines_path: str, log_path: str) -> None:
    """Append the batch's new lines to the log, typed and cleaned; a batch that runs again replaces what it wrote."""
    new = new_lines(spark, batch, batch_id, lines_path)
    write_version(load_event_logs(new, number_rows=False).drop("seq").sortWithinPartitions("network_id", "ts"), log_path, batch_id)
    remember(new, batch_id, lines_path)


def event_log_stream(
    spark: SparkSession,
    source_path: str,
    lines_path: str,
    log_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the event log under ``log_path`` current; returns the started query.

    A restart neither loses nor repeats a line, and a line that a later batch
    repeats is written once.  Rows have no ``seq``: their numbers would change
    with every late line.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_lines(spark, batch, batch_id, lines_path, log_path)

    return run_over_lines(spark, source_path, handle, checkpoint_path, max_files_per_trigger, available_now)


def read_streamed_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The event log that :func:`event_log_stream` wrote so far."""
    written = [v.folder for v in versions(spark, log_path)]
    if not written:
        raise FileNotFoundError(f"no event log under {log_path}")
    return spark.read.parquet(*written)
