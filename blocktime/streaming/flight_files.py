"""Correct flight files incrementally as they arrive, avoiding a full reload."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blocktime.config import StreamOptions, Tables
from blocktime.jobs.deliveries import correct_lines
from blocktime.operators.flight_lines import parse_flight_lines
from blocktime.operators.zones import ZoneLookup
from blocktime.sources.files import LINE_FEED, watch_deliveries
from blocktime.sources.tables import append_batch, require_partitioned
from blocktime.streaming.runner import Output, run_outputs


def run_flight_files(
    spark: SparkSession,
    folder: str,
    zones: ZoneLookup,
    tables: Tables,
    options: StreamOptions,
    files_per_batch: int | None = None,
    line_end: str = LINE_FEED,
) -> None:
    """Watch a folder and append each new file's corrected flights, events and rejected records exactly once."""
    target_tables = (
        tables.corrected,
        tables.events,
        tables.rejected_flights,
        tables.rejected_lines,
    )
    require_partitioned(spark, *target_tables, by="batch_id")

    def write_batch(parsed_lines: DataFrame, batch_id: str) -> None:
        correct_lines(
            parsed_lines,
            zones,
            tables,
            options.strict,
            partial(append_batch, batch_id=batch_id),
        )

    lines = watch_deliveries(spark, folder, files_per_batch, line_end)
    run_outputs(
        [Output("flight_files", parse_flight_lines(lines), write_batch)], options
    )
