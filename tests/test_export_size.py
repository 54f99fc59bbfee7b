"""Tests for the on-disk size of the JSON export and the total output of the jobs that write it."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.jobs.correction import export_json
from blocktime.operators.correction import assess_flights, corrected_flights
from blocktime.operators.events import flight_json_lines
from blocktime.plans import batch, streams
from tests.builders import make_flight, flights, values, zone_lookup


@pytest.fixture(scope="module")
def plain_bytes(medium) -> int:
    return (
        flight_json_lines(medium.corrected_flights())
        .agg(F.sum(F.octet_length("json_line")))
        .first()[0]
    )


def get_part_files_size(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


def test_current_and_retired_exports_total_under_half_of_uncompressed_json(
    medium, plain_bytes, tmp_path
):
    corrected_df = medium.corrected_flights()
    for _ in range(2):
        export_json(corrected_df, str(tmp_path / "export"))
    assert (
        0
        < get_part_files_size(tmp_path / "export.retired")
        < get_part_files_size(tmp_path)
        < plain_bytes / 2
    )


def get_workspace_path(result_df: DataFrame) -> Path:
    return Path(
        result_df.inputFiles()[0].removeprefix("file:").partition("/tables/")[0]
    )


def test_total_correction_output_is_smaller_than_uncompressed_json(
    spark, medium_dir, plain_bytes
):
    assert (
        0
        < get_part_files_size(
            get_workspace_path(batch.batch_correction(spark, medium_dir))
        )
        < 0.6 * plain_bytes
    )


def test_total_pipeline_output_is_smaller_than_uncompressed_json(
    spark, medium_dir, plain_bytes
):
    assert (
        0
        < get_part_files_size(
            get_workspace_path(streams.flights_to_delay_table(spark, medium_dir))
        )
        < 0.6 * plain_bytes
    )


def test_large_partition_is_exported_as_multiple_standard_gzip_files(spark, tmp_path):
    flight_df = corrected_flights(
        assess_flights(flights(spark, make_flight()), zone_lookup(spark))
    )
    export_json(
        spark.range(100_001, numPartitions=1).crossJoin(F.broadcast(flight_df)),
        str(tmp_path / "export"),
    )
    lines_per_file = [
        gzip.decompress(file.read_bytes()).decode().splitlines()
        for file in tmp_path.glob("export/part-*")
    ]
    assert sorted(map(len, lines_per_file)) == [1, 100_000]
    assert {line for lines in lines_per_file for line in lines} == set(
        values(flight_json_lines(flight_df), "json_line")
    )
