"""Tests for streaming jobs under restarts, failures, late messages and idle channels."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from blocktime.config import StreamOptions, Until
from blocktime.errors import JobSetupError
from blocktime.models.arrivals import fit_arrival_delay
from blocktime.operators.events import as_messages
from blocktime.plans import streams, streams_sql
from blocktime.plans.dataset import Workspace
from blocktime.sources import layouts
from blocktime.sources.bus import FileBus, KafkaBus
from blocktime.streaming import runner
from blocktime.streaming.accuracy import prediction_scores, run_prediction_accuracy
from blocktime.streaming.board import run_airport_board
from blocktime.streaming.dedup import run_message_dedup
from blocktime.streaming.delays import (
    run_delay_alerts,
    run_delay_job,
    run_delay_windows,
)
from blocktime.streaming.flight_files import run_flight_files
from blocktime.streaming.hourly import run_feed_health, run_taxi_quantiles
from blocktime.streaming.intake import run_archive, run_dead_letters
from blocktime.streaming.pairing import run_flight_pairing
from blocktime.streaming.prediction import run_arrival_prediction
from blocktime.streaming.sessions import run_airport_sessions
from blocktime.streaming.status import (
    current_status,
    compact_flight_status,
    run_flight_status,
)
from tests.builders import (
    UNKNOWN_AIRPORT,
    utc_time,
    event,
    events,
    flight_json_line,
    message,
    values,
    zone_lookup,
)
from tests.comparison import assert_same_rows, run_sql

# Exceeds the maximum lateness of the recorded messages, but still lets windows close while the stream runs.
LONG_WATERMARK_DELAY = timedelta(hours=30)
ZERO_WATERMARK_DELAY = timedelta(0)

INJECT_FAILURE = ContextVar("doomed", default=False)


class Publisher:
    """Publishes messages to a file-backed bus, writing one Parquet file per delivery."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.bus = FileBus(str(folder))

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            pa.Table.from_pylist(list(rows)), self.folder / f"{time.time_ns()}.parquet"
        )
        time.sleep(0.01)


@pytest.fixture
def publisher(tmp_path) -> Publisher:
    return Publisher(tmp_path / "bus")


@pytest.fixture
def options(work):
    return work.replay(
        until=Until.CAUGHT_UP, allowed_lateness=ZERO_WATERMARK_DELAY, state_partitions=2
    )


@pytest.fixture(scope="module")
def thirds(small_dir) -> list[list[dict]]:
    """Return the recorded messages sorted by publish time and split into three batches."""
    rows = (
        pq.read_table(f"{small_dir}/feed_messages.parquet")
        .sort_by("publish_time")
        .to_pylist()
    )
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


@pytest.fixture(scope="module", autouse=True)
def failures_on_demand():
    """Make queries started while ``INJECT_FAILURE`` is set fail right after their first write."""
    original_start = runner._start

    def start_with_failure_injection(output, stream_df):
        def write_and_fail(batch_df, batch_id):
            output.write(batch_df, batch_id)
            raise OSError("lost the cluster")

        return original_start(
            output._replace(write=write_and_fail) if INJECT_FAILURE.get() else output,
            stream_df,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "_start", start_with_failure_injection)
        yield


def fail_after_writing(job) -> None:
    """Run a job with a failure injected between the sink write and the checkpoint commit."""
    context = copy_context()
    context.run(INJECT_FAILURE.set, True)
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        context.run(job)


def run_with_interruptions(job, options, publisher, message_batches) -> None:
    publisher.deliver(*message_batches[0])
    job(options)
    publisher.deliver(*message_batches[1])
    fail_after_writing(partial(job, options))
    publisher.deliver(*message_batches[2])
    job(replace(options, until=Until.DRAINED))


def assert_table_matches_sql(work, table: str, reference_sql: str) -> None:
    expected = run_sql(reference_sql, work.data.folder)
    assert_same_rows(work.rows(table).select(expected.column_names), expected)


INTERRUPTED_JOBS = {
    "windows": (
        run_delay_windows,
        layouts.DELAYS,
        ZERO_WATERMARK_DELAY,
        streams_sql.STREAM_DELAYS_LATE_DATA,
    ),
    "alerts": (
        run_delay_alerts,
        layouts.ALERTS,
        LONG_WATERMARK_DELAY,
        streams_sql.STREAM_DELAY_ALERTS,
    ),
    "board": (
        run_airport_board,
        layouts.AIRPORT_BOARD,
        ZERO_WATERMARK_DELAY,
        streams_sql.STREAM_AIRPORT_BOARD,
    ),
    "sessions": (
        run_airport_sessions,
        layouts.SESSIONS,
        LONG_WATERMARK_DELAY,
        streams_sql.STREAM_AIRPORT_SESSIONS,
    ),
    "pairing": (
        run_flight_pairing,
        layouts.OUTCOMES,
        LONG_WATERMARK_DELAY,
        streams_sql.STREAM_FLIGHT_PAIRING,
    ),
    "status": (
        run_flight_status,
        layouts.FLIGHT_STATUS,
        ZERO_WATERMARK_DELAY,
        streams_sql.STREAM_FLIGHT_STATUS,
    ),
    "dedup": (
        run_message_dedup,
        layouts.CLEANED_FEED,
        ZERO_WATERMARK_DELAY,
        streams_sql.STREAM_MESSAGE_DEDUP,
    ),
    "health": (
        run_feed_health,
        layouts.FEED_HEALTH,
        ZERO_WATERMARK_DELAY,
        streams_sql.STREAM_FEED_HEALTH,
    ),
    "dead_letters": (
        run_dead_letters,
        layouts.DEAD_LETTERS,
        ZERO_WATERMARK_DELAY,
        streams_sql.STREAM_DEAD_LETTERS,
    ),
}


@pytest.mark.parametrize("case", INTERRUPTED_JOBS)
def test_output_is_unaffected_by_restarts_and_failures(
    side_by_side, small_dir, thirds, tmp_path, case
):
    def check_recovery(session, name: str) -> None:
        job, layout, lateness, reference_sql = INTERRUPTED_JOBS[name]
        work = Workspace(session, small_dir)
        publisher = Publisher(tmp_path / name)
        table = work.table("output", layout)
        options = work.replay(
            until=Until.CAUGHT_UP, allowed_lateness=lateness, state_partitions=2
        )
        run_with_interruptions(
            partial(job, session, publisher.bus, table), options, publisher, thirds
        )
        if job is run_flight_status:
            compact_flight_status(session, table)
        assert_table_matches_sql(work, table, reference_sql)

    side_by_side(check_recovery, case)


def test_delay_job_recovers_all_three_output_tables(
    spark, work, publisher, options, thirds
):
    tables = work.tables(**layouts.STREAMING_LAYOUTS)
    options = replace(options, allowed_lateness=LONG_WATERMARK_DELAY)
    job = partial(run_delay_job, spark, publisher.bus, tables)
    run_with_interruptions(job, options, publisher, thirds)
    assert_table_matches_sql(work, tables.delays, streams_sql.STREAM_AIRPORT_DELAYS)
    assert_table_matches_sql(work, tables.archive, streams_sql.STREAM_EVENT_ARCHIVE)
    dead_letters_sql = (
        f"{streams_sql.STREAM_DEAD_LETTERS} AND channel IN ('departed', 'arrived')"
    )
    assert_table_matches_sql(work, tables.dead_letters, dead_letters_sql)


def test_arrival_prediction_recovers_and_ignores_late_redelivery(
    spark, work, publisher, options, thirds
):
    table = work.table("predictions", layouts.PREDICTIONS)
    fit_arrival_delay(work.data.read("flights")).save(spark, work.path("model"))
    job = partial(
        run_arrival_prediction,
        spark,
        publisher.bus,
        table,
        model_path=work.path("model"),
    )
    run_with_interruptions(
        job, options, publisher, [thirds[0], thirds[1], thirds[2] + thirds[0]]
    )
    assert_table_matches_sql(work, table, streams_sql.STREAM_ARRIVAL_PREDICTION)


def test_prediction_accuracy_recovers_from_checkpoint(
    spark, work, small_dir, publisher, options, thirds
):
    table = work.table("errors", layouts.PREDICTION_ERRORS)
    options = replace(options, allowed_lateness=LONG_WATERMARK_DELAY)
    fit_arrival_delay(work.data.read("flights")).save(spark, work.path("model"))
    job = partial(
        run_prediction_accuracy,
        spark,
        publisher.bus,
        table,
        model_path=work.path("model"),
    )
    run_with_interruptions(job, options, publisher, thirds)
    assert_same_rows(
        prediction_scores(work.rows(table)),
        run_sql(streams_sql.STREAM_PREDICTION_ACCURACY, small_dir),
    )


def test_taxi_quantiles_recover_from_checkpoint(
    spark, work, small_dir, publisher, options, thirds
):
    table = work.table("taxi", layouts.TAXI_QUANTILES)
    options = replace(options, allowed_lateness=LONG_WATERMARK_DELAY)
    job = partial(run_taxi_quantiles, spark, publisher.bus, table)
    run_with_interruptions(job, options, publisher, thirds)
    assert_same_rows(work.rows(table), streams.stream_taxi_quantiles(spark, small_dir))


def test_rate_limited_backlog_is_consumed_before_drain(
    spark, work, publisher, options, thirds
):
    table = work.table("delays", layouts.DELAYS)
    for message_batch in thirds:
        publisher.deliver(*message_batch)
    run_delay_windows(
        spark,
        replace(publisher.bus, files_per_batch=1),
        table,
        replace(options, until=Until.DRAINED),
    )
    assert_table_matches_sql(work, table, streams_sql.STREAM_DELAYS_LATE_DATA)
    assert len(set(values(spark.table(table), "batch_id"))) >= 3


def get_airport_flight_counts(work, table: str, airport: str = "AAA") -> list[int]:
    return values(
        work.rows(table).filter(F.col("airport") == airport).orderBy("window_start"),
        "num_flights",
    )


@pytest.mark.parametrize(
    ("lateness", "closed"), [(ZERO_WATERMARK_DELAY, 6), (timedelta(minutes=10), 4)]
)
def test_late_message_is_counted_only_in_open_windows(
    spark, work, publisher, options, lateness, closed
):
    table = work.table("delays", layouts.DELAYS)
    options = replace(options, allowed_lateness=lateness)
    watermark_messages = [
        message(channel, "10:32", origin="ZZZ") for channel in ("departed", "arrived")
    ]
    publisher.deliver(message("departed", "10:03"), *watermark_messages)
    run_delay_windows(spark, publisher.bus, table, options)
    assert get_airport_flight_counts(work, table) == [1] * closed

    publisher.deliver(message("departed", "10:03", published="10:32"))
    run_delay_windows(
        spark, publisher.bus, table, replace(options, until=Until.DRAINED)
    )
    assert get_airport_flight_counts(work, table) == [1] * closed + [2] * (12 - closed)


JOBS_WITH_WINDOWS = {
    "windows": (
        run_delay_windows,
        layouts.DELAYS,
        "window_start",
        [f"09:{5 * step:02}" for step in range(12)],
    ),
    "alerts": (run_delay_alerts, layouts.ALERTS, "raised_at", ["10:00"]),
    "sessions": (run_airport_sessions, layouts.SESSIONS, "first_time", ["09:58"]),
    "taxi": (run_taxi_quantiles, layouts.TAXI_QUANTILES, "hour_start", ["09:00"]),
    "pairing": (run_flight_pairing, layouts.OUTCOMES, "departed_at", ["09:58"]),
}


@pytest.mark.parametrize("name", JOBS_WITH_WINDOWS)
def test_pre_epoch_messages_are_not_dropped_as_late(
    spark, work, publisher, options, name
):
    (job, layout, time_column, expected_times), days = JOBS_WITH_WINDOWS[name], (
        "0001-01-01",
        "1969-12-20",
    )
    table = work.table("output", layout)
    channels = ("departed", "wheelsoff")
    publisher.deliver(
        *(
            message(channel, f"{day} 09:58", dep_delay=45, taxi_out=9)
            for day in days
            for channel in channels
        )
    )
    job(spark, publisher.bus, table, replace(options, until=Until.DRAINED))
    assert sorted(values(work.rows(table), time_column)) == [
        utc_time(f"{day} {time}") for day in days for time in expected_times
    ]


def test_far_future_event_times_do_not_close_windows(spark, work, publisher, options):
    table = work.table("delays", layouts.DELAYS)
    future_messages = [
        message(channel, "2030-01-01 00:00", published="10:04")
        for channel in ("departed", "arrived")
    ]
    publisher.deliver(message("departed", "10:03"), *future_messages)
    run_delay_windows(spark, publisher.bus, table, options)
    assert work.rows(table).isEmpty()


@pytest.mark.parametrize(("timeout", "closed"), [(None, 0), (timedelta(minutes=10), 4)])
def test_idle_channel_holds_back_watermark_until_timeout(
    spark, work, publisher, options, timeout, closed
):
    table = work.table("delays", layouts.DELAYS)
    options = replace(options, idle_timeout=timeout)
    publisher.deliver(
        message("departed", "10:03"), message("departed", "10:32", origin="ZZZ")
    )
    run_delay_windows(spark, publisher.bus, table, options)
    assert get_airport_flight_counts(work, table) == [1] * closed

    publisher.deliver(message("arrived", "10:03", dest="AAA"))
    run_delay_windows(
        spark, publisher.bus, table, replace(options, until=Until.DRAINED)
    )
    assert get_airport_flight_counts(work, table) == [1] * closed + [2] * (12 - closed)


def test_emits_windows_and_counts_dropped_events_after_channel_outage(
    spark, small_dir, tmp_path
):
    data_dir = shutil.copytree(small_dir, tmp_path / "data")
    outage_start = utc_time("2015-06-02 18:00")
    recorded_messages = pq.read_table(data_dir / "feed_messages.parquet")
    delivered_messages = recorded_messages.filter(
        (pc.field("event_type") != "arrived")
        | (pc.field("publish_time") < outage_start)
    )
    pq.write_table(delivered_messages, data_dir / "feed_messages.parquet")

    result_df = streams.stream_delays_idle_channel(spark, data_dir)
    published_df = result_df.filter("num_flights > 0").drop(
        "published_without", "dropped_late"
    )
    assert_same_rows(
        published_df, run_sql(streams_sql.DELAYS_WITH_A_MINUTE_OF_LATENESS, data_dir)
    )
    total_counts_df = result_df.selectExpr(
        "airport", "window_start", "num_flights + dropped_late AS num_flights"
    )
    assert_same_rows(
        total_counts_df,
        run_sql(streams_sql.STREAM_AIRPORT_DELAYS, data_dir).select(
            total_counts_df.columns
        ),
    )
    outage_windows_df = result_df.filter(
        F.col("window_start").between(outage_start, utc_time("2015-06-04 18:00"))
    ).filter("num_flights > 0")
    assert set(values(outage_windows_df, "published_without")) == {"arrived"}


def test_heartbeat_closes_windows_when_all_channels_are_idle(
    spark, work, publisher, options
):
    table = work.table("delays", layouts.DELAYS)
    live_options = replace(
        options,
        until=Until.STOPPED,
        interval=timedelta(seconds=1),
        idle_timeout=ZERO_WATERMARK_DELAY,
        heartbeat=True,
    )
    publisher.deliver(
        message("departed", f"{datetime.now(UTC) - timedelta(hours=2):%F %T}")
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_delay_windows, spark, publisher.bus, table, live_options
        )
        deadline = time.monotonic() + 120
        try:
            while (
                work.rows(table).isEmpty()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert get_airport_flight_counts(work, table) == [1] * 12


def test_delay_period_spanning_restart_raises_single_alert(
    spark, work, publisher, options
):
    table = work.table("alerts", layouts.ALERTS)
    publisher.deliver(
        message("departed", "10:03", dep_delay=20),
        message("departed", "10:58", dep_delay=22),
    )
    publisher.deliver(message("arrived", "10:58"))
    run_delay_alerts(spark, publisher.bus, table, options, threshold=20)
    assert work.rows(table).isEmpty()

    publisher.deliver(
        message("departed", "11:57", dep_delay=25),
        message("departed", "13:02", dep_delay=40),
    )
    run_delay_alerts(
        spark, publisher.bus, table, replace(options, until=Until.DRAINED), threshold=20
    )
    assert sorted(
        values(
            work.rows(table),
            "raised_at",
            "last_bad_at",
            "bad_windows",
            "peak_avg_dep_delay",
        )
    ) == [
        (utc_time("10:05"), utc_time("12:55"), 35, 25.0),
        (utc_time("13:05"), utc_time("14:00"), 12, 40.0),
    ]


def test_session_gap_boundary_is_inclusive(spark, work, publisher, options):
    table = work.table("sessions", layouts.SESSIONS)
    publisher.deliver(
        *(
            message("departed", event_time)
            for event_time in ("10:00", "10:30", "11:00:00.000001")
        )
    )
    run_airport_sessions(
        spark, publisher.bus, table, replace(options, until=Until.DRAINED)
    )
    assert sorted(values(work.rows(table), "num_flights")) == [1, 2]


def test_departure_matches_earliest_arrival_within_one_day(
    spark, work, publisher, options
):
    table = work.table("outcomes", layouts.OUTCOMES)
    arrivals = [
        ("A", "09:59"),
        ("A", "12:00"),
        ("A", "11:00:59"),
        ("B", "2015-06-02 10:00"),
    ]
    arrivals += [("C", "2015-06-02 10:00:01"), ("D", "10:00")]
    publisher.deliver(
        *(
            message("departed", event_time, dest="A")
            for event_time in ("09:00", "11:30", "12:01")
        )
    )
    publisher.deliver(
        *(message("arrived", event_time, dest=dest) for dest, event_time in arrivals)
    )
    publisher.deliver(
        *(message("departed", "10:00", dest=dest) for dest in "AABCD"),
        message("arrived", "12:00"),
    )
    run_flight_pairing(
        spark,
        publisher.bus,
        table,
        replace(options, until=Until.DRAINED, allowed_lateness=None),
    )
    assert values(
        work.rows(table).orderBy("dest", "departed_at"),
        "dest",
        "block_minutes",
        "status",
    ) == [
        ("A", 59, "arrived"),
        ("A", 60, "arrived"),
        ("A", 30, "arrived"),
        ("A", None, "overdue"),
        ("B", 1_440, "arrived"),
        ("C", None, "overdue"),
        ("D", 0, "arrived"),
    ]


def test_status_update_does_not_rewrite_existing_files(spark, work, publisher, options):
    table = work.table("status", layouts.FLIGHT_STATUS)
    file_snapshots = []
    for channel, event_time in (
        ("departed", "10:03"),
        ("arrived", "12:00"),
        ("wheelsoff", "10:20"),
    ):
        publisher.deliver(message(channel, event_time))
        run_flight_status(spark, publisher.bus, table, options)
        file_snapshots.append(set(work.rows(table).inputFiles()))
    assert (
        file_snapshots[0] < file_snapshots[1] < file_snapshots[2]
        and len(file_snapshots[2]) == 3
    )
    assert values(current_status(work.rows(table)), "status") == ["arrived"]


def test_event_republished_months_later_is_deduplicated(
    spark, work, publisher, options
):
    table = work.table("cleaned", layouts.CLEANED_FEED)
    for message_id, publish_time in enumerate(("10:03", "2015-12-01 00:00")):
        publisher.deliver(
            message("departed", "10:03", publish_time, message_id),
            message("arrived", publish_time),
        )
        run_message_dedup(spark, publisher.bus, table, options)
    assert sorted(values(work.rows(table), "event_type")) == [
        "arrived",
        "arrived",
        "departed",
    ]


def test_run_with_new_checkpoint_preserves_existing_rows(
    spark, work, publisher, options
):
    tables = work.tables(**layouts.STREAMING_LAYOUTS)
    publisher.deliver(message("departed", "10:03"))
    for checkpoint in ("old", "new"):
        run_archive(
            spark,
            publisher.bus,
            tables,
            replace(options, checkpoint=work.path(checkpoint)),
        )
    assert work.rows(tables.archive).count() == 2


def test_strict_mode_fails_on_invalid_message(spark, work, publisher, options):
    tables = work.tables(**layouts.STREAMING_LAYOUTS)
    strict_options = replace(options, strict=True)
    publisher.deliver(
        message("departed", "10:03"),
        message("arrived", "10:03", message_id=77, dest=None),
    )
    targets_by_job = {
        run_archive: tables,
        run_dead_letters: tables.dead_letters,
        run_delay_windows: tables.delays,
    }
    for job, target in targets_by_job.items():
        with pytest.raises(
            StreamingQueryException, match="unusable message 77 on arrived: no_airport"
        ):
            job(spark, publisher.bus, target, strict_options)
    assert work.rows(tables.archive).isEmpty()


def test_missing_table_fails_before_any_query_starts(spark, work, publisher, options):
    tables = replace(work.tables(**layouts.STREAMING_LAYOUTS), delays="mistyped")
    with pytest.raises(JobSetupError, match="mistyped"):
        run_delay_job(spark, publisher.bus, tables, options)
    assert spark.streams.active == []


@pytest.mark.parametrize(
    "faulty",
    [{"checkpoint": ""}, {"heartbeat": True}, {"allowed_lateness": timedelta(-1)}],
)
def test_invalid_stream_options_are_rejected(faulty):
    with pytest.raises(JobSetupError):
        StreamOptions(**{"checkpoint": "somewhere"} | faulty)


def test_each_flight_file_is_processed_exactly_once(spark, work, options, tmp_path):
    tables = work.tables(**layouts.INCREMENTAL_LOAD_LAYOUTS)
    job = partial(
        run_flight_files, spark, str(tmp_path), zone_lookup(spark), tables, options
    )
    content = "\n".join(
        [
            flight_json_line(),
            flight_json_line(dest_airport_seq_id=UNKNOWN_AIRPORT),
            "cut off",
        ]
    )
    (tmp_path / "first.json").write_text(content)
    fail_after_writing(job)
    (tmp_path / "second.json").write_text(content)
    job()
    job()
    target_tables = (
        tables.corrected,
        tables.events,
        tables.rejected_flights,
        tables.rejected_lines,
    )
    assert [work.rows(table).count() for table in target_tables] == [2, 6, 2, 2]


@pytest.mark.parametrize(("replayed", "published"), [(False, "12:00"), (True, "10:03")])
def test_messages_round_trip_through_kafka_records(spark, replayed, published):
    bus = KafkaBus("unused", topic_prefix="flights.", replayed=replayed)
    sent_df = bus.to_records(
        as_messages(events(spark, event("departed", "10:03", event_data='{"é": 1}')))
    )
    assert values(sent_df, "topic") == ["flights.departed"]
    kafka_df = sent_df.withColumns(
        {
            "partition": F.lit(1),
            "offset": F.lit(5),
            "timestamp": F.lit(utc_time("12:00")),
        }
    )
    received_df = bus.from_records(kafka_df)
    assert values(received_df, *received_df.columns) == [
        (2**48 + 5, utc_time(published), utc_time("10:03"), '{"é": 1}', "departed")
    ]
