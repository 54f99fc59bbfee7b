"""Schemas and partition columns of all output tables.

Streaming append tables are partitioned first by ``batch_id``. Each micro-batch overwrites only its own
partition, so a retry after a failure is idempotent and does not affect other rows.
"""

from dataclasses import dataclass

from blocktime import schemas
from blocktime.schemas import Columns


@dataclass(frozen=True)
class Layout:
    columns: Columns
    partitioned_by: tuple[str, ...] = ()


def _append_layout(columns: Columns, **partitions: str) -> Layout:
    return Layout(
        {**columns, "batch_id": "string", **partitions}, ("batch_id", *partitions)
    )


# Date columns that are derived on write, each mapped to the timestamp column that supplies its UTC date.
DATE_SOURCE_COLUMNS = {"event_date": "event_time", "window_date": "window_start"}

_FLIGHT_KEY = {name: schemas.CORRECTED_FLIGHT[name] for name in schemas.FLIGHT_KEY}

# Tables that are fully overwritten.
FLIGHTS = Layout(schemas.RAW_FLIGHT)
CORRECTED = Layout(schemas.CORRECTED_FLIGHT)
EVENTS = Layout(schemas.EVENT)
REJECTED_FLIGHTS = Layout({**schemas.RAW_FLIGHT, "reason": "string"})
REJECTED_LINES = Layout(
    {
        "file_name": "string",
        "line_text": "string",
        "reason": "string",
        "field_name": "string",
    }
)
ZONE_OFFSETS = Layout(schemas.ZONE_OFFSET)

# Daily sketches, overwritten by monthly partition.
SERVICE_SUMMARIES = Layout(
    {
        "origin": "string",
        "fl_date": "date",
        "flights": "bigint",
        "sketch": "binary",
        "month_start": "date",
    },
    ("month_start",),
)

# Tables that batch jobs update by partition.
CURRENT_FLIGHTS = Layout(
    {
        **schemas.RAW_FLIGHT,
        "file_name": "string",
        "first_file": "string",
        "reports": "bigint",
        "reports_by_file": "map<string, bigint>",
    },
    ("fl_date",),
)
REJECTED_LINES_BY_FILE = Layout(REJECTED_LINES.columns, ("file_name",))
DAILY_TOTALS = Layout(
    {"airport": "string", **schemas.DELAY_TOTALS, "event_date": "date"}, ("event_date",)
)

# Tables that streaming jobs append to.
ARCHIVE = _append_layout(schemas.EVENT_PAYLOAD, event_date="date")
RECEIVED = _append_layout(schemas.MESSAGE)
DELAYS = _append_layout(schemas.DELAY_WINDOW, window_date="date")
MISSED = _append_layout(
    {"airport": "string", "window_start": "timestamp", "dropped_late": "bigint"},
    window_date="date",
)
DEAD_LETTERS = _append_layout(
    {
        "message_id": "bigint",
        "channel": "string",
        "notify_time": "timestamp",
        "event_data": "string",
        "reason": "string",
    }
)
CLEANED_FEED = _append_layout(
    {
        "event_type": "string",
        "notify_time": "timestamp",
        "event_data": "string",
        "digest": "binary",
    },
    channel="string",
    hour="bigint",
)
PREDICTIONS = _append_layout(
    {
        "message_id": "bigint",
        "publish_time": "timestamp",
        "unique_carrier": "string",
        "origin": "string",
        "dest": "string",
        "event_time": "timestamp",
        "dep_delay": "bigint",
        "taxi_out": "bigint",
        "predicted_arr_delay": "double",
    },
    hour="bigint",
)
PREDICTION_ERRORS = _append_layout(
    {
        "unique_carrier": "string",
        "predictions": "bigint",
        "scored": "bigint",
        "model_minutes": "double",
        "baseline_minutes": "double",
    },
    takeoff_date="date",
)
ALERTS = _append_layout(
    {
        "airport": "string",
        "raised_at": "timestamp",
        "last_bad_at": "timestamp",
        "bad_windows": "bigint",
        "peak_avg_dep_delay": "double",
    }
)
SESSIONS = _append_layout(
    {
        "airport": "string",
        "first_time": "timestamp",
        "last_time": "timestamp",
        "num_flights": "bigint",
        "departures": "bigint",
    }
)
OUTCOMES = _append_layout(
    {
        **_FLIGHT_KEY,
        "departed_at": "timestamp",
        "arrived_at": "timestamp",
        "block_minutes": "bigint",
        "status": "string",
    }
)
FEED_HEALTH = _append_layout(
    {
        "channel": "string",
        "hour_start": "timestamp",
        "deliveries": "bigint",
        "messages": "bigint",
        "unusable": "bigint",
        "avg_lag_seconds": "double",
        "max_lag_seconds": "double",
        "slow": "bigint",
    }
)
TAXI_QUANTILES = _append_layout(
    {
        "origin": "string",
        "hour_start": "timestamp",
        "takeoffs": "bigint",
        "p50_taxi_out": "bigint",
        "p90_taxi_out": "bigint",
    }
)

# Tables that streaming jobs update. Their trailing columns hold the state needed to merge later messages.
FLIGHT_STATUS = _append_layout(
    {
        **_FLIGHT_KEY,
        "status": "string",
        "event_time": "timestamp",
        "dep_delay": "bigint",
        "arr_delay": "bigint",
        "publish_time": "timestamp",
        "message_id": "bigint",
        "channel": "string",
    },
    fl_date="date",
)
AIRPORT_BOARD = Layout(
    {
        **schemas.DELAY_WINDOW,
        "last_notify_time": "timestamp",
        "slices": f"array<struct<last_notify_time timestamp, {schemas.ddl(schemas.DELAY_TOTALS)}>>",
        "batch_id": "string",
    }
)

# Output layouts of the correction job for each load mode, keyed by ``config.Tables`` field.
FULL_LOAD_LAYOUTS = {
    "corrected": CORRECTED,
    "events": EVENTS,
    "rejected_flights": REJECTED_FLIGHTS,
    "rejected_lines": REJECTED_LINES,
}
DATE_LOAD_LAYOUTS = {
    "corrected": Layout({**schemas.CORRECTED_FLIGHT, "load_no": "int"}, ("fl_date",)),
    "events": Layout({**schemas.EVENT, "load_no": "int"}, ("fl_date",)),
    "rejected_flights": Layout(
        {**REJECTED_FLIGHTS.columns, "load_no": "int"}, ("load_no",)
    ),
    "rejected_lines": REJECTED_LINES,
}
INCREMENTAL_LOAD_LAYOUTS = {
    role: _append_layout(layout.columns) for role, layout in FULL_LOAD_LAYOUTS.items()
}

# Output layouts of the delay job, keyed by ``config.Tables`` field.
STREAMING_LAYOUTS = {"archive": ARCHIVE, "dead_letters": DEAD_LETTERS, "delays": DELAYS}
