"""Copy a dataset and add dirty rows: duplicates, nulls, extreme values, and deliberately malformed text.

All added rows are synthetic test data.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blocktime.plans.dataset import TABLES
from tests.builders import utc_time, message, event_payload

_NULLABLE_EVENT_COLUMNS = (
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "wheels_off",
    "arr_delay",
    "cancelled",
    "diverted",
)


def _generate_edge_case_flights(rows: list[dict], dice: random.Random) -> list[dict]:
    overrides = [
        {column: None} for column in rows[0] for _ in range(len(rows) // 200)
    ] + [
        {"crs_dep_time": "2400", "dep_time": "9999"},
        {"dep_time": "0930\n", "arr_time": " 930", "wheels_on": "+930"},
        {"fl_date": date(1999, 12, 31)},
        {"unique_carrier": 'a "b" \\ é[]', "origin": ""},
        {"distance": 12_000_000.0},
        {"distance": 0.0005},
        {"dep_delay": -5_000, "arr_delay": 40_000},
    ]
    same_airport_flights = [
        row | {"origin": "OWN", "dest": "OWN"} for row in dice.sample(rows, 3)
    ]
    return [
        dice.choice(rows) | override for override in overrides
    ] + same_airport_flights


def _generate_edge_case_events(rows: list[dict], dice: random.Random) -> list[dict]:
    overrides = [{column: None} for column in _NULLABLE_EVENT_COLUMNS for _ in range(3)]
    overrides += [
        {"event_type": kind, "event_time": utc_time("2015-05-02 12:00")}
        for kind in ("boarded", "")
    ]
    overrides += [
        {"event_time": utc_time(time)}
        for time in ("2015-05-01 00:00", "2015-05-04 00:00")
    ]
    overrides += [
        {"event_data": payload}
        for payload in ("", "[]", "{}", '{"a": 1} {"b": 2}', "two\nlines")
    ]
    jittered_events = [
        row
        | {
            "event_time": row["event_time"]
            + timedelta(microseconds=dice.randrange(60_000_000))
        }
        for row in dice.sample(rows, 40)
    ]
    return [dice.choice(rows) | override for override in overrides] + jittered_events


def _generate_edge_case_messages(rows: list[dict], dice: random.Random) -> list[dict]:
    valid_payload = event_payload()
    payloads = [
        f"  {valid_payload}\n",
        f"{valid_payload} trailing",
        valid_payload + valid_payload,
        f"[{valid_payload}]",
        valid_payload.replace('"', "'"),
        event_payload(origin=7),
        event_payload(origin={"code": "AAA"}),
        event_payload(
            dest=None, unique_carrier=12, dep_delay=1.5, cancelled="no", distance="far"
        ),
        event_payload(extra={"origin": "nested", "note": "} {"}),
        event_payload("boarded"),
        event_payload(event_time="2015-02-30 10:00:00"),
        event_payload(event_time="2015-06-01T10:00:00"),
    ]
    edge_cases = [
        message("departed", "10:03") | {"event_data": payload} for payload in payloads
    ]
    edge_cases += [
        message("arrived", "10:03") | {"notify_time": None},
        message("arrived", "2015-09-01 10:03", published="10:04"),
        message("boarded", "10:03"),
    ]
    return [
        row | {"message_id": -index}
        for index, row in enumerate(edge_cases + dice.sample(rows, 5), start=1)
    ]


def _generate_edge_case_flight_lines(
    rows: list[dict], _dice: random.Random
) -> list[dict]:
    valid = next(row["line_text"] for row in rows if row["line_text"].endswith(".0}"))
    overrides = [
        {"Dep_Delay": "8.00"},
        {"dep_delay": 8.5},
        {"taxi_in": "99999999999999999999"},
        {"origin": 12},
        {"origin": None},
        {"cancelled": "OFF", "diverted": 1},
        {"cancelled": 2},
        {"distance": "NaN"},
        {"distance": "1e999"},
        {"taxi_out": ".0"},
        {"distance": [1]},
        {"fl_date": "2015-3-1"},
    ]
    variants = [
        f"{valid[:-1]}, {json.dumps(override)[1:]}" for override in overrides
    ] + [f"{valid}x", f"{valid}\r", "{}"]
    bom_line = f"\N{BYTE ORDER MARK}{valid}"
    files = {
        "odd name%+.json": [*variants, bom_line, valid.replace(",", ",\n", 1), "\n"],
        "a/é": [bom_line] * 2,
        "": [""],
    }
    return [
        {"file_name": name, "line_text": line}
        for name, lines in files.items()
        for line in lines
    ]


_EDGE_CASE_GENERATORS = {
    "flights": _generate_edge_case_flights,
    "stored_events": _generate_edge_case_events,
    "feed_messages": _generate_edge_case_messages,
    "flight_lines": _generate_edge_case_flight_lines,
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> str:
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in _EDGE_CASE_GENERATORS:
            rows = table.to_pylist()
            rows += _EDGE_CASE_GENERATORS[name](rows, rng) + rng.sample(
                rows, len(rows) // 50
            )
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)
