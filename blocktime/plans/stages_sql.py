"""DuckDB reference queries for the plans in :mod:`blocktime.plans.stages`."""

from blocktime.plans import common_sql
from blocktime.plans.common_sql import (
    AIRPORT,
    COMPLETED,
    CORRECTED,
    DELIVERIES,
    FEED_RANGE,
    KEY,
    RAW_COLUMNS,
    STORED_EVENTS,
    clock_to_timestamp,
    delay_windows,
    is_clock,
    payload_field,
)
from blocktime.schemas import CLOCKS, EVENT_PAYLOAD, REQUIRED_FLIGHT_FIELDS

_WITH_EVENTS = f"WITH {CORRECTED}, {common_sql.FLIGHT_EVENTS}"

SCAN_FLIGHTS = f"SELECT {RAW_COLUMNS} FROM flights"

VALIDATE_FLIGHTS = f"""
SELECT {RAW_COLUMNS}, {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FLIGHT_FIELDS)} AS valid FROM flights
"""

VALID_HHMM = f"SELECT {KEY}, {', '.join(f'{is_clock(name)} AS {name}_valid' for name in CLOCKS)} FROM flights"

HHMM_TO_LOCAL = f"SELECT {KEY}, {', '.join(f'{clock_to_timestamp(name)} AS {name}_local' for name in CLOCKS)} FROM flights"

JOIN_ORIGIN = f"WITH {CORRECTED} SELECT {RAW_COLUMNS}, origin_zone FROM assessed WHERE origin_known"

JOIN_DESTINATION = (
    f"WITH {CORRECTED} SELECT {RAW_COLUMNS}, dest_zone FROM assessed WHERE dest_known"
)

UNKNOWN_AIRPORT_FLIGHTS = f"""
WITH {CORRECTED}
SELECT {RAW_COLUMNS}, origin_known, dest_known FROM assessed WHERE NOT origin_known OR NOT dest_known
"""

JOIN_STANDARD_OFFSET = f"""
WITH {CORRECTED} SELECT {KEY}, origin_std AS origin_offset, dest_std AS dest_offset FROM assessed
"""

TO_STANDARD_UTC = f"""
WITH {CORRECTED}
SELECT {KEY}, {clock_to_timestamp("dep_time", "origin_std")} AS departure, {clock_to_timestamp("arr_time", "dest_std")} AS arrival
FROM assessed WHERE reason IS NULL
"""

OVERNIGHT_ROLLOVER = f"""
SELECT *, if(arrival < departure, arrival + INTERVAL 24 HOUR, arrival) AS repaired_arrival FROM ({TO_STANDARD_UTC})
"""

CORRECT_FLIGHTS = f"WITH {CORRECTED} SELECT * FROM corrected"

FLIGHT_EVENTS = f"{_WITH_EVENTS} SELECT * EXCLUDE (event_data) FROM flight_events"

DEPARTED_EVENTS = f"""
{_WITH_EVENTS}
SELECT * EXCLUDE (taxi_out, wheels_off, wheels_on, taxi_in, arr_time, arr_delay, distance)
FROM flight_events WHERE event_type = 'departed'
"""

WHEELSOFF_EVENTS = f"""
{_WITH_EVENTS}
SELECT * EXCLUDE (wheels_on, taxi_in, arr_time, arr_delay, distance) FROM flight_events WHERE event_type = 'wheelsoff'
"""

ARRIVED_EVENTS = (
    f"{_WITH_EVENTS} SELECT * FROM flight_events WHERE event_type = 'arrived'"
)

FILTER_EVENT_RANGE = f"WITH {STORED_EVENTS} SELECT * FROM stored WHERE {FEED_RANGE}"

FILTER_COMPLETED = f"WITH {STORED_EVENTS} SELECT * FROM stored WHERE {COMPLETED}"

SCAN_EVENT_MESSAGES = f"""
WITH {STORED_EVENTS}
SELECT event_type, event_time AS notify_time,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S+00:00') AS event_timestamp, event_data
FROM stored
"""

SORT_EVENTS = f"{SCAN_EVENT_MESSAGES} ORDER BY notify_time, event_type, event_data"

FORMAT_TIMES = f"""
WITH {STORED_EVENTS}
SELECT event_time, strftime(fl_date, '%Y-%m-%d') AS payload_date,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS payload_time,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S+00:00') AS envelope_time
FROM stored
"""

PARSE_EVENT_PAYLOAD = f"""
WITH {DELIVERIES}
SELECT message_id, {", ".join(f"{payload_field(name)} AS {name}" for name in EVENT_PAYLOAD)}
FROM deliveries WHERE document IS NOT NULL
"""

_TIME_TEXTS = "SELECT message_id, document ->> 'event_time' AS time_text FROM deliveries WHERE document IS NOT NULL"

VALID_DATETIME = f"""
WITH {DELIVERIES} SELECT *, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS valid FROM ({_TIME_TEXTS})
"""

PARSE_UTC_INSTANT = f"""
WITH {DELIVERIES}
SELECT *, if(time_text LIKE '%:%:%', try_cast(time_text AS TIMESTAMP), NULL) AS instant FROM ({_TIME_TEXTS})
"""

EVENT_AIRPORT_KEY = f"WITH {STORED_EVENTS} SELECT event_type, event_time, origin, dest, {AIRPORT} AS airport FROM stored"

GROUP_AIRPORT_WINDOW = f"WITH {STORED_EVENTS} {delay_windows('counted')}"
