"""DuckDB reference queries for the plans in :mod:`blocktime.plans.streams`."""

from blocktime.plans.common_sql import (
    AIRPORT,
    COMPLETED,
    CORRECTED,
    CORRECTED_DELIVERIES,
    DELIVERIES,
    FEED_RANGE,
    FLIGHT_EVENTS,
    KEY,
    MESSAGES,
    STORED_EVENTS,
    delay_windows,
)
from blocktime.schemas import EVENT_PAYLOAD, FLIGHT_KEY

_HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY)
_COMPLETE_WINDOWS = delay_windows("at_gates", "notify_time")
_PUNCTUAL_WINDOWS = delay_windows(
    "at_gates", "notify_time", "publish_time < window_start + INTERVAL 60 MINUTE"
)

STREAM_AIRPORT_DELAYS = f"WITH {MESSAGES} {_COMPLETE_WINDOWS}"

FLIGHTS_TO_DELAY_TABLE = f"""
WITH {CORRECTED}, {FLIGHT_EVENTS},
fed AS (
    SELECT *, {AIRPORT} AS airport FROM flight_events WHERE {COMPLETED} AND {FEED_RANGE} AND event_type <> 'wheelsoff'
)
{delay_windows("fed")}
"""

STREAM_EVENT_ARCHIVE = (
    f"WITH {MESSAGES} SELECT {', '.join(EVENT_PAYLOAD)} FROM at_gates"
)

STREAM_DEAD_LETTERS = f"""
WITH {MESSAGES} SELECT message_id, channel, notify_time, event_data, reason FROM messages WHERE reason IS NOT NULL
"""

STREAM_DELAYS_LATE_DATA = f"WITH {MESSAGES} {_PUNCTUAL_WINDOWS}"

DELAYS_WITH_A_MINUTE_OF_LATENESS = f"""
WITH {MESSAGES} {delay_windows("at_gates", "notify_time", "publish_time < window_start + INTERVAL 61 MINUTE")}
"""

DELAY_TABLE_REPAIR = f"""
WITH {MESSAGES}, complete AS ({_COMPLETE_WINDOWS}), live AS ({_PUNCTUAL_WINDOWS})
SELECT complete.*,
    CASE WHEN live.num_flights IS NULL THEN 'inserted'
        WHEN live.num_flights <> complete.num_flights THEN 'updated' ELSE 'kept' END AS action,
    complete.num_flights - coalesce(live.num_flights, 0) AS recovered
FROM complete LEFT JOIN live USING (airport, window_start)
"""

STREAM_DELAY_ALERTS = f"""
WITH {MESSAGES},
bad AS (
    SELECT *, window_start - to_minutes(5 * row_number() OVER (PARTITION BY airport ORDER BY window_start)) AS spell
    FROM ({_COMPLETE_WINDOWS}) WHERE avg_dep_delay >= 30
)
SELECT airport, min(window_start) + INTERVAL 1 HOUR AS raised_at, max(window_start) + INTERVAL 1 HOUR AS last_bad_at,
    count(*) AS bad_windows, max(avg_dep_delay) AS peak_avg_dep_delay
FROM bad GROUP BY airport, spell
"""

STREAM_AIRPORT_BOARD = f"""
WITH {MESSAGES}, windows AS ({_COMPLETE_WINDOWS}),
latest AS (SELECT airport, max(notify_time) AS last_notify_time FROM at_gates GROUP BY airport)
SELECT windows.*, last_notify_time FROM windows JOIN latest USING (airport)
WHERE window_start = time_bucket(INTERVAL 5 MINUTE, last_notify_time) - INTERVAL 55 MINUTE
"""

STREAM_AIRPORT_SESSIONS = f"""
WITH {MESSAGES},
marked AS (
    SELECT *, notify_time > lag(notify_time) OVER (PARTITION BY airport ORDER BY notify_time) + INTERVAL 30 MINUTE
        AS opens
    FROM at_gates
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY airport ORDER BY notify_time) AS number FROM marked)
SELECT airport, min(notify_time) AS first_time, max(notify_time) AS last_time,
    count(*) AS num_flights, count(*) FILTER (event_type = 'departed') AS departures
FROM numbered GROUP BY airport, number
"""

STREAM_FLIGHT_PAIRING = f"""
WITH {MESSAGES},
keyed AS (SELECT * FROM usable WHERE event_type = channel AND {_HAS_KEY}),
departures AS (SELECT {KEY}, event_time AS departed_at FROM keyed WHERE channel = 'departed'),
arrivals AS (SELECT {KEY}, event_time FROM keyed WHERE channel = 'arrived'),
paired AS (
    SELECT {KEY}, departed_at,
        min(event_time) FILTER (event_time BETWEEN departed_at AND departed_at + INTERVAL 24 HOUR) AS arrived_at
    FROM departures LEFT JOIN arrivals USING ({KEY}) GROUP BY ALL
)
SELECT *, (epoch_us(arrived_at) - epoch_us(departed_at)) // 60000000 AS block_minutes,
    if(arrived_at IS NULL, 'overdue', 'arrived') AS status
FROM paired
"""

STREAM_FLIGHT_STATUS = f"""
WITH {MESSAGES}
SELECT {KEY}, event_type AS status, event_time, dep_delay, arr_delay
FROM usable WHERE {_HAS_KEY} AND event_type IN ('departed', 'wheelsoff', 'arrived')
QUALIFY row_number() OVER (
    PARTITION BY {KEY}
    ORDER BY list_position(['departed', 'wheelsoff', 'arrived'], event_type) DESC,
        publish_time DESC, message_id DESC, channel DESC) = 1
"""

STREAM_MESSAGE_DEDUP = f"""
WITH {DELIVERIES}
SELECT DISTINCT channel AS event_type, notify_time, event_data FROM deliveries WHERE notify_time IS NOT NULL
"""

STREAM_FEED_HEALTH = f"""
WITH {MESSAGES}
SELECT channel, time_bucket(INTERVAL 1 HOUR, publish_time) AS hour_start, count(*) AS deliveries,
    count(DISTINCT message_id) AS messages, count(reason) AS unusable, avg(waited) AS avg_lag_seconds,
    max(waited) AS max_lag_seconds, count(*) FILTER (waited > 300) AS slow
FROM (SELECT *, (epoch_us(publish_time) - epoch_us(notify_time)) / 1e6 AS waited FROM messages) GROUP BY ALL
"""

_PREDICTIONS = f"""{MESSAGES},
moments AS (
    SELECT avg(dep_delay) AS d, avg(taxi_out) AS t, avg(arr_delay) AS a,
        var_pop(dep_delay) AS dd, var_pop(taxi_out) AS tt, covar_pop(dep_delay, taxi_out) AS dt,
        covar_pop(dep_delay, arr_delay) AS da, covar_pop(taxi_out, arr_delay) AS ta
    FROM flights WHERE {COMPLETED} AND dep_delay + taxi_out + arr_delay IS NOT NULL
),
predictions AS (
    SELECT DISTINCT message_id, {KEY}, event_time, dep_delay, taxi_out, (
        SELECT a + ((dep_delay - d) * (da * tt - ta * dt) + (taxi_out - t) * (ta * dd - da * dt)) / (dd * tt - dt * dt)
        FROM moments) AS predicted_arr_delay
    FROM usable WHERE channel = 'wheelsoff' AND event_type = 'wheelsoff'
)"""

STREAM_ARRIVAL_PREDICTION = (
    f"WITH {_PREDICTIONS} SELECT * EXCLUDE (fl_date, crs_dep_time) FROM predictions"
)

STREAM_PREDICTION_ACCURACY = f"""
WITH {_PREDICTIONS},
arrivals AS (
    SELECT {KEY}, event_time AS arrived_at, arr_delay FROM usable
    WHERE channel = 'arrived' AND event_type = 'arrived' AND arr_delay IS NOT NULL
),
outcomes AS (
    SELECT message_id, unique_carrier, event_time::DATE AS takeoff_date, dep_delay, predicted_arr_delay,
        first(arr_delay ORDER BY arrived_at, arr_delay)
            FILTER (arrived_at BETWEEN event_time AND event_time + INTERVAL 24 HOUR) AS outcome
    FROM predictions LEFT JOIN arrivals USING ({KEY})
    WHERE predicted_arr_delay IS NOT NULL AND unique_carrier IS NOT NULL GROUP BY ALL
)
SELECT unique_carrier, takeoff_date, count(*) AS predictions, count(outcome) AS scored,
    avg(abs(predicted_arr_delay - outcome)) AS model_error, avg(abs(dep_delay - outcome)) AS baseline_error
FROM outcomes GROUP BY ALL
"""

EVENT_ARCHIVE_RETENTION = f"""
WITH {MESSAGES}
SELECT airport, event_time::DATE AS event_date, if(event_time < DATE '2015-06-04', 'totals', 'archive') AS tier,
    count(*) AS num_flights, avg(dep_delay) FILTER (event_type = 'departed') AS avg_dep_delay,
    avg(arr_delay) FILTER (event_type = 'arrived') AS avg_arr_delay
FROM at_gates GROUP BY ALL
"""

EVENT_BUS_PUBLISH = f"""
WITH {STORED_EVENTS}
SELECT event_type AS channel, row_number() OVER (PARTITION BY event_type ORDER BY event_time, event_data) AS message_id,
    event_time AS notify_time, event_data,
    dense_rank() OVER (ORDER BY event_time >= DATE '2015-05-01', event_time >= DATE '2015-05-04') AS read_no
FROM stored WHERE {COMPLETED}
"""

STREAM_FLIGHT_FILES = (
    f"WITH {CORRECTED_DELIVERIES}, {FLIGHT_EVENTS} SELECT * FROM flight_events"
)
