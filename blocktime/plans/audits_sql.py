"""DuckDB reference queries for the plans in :mod:`blocktime.plans.audits`."""

from blocktime.plans.common_sql import (
    CORRECTED,
    DELIVERIES,
    KEY,
    MASTER,
    POSITIONS,
    RAW_COLUMNS,
    STORED_EVENTS,
    as_date,
    as_integer,
    is_clock,
    is_json_object,
    payload_field,
)
from blocktime.schemas import CLOCKS, EVENT_PAYLOAD, RAW_FLIGHT


def _column_profile_sql(name: str) -> str:
    empty_count = (
        f"count(*) FILTER ({name} = '')"
        if RAW_FLIGHT[name] == "string"
        else "NULL::BIGINT"
    )
    invalid_count = (
        f"count(*) FILTER ({name} <> '' AND NOT {is_clock(name)})"
        if name in CLOCKS
        else "NULL::BIGINT"
    )
    return f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(DISTINCT {name}) AS distinct_count, {empty_count} AS empty_count, {invalid_count} AS bad_clock_count FROM flights"""


FLIGHT_COLUMN_PROFILE = "\nUNION ALL ".join(map(_column_profile_sql, RAW_FLIGHT))

DUPLICATE_FLIGHTS = f"""
SELECT {KEY}, count(*) AS reports, count(DISTINCT ({RAW_COLUMNS})) AS versions,
    min(arr_delay) AS min_arr_delay, max(arr_delay) AS max_arr_delay
FROM flights
WHERE fl_date IS NOT NULL AND unique_carrier || origin || dest || crs_dep_time IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CORRECTION_RECONCILIATION = f"""
WITH {CORRECTED},
fates AS (
    SELECT fl_date, reason FROM assessed WHERE reason IS NOT NULL
    UNION ALL BY NAME SELECT fl_date, dep_time, wheels_off, arr_time FROM corrected
)
SELECT fl_date, count(*) AS raw_rows, count(*) FILTER (reason = 'invalid') AS invalid,
    count(*) FILTER (reason = 'unknown_airport') AS unknown_airport,
    count(*) FILTER (reason = 'unknown_zone') AS unknown_zone, count(*) FILTER (reason IS NULL) AS corrected,
    count(dep_time) AS departed, count(wheels_off) AS wheelsoff, count(arr_time) AS arrived,
    count(*) FILTER (reason IS NULL AND coalesce(dep_time, wheels_off, arr_time) IS NULL) AS eventless
FROM fates GROUP BY fl_date
"""

CLOCK_DELAY_AUDIT = f"""
WITH {CORRECTED}
SELECT {KEY}, date_diff('minute', crs_dep_time, dep_time) - dep_delay AS dep_gap,
    date_diff('minute', crs_arr_time, arr_time) - arr_delay AS arr_gap,
    if(coalesce(dep_gap, 0) % 1440 = 0 AND coalesce(arr_gap, 0) % 1440 = 0, 'wrong_day', 'inconsistent') AS finding
FROM corrected WHERE dep_gap <> 0 OR arr_gap <> 0
"""

DAYLIGHT_SAVING_AUDIT = f"""
WITH {CORRECTED}
SELECT origin_zone, dest_zone, origin_dst AS dep_shift_seconds, dest_dst AS arr_shift_seconds,
    dest_dst - origin_dst AS duration_error_seconds, count(*) AS flights,
    min(fl_date) AS first_date, max(fl_date) AS last_date
FROM assessed WHERE reason IS NULL AND origin_dst IS NOT NULL AND dest_dst IS NOT NULL GROUP BY ALL
"""

ROUTE_DISTANCE_AUDIT = f"""
WITH {POSITIONS},
on_sphere AS (
    SELECT airport_seq_id, [cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS point
    FROM positions
),
measured AS (
    SELECT flights.*, 2 * 3958.8 * asin(least(list_distance(o.point, d.point) / 2, 1)) AS great_circle_miles
    FROM flights
    JOIN on_sphere o ON o.airport_seq_id = origin_airport_seq_id
    JOIN on_sphere d ON d.airport_seq_id = dest_airport_seq_id
    WHERE isfinite(distance) AND origin_airport_seq_id <> dest_airport_seq_id
)
SELECT origin_airport_seq_id, dest_airport_seq_id, great_circle_miles, count(*) AS flights,
    count(*) FILTER (abs(distance - great_circle_miles) > 5) AS suspect_flights,
    min(distance) AS min_distance, max(distance) AS max_distance
FROM measured GROUP BY ALL
"""

AIRPORT_VERSION_AUDIT = f"""
WITH {MASTER},
versions AS (
    SELECT {as_integer("f[1]")} AS id, {as_integer("f[2]")} AS airport, {as_date("f[29]")} AS started
    FROM master WHERE id IS NOT NULL AND airport IS NOT NULL AND started IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY airport, started) = 1
),
uses AS (
    SELECT fl_date, used_id, (
        SELECT v.id FROM versions v WHERE v.airport = used.airport AND v.started <= fl_date
        ORDER BY v.started DESC, v.id DESC LIMIT 1) AS in_force_id
    FROM (SELECT fl_date, unnest([origin_airport_seq_id, dest_airport_seq_id]) AS used_id FROM flights)
    JOIN versions used ON used.id = used_id WHERE fl_date IS NOT NULL
)
SELECT used_id, in_force_id, count(*) AS uses, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM uses WHERE used_id IS DISTINCT FROM in_force_id GROUP BY ALL
"""

_DIFFERING = ", ".join(
    f"if({name} IS DISTINCT FROM {payload_field(name)}, '{name}', NULL)"
    for name in EVENT_PAYLOAD
)

EVENT_PAYLOAD_AUDIT = f"""
WITH {STORED_EVENTS}
SELECT fl_date, unique_carrier, origin, dest, event_type, event_time,
    if(document IS NULL, 'malformed', 'mismatch') AS finding,
    if(document IS NULL, NULL, concat_ws(',', {_DIFFERING})) AS field_names
FROM (SELECT *, CASE WHEN {is_json_object("event_data")} THEN event_data END AS document FROM stored)
WHERE field_names IS DISTINCT FROM ''
"""

FLIGHTS_FROM_EVENTS = f"""
WITH {STORED_EVENTS}
SELECT {KEY}, min(event_time) FILTER (event_type = 'departed') AS departed_at,
    min(event_time) FILTER (event_type = 'wheelsoff') AS wheelsoff_at,
    min(event_time) FILTER (event_type = 'arrived') AS arrived_at, count(*) AS event_count,
    CASE WHEN count(*) > count(DISTINCT event_type) THEN 'repeated'
        WHEN wheelsoff_at < departed_at OR arrived_at < wheelsoff_at OR arrived_at < departed_at THEN 'out_of_order'
        WHEN count(*) < 3 AND count(*) FILTER (cancelled OR diverted) = 0 THEN 'missing' ELSE 'ok' END AS finding
FROM stored WHERE event_type IN ('departed', 'wheelsoff', 'arrived') AND crs_dep_time IS NOT NULL GROUP BY {KEY}
"""

FEED_LATENESS_PROFILE = f"""
WITH {DELIVERIES},
once AS (SELECT DISTINCT channel, message_id, publish_time, notify_time FROM deliveries WHERE notify_time IS NOT NULL),
behind AS (
    SELECT channel, notify_time, max(notify_time) OVER (PARTITION BY channel ORDER BY publish_time
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest
    FROM once
)
SELECT channel, allowed_minutes, count(*) AS messages,
    count(*) FILTER (newest > notify_time + to_minutes(allowed_minutes)) AS late_messages,
    late_messages / messages AS late_share
FROM (SELECT *, unnest([0, 1, 5, 15, 60, 240]) AS allowed_minutes FROM behind) GROUP BY channel, allowed_minutes
"""

FEED_CHANNEL_STALLS = f"""
WITH {DELIVERIES},
channels AS (SELECT channel FROM deliveries UNION SELECT unnest(['departed', 'wheelsoff', 'arrived'])),
silences AS (
    SELECT channel, lag(publish_time) OVER (PARTITION BY channel ORDER BY publish_time NULLS LAST) AS silent_from,
        publish_time AS silent_until
    FROM (SELECT channel, publish_time FROM deliveries UNION ALL SELECT channel, NULL FROM channels)
    QUALIFY coalesce(silent_until, max(publish_time) OVER ())
        >= coalesce(silent_from, min(publish_time) OVER ()) + INTERVAL 10 MINUTE
)
SELECT silences.*, count(*) AS other_messages
FROM silences JOIN deliveries
    ON date_trunc('minute', publish_time) > coalesce(date_trunc('minute', silent_from), '-infinity')
    AND date_trunc('minute', publish_time) < coalesce(date_trunc('minute', silent_until), 'infinity')
GROUP BY ALL
"""
