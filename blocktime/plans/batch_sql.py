"""DuckDB reference queries for the plans in :mod:`blocktime.plans.batch`."""

from blocktime.plans.common_sql import (
    AIRPORT,
    COMPLETED,
    CORRECTED,
    CORRECTED_DELIVERIES,
    CSV_LOCATIONS,
    DELIVERED,
    FEED_RANGE,
    FLIGHT_EVENTS,
    KEY,
    MASTER_LOCATIONS,
    RAW_COLUMNS,
    STORED_EVENTS,
    delay_windows,
    flight_json,
)

BATCH_CORRECTION = f"WITH {CORRECTED} SELECT * FROM corrected"

BATCH_EVENT_TABLE = f"WITH {CORRECTED}, {FLIGHT_EVENTS} SELECT * FROM flight_events"

BATCH_JSON_EXPORT = (
    f"WITH {CORRECTED} SELECT {flight_json()} AS json_line FROM corrected"
)

BATCH_REJECTS = f"WITH {CORRECTED} SELECT {RAW_COLUMNS}, reason FROM assessed WHERE reason IS NOT NULL"

CORRECTION_DATE_RELOAD = f"""
WITH {CORRECTED}
SELECT *, CASE WHEN fl_date BETWEEN DATE '2015-04-10' AND DATE '2015-04-20' THEN 3
    WHEN fl_date >= DATE '2015-04-01' THEN 2 ELSE 1 END AS load_no
FROM corrected
"""

EVENT_FEED_EXPORT = f"""
WITH {STORED_EVENTS}
SELECT event_type, event_time AS notify_time,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S+00:00') AS event_timestamp, event_data
FROM stored WHERE {FEED_RANGE} AND {COMPLETED}
"""

EVENT_TABLE_COMPACTION = (
    f"WITH {STORED_EVENTS} SELECT *, event_time::DATE AS event_date FROM stored"
)

AIRPORT_DELAYS_BACKFILL = f"""
WITH {CORRECTED}, {FLIGHT_EVENTS},
fed AS (SELECT *, {AIRPORT} AS airport FROM flight_events WHERE {COMPLETED} AND event_type <> 'wheelsoff')
{delay_windows("fed")}
"""

AIRPORT_LOCATION_EXTRACT = f"WITH {MASTER_LOCATIONS} SELECT * FROM locations"

LOCATION_CSV_LOAD = f"WITH {CSV_LOCATIONS} SELECT * FROM locations"

FLIGHT_JSON_LOAD = f"WITH {DELIVERED} SELECT * FROM delivered"

FLIGHT_JSON_REJECTS = f"""
WITH {DELIVERED}
SELECT file_name, line_text, fault[1] AS reason, fault[2] AS field_name FROM line_faults WHERE fault IS NOT NULL
"""

FLIGHT_JSON_CORRECTION = f"WITH {CORRECTED_DELIVERIES} SELECT * FROM corrected"

FLIGHT_REPORT_MERGE = f"""
WITH {DELIVERED}
SELECT {RAW_COLUMNS}, file_name, min(file_name) OVER flight AS first_file, count(*) OVER flight AS reports
FROM line_faults WHERE fault IS NULL WINDOW flight AS (PARTITION BY {KEY})
QUALIFY row_number() OVER (
    PARTITION BY {KEY} ORDER BY file_name DESC, {RAW_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1
"""
