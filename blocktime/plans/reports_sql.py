"""DuckDB reference queries for the plans in :mod:`blocktime.plans.reports` that have exact results."""

from blocktime.plans.batch_sql import AIRPORT_DELAYS_BACKFILL
from blocktime.plans.common_sql import (
    COMPLETED,
    CORRECTED,
    KEY,
    MASTER,
    STORED_EVENTS,
    as_integer,
    clock_to_timestamp,
    delay_windows,
    is_clock,
)

AIRPORT_DELAYS = AIRPORT_DELAYS_BACKFILL

_TIMED = f"""{CORRECTED},
same_day AS (
    SELECT *, {clock_to_timestamp("crs_dep_time", "origin_utc")} AS scheduled_dep, {clock_to_timestamp("crs_arr_time", "dest_utc")} AS arrival
    FROM assessed WHERE reason IS NULL AND origin_zone IS NOT NULL AND dest_zone IS NOT NULL
        AND {is_clock("crs_dep_time")} AND {is_clock("crs_arr_time")}
),
timed AS (
    SELECT {KEY}, scheduled_dep,
        arrival + to_days(floor(date_diff('second', arrival, scheduled_dep) / 86400)::INT + 1) AS scheduled_arr,
        scheduled_dep + to_minutes(dep_delay) AS actual_dep, scheduled_arr + to_minutes(arr_delay) AS actual_arr,
        cancelled, diverted
    FROM same_day
)"""

DAYLIGHT_AWARE_TIMES = (
    f"WITH {_TIMED} SELECT * EXCLUDE (cancelled, diverted) FROM timed"
)

CANCELLATION_REBOOKING = f"""
WITH {_TIMED},
flown AS (SELECT * FROM timed WHERE {COMPLETED} AND actual_dep < actual_arr),
started AS (
    SELECT DISTINCT unique_carrier, origin, lost.dest, lost.scheduled_dep, flown.dest AS via, flown.actual_arr
    FROM timed lost JOIN flown USING (unique_carrier, origin)
    WHERE lost.cancelled AND flown.actual_dep BETWEEN lost.scheduled_dep AND lost.scheduled_dep + INTERVAL 24 HOUR
),
journeys AS (
    SELECT unique_carrier, origin, dest, scheduled_dep, actual_arr AS rebooked_arr, 1 AS legs FROM started
    WHERE via = dest
    UNION ALL
    SELECT unique_carrier, started.origin, dest, started.scheduled_dep, flown.actual_arr, 2
    FROM started JOIN flown USING (unique_carrier, dest)
    WHERE flown.origin = via
        AND flown.actual_dep BETWEEN started.actual_arr + INTERVAL 45 MINUTE AND started.actual_arr + INTERVAL 24 HOUR
),
best AS (
    SELECT DISTINCT ON (unique_carrier, origin, dest, scheduled_dep) * FROM journeys ORDER BY rebooked_arr, legs
)
SELECT fl_date, unique_carrier, origin, dest, scheduled_dep, scheduled_arr, rebooked_arr, legs,
    date_diff('minute', scheduled_arr, rebooked_arr) AS delay_minutes
FROM timed LEFT JOIN best USING (unique_carrier, origin, dest, scheduled_dep) WHERE cancelled
"""

AIRPORT_DELAY_PROPAGATION = f"""
WITH hourly AS (
    SELECT airport, window_start, avg_dep_delay AS delay FROM ({AIRPORT_DELAYS})
    WHERE minute(window_start) = 0 AND delay IS NOT NULL
),
lags AS (
    SELECT DISTINCT origin, dest, unnest(range(7))::INT AS lag_hours FROM flights WHERE {COMPLETED} AND origin <> dest
),
pairs AS (
    SELECT lags.*, here.delay AS x, there.delay AS y
    FROM lags JOIN hourly here ON here.airport = origin
    JOIN hourly there ON there.airport = dest AND there.window_start = here.window_start + to_hours(lag_hours)
)
SELECT origin, dest, lag_hours, count(x) AS paired_hours,
    if(count(x) >= 24 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM lags LEFT JOIN pairs USING (origin, dest, lag_hours) GROUP BY ALL
"""

AIRPORT_DAILY_DELAYS = f"""
WITH ends AS (
    SELECT origin AS airport, fl_date, 1 AS departure, dep_delay FROM flights WHERE {COMPLETED}
    UNION ALL BY NAME SELECT dest AS airport, fl_date, 1 AS arrival, arr_delay FROM flights WHERE {COMPLETED}
)
SELECT airport, fl_date, count(departure) AS departures, count(arrival) AS arrivals,
    avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
    sum(sum(dep_delay)) OVER week / sum(count(dep_delay)) OVER week AS week_avg_dep_delay
FROM ends WHERE airport IS NOT NULL AND fl_date IS NOT NULL GROUP BY airport, fl_date
WINDOW week AS (PARTITION BY airport ORDER BY fl_date RANGE INTERVAL 6 DAY PRECEDING)
"""

CARRIER_MONTHLY_ONTIME = f"""
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY on_time_share DESC)::INT AS month_rank
FROM (
    SELECT date_trunc('month', fl_date)::DATE AS month_start, unique_carrier, count(*) AS flights,
        count(*) FILTER (cancelled) AS cancelled_flights, count(*) FILTER (diverted) AS diverted_flights,
        count(*) FILTER ({COMPLETED} AND arr_delay < 15) AS on_time, on_time / count(*) AS on_time_share,
        avg(arr_delay) FILTER ({COMPLETED}) AS avg_arr_delay
    FROM flights WHERE fl_date IS NOT NULL AND unique_carrier IS NOT NULL GROUP BY month_start, unique_carrier
)
"""

ROUTE_DELAY_SUMMARY = f"""
SELECT origin, dest, count(*) AS flights, count(DISTINCT unique_carrier) AS carriers,
    avg(arr_delay) AS avg_arr_delay, stddev_samp(arr_delay) AS sd_arr_delay,
    list(arr_delay ORDER BY arr_delay)[(count(*) + 1) // 2] AS median_arr_delay,
    list(arr_delay ORDER BY arr_delay)[(9 * count(*) + 9) // 10] AS p90_arr_delay,
    avg(dep_delay - arr_delay) AS avg_made_up
FROM flights WHERE {COMPLETED} AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest
"""

STATE_DELAY_ROLLUP = f"""
WITH {MASTER},
states AS (SELECT {as_integer("f[1]")} AS id, max(nullif(f[11], '')) AS state FROM master GROUP BY id)
SELECT ['airport', 'state', '', 'total'][grouping(state_code, origin) + 1] AS grain, state_code, origin,
    count(*) AS flights, count(*) FILTER (cancelled) AS cancelled_flights,
    avg(dep_delay) FILTER ({COMPLETED}) AS avg_dep_delay
FROM (SELECT *, coalesce(state, 'unknown') AS state_code FROM flights LEFT JOIN states ON id = origin_airport_seq_id)
WHERE origin IS NOT NULL GROUP BY ROLLUP (state_code, origin)
"""

WORST_AIRPORTS_DAILY = f"""
SELECT fl_date, row_number() OVER (PARTITION BY fl_date ORDER BY sum(dep_delay) DESC, origin)::INT AS place,
    origin, count(*) AS delayed_flights, sum(dep_delay)::BIGINT AS delay_minutes,
    sum(dep_delay) / sum(sum(dep_delay)) OVER (PARTITION BY fl_date) AS share_of_day
FROM flights WHERE {COMPLETED} AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay > 0
GROUP BY fl_date, origin QUALIFY place <= 10
"""

DEPARTURE_HOUR_PROFILE = f"""
SELECT origin, isodow(scheduled)::INT AS iso_weekday, hour(scheduled)::INT AS local_hour, count(*) AS flights,
    avg(dep_delay) AS avg_dep_delay, count(*) FILTER (dep_delay >= 15) / count(*) AS late_share
FROM (SELECT *, {clock_to_timestamp("crs_dep_time")} AS scheduled FROM flights)
WHERE {COMPLETED} AND scheduled IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL
"""

ONTIME_BY_DEPARTURE_DELAY = f"""
WITH delays AS (
    SELECT dep_delay, count(*) AS n, count(*) FILTER (arr_delay < 15) AS on_time
    FROM flights WHERE {COMPLETED} AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY dep_delay
)
SELECT dep_delay, n AS flights, on_time / n AS on_time_share,
    (SELECT coalesce(sum(on_time), 0) FROM delays WHERE dep_delay > own.dep_delay)::BIGINT AS false_warnings,
    (SELECT sum(n - on_time) FROM delays WHERE dep_delay <= own.dep_delay)::BIGINT AS missed_warnings
FROM delays own
"""

DISRUPTED_AIRPORT_DAYS = f"""
WITH days AS (
    SELECT origin, fl_date, count(*) AS flights, floor(sum(dep_delay) / count(*))::BIGINT AS day_delay
    FROM flights WHERE {COMPLETED} AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY ALL
),
centred AS (SELECT *, quantile_disc(day_delay, 0.5) OVER (PARTITION BY origin) AS usual_delay FROM days)
SELECT *, quantile_disc(abs(day_delay - usual_delay), 0.5) OVER (PARTITION BY origin) AS spread FROM centred
QUALIFY day_delay - usual_delay >= 15 AND day_delay - usual_delay > 3 * spread
"""

AIRPORT_PEAK_WINDOWS = f"""
WITH {STORED_EVENTS}
SELECT airport, window_start::DATE AS utc_date, window_start, num_flights, avg_dep_delay, avg_arr_delay
FROM ({delay_windows("counted")})
QUALIFY row_number() OVER (PARTITION BY airport, utc_date ORDER BY num_flights DESC, window_start) = 1
"""


def _prior_hour_metric_sql(agg_expr: str, side: str) -> str:
    return f"""(SELECT {agg_expr} FROM counted c
        WHERE c.airport = d.{side} AND c.event_time >= window_end - INTERVAL 1 HOUR AND c.event_time < window_end)"""


DEPARTURE_DELAY_CONTEXT = f"""
WITH {STORED_EVENTS}
SELECT fl_date, unique_carrier, origin, dest, event_time, dep_delay, window_end,
    {_prior_hour_metric_sql("count(*)", "origin")} AS origin_num_flights,
    {_prior_hour_metric_sql("avg(c.dep_delay) FILTER (c.event_type = 'departed')", "origin")} AS origin_avg_dep_delay,
    {_prior_hour_metric_sql("count(*)", "dest")} AS dest_num_flights,
    {_prior_hour_metric_sql("avg(c.arr_delay) FILTER (c.event_type = 'arrived')", "dest")} AS dest_avg_arr_delay
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_end FROM counted) d
WHERE event_type = 'departed'
"""

INBOUND_AIRBORNE_COUNTS = f"""
WITH {STORED_EVENTS},
ticks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, wheels_off), wheels_on, INTERVAL 5 MINUTE)) AS tick
    FROM counted
    WHERE event_type = 'arrived' AND wheels_on > wheels_off AND wheels_on <= wheels_off + INTERVAL 24 HOUR
)
SELECT dest, tick, count(*) AS airborne, avg(dep_delay) AS avg_dep_delay FROM ticks WHERE tick >= wheels_off
GROUP BY ALL
"""

TAXI_QUEUE_EFFECT = f"""
WITH {STORED_EVENTS},
taxied AS (SELECT * FROM stored WHERE event_type = 'wheelsoff' AND taxi_out IS NOT NULL AND dep_time < wheels_off),
queued AS (
    SELECT origin, taxi_out, (
        SELECT count(*) FROM taxied
        WHERE origin = own.origin AND dep_time < own.dep_time AND wheels_off > own.dep_time) AS queue_length
    FROM taxied own
)
SELECT origin, queue_length, count(*) AS flights, avg(taxi_out) AS avg_taxi_out FROM queued GROUP BY ALL
"""

MISSED_CONNECTIONS = f"""
WITH {STORED_EVENTS},
arrivals AS (SELECT *, event_time - to_minutes(arr_delay) AS planned FROM counted WHERE event_type = 'arrived'),
departures AS (SELECT *, event_time - to_minutes(dep_delay) AS planned FROM counted WHERE event_type = 'departed')
SELECT airport, unique_carrier, count(*) AS connections,
    count(*) FILTER (d.event_time < a.event_time + INTERVAL 30 MINUTE) AS missed,
    missed / connections AS missed_share
FROM arrivals a JOIN departures d USING (airport, unique_carrier)
WHERE d.planned BETWEEN a.planned + INTERVAL 45 MINUTE AND a.planned + INTERVAL 180 MINUTE
GROUP BY airport, unique_carrier
"""

HEAVY_LATE_ROUTES_APPROX = f"""
SELECT origin, dest, count(*) AS late_flights, (sum(count(*)) OVER ())::BIGINT AS late_total
FROM flights WHERE {COMPLETED} AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay >= 15
GROUP BY origin, dest QUALIFY 500 * late_flights >= late_total
"""
