"""SQL expressions and CTEs over the dataset tables, shared by the DuckDB reference queries.

The queries define the expected results, so they favour clarity over performance. All timestamps are
timezone-naive UTC.
"""

from blocktime.schemas import (
    CLOCKS,
    CORRECTED_FLIGHT,
    EVENT_PAYLOAD,
    FLIGHT_KEY,
    RAW_FLIGHT,
    REQUIRED_FLIGHT_FIELDS,
)

COMPLETED = "NOT cancelled AND NOT diverted"
KEY = ", ".join(FLIGHT_KEY)
RAW_COLUMNS = ", ".join(RAW_FLIGHT)
CORRECTED_COLUMNS = ", ".join(CORRECTED_FLIGHT)
AIRPORT = "CASE WHEN event_type = 'departed' THEN origin ELSE dest END"
FEED_RANGE = (
    "event_time >= TIMESTAMP '2015-05-01' AND event_time < TIMESTAMP '2015-05-04'"
)


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def is_clock(column: str) -> str:
    return f"coalesce(regexp_full_match({column}, '[0-9]{{4}}'), false)"


def clock_to_timestamp(column: str, offset: str = "0") -> str:
    return (
        f"CASE WHEN {is_clock(column)} THEN fl_date + to_hours({column}[1:2]::INT)"
        f" + to_minutes({column}[3:4]::INT) - to_seconds({offset}) END"
    )


def as_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS BIGINT) END"


def as_decimal(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def as_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d\\d-\\d\\d') THEN try_cast({text} AS DATE) END"


def as_timestamp(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


CSV_FIELDS = """[
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""

MASTER = f"master AS (SELECT line_text, {CSV_FIELDS} AS f FROM airport_lines)"

POSITIONS = f"""{MASTER},
positions AS (
    SELECT {as_integer("f[1]")} AS airport_seq_id,
        {as_decimal("f[22]")} AS latitude, {as_decimal("f[27]")} AS longitude
    FROM master
    WHERE NOT starts_with(line_text, 'AIRPORT_SEQ_ID') AND contains(line_text, 'United States')
        AND airport_seq_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY latitude DESC, longitude DESC) = 1
)"""

MASTER_LOCATIONS = f"""{POSITIONS},
edges AS (
    SELECT polygon_id, zone_name, unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT polygon_id, zone_name, unnest(rings) AS ring FROM zone_polygons)
),
inside AS (
    SELECT airport_seq_id, polygon_id, zone_name
    FROM positions JOIN edges ON latitude >= least(a.lat, b.lat) AND latitude < greatest(a.lat, b.lat)
    WHERE sign(b.lat - a.lat) * ((b.lon - a.lon) * (latitude - a.lat) - (longitude - a.lon) * (b.lat - a.lat)) > 0
    GROUP BY ALL HAVING count(*) % 2 = 1
),
locations AS (
    SELECT airport_seq_id, latitude, longitude, arg_min(zone_name, polygon_id) AS timezone
    FROM positions LEFT JOIN inside USING (airport_seq_id) GROUP BY ALL
)"""

CSV_LOCATIONS = f"""locations AS (
    SELECT {as_integer("f[1]")} AS airport_seq_id, {as_decimal("f[2]")} AS latitude,
        {as_decimal("f[3]")} AS longitude, nullif(nullif(f[4], ''), 'None') AS timezone
    FROM (SELECT {CSV_FIELDS} AS f FROM location_lines)
    WHERE len(f) >= 4 AND airport_seq_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY airport_seq_id ORDER BY latitude DESC, longitude DESC, timezone DESC NULLS LAST) = 1
)"""


def is_json_object(text: str) -> str:
    return (
        f"CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END"
    )


def _delivered_value(name: str) -> str:
    text = f"({name}_json ->> '$')"
    integer_part = f"regexp_extract({text}, '^([+-]?[0-9]+)(\\.0*)?$', 1)"
    return {
        "string": f"CASE WHEN json_type({name}_json) = 'VARCHAR' THEN {text} END",
        "date": as_date(text),
        "bigint": f"if(regexp_full_match({text}, '[+-]?\\.0+'), 0, try_cast({integer_part} AS BIGINT))",
        "double": as_decimal(text),
        "boolean": f"""CASE WHEN lower({text}) IN ('1', 't', 'true', 'y', 'yes', 'on') THEN true
            WHEN lower({text}) IN ('0', 'f', 'false', 'n', 'no', 'off') THEN false END""",
    }[RAW_FLIGHT[name]]


def _delivered_error_case(name: str) -> str:
    missing_case = (
        f"WHEN {name} IS NULL THEN ['missing', '{name}']"
        if name in REQUIRED_FLIGHT_FIELDS
        else ""
    )
    return f"WHEN {name} IS NULL AND json_type({name}_json) <> 'NULL' THEN ['bad_value', '{name}'] {missing_case}"


def _last_json_member(name: str) -> str:
    return f"members[-list_position(list_reverse([lower(k) FOR k IN names]), '{name}')] AS {name}_json"


DELIVERED = f"""line_members AS (
    SELECT *, CASE WHEN {is_json_object("line_text")} THEN line_text END AS document,
        json_keys(document) AS names, json_extract(document, '$.*') AS members
    FROM flight_lines
),
line_values AS (
    SELECT *, {", ".join(f"{_delivered_value(name)} AS {name}" for name in RAW_FLIGHT)}
    FROM (SELECT *, {", ".join(map(_last_json_member, RAW_FLIGHT))} FROM line_members)
),
line_faults AS (
    SELECT *, CASE WHEN document IS NULL THEN ['malformed'] {" ".join(map(_delivered_error_case, RAW_FLIGHT))} END AS fault
    FROM line_values
),
delivered AS (SELECT {RAW_COLUMNS} FROM line_faults WHERE fault IS NULL)"""


def _roll_overnight(column: str) -> str:
    return f"CASE WHEN {column} < dep_time THEN {column} + INTERVAL 24 HOUR ELSE {column} END AS {column}"


def _correction_ctes(source: str) -> str:
    return f"""assessed AS (
    SELECT f.*, lower(o.timezone) AS origin_zone, lower(d.timezone) AS dest_zone,
        o.airport_seq_id IS NOT NULL AS origin_known, d.airport_seq_id IS NOT NULL AS dest_known,
        oz.utc_offset AS origin_utc, oz.dst_offset AS origin_dst, oz.utc_offset - oz.dst_offset AS origin_std,
        dz.utc_offset AS dest_utc, dz.dst_offset AS dest_dst, dz.utc_offset - dz.dst_offset AS dest_std,
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in REQUIRED_FLIGHT_FIELDS)} THEN 'invalid'
            WHEN o.airport_seq_id IS NULL OR d.airport_seq_id IS NULL THEN 'unknown_airport'
            WHEN o.timezone IS NOT NULL AND oz.zone_name IS NULL
                AND ({is_clock("crs_dep_time")} OR {is_clock("dep_time")} OR {is_clock("wheels_off")})
                OR d.timezone IS NOT NULL AND dz.zone_name IS NULL
                AND ({is_clock("wheels_on")} OR {is_clock("crs_arr_time")} OR {is_clock("arr_time")})
                THEN 'unknown_zone' END AS reason
    FROM {source} f
    LEFT JOIN locations o ON o.airport_seq_id = origin_airport_seq_id
    LEFT JOIN locations d ON d.airport_seq_id = dest_airport_seq_id
    LEFT JOIN zone_offsets oz
        ON lower(oz.zone_name) = lower(o.timezone) AND oz.valid_from <= fl_date AND fl_date < oz.valid_to
    LEFT JOIN zone_offsets dz
        ON lower(dz.zone_name) = lower(d.timezone) AND dz.valid_from <= fl_date AND fl_date < dz.valid_to
),
converted AS (
    SELECT * REPLACE (
        {clock_to_timestamp("crs_dep_time", "origin_std")} AS crs_dep_time,
        {clock_to_timestamp("dep_time", "origin_std")} AS dep_time,
        {clock_to_timestamp("wheels_off", "origin_std")} AS wheels_off,
        {clock_to_timestamp("wheels_on", "dest_std")} AS wheels_on,
        {clock_to_timestamp("crs_arr_time", "dest_std")} AS crs_arr_time,
        {clock_to_timestamp("arr_time", "dest_std")} AS arr_time)
    FROM assessed WHERE reason IS NULL
),
corrected AS (
    SELECT {CORRECTED_COLUMNS} FROM (
        SELECT * REPLACE ({", ".join(map(_roll_overnight, ("wheels_off", "wheels_on", "crs_arr_time", "arr_time")))}),
            if(wheels_off IS NULL, 0, origin_std)::DOUBLE AS dep_airport_tzoffset,
            if(wheels_on IS NULL, 0, dest_std)::DOUBLE AS arr_airport_tzoffset
        FROM converted)
)"""


CORRECTED = f"{MASTER_LOCATIONS},\n{_correction_ctes('flights')}"
CORRECTED_DELIVERIES = (
    f"{CSV_LOCATIONS},\n{DELIVERED},\n{_correction_ctes('delivered')}"
)


def flight_json(omitted_fields: tuple[str, ...] = (), extra_members: str = "") -> str:
    def format_member(name: str) -> str:
        value = (
            f"coalesce(strftime({name}, '%Y-%m-%d %H:%M:%S'), '')"
            if name in CLOCKS
            else name
        )
        if name == "distance":
            value = "CASE WHEN isfinite(distance) THEN distance END"
        return f"'{name}', {value}"

    members = ", ".join(
        format_member(name) for name in CORRECTED_FLIGHT if name not in omitted_fields
    )
    return f"json_object({members}{extra_members})::VARCHAR"


def _events_of_type(
    event_type: str, time_col: str, omitted_fields: tuple[str, ...]
) -> str:
    columns = ", ".join(
        f"NULL AS {name}" if name in omitted_fields else name
        for name in CORRECTED_FLIGHT
    )
    event_members = f", 'event_type', '{event_type}', 'event_time', strftime({time_col}, '%Y-%m-%d %H:%M:%S')"
    return f"""SELECT {columns}, '{event_type}' AS event_type, {time_col} AS event_time,
        {flight_json(omitted_fields, event_members)} AS event_data
    FROM corrected WHERE {time_col} IS NOT NULL"""


_AFTER_TAKE_OFF = ("wheels_on", "taxi_in", "arr_time", "arr_delay", "distance")

FLIGHT_EVENTS = f"""flight_events AS (
    {_events_of_type("arrived", "arr_time", ())}
    UNION ALL {_events_of_type("wheelsoff", "wheels_off", _AFTER_TAKE_OFF)}
    UNION ALL {_events_of_type("departed", "dep_time", ("taxi_out", "wheels_off", *_AFTER_TAKE_OFF))}
)"""

STORED_EVENTS = f"""stored AS (
    SELECT * REPLACE ({", ".join(f"{utc(name)} AS {name}" for name in (*CLOCKS, "event_time"))}) FROM stored_events
),
counted AS (
    SELECT *, {AIRPORT} AS airport FROM stored WHERE {COMPLETED} AND event_type IN ('departed', 'arrived')
)"""


def payload_field(name: str) -> str:
    """Return SQL that extracts a typed field from the JSON object in the ``document`` column."""
    text = f"(document ->> '{name}')"
    json_type = f"json_type(document, '$.{name}')"
    return {
        "string": f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END",
        "bigint": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS BIGINT) END",
        "double": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({text} AS DOUBLE) END",
        "boolean": f"CASE WHEN {json_type} = 'BOOLEAN' THEN {text} = 'true' END",
        "date": as_date(text),
        "timestamp": as_timestamp(text),
    }[EVENT_PAYLOAD[name]]


DELIVERIES = f"""deliveries AS (
    SELECT message_id, event_type AS channel, event_data,
        {utc("publish_time")} AS publish_time, {utc("notify_time")} AS notify_time,
        CASE WHEN {is_json_object("event_data")} THEN event_data END AS document
    FROM feed_messages
)"""

MESSAGES = f"""{DELIVERIES},
messages AS (
    SELECT *, {AIRPORT} AS airport,
        CASE WHEN notify_time IS NULL THEN 'no_notify_time' WHEN document IS NULL THEN 'malformed'
            WHEN event_type IS NULL THEN 'no_type' WHEN airport IS NULL THEN 'no_airport'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT *, {", ".join(f"{payload_field(name)} AS {name}" for name in EVENT_PAYLOAD)} FROM deliveries)
),
usable AS (SELECT * FROM messages WHERE reason IS NULL),
at_gates AS (SELECT * FROM usable WHERE channel IN ('departed', 'arrived'))"""


def explode_windows(source: str, time_col: str) -> str:
    """Return SQL that explodes each event into its twelve sliding windows, identified by ``window_start``."""
    window_starts = f"[time_bucket(INTERVAL 5 MINUTE, {time_col}) - to_minutes(5 * step) FOR step IN range(12)]"
    return f"(SELECT *, unnest({window_starts}) AS window_start FROM {source})"


def delay_windows(
    source: str, time_col: str = "event_time", predicate: str = "true"
) -> str:
    return f"""SELECT airport, window_start,
        avg(arr_delay) FILTER (event_type = 'arrived') AS avg_arr_delay,
        avg(dep_delay) FILTER (event_type = 'departed') AS avg_dep_delay,
        count(*) AS num_flights, min(event_time) AS start_time, max(event_time) AS end_time
    FROM {explode_windows(source, time_col)} WHERE {predicate} GROUP BY ALL"""
