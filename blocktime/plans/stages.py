"""Read-only plans for individual stages of the three main jobs, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.clock import hhmm_to_instant, is_hhmm, roll_overnight
from blocktime.functions.instants import (
    format_instant,
    format_rfc3339,
    is_datetime,
    parse_lenient_instant,
)
from blocktime.functions.predicates import is_completed
from blocktime.jobs.feed import parse_time_range
from blocktime.operators import correction, delays, events
from blocktime.operators.frames import sort_globally, with_columns_evaluated_once
from blocktime.operators.messages import with_payload
from blocktime.operators.zones import standard_offset
from blocktime.plans.batch import FEED_END, FEED_START
from blocktime.plans.dataset import Dataset
from blocktime.schemas import (
    ARRIVED,
    CLOCKS,
    DEPARTED,
    FLIGHT_KEY,
    RAW_FLIGHT,
    UNKNOWN_AT_EVENT,
    WHEELSOFF,
)


def scan_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 19 flight columns with lower-case names, as the correction job does."""
    return correction.select_flight_columns(
        spark.table(Dataset(spark, data_dir).table_name("flights"))
    )


def validate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each flight has all required fields with the expected types."""
    return correction.validate_flights(scan_flights(spark, data_dir))


def valid_hhmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of each flight's six HHMM fields can be converted to timestamps."""
    flights = Dataset(spark, data_dir).read("flights")
    return flights.select(
        *FLIGHT_KEY, *(is_hhmm(name).alias(f"{name}_valid") for name in CLOCKS)
    )


def hhmm_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the six HHMM fields to local timestamps on the flight date, without offsets or overnight rollover."""
    flights = Dataset(spark, data_dir).read("flights")
    return flights.select(
        *FLIGHT_KEY,
        *(hhmm_to_instant("fl_date", name).alias(f"{name}_local") for name in CLOCKS),
    )


def _with_zone(dataset: Dataset, side: str) -> DataFrame:
    return (
        dataset.zones()
        .with_zone(dataset.read("flights"), side)
        .filter(f"{side}_known")
        .drop(f"{side}_known")
    )


def join_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to their origin time zone, dropping those with an unknown origin airport."""
    return _with_zone(Dataset(spark, data_dir), "origin")


def join_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to their destination time zone, dropping those with an unknown destination airport."""
    return _with_zone(Dataset(spark, data_dir), "dest")


def unknown_airport_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight, valid or not, whose origin or destination is missing from the airport lookup."""
    assessed = Dataset(spark, data_dir).assessed_flights()
    return assessed.filter("NOT (origin_known AND dest_known)").select(
        *RAW_FLIGHT, "origin_known", "dest_known"
    )


def join_standard_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the origin and destination standard UTC offsets, in seconds, on each flight's date."""
    offsets = (
        standard_offset(side).alias(f"{side}_offset") for side in ("origin", "dest")
    )
    return Dataset(spark, data_dir).assessed_flights().select(*FLIGHT_KEY, *offsets)


def to_standard_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accepted flights' gate times to UTC using standard offsets, before overnight rollover."""
    return correction.filter_accepted_flights(
        Dataset(spark, data_dir).assessed_flights()
    ).select(
        *FLIGHT_KEY,
        hhmm_to_instant("fl_date", "dep_time", standard_offset("origin")).alias(
            "departure"
        ),
        hhmm_to_instant("fl_date", "arr_time", standard_offset("dest")).alias(
            "arrival"
        ),
    )


def overnight_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the arrival time adjusted for overnight rollover to the output of :func:`to_standard_utc`."""
    adjusted_arrival = roll_overnight(F.col("arrival"), F.col("departure"))
    return to_standard_utc(spark, data_dir).withColumn(
        "repaired_arrival", adjusted_arrival
    )


def correct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected flights."""
    return correction.corrected_flights(Dataset(spark, data_dir).assessed_flights())


def flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate events from the corrected flights, without payloads."""
    return events.flight_events(correct_flights(spark, data_dir), with_payload=False)


def _events_of_type(dataset: Dataset, event_type: str) -> DataFrame:
    return events.flight_events(dataset.corrected_flights(), [event_type]).drop(
        *UNKNOWN_AT_EVENT[event_type]
    )


def departed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure events with their payload and the 14 fields known at gate departure."""
    return _events_of_type(Dataset(spark, data_dir), DEPARTED)


def wheelsoff_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wheels-off events with their payload and the 16 fields known at take-off."""
    return _events_of_type(Dataset(spark, data_dir), WHEELSOFF)


def arrived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival events with their payload and all 21 fields."""
    return _events_of_type(Dataset(spark, data_dir), ARRIVED)


def filter_event_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored events to the feed's time range, including those of cancelled or diverted flights."""
    time_range = parse_time_range(spark, FEED_START, FEED_END)
    return events.filter_events_between(
        Dataset(spark, data_dir).read("stored_events"), *time_range
    )


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored events to flights that were neither cancelled nor diverted."""
    return Dataset(spark, data_dir).read("stored_events").filter(is_completed())


def scan_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored event to a feed message."""
    return events.as_messages(Dataset(spark, data_dir).read("stored_events"))


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort event messages by time across all channels, breaking ties deterministically."""
    return sort_globally(
        scan_event_messages(spark, data_dir), "notify_time", "event_type", "event_data"
    )


def format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored event's date and time for the message payload and envelope."""
    stored_events = Dataset(spark, data_dir).read("stored_events")
    return stored_events.select(
        "event_time",
        F.col("fl_date").cast("string").alias("payload_date"),
        format_instant("event_time").alias("payload_time"),
        format_rfc3339("event_time").alias("envelope_time"),
    )


def parse_event_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every well-formed payload on the bus into typed fields, even if the message fails validation."""
    messages = Dataset(spark, data_dir).read("feed_messages")
    return (
        with_payload(messages).filter("well_formed").select("message_id", "payload.*")
    )


def _payload_time_texts(dataset: Dataset) -> DataFrame:
    messages = with_payload(dataset.read("feed_messages"), ["event_time"]).filter(
        "well_formed"
    )
    raw_times = with_columns_evaluated_once(
        messages, time_text=F.get_json_object("event_data", "$.event_time")
    )
    return raw_times.select("message_id", "time_text")


def valid_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw event time from each well-formed payload and flag whether it is a valid datetime."""
    return _payload_time_texts(Dataset(spark, data_dir)).withColumn(
        "valid", is_datetime("time_text")
    )


def parse_utc_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw event times with the lenient parser used for feed bounds, to find recoverable invalid values."""
    return _payload_time_texts(Dataset(spark, data_dir)).withColumn(
        "instant", parse_lenient_instant(F.col("time_text"))
    )


def event_airport_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the airport grouping key for each stored event."""
    stored_events = Dataset(spark, data_dir).read("stored_events")
    return stored_events.select(
        "event_type",
        "event_time",
        "origin",
        "dest",
        delays.event_airport().alias("airport"),
    )


def group_airport_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored events into delay statistics per airport and sliding window."""
    return delays.delay_windows(
        delays.gate_events(Dataset(spark, data_dir).read("stored_events"))
    )
