"""Data quality checks on a dataset's flights, stored events and recorded messages."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.analytics import event_audits, flight_audits
from blocktime.operators.airports import airport_positions, airport_versions
from blocktime.operators.correction import corrected_flights
from blocktime.plans.dataset import Dataset


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values, empty strings and invalid HHMM times in each column of the raw flights."""
    return flight_audits.profile_columns(Dataset(spark, data_dir).read("flights"))


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with duplicate records, and report whether the duplicates differ."""
    return flight_audits.find_duplicate_flights(
        Dataset(spark, data_dir).read("flights")
    )


def correction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw flight counts per date with rejections by reason, corrected flights and their events."""
    return flight_audits.reconcile_flight_counts(
        Dataset(spark, data_dir).assessed_flights()
    )


def clock_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected flights whose timestamps conflict with their reported delays."""
    return flight_audits.find_clock_delay_conflicts(
        corrected_flights(Dataset(spark, data_dir).assessed_flights())
    )


def daylight_saving_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the timestamp and duration errors caused by ignoring daylight saving, per pair of time zones."""
    return flight_audits.measure_daylight_saving_effects(
        Dataset(spark, data_dir).assessed_flights()
    )


def route_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported distances with the great-circle distances between airports."""
    dataset = Dataset(spark, data_dir)
    return flight_audits.audit_route_distances(
        dataset.read("flights"), airport_positions(dataset.read("airport_lines"))
    )


def airport_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to airport versions that were not effective on the flight date."""
    dataset = Dataset(spark, data_dir)
    return flight_audits.find_stale_airport_references(
        dataset.read("flights"), airport_versions(dataset.read("airport_lines"))
    )


def event_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events whose payload is malformed or does not match their columns."""
    return event_audits.find_invalid_payloads(
        Dataset(spark, data_dir).read("stored_events")
    )


def flights_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one timeline per flight, flagging duplicate, out-of-order and missing events."""
    return event_audits.build_flight_timelines(
        Dataset(spark, data_dir).read("stored_events")
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message lateness per channel, to tune the streaming jobs' allowed lateness."""
    return event_audits.profile_lateness(Dataset(spark, data_dir).read("feed_messages"))


def feed_channel_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when one channel was idle while others were active, to tune the streaming jobs' idle timeout."""
    return event_audits.find_channel_stalls(
        Dataset(spark, data_dir).read("feed_messages")
    )
