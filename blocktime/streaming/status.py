"""Maintain a table with the current status of every flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.functions.predicates import all_not_null
from blocktime.jobs.compaction import compact
from blocktime.operators.delays import DELAY_FIELDS
from blocktime.schemas import EVENT_TYPES, FLIGHT_KEY
from blocktime.sources.bus import ALL_CHANNELS, Bus
from blocktime.sources.layouts import FLIGHT_STATUS
from blocktime.sources.tables import clustered_for
from blocktime.streaming.runner import Output, Subscription, append_to

_STATUS_COLUMNS = [name for name in FLIGHT_STATUS.columns if name != "batch_id"]


def current_status(reports: DataFrame) -> DataFrame:
    """Return the report with the most advanced stage for each flight, breaking ties by latest publish time.

    Use this to read the status table. The max aggregation is order-independent and unaffected by duplicate
    reports, and filters on ``fl_date`` are pushed down for partition pruning.
    """
    stage = F.array_position(F.lit(list(EVENT_TYPES)), F.col("status")).alias("stage")
    sort_key = F.struct(
        stage,
        "publish_time",
        "message_id",
        "channel",
        "status",
        "event_time",
        *DELAY_FIELDS
    )
    current_df = reports.groupBy(*FLIGHT_KEY).agg(F.max(sort_key).alias("winner"))
    return current_df.select(*FLIGHT_KEY, "winner.*").select(_STATUS_COLUMNS)


def compact_flight_status(spark: SparkSession, table: str) -> str:
    """Compact the status table to one row per flight to keep reads cheap. See :func:`compact`."""
    return compact(spark, table, "fl_date", "crs_dep_time", current_status)


def run_flight_status(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions
) -> None:
    """Upsert flight statuses from all channels into ``table`` using merge-on-read.

    Each micro-batch appends its top-ranked report per flight, and :func:`current_status` resolves them at read
    time. Messages are therefore applied regardless of lateness, without reading or rewriting existing files.
    """
    append = append_to(spark, table)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        append(clustered_for(current_status(batch_df), table), batch_id)

    subscription = Subscription(spark, bus, [ALL_CHANNELS], options)
    reports_df = (
        subscription.usable((*FLIGHT_KEY, *DELAY_FIELDS))
        .withColumnRenamed("event_type", "status")
        .filter(F.col("status").isin(*EVENT_TYPES) & all_not_null(*FLIGHT_KEY))
    )
    subscription.run(Output("status", reports_df.select(_STATUS_COLUMNS), write_batch))
