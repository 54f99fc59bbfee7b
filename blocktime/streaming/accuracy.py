"""Monitor the live arrival model's accuracy against actual arrivals and a simple baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.functions.instants import DAY, add_seconds, utc_date
from blocktime.functions.predicates import all_not_null
from blocktime.models.linear import LinearModel
from blocktime.schemas import ARRIVED, FLIGHT_KEY, WHEELSOFF
from blocktime.sources.bus import Bus
from blocktime.streaming.pairing import LONGEST_FLIGHT_SECONDS
from blocktime.streaming.runner import (
    SHIFTED_TIME,
    STATE_ON_DISK,
    Output,
    Subscription,
    append_to,
)

_CARRIER_DAY_KEY = ("unique_carrier", "takeoff_date")


def _takeoffs_and_arrivals(subscription: Subscription, model: LinearModel) -> DataFrame:
    """Return takeoffs and arrivals with their reported ``delay``, plus the ``predicted`` arrival delay of takeoffs."""
    is_takeoff = F.col("channel") == WHEELSOFF
    return (
        subscription.usable((*FLIGHT_KEY, "dep_delay", "arr_delay", *model.weights))
        .filter(F.col("event_type") == F.col("channel"))
        .select(
            *(*FLIGHT_KEY, "channel", "message_id", "publish_time", "event_time"),
            F.when(is_takeoff, model.value()).alias("predicted"),
            F.when(is_takeoff, F.col("dep_delay"))
            .otherwise(F.col("arr_delay"))
            .alias("delay"),
        )
        .filter(
            all_not_null("predicted", "unique_carrier")
            | (~is_takeoff & all_not_null("delay", *FLIGHT_KEY))
        )
    )


def _finalized_predictions(subscription: Subscription, model: LinearModel) -> DataFrame:
    """Emit each prediction once, when its window closes, with the flight's next arrival delay as ``outcome``.

    As in the pairing job, a flight's takeoffs on one day are grouped with its arrivals on that day and the next.
    Identical reports are first counted with a bitmap of message IDs, so each flight holds only distinct reports.
    """
    report_key = ("channel", "event_time", "delay", "predicted")
    time = F.col("event_time")
    takeoffs = F.when(F.col("channel") == WHEELSOFF, F.struct(*report_key, "count"))
    arrivals = F.when(F.col("channel") == ARRIVED, F.struct("event_time", "delay"))
    candidates = F.filter(
        "arrivals",
        lambda x: x.event_time.between(time, add_seconds(time, LONGEST_FLIGHT_SECONDS)),
    )
    return (
        subscription.with_watermark(
            _takeoffs_and_arrivals(subscription, model), "event_time"
        )
        .select(
            "*",
            F.window(
                SHIFTED_TIME,
                f"{DAY + LONGEST_FLIGHT_SECONDS} seconds",
                f"{DAY} seconds",
            ),
        )
        .filter(
            (F.col("channel") == ARRIVED)
            | (F.col(SHIFTED_TIME) < add_seconds("window.start", DAY))
        )
        .filter(subscription.in_time_for("window"))
        .groupBy(*FLIGHT_KEY, "window", *report_key, F.shiftright("message_id", 6))
        .agg(
            F.bit_count(F.expr("bit_or(shiftleft(1L, int(message_id & 63)))")).alias(
                "messages"
            )
        )
        .groupBy(*FLIGHT_KEY, "window", *report_key)
        .agg(F.sum("messages").alias("count"))
        .groupBy(*FLIGHT_KEY, "window")
        .agg(
            F.collect_list(takeoffs).alias("takeoffs"),
            F.collect_list(arrivals).alias("arrivals"),
        )
        .select("unique_carrier", "arrivals", F.inline("takeoffs"))
        .withColumns(
            {
                "takeoff_date": utc_date(time),
                "outcome": F.array_min(candidates)["delay"],
            }
        )
    )


def _error_totals(predictions: DataFrame) -> DataFrame:
    message_count = F.col("count")
    outcome = F.col("outcome").cast("double")
    return predictions.groupBy(*_CARRIER_DAY_KEY).agg(
        F.sum(message_count).alias("predictions"),
        F.sum(F.when(outcome.isNotNull(), message_count).otherwise(0)).alias("scored"),
        F.sum(message_count * F.abs(F.col("predicted") - outcome)).alias(
            "model_minutes"
        ),
        F.sum(message_count * F.abs(F.col("delay") - outcome)).alias(
            "baseline_minutes"
        ),
    )


def run_prediction_accuracy(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions, model_path: str
) -> None:
    """Append the saved model's error totals per carrier and takeoff date as predictions are finalized.

    Read the table with :func:`prediction_scores`. Redelivered messages are counted once.
    """
    append = append_to(spark, table)
    subscription = Subscription(spark, bus, [WHEELSOFF, ARRIVED], options)
    predictions = _finalized_predictions(
        subscription, LinearModel.load(spark, model_path)
    )

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        append(_error_totals(batch), batch_id)

    subscription.run(Output("accuracy", predictions, write_batch, STATE_ON_DISK))


def prediction_scores(error_totals: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the baseline (arrival delay = departure delay)."""
    return error_totals.groupBy(*_CARRIER_DAY_KEY).agg(
        F.sum("predictions").alias("predictions"),
        F.sum("scored").alias("scored"),
        F.try_divide(F.sum("model_minutes"), F.sum("scored")).alias("model_error"),
        F.try_divide(F.sum("baseline_minutes"), F.sum("scored")).alias(
            "baseline_error"
        ),
    )
