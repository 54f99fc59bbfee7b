"""Predict each flight's arrival delay at takeoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.config import StreamOptions
from blocktime.models.linear import LinearModel
from blocktime.schemas import WHEELSOFF
from blocktime.sources.bus import Bus
from blocktime.sources.tables import append_deduplicated, require_partitioned
from blocktime.streaming.runner import Output, Subscription

_FIELDS = ("unique_carrier", "origin", "dest", "event_time", "dep_delay", "taxi_out")


def run_arrival_prediction(
    spark: SparkSession, bus: Bus, table: str, options: StreamOptions, model_path: str
) -> None:
    """Append one prediction per takeoff message using the saved model. Redelivered messages are deduplicated."""
    require_partitioned(spark, table, by="batch_id")
    model = LinearModel.load(spark, model_path)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        predictions_df = batch_df.distinct().withColumn(
            "predicted_arr_delay", model.value()
        )
        append_deduplicated(
            predictions_df,
            table,
            batch_id,
            key=["message_id"],
            time_column="publish_time",
        )

    subscription = Subscription(spark, bus, [WHEELSOFF], options)
    takeoffs_df = subscription.usable(_FIELDS).filter(F.col("event_type") == WHEELSOFF)
    subscription.run(
        Output(
            "prediction",
            takeoffs_df.select("message_id", "publish_time", *_FIELDS),
            write_batch,
        )
    )
