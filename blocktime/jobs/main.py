"""Shared entry point for the batch and streaming jobs."""

from pyspark.sql import SparkSession

from blocktime.config import JobConfig, Mode
from blocktime.errors import JobSetupError
from blocktime.jobs.correction import run_correction
from blocktime.streaming.delays import run_delay_job


def run(spark: SparkSession, config: JobConfig) -> None:
    """Correct the raw flights (batch mode), or archive events and publish delays (streaming mode)."""
    if Mode(config.mode) is Mode.BATCH:
        run_correction(spark, config)
    elif config.bus is None or config.stream is None:
        raise JobSetupError("streaming mode needs a bus and stream options")
    else:
        run_delay_job(spark, config.bus, config.tables, config.stream)
