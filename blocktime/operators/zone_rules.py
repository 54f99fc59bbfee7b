"""Build the zone offset table from the IANA time zone database."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo, available_timezones

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktime.schemas import ZONE_OFFSET


def zone_offset_periods(
    zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the constant-offset periods in ``[start_date, end_date)`` for each ``zone_name`` in ``zones``.

    Names are matched case-insensitively and returned in lower case; unknown zones are dropped. Spark does not
    expose the daylight saving part of an offset, so each zone's offsets at midnight are looked up in ``zoneinfo``.
    """

    @F.pandas_udf("utc_offset int, dst_offset int")
    def get_midnight_offsets(zone_names: pd.Series, dates: pd.Series) -> pd.DataFrame:
        canonical_names = {name.lower(): name for name in available_timezones()}

        def lookup_offsets(name: str, day: date) -> tuple[float | None, float | None]:
            if name not in canonical_names:
                return None, None
            midnight = datetime.combine(day, time(), ZoneInfo(canonical_names[name]))
            return midnight.utcoffset().total_seconds(), midnight.dst().total_seconds()

        return pd.DataFrame(
            map(lookup_offsets, zone_names, dates), columns=["utc_offset", "dst_offset"]
        ).astype("Int32")

    zone_window = Window.partitionBy("zone_name").orderBy("valid_from")
    return (
        zones.select(F.lower("zone_name").alias("zone_name"))
        .distinct()
        .withColumn(
            "valid_from",
            F.explode(F.sequence(F.lit(start_date), F.date_sub(F.lit(end_date), 1))),
        )
        .withColumn("offsets", get_midnight_offsets("zone_name", "valid_from"))
        .withColumn(
            "changed", ~F.col("offsets").eqNullSafe(F.lag("offsets").over(zone_window))
        )
        .where(F.col("changed"))
        .select(
            "*",
            "offsets.*",
            F.coalesce(F.lead("valid_from").over(zone_window), F.lit(end_date)).alias(
                "valid_to"
            ),
        )
        .where(F.col("utc_offset").isNotNull())
        .select(*ZONE_OFFSET)
    )
