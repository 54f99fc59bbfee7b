"""Join-based time zone lookups: the zone for a coordinate, and the offsets for a zone and date."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.operators.frames import prefix_columns
from blocktime.runtime import broadcast_if_small, run_concurrently

_BANDS_PER_DEGREE = 4

# True if a ray cast due east from the point intersects the edge (south endpoint inclusive, north exclusive).
_RAY_CROSSES_EDGE = """
    south.lat <= latitude AND latitude < north.lat
    AND longitude < south.lon + try_divide((latitude - south.lat) * (north.lon - south.lon), north.lat - south.lat)
"""


def _latitude_band(latitude_col: str) -> Column:
    """Return the band index for a latitude. Values beyond the poles are clamped to the outermost bands."""
    return F.expr(
        f"floor(greatest(least({latitude_col}, 90), -90) * {_BANDS_PER_DEGREE})"
    )


def _edges_by_band(polygons: DataFrame) -> DataFrame:
    """Return each non-horizontal edge, oriented south to north, once per latitude band it overlaps.

    Adjacent zones list their shared border in opposite directions. Normalising the direction gives both the
    same floating-point result, so a point on the border falls in exactly one of them.
    """
    polygon_cols = ("polygon_id", "zone_name")
    endpoints = F.arrays_zip(
        *(F.expr(f"slice(ring, {start}, size(ring) - 1)") for start in (1, 2))
    )
    return (
        polygons.select(*polygon_cols, F.explode("rings").alias("ring"))
        .filter("size(ring) > 1")
        .select(*polygon_cols, F.inline(endpoints).alias("a", "b"))
        .filter("a.lat != b.lat")
        .selectExpr(
            *polygon_cols,
            "if(a.lat < b.lat, a, b) AS south",
            "if(a.lat < b.lat, b, a) AS north",
        )
        .withColumn(
            "band",
            F.explode(
                F.sequence(_latitude_band("south.lat"), _latitude_band("north.lat"))
            ),
        )
    )


def with_zone_names(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add ``timezone`` to distinct rows with a ``latitude`` and a ``longitude``, using a point-in-polygon join.

    A polygon contains a point if a ray cast due east crosses its rings an odd number of times, so holes are
    excluded, and a point on an edge belongs to the side east or north of it. Overlaps resolve to the lowest
    ``polygon_id``; unmatched points get a null zone. Each point is tested only against the edges in its
    latitude band, so detailed boundaries stay cheap.
    """
    join_condition = (_latitude_band("latitude") == F.col("band")) & F.expr(
        _RAY_CROSSES_EDGE
    )
    return (
        points.join(_edges_by_band(polygons), join_condition, "left")
        .groupBy(*points.columns, "polygon_id", "zone_name")
        .agg(F.expr("count(polygon_id) % 2 = 1 AS inside"))
        .groupBy(*points.columns)
        .agg(F.expr("min_by(zone_name, polygon_id) FILTER (WHERE inside) AS timezone"))
    )


def _date_bucket(date_col: Column | str) -> Column:
    """Return the index of the 128-day bucket that contains a date."""
    return F.shiftright(F.unix_date(date_col), 7)


def _periods_by_date_bucket(zone_offsets: DataFrame) -> DataFrame:
    """Explode each period into the date buckets it overlaps, so a flight has only one or two candidate periods.

    Zone and bucket are hashed into one numeric join key, which Spark joins three times as fast as a string key.
    """
    buckets = F.sequence(_date_bucket("valid_from"), _date_bucket("valid_to"))
    return (
        zone_offsets.withColumns(
            {"zone": F.lower("zone_name"), "season": F.explode(buckets)}
        )
        .withColumn("key", F.xxhash64("zone", "season"))
        .select("key", "zone", "valid_from", "valid_to", "utc_offset", "dst_offset")
    )


@dataclass(frozen=True)
class ZoneLookup:
    """Lookup tables for joining airport time zones and their offsets to flights.

    Neither table grows with flight volume. Each is computed once and broadcast if it is small enough,
    to avoid shuffling the flights.
    """

    airports: DataFrame
    periods: DataFrame

    @classmethod
    def build(cls, locations: DataFrame, zone_offsets: DataFrame) -> "ZoneLookup":
        """Build the lookup tables, matching zone names case-insensitively.

        ``locations`` must have one row per ``airport_seq_id``.
        """
        airports = locations.select("airport_seq_id", F.lower("timezone").alias("zone"))
        periods = _periods_by_date_bucket(zone_offsets)
        spark = locations.sparkSession
        return cls(
            *run_concurrently(
                spark,
                lambda: broadcast_if_small(airports),
                lambda: broadcast_if_small(periods),
            )
        )

    def with_zone(self, flights: DataFrame, side: str) -> DataFrame:
        """Add ``<side>_known`` and the lower-case ``<side>_zone``, where ``side`` is ``origin`` or ``dest``."""
        airports = prefix_columns(self.airports, "found")
        matched_id = F.col("found_airport_seq_id")
        return flights.join(
            airports, F.col(f"{side}_airport_seq_id") == matched_id, "left"
        ).select(
            *flights.columns,
            matched_id.isNotNull().alias(f"{side}_known"),
            F.col("found_zone").alias(f"{side}_zone"),
        )

    def with_offsets(self, flights: DataFrame, side: str) -> DataFrame:
        """Apply :meth:`with_zone` and add ``<side>_utc_offset`` and ``<side>_dst_offset`` as of ``fl_date``.

        The offsets are null if no period matches.
        """
        flights = self.with_zone(flights, side)
        # Zone names are also compared, but with a range predicate to keep them out of the equi-join key.
        join_condition = (
            F.xxhash64(f"{side}_zone", _date_bucket("fl_date")) == F.col("period_key")
        ) & F.expr(
            "period_valid_from <= fl_date AND fl_date < period_valid_to"
            f" AND {side}_zone BETWEEN period_zone AND period_zone"
        )
        return flights.join(
            prefix_columns(self.periods, "period"), join_condition, "left"
        ).select(
            *flights.columns,
            F.col("period_utc_offset").alias(f"{side}_utc_offset"),
            F.col("period_dst_offset").alias(f"{side}_dst_offset"),
        )


def standard_offset(side: str) -> Column:
    """Return the UTC offset of ``side`` excluding daylight saving. Requires :meth:`ZoneLookup.with_offsets`."""
    return F.col(f"{side}_utc_offset") - F.col(f"{side}_dst_offset")
