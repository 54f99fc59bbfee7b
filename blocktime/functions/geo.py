"""Distances between coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Compute the haversine distance in miles, which remains accurate for nearby airports."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    half_chord_sq = haversine(lat2 - lat1) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * haversine(lon2 - lon1)
    clamped = (
        F.when(half_chord_sq > 1, 1.0)
        .when(half_chord_sq < 0, 0.0)
        .otherwise(half_chord_sq)
    )
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamped))
