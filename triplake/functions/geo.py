"""Distances between stations."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def distance_km(start: str, end: str) -> Column:
    """Return the great-circle distance between two `lat`/`lon` structs; null if either is null."""
    haversine = f"""
        pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + cos(radians({start}.lat)) * cos(radians({end}.lat))
          * pow(sin(radians({end}.lon - {start}.lon) / 2), 2)"""
    return expr(
        f"2 * {EARTH_RADIUS_KM} * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"
    )
