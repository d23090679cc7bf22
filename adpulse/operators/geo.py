"""Locating events: coordinates, the country bounding box, grid cells and
the business areas cached per cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geohash import with_geohash
from adpulse.functions.numbers import lenient_double
from adpulse.functions.text import non_blank

# Longitude and latitude bounds, inclusive, of located events.
BOUNDING_BOX = {"min_long": 73.0, "max_long": 135.0, "min_lat": 3.0, "max_lat": 54.0}
CELL_PRECISION = 6


def with_coordinates(events: DataFrame) -> DataFrame:
    """Adds ``longitude`` and ``latitude`` parsed leniently (invalid -> 0)."""
    return events.withColumns({
        "longitude": lenient_double(F.col("long")),
        "latitude": lenient_double(F.col("lat")),
    })


def in_box(box: dict = BOUNDING_BOX):
    """True for rows whose parsed coordinates lie inside ``box`` (bounds included)."""
    lon, lat = F.col("longitude"), F.col("latitude")
    return (lon >= box["min_long"]) & (lon <= box["max_long"]) & \
        (lat >= box["min_lat"]) & (lat <= box["max_lat"])


def filter_bounding_box(events: DataFrame, box: dict = BOUNDING_BOX) -> DataFrame:
    """Events whose parsed coordinates lie inside ``box``."""
    return with_coordinates(events).where(in_box(box))


def with_cell(events: DataFrame, precision: int = CELL_PRECISION, where=None) -> DataFrame:
    """Adds ``geohash``, the event's grid cell (needs the coordinates)."""
    return with_geohash(events, "latitude", "longitude", "geohash", precision, where)


def located_events(events: DataFrame) -> DataFrame:
    """Events inside the box with ``longitude``, ``latitude`` and cell."""
    return with_cell(filter_bounding_box(events))


def cache_area_lists(cache: DataFrame) -> DataFrame:
    """``(geohash, names)``: each cache entry's comma-separated names without
    empty or white-space pieces, other pieces verbatim, repeats kept."""
    return cache.select(
        "geohash",
        F.filter(F.split(F.col("areas"), ",", -1), lambda p: non_blank(p)).alias("names"),
    )
