"""Point text such as ``POINT (-93.6 41.6)`` to longitude and latitude doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POINT_PATTERN = rf"^\s*POINT *\(({_NUMBER}) +({_NUMBER})\)\s*$"


def parse_point(text: Column) -> Column:
    """``struct(longitude, latitude)``; both NULL for NULL or malformed text."""
    ok = text.rlike(POINT_PATTERN)
    lon = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 2).try_cast("double"))
    return F.struct(lon.alias("longitude"), lat.alias("latitude"))


def boxes_containing(lon: Column, lat: Column, boxes) -> Column:
    """Array of the names of the boxes ``(name, min_lon, max_lon, min_lat, max_lat)`` holding a point.

    Bounds are inclusive.  The boxes are a caller's short parameter list, so
    the test is an expression per box instead of a join.
    """
    names = [
        F.when(lon.between(a, b) & lat.between(c, d), F.lit(name)) for name, a, b, c, d in boxes
    ]
    return F.array_compact(F.array(*names))
