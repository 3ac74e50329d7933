"""Local metric projection around the city centre.

An equirectangular projection: metres east are degrees of longitude times
111,320 m scaled by the cosine of the reference latitude, metres north are
degrees of latitude times 110,540 m.  Distances are Euclidean in metres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reference point of the projection (degrees) and metres per degree.
LAT0 = 19.36
LON0 = -99.13
METRES_PER_DEG_LON = 111320.0
METRES_PER_DEG_LAT = 110540.0


def cos_lat(lat0: float = LAT0) -> float:
    return math.cos(math.radians(lat0))


def to_x(lon: Column, lon0: float = LON0, lat0: float = LAT0) -> Column:
    return (lon - F.lit(lon0)) * F.lit(METRES_PER_DEG_LON) * F.lit(cos_lat(lat0))


def to_y(lat: Column, lat0: float = LAT0) -> Column:
    return (lat - F.lit(lat0)) * F.lit(METRES_PER_DEG_LAT)


def to_lat(y: Column, lat0: float = LAT0) -> Column:
    return F.lit(lat0) + y / F.lit(METRES_PER_DEG_LAT)


def to_lon(x: Column, lon0: float = LON0, lat0: float = LAT0) -> Column:
    return F.lit(lon0) + x / (F.lit(METRES_PER_DEG_LON) * F.lit(cos_lat(lat0)))


def project_to_metres(df, lat: str = "latitud", lon: str = "longitud",
                      lat0: float = LAT0, lon0: float = LON0, x: str = "x", y: str = "y"):
    """Add local metre coordinates ``x``, ``y`` for the degree columns."""
    return (df.withColumn(x, to_x(F.col(lon), lon0, lat0))
              .withColumn(y, to_y(F.col(lat), lat0)))


def unproject(df, x: str = "x", y: str = "y", lat0: float = LAT0, lon0: float = LON0,
              lat: str = "lat", lon: str = "lon"):
    """Add degree coordinates ``lat``, ``lon`` for local metres, the inverse."""
    return (df.withColumn(lat, to_lat(F.col(y), lat0))
              .withColumn(lon, to_lon(F.col(x), lon0, lat0)))


def sq_dist(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx = ax - bx
    dy = ay - by
    return dx * dx + dy * dy
