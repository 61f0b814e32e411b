"""WGS84 degrees to EPSG:3035 metres as Spark column arithmetic.

EPSG:3035 is the ellipsoidal Lambert azimuthal equal-area projection on
the GRS80 ellipsoid, centred at 52 N, 10 E, with a false easting of
4,321,000 m and a false northing of 3,210,000 m (formulas from Snyder,
Map Projections: A Working Manual, USGS Professional Paper 1395, 1987).
WGS84 and ETRS89 are treated as one datum. Everything is a built-in
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# GRS80 ellipsoid and the EPSG:3035 projection parameters.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101
ORIGIN_LATITUDE = 52.0
ORIGIN_LONGITUDE = 10.0
FALSE_EASTING = 4321000.0
FALSE_NORTHING = 3210000.0

_F = 1.0 / INVERSE_FLATTENING
_E2 = 2 * _F - _F * _F
_E = math.sqrt(_E2)


def _q(sin_phi: float) -> float:
    return (1 - _E2) * (sin_phi / (1 - _E2 * sin_phi ** 2)
                        - math.log((1 - _E * sin_phi) / (1 + _E * sin_phi)) / (2 * _E))


_QP = _q(1.0)
_RQ = SEMI_MAJOR_AXIS * math.sqrt(_QP / 2)
_PHI0 = math.radians(ORIGIN_LATITUDE)
_BETA0 = math.asin(_q(math.sin(_PHI0)) / _QP)
_D = SEMI_MAJOR_AXIS * math.cos(_PHI0) / (math.sqrt(1 - _E2 * math.sin(_PHI0) ** 2) * _RQ * math.cos(_BETA0))
_SIN_B0 = math.sin(_BETA0)
_COS_B0 = math.cos(_BETA0)


def project_laea(lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """(x, y) in EPSG:3035 metres for WGS84 (longitude, latitude) in degrees.

    NULL input gives NULL output. Values are used as given; the antipode,
    where the projection is undefined, gives NULL instead of an error.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    sin_phi = F.sin(F.radians(lat))
    q = F.lit(1 - _E2) * (sin_phi / (F.lit(1.0) - F.lit(_E2) * sin_phi * sin_phi)
                          - F.ln((F.lit(1.0) - F.lit(_E) * sin_phi) / (F.lit(1.0) + F.lit(_E) * sin_phi))
                          / F.lit(2 * _E))
    beta = F.asin(F.least(F.greatest(q / F.lit(_QP), F.lit(-1.0)), F.lit(1.0)))
    dlam = F.radians(lon - F.lit(ORIGIN_LONGITUDE))
    cos_beta = F.cos(beta)
    denom = F.lit(1.0) + F.lit(_SIN_B0) * F.sin(beta) + F.lit(_COS_B0) * cos_beta * F.cos(dlam)
    b = F.lit(_RQ) * F.sqrt(F.try_divide(F.lit(2.0), denom))
    x = F.lit(FALSE_EASTING) + b * F.lit(_D) * cos_beta * F.sin(dlam)
    y = F.lit(FALSE_NORTHING) + (b / F.lit(_D)) * (F.lit(_COS_B0) * F.sin(beta)
                                                  - F.lit(_SIN_B0) * cos_beta * F.cos(dlam))
    known = lon.isNotNull() & lat.isNotNull()
    return F.when(known, x), F.when(known, y)


def with_projected(df, lon: str = "longitude", lat: str = "latitude", x: str = "x", y: str = "y"):
    """Add EPSG:3035 ``x`` and ``y`` columns to a table of WGS84 positions."""
    px, py = project_laea(lon, lat)
    return df.withColumns({x: px, y: py})


def with_points(df, lon: str = "longitude", lat: str = "latitude", name: str = "point"):
    """Add a WGS84 point column ``struct(x = longitude, y = latitude)``; NULL when either is NULL."""
    lon_c, lat_c = F.col(lon), F.col(lat)
    point = F.struct(lon_c.alias("x"), lat_c.alias("y"))
    return df.withColumn(name, F.when(lon_c.isNotNull() & lat_c.isNotNull(), point))
