"""Spherical geometry as column expressions.

Points are degrees of latitude and longitude on a sphere of radius 6371 km.
For grid indexing each point is also placed on the unit sphere as (x, y, z):
the straight-line (chord) distance between two unit vectors grows with the
great-circle distance, so "within eps metres" is the same as "chord at most
2 sin(eps / 2R)". Cubes in (x, y, z) need no special case at the poles or the
antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def eps_radians(eps_m: float) -> float:
    return eps_m / 1000.0 / 6371.0


def chord_for(eps_m: Column | float) -> Column:
    """Unit-sphere chord length equivalent to a great-circle distance in metres."""
    eps = eps_m if isinstance(eps_m, Column) else F.lit(float(eps_m))
    return F.lit(2.0) * F.sin(eps / F.lit(EARTH_RADIUS_M) / F.lit(2.0))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def haversine_m_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance in plain Python, for small checks."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi, dlam = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlam / 2) ** 2
    return 2.0 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def marker_radius(count: Column, base: float = 6.0, cap: float = 25.0) -> Column:
    """Map marker size: min(base + 4 ln(1 + count), cap)."""
    return F.least(F.lit(base) + F.lit(4.0) * F.log1p(count.cast("double")), F.lit(cap))
