"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), km.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat: Column, lon: Column, lat0: float, lon0: float) -> Column:
    """Great-circle distance in km from (lat, lon) to a fixed point, on a sphere."""
    phi1, phi2 = F.radians(lat), F.radians(F.lit(lat0))
    dphi = phi1 - phi2
    dlmb = F.radians(lon) - F.radians(F.lit(lon0))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # least() skips NULLs: keep a missing coordinate's distance NULL
    return F.when(h.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h))))


def haversine_km_sql(lat: str, lon: str, lat0: float, lon0: float) -> str:
    """The same distance as SQL text, for reference queries."""
    h = (
        f"pow(sin((radians({lat}) - radians({lat0})) / 2), 2) + cos(radians({lat})) * "
        f"cos(radians({lat0})) * pow(sin((radians({lon}) - radians({lon0})) / 2), 2)"
    )
    return f"(CASE WHEN ({h}) IS NULL THEN NULL ELSE 2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt({h}))) END)"
