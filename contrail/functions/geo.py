"""Great-circle distance and block time, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """2·R·atan2(√a, √(1−a)) with a = sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2), a clamped to 1."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.least(a, F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Binary-float rounding with halves to even: rint(x·10ⁿ)/10ⁿ."""
    if digits == 0:
        return F.rint(x)
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale


def block_minutes(km: Column) -> Column:
    """Scheduled block time: max(45, round-half-even(30 + km/780·60)) minutes."""
    # greatest() skips nulls, so an unknown distance stays null explicitly.
    return F.when(km.isNotNull(), F.greatest(F.lit(45), F.rint(30 + km / 780.0 * 60).cast("bigint")))
