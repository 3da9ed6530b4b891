"""Ride measures as native column expressions (no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius used for stored ride distances, in metres (the value the loaded distances
# were computed with).
EARTH_RADIUS_METERS = 6378168.0
# Mean Earth radius used by the exploration measures, in kilometres.
MEAN_EARTH_RADIUS_KM = 6371.0088

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine(
    lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column,
    radius: float = EARTH_RADIUS_METERS,
) -> Column:
    """Great-circle distance between two points given in degrees; NULL if any is NULL.

    Rounding can put ``h`` slightly outside 0 to 1. Both bounds are applied without a second
    reference to it: ``abs`` turns a value just below 0 into one just above, and ``asin`` of a
    value above 1 is NaN, which ``nanvl`` replaces by ``asin(1)``. A NULL stays NULL, which
    ``least`` and ``greatest`` would replace by a bound.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    central = F.nanvl(F.asin(F.sqrt(F.abs(h))), F.lit(math.pi / 2))
    return F.lit(2.0 * radius) * central


def ride_distance_meters(prefix: str = "") -> Column:
    """Stored-distance formula over ``start_lat, start_lng, end_lat, end_lng``."""
    return haversine(
        f"{prefix}start_lat", f"{prefix}start_lng", f"{prefix}end_lat", f"{prefix}end_lng",
        EARTH_RADIUS_METERS,
    )


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """End minus start in fractional hours; negative when the end comes first."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(MICROS_PER_HOUR)


def clock_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes of the clock part of a duration: whole seconds (rounded down) modulo a day.

    A 25-hour ride gives 60; a ride ending 30.5 s before it starts gives 1439.4833.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    seconds = F.floor(micros / F.lit(1_000_000)).cast("long")
    return F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / F.lit(60.0)


def round_half_away(c: str | Column) -> Column:
    """Whole number, halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), 0)
