"""Geometry as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airprox.config import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The differences are taken in degrees and then converted, and the argument
    of ``asin`` is clamped to 1 so rounding can never produce NaN. A null
    coordinate gives a null distance.
    """
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_dlon), 2)
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(clamped))


def finite(value: Column) -> Column:
    """Whether a number is neither NaN nor infinite; null for null."""
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def grid_cell(coord: Column, cell_deg: float) -> Column:
    """Index of the grid cell of width ``cell_deg`` holding ``coord``."""
    return F.floor(coord / F.lit(cell_deg))


def band_cell_width(box_deg: float) -> float:
    """Grid cell width for a band join of half-width ``box_deg``.

    One percent wider than the band, so floating-point error can never put
    two matching points two cells apart.
    """
    return box_deg * 1.01
