"""Detection thresholds.

Every operator takes its thresholds as keyword arguments; the defaults below
are the values the encounter detection has always used.
"""

from __future__ import annotations

from dataclasses import dataclass

# Mean Earth radius used by the haversine distance, in kilometres.
EARTH_RADIUS_KM = 6372.8


@dataclass(frozen=True)
class Thresholds:
    """Limits that decide whether two positions form an encounter."""

    # Positions at or below this altitude (feet) are ignored.
    min_alt_ft: int = 500
    # Half-width of the lat/lon box around side a, in degrees (inclusive).
    box_deg: float = 0.01
    # Vertical separation must be strictly below this (feet).
    max_alt_diff_ft: int = 1000
    # Horizontal separation must be strictly below this (kilometres).
    max_distance_km: float = 1.0
    # Half-width of the box around an airport, in degrees (inclusive).
    airport_box_deg: float = 0.1
    # Side a at most this many feet above the field counts as near the airport.
    airport_max_height_ft: float = 2000.0


DEFAULT = Thresholds()

# Pair summaries shown on the map are capped at this many rows.
AREA_LIMIT = 10_000
# Side a above this altitude (feet, strict) is a high-altitude encounter.
HIGH_ALT_FT = 18_000
