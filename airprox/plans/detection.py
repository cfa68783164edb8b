"""Encounter detection from reports and airports.

reports -> complete reports -> trail points -> one point per aircraft and
second -> clean positions -> pairing by second -> under 1 km -> no airport match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airprox.config import DEFAULT, Thresholds
from airprox.operators.positions import positions as clean_positions_of
from airprox.operators.proximity import (
    DETAILS,
    away_from_airports,
    candidate_pairs,
    close_pairs,
    encounter_columns,
    with_event_date,
)


def close_pairs_of(
    reports: DataFrame,
    limits: Thresholds = DEFAULT,
    zero_is_null: bool = True,
    per_file: bool = True,
    details: tuple[str, ...] = DETAILS,
) -> DataFrame:
    """Close pairs (under the distance limit) before the airport test.

    Of the fields in ``DETAILS``, only those in ``details`` travel with the
    positions and are returned."""
    pos = clean_positions_of(reports, zero_is_null=zero_is_null, per_file=per_file, min_alt_ft=limits.min_alt_ft)
    pos = pos.drop(*(c for c in DETAILS if c not in details))
    cands = candidate_pairs(pos, box_deg=limits.box_deg, max_alt_diff_ft=limits.max_alt_diff_ft, per_file=per_file)
    return close_pairs(cands, max_distance_km=limits.max_distance_km)


def detect_from_positions(
    positions: DataFrame,
    airports: DataFrame,
    limits: Thresholds = DEFAULT,
    per_file: bool = True,
) -> DataFrame:
    """Encounters from clean positions already partitioned by second."""
    cands = candidate_pairs(positions, box_deg=limits.box_deg, max_alt_diff_ft=limits.max_alt_diff_ft, per_file=per_file)
    close = close_pairs(cands, max_distance_km=limits.max_distance_km)
    kept = away_from_airports(
        close, airports, box_deg=limits.airport_box_deg, max_height_ft=limits.airport_max_height_ft
    )
    return with_event_date(kept).select(*encounter_columns(per_file))


def detect_encounters(
    reports: DataFrame,
    airports: DataFrame,
    limits: Thresholds = DEFAULT,
    zero_is_null: bool = True,
    per_file: bool = True,
    details: tuple[str, ...] = DETAILS,
) -> DataFrame:
    """Encounters: close pairs with no airport explaining them, plus event_date.

    ``reports`` needs snapshot_ts, report_idx and the renamed report fields
    (see :func:`airprox.sources.tables.reports_from_feed`). ``per_file``
    keeps dedup and pairing inside one minute file, as the stored results
    always have; ``False`` works across files and drops snapshot_ts.
    ``zero_is_null=False`` treats trail values of exactly zero as real.
    ``details`` names the fields wanted besides addresses and places: what is
    left out need not be shuffled with every position.
    """
    close = close_pairs_of(reports, limits, zero_is_null, per_file, details)
    kept = away_from_airports(
        close, airports, box_deg=limits.airport_box_deg, max_height_ft=limits.airport_max_height_ft
    )
    found = with_event_date(kept)
    return found.select(*[c for c in encounter_columns(per_file) if c in found.columns])
