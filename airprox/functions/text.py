"""Text expressions for lookups and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title(callsign: Column, reg: Column) -> Column:
    """Marker title: the callsign, or the registration when it is null or empty."""
    return F.coalesce(F.nullif(callsign, F.lit("")), reg)


def equals_ignore_case(value: Column, term: str) -> Column:
    """Whole-value equality ignoring case; a null value never matches."""
    return F.lower(value) == F.lower(F.lit(term))


def folded(value: Column) -> Column:
    """Value trimmed of surrounding spaces and upper-cased, for loose matching."""
    return F.upper(F.trim(value))


def route_ident(place: Column) -> Column:
    """Airport code of a free-text place ``IDENT Name, Country``.

    The text before the first space, trimmed and upper-cased; null when the
    place is null or blank.
    """
    ident = F.upper(F.trim(F.substring_index(place, " ", 1)))
    return F.when(F.trim(place) != "", F.nullif(ident, F.lit("")))


def profile_link(prefix: str, icao: Column) -> Column:
    """Link to an aircraft profile page: the prefix followed by the address."""
    return F.concat(F.lit(prefix), icao)
