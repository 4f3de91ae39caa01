"""Location derivations: state from the reference text, region, zone, distance."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakelake import domain

# A trailing ", CODE" of two to four capitals (A-Z or Ñ).  (?U) makes \s
# Unicode-aware so a no-break space counts as whitespace, and the trailing
# \s* absorbs any whitespace the location text ends with.
STATE_CODE_PATTERN = r"(?U),\s*([A-ZÑ]{2,4})\s*$"


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(mapping.items())])


def state_code(reference: Column) -> Column:
    """The trailing state code of a reference, or '' when there is none."""
    return F.regexp_extract(reference, STATE_CODE_PATTERN, 1)


def state_from_reference(reference: Column) -> Column:
    """State name for the trailing code of a reference; DESCONOCIDO otherwise.

    Matching is case-sensitive: 'oax' or 'GRO.' give DESCONOCIDO.
    """
    return F.coalesce(
        F.try_element_at(_literal_map(domain.STATE_BY_CODE), state_code(reference)),
        F.lit(domain.UNKNOWN_STATE),
    )


def region_of(state: Column) -> Column:
    """Seismic region of a state name; Desconocida for anything else."""
    return F.coalesce(F.try_element_at(_literal_map(domain.REGION_BY_STATE), state), F.lit(domain.UNKNOWN_REGION))


def zone_of(region: Column) -> Column:
    """Geographic zone of a seismic region; Desconocida for anything else."""
    return F.coalesce(F.try_element_at(_literal_map(domain.ZONE_BY_REGION), region), F.lit(domain.UNKNOWN_ZONE))


def great_circle_km(lat: Column, lon: Column, lat0: Column, lon0: Column, radius_km: float = domain.EARTH_RADIUS_KM) -> Column:
    """Great-circle (haversine) distance between two points given in degrees."""
    dphi = F.radians(lat - lat0)
    dlmb = F.radians(lon - lon0)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat0)) * F.cos(F.radians(lat)) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def distance_km(
    lat: Column,
    lon: Column,
    lat0: float = domain.ORIGIN_LAT,
    lon0: float = domain.ORIGIN_LON,
    radius_km: float = domain.EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance to (lat0, lon0), two decimals, ties to even."""
    return F.rint(great_circle_km(lat, lon, F.lit(lat0), F.lit(lon0), radius_km) * 100.0) / 100.0


def unmapped_suffix(reference: Column) -> Column:
    """Text after the last comma, Unicode whitespace trimmed; NULL without a comma."""
    tail = F.regexp_extract(reference, r"(?s),([^,]*)$", 1)
    trimmed = F.regexp_replace(tail, r"(?U)^\s+|\s+$", "")
    return F.when(reference.contains(","), trimmed)
