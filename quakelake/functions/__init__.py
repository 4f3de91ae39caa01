"""Column expressions: every derivation is a built-in Spark expression, so it
runs inside whole-stage code generation with no Python in the hot path."""

from quakelake.functions.calendar import decade_of, season_of, weekday_name
from quakelake.functions.geo import distance_km, region_of, state_from_reference, zone_of
from quakelake.functions.magnitude import magnitude_class, magnitude_class_id
from quakelake.functions.parsing import (
    hour_of_day,
    latin1_text,
    null_if_missing,
    strict_date,
    strip_trailing_cr,
    to_number,
)
from quakelake.functions.rounding import round_half_up

__all__ = [
    "decade_of", "season_of", "weekday_name", "distance_km", "region_of",
    "state_from_reference", "zone_of", "magnitude_class", "magnitude_class_id",
    "hour_of_day", "latin1_text", "null_if_missing", "strict_date", "strip_trailing_cr",
    "to_number", "round_half_up",
]
