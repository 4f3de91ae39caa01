"""Rounding used by the reporting queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this close below a tie (relative to the last kept digit) count as
# the tie, so a mean whose floating-point sum landed just under .xx5 rounds
# the same way whatever order Spark added its terms in.
TIE_TOLERANCE = 1e-7


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves upward, independent of summation order; infinite and NaN values stay."""
    scale = 10.0**digits
    rounded = F.floor(value * scale + 0.5 + TIE_TOLERANCE) / scale
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), value).otherwise(rounded)
