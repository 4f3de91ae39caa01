"""Magnitude classes (half-open bands) and their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakelake import domain


def _banded(magnitude: Column, pick, default) -> Column:
    expr = None
    for band in domain.MAGNITUDE_CLASSES:
        _, lo, hi, _, _ = band
        cond = (magnitude >= lo) & (magnitude < hi)
        expr = F.when(cond, pick(band)) if expr is None else expr.when(cond, pick(band))
    return expr.otherwise(default)


def magnitude_class(magnitude: Column) -> Column:
    """Class name of a magnitude; 'Sin magnitud' when NULL, below 0 or from 10 up."""
    return _banded(magnitude, lambda b: F.lit(b[3]), F.lit(domain.NO_MAGNITUDE_CLASS))


def magnitude_class_id(magnitude: Column) -> Column:
    """Class id of a magnitude; NULL when it is in no band."""
    return _banded(magnitude, lambda b: F.lit(b[0]), F.lit(None).cast("int"))
