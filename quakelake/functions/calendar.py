"""Calendar derivations of the local date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakelake import domain


def weekday_name(date: Column) -> Column:
    """Full English weekday name, e.g. 'Friday'."""
    return F.date_format(date, "EEEE")


def season_of(month: Column) -> Column:
    """Season of a month number; Desconocida when the month is NULL."""
    expr = None
    for season in ("Primavera", "Verano", "Otono", "Invierno"):
        months = [m for m, s in domain.SEASON_BY_MONTH.items() if s == season]
        cond = month.isin(months)
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr.otherwise(F.lit(domain.UNKNOWN_SEASON))


def decade_of(year: Column) -> Column:
    """Year floored to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("int")
