"""Lenient parsing of raw catalog text: bad values become NULL, never errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakelake import domain

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent; or an infinity spelled inf/infinity.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?$|^(?i)[+-]?inf(inity)?$"
# A date written year-month-day with a four-digit year.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A time of day written H:M:S, one or two digits each and none out of range, nothing after.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]$"


def latin1_text(raw: Column) -> Column:
    """Decode Latin-1 bytes into a string."""
    return F.decode(raw, domain.FILE_ENCODING)


def strip_trailing_cr(text: Column) -> Column:
    """Drop the CR that ends every line of a CRLF file."""
    return F.when(text.contains("\r"), F.regexp_replace(text, "\r$", "")).otherwise(text)


def null_if_missing(field: Column) -> Column:
    """NULL for an empty field or a missing-value token; other text verbatim."""
    return F.when(~field.isin(["", *domain.NULL_TOKENS]), field)


def to_number(text: Column) -> Column:
    """Double from a plain decimal number, else NULL.

    Suffixed text such as '4.5d' and the NaN spellings are rejected, so NaN
    never enters a comparison.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def strict_date(text: Column) -> Column:
    """Date from year-month-day text; impossible dates and other layouts are NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def hour_of_day(text: Column) -> Column:
    """Hour from an H:M:S time (hour 0-23, minute and second 0-59), else -1."""
    return F.when(text.rlike(TIME_PATTERN), F.substring_index(text, ":", 1).cast("int")).otherwise(-1)
