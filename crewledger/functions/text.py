"""Strict parsers for date and number strings that return null instead of raising.

Spark's casts are too lenient (``2024-1`` is a date, ``1e3`` a number) and, under ANSI mode, raise
on malformed input. These parsers accept only the expected format, ignoring leading and trailing
spaces, and return null for anything else.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, translate, trim, when
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, TimestampNTZType

from crewledger.functions.times import ntz_to_utc_instant

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def _cast_if_matches(text: Column | str, pattern: str, kind: DataType) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A *+{pattern} *+\z"), text.try_cast(kind))


def read_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a date."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, DateType())


def read_bare_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date, rejecting values with a time component."""
    return _cast_if_matches(text, _DATE_PATTERN, DateType())


def read_time(text: Column | str) -> Column:
    """Parse a date with an optional time as a UTC instant, regardless of the session time zone."""
    return ntz_to_utc_instant(
        _cast_if_matches(text, _TIMESTAMP_PATTERN, TimestampNTZType())
    )


def read_integer(text: Column | str) -> Column:
    """Parse an integer of up to 18 digits with an optional minus sign."""
    return _cast_if_matches(text, _INTEGER_PATTERN, LongType())


def read_number(text: Column | str, kind: DataType = DoubleType()) -> Column:
    """Parse a plain decimal number. Decimal types round half-up and return null on overflow."""
    return _cast_if_matches(text, _NUMBER_PATTERN, kind)


def trim_lower(text: Column | str) -> Column:
    """Trim spaces and lower-case ASCII letters, leaving other letters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def trim_upper(text: Column | str) -> Column:
    """Trim spaces and upper-case ASCII letters, leaving other letters unchanged."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
