"""DuckDB expressions for parsing strings, used to build the jobs' SQL statements."""

from string import ascii_lowercase, ascii_uppercase

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS {sql_type}), NULL)"


def parse_timestamp(text: str) -> str:
    """Build SQL that parses a date or timestamp string as a timestamp, or null if invalid."""
    timestamp = _cast_if_matches(text, TIMESTAMP_PATTERN, "TIMESTAMP")
    return f"CASE WHEN trim({text}, ' ') >= '0001' THEN {timestamp} END"


def parse_date(text: str) -> str:
    """Build SQL that parses a date or timestamp string as a date, or null if invalid."""
    return f"CAST({parse_timestamp(text)} AS DATE)"


def parse_integer(text: str) -> str:
    """Build SQL that parses an integer, or null if invalid."""
    return _cast_if_matches(text, "-?[0-9]{1,18}", "BIGINT")


def number_of(text: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that parses a plain decimal number as ``sql_type``, or null if invalid."""
    return _cast_if_matches(text, "-?[0-9]+([.][0-9]+)?", sql_type)


def trim_lower(text: str) -> str:
    """Build SQL that trims spaces and lower-cases ASCII letters."""
    return f"translate(trim({text}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def trim_upper(text: str) -> str:
    """Build SQL that trims spaces and upper-cases ASCII letters."""
    return f"translate(trim({text}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
