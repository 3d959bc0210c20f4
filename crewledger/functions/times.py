"""Date and time arithmetic that does not depend on the session time zone.

Source feeds store timestamps without a time zone (NTZ), and their values are in UTC.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
)

DAYS_PER_YEAR = 365.25


def timestamp_ntz_literal(value: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal for comparison with NTZ columns."""
    return lit(str(value)).cast("timestamp_ntz")


def ntz_to_utc_instant(timestamp: Column) -> Column:
    """Convert an NTZ timestamp to an instant, interpreting it as UTC."""
    return timestamp_seconds(
        (timestamp - timestamp_ntz_literal("1970-01-01")).cast("decimal(18,6)")
    )


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to an NTZ timestamp in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal("1970-01-01")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from one NTZ timestamp to a later one."""
    return (end - start).cast("bigint")


def tenure_years(hire_date: Column, as_of: date) -> Column:
    """Return years of service at ``as_of``, to one decimal place; negative if hired later."""
    return F.round(datediff(lit(as_of), hire_date) / DAYS_PER_YEAR, 1)
