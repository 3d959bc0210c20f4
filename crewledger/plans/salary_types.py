"""Parse the string dates and amounts in salary records into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from crewledger.functions.text import read_date, read_number, read_time
from crewledger.schemas import AMOUNT_TYPE, ARRIVAL_ORDER, FRACTION_TYPE

PAY_TERMS = ("base_salary", "bonus_pct", "effective_date")


def dated(salaries: DataFrame) -> DataFrame:
    """Parse ``effective_date`` as a date. Unparseable values become null."""
    return salaries.withColumn("effective_date", read_date("effective_date"))


def filter_parseable_dates(salaries: DataFrame) -> DataFrame:
    """Parse ``effective_date`` like ``dated``, and drop rows where the result is null.

    Predicate pushdown would copy the parsing expression into every filter on the date. Wrapping
    it in a generator (``explode``) makes Spark evaluate it only once.
    """
    parsed_date = explode(array(read_date("effective_date")))
    return salaries.withColumn("effective_date", parsed_date).filter(
        col("effective_date").isNotNull()
    )


def parse_salary_fields(updates: DataFrame) -> DataFrame:
    """Parse the amounts as numbers and the date as a timestamp. Unparseable values become null."""
    parsers = {
        "base_salary": read_number,
        "bonus_pct": read_number,
        "effective_date": read_time,
    }
    return updates.withColumns({name: parse(name) for name, parse in parsers.items()})


def cast_amounts_to_decimal(updates: DataFrame) -> DataFrame:
    """Cast the amounts to the salary table's decimal types. Unparseable values become null."""
    dtypes = {"base_salary": AMOUNT_TYPE, "bonus_pct": FRACTION_TYPE}
    return updates.withColumns(
        {name: read_number(name, dtype) for name, dtype in dtypes.items()}
    )


def extract_pay_terms(updates: DataFrame) -> DataFrame:
    """Select arrival order and pay terms, with decimal amounts, for updates with an employee ID."""
    keyed_df = updates.filter(col("employee_id").isNotNull())
    return cast_amounts_to_decimal(
        keyed_df.select("employee_id", *ARRIVAL_ORDER, *PAY_TERMS)
    )
