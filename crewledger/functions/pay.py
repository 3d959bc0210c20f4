"""Money and budget arithmetic. Amounts stay decimal, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from crewledger.functions.text import empty_to_null, trim_upper
from crewledger.schemas import COMPENSATION_TYPE, TOTAL_TYPE

# Status labels used in the budget reports.
OVER_BUDGET = "OVER BUDGET"
WITHIN_BUDGET = "WITHIN BUDGET"


def compensation() -> Column:
    """Return ``base_salary * (1 + bonus_pct)`` rounded half-up to cents; null if either is null."""
    return (col("base_salary") * (1 + col("bonus_pct"))).cast(COMPENSATION_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def rounded_mean_sql(amount_sum: str, count: str) -> str:
    """Build SQL for a mean rounded half-up to cents, or null if the count is zero.

    ``round(avg(x), 2)`` rounds twice, first to six decimal places, so it is occasionally off by a
    cent in large groups. Subtracting the remainder first makes the division exact at three places.
    """
    divisor = f"nullif({count}, 0)"
    truncated_mean = f"({amount_sum} - {amount_sum} % ({divisor} * 0.001)) / {divisor}"
    return f"CAST({truncated_mean} AS {COMPENSATION_TYPE.simpleString()})"


def currency_code(currency: Column | str) -> Column:
    """Trim and upper-case a currency code, returning null if it is blank."""
    return empty_to_null(trim_upper(currency))


def budget_status(over_under_budget: Column) -> Column:
    """Return the budget status label. A department without a budget counts as within budget."""
    return when(over_under_budget > 0, OVER_BUDGET).otherwise(WITHIN_BUDGET)


def budget_columns(headcount: Column) -> list[Column]:
    """Return columns for the headcount, its variance from ``head_count_budget`` and the status."""
    variance = headcount - col("head_count_budget")
    return [
        headcount.alias("actual_headcount"),
        variance.alias("over_under_budget"),
        budget_status(variance).alias("budget_status"),
    ]
