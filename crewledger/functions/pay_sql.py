"""DuckDB expressions for money and budgets, used to build the jobs' SQL statements."""

from crewledger.functions.text_sql import number_of, trim_upper

COMPENSATION = """
    CAST(round(CAST(base_salary AS DECIMAL(30,2)) * (1 + bonus_pct), 2) AS DECIMAL(22,2))"""
CURRENCY_CODE = f"nullif({trim_upper('currency')}, '')"
AMOUNTS_AS_DECIMALS = f"""
    {number_of("base_salary", "DECIMAL(18,2)")} AS base_salary,
    {number_of("bonus_pct", "DECIMAL(4,2)")} AS bonus_pct"""

# Mean of the ``pay`` column, rounded half-up to whole cents.
MEAN_PAY = """CAST(CAST(
    sign(sum(pay)) * ((CAST(abs(sum(pay)) * 200 AS HUGEINT) + count(pay)) // (2 * count(pay)))
    AS DECIMAL(22,0)) * 0.01 AS DECIMAL(22,2))"""

# Must come after ``actual_headcount`` in the select list.
BUDGET_VARIANCE_COLUMNS = """
    actual_headcount - head_count_budget AS over_under_budget,
    if(over_under_budget > 0, 'OVER BUDGET', 'WITHIN BUDGET') AS budget_status"""
