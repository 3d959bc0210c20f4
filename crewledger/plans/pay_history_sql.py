"""DuckDB SQL for the salary history reports."""

from crewledger.functions.pay_sql import COMPENSATION
from crewledger.plans.enrichment_sql import DATED_SALARIES

SALARY_PERIODS = f"""
SELECT employee_id, effective_date AS valid_from, lead(effective_date) OVER by_day AS valid_to,
       salary_id, base_salary, bonus_pct, lag(base_salary) OVER by_day AS previous_base_salary
FROM (
    SELECT * FROM ({DATED_SALARIES}) WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, effective_date ORDER BY salary_id DESC) = 1)
WINDOW by_day AS (PARTITION BY employee_id ORDER BY effective_date)
"""

RAISE_SUMMARY = f"""
SELECT CAST(year(valid_from) AS INTEGER) AS effective_year, count(*) AS step_count,
       count(*) FILTER (change > 0) AS raises, count(*) FILTER (change < 0) AS cuts,
       avg(change) AS avg_change_pct, median(change) AS median_change_pct
FROM (
    SELECT valid_from, 100 * CAST(base_salary - previous_base_salary AS DOUBLE)
                           / CAST(previous_base_salary AS DOUBLE) AS change
    FROM ({SALARY_PERIODS}) WHERE base_salary > 0 AND previous_base_salary > 0)
GROUP BY ALL
"""

PAY_AT_MONTH_ENDS = f"""
SELECT month_end, employee_id, base_salary, {COMPENSATION} AS pay
FROM (SELECT last_day(DATE '2021-01-01' + to_months(n)) AS month_end FROM range(36) months(n))
JOIN ({SALARY_PERIODS}) ON valid_from <= month_end AND (valid_to IS NULL OR month_end < valid_to)
"""

MONTHLY_PAYROLL = f"""
SELECT month_end, department_id, count(*) AS employee_count, sum(pay) AS total_payroll
FROM employees JOIN ({PAY_AT_MONTH_ENDS}) USING (employee_id) GROUP BY ALL
"""
