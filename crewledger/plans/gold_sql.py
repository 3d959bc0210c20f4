"""DuckDB SQL for the gold views, over all employees or only those passing bronze validation."""

from crewledger.functions.pay_sql import BUDGET_VARIANCE_COLUMNS, MEAN_PAY
from crewledger.plans.bronze_sql import IS_VALID_EMPLOYMENT_TYPE
from crewledger.plans.enrichment_sql import EMPLOYEES_WITH_PAY


def _build_payroll_query(source_query: str) -> str:
    return f"""
    SELECT department_name, location, count(*) AS employee_count, sum(pay) AS total_payroll,
           {MEAN_PAY} AS avg_compensation
    FROM ({source_query}) GROUP BY ALL ORDER BY total_payroll DESC NULLS LAST
    """


def _build_headcount_query(employee_filter: str) -> str:
    return f"""
    SELECT *, {BUDGET_VARIANCE_COLUMNS} FROM (
        SELECT d.*, (
            SELECT count(*) FROM employees e
            WHERE e.department_id = d.department_id AND {employee_filter}
              AND e.employee_id IN (SELECT employee_id FROM salaries)) AS actual_headcount
        FROM departments d)
    ORDER BY over_under_budget DESC NULLS LAST
    """


PAYROLL_SUMMARY = _build_payroll_query(EMPLOYEES_WITH_PAY)
HEADCOUNT_VS_BUDGET = _build_headcount_query("true")
PAYROLL_SUMMARY_FROM_CSV = _build_payroll_query(f"""
SELECT nullif(department_name, '') AS department_name, nullif(location, '') AS location, pay
FROM ({EMPLOYEES_WITH_PAY}) WHERE {IS_VALID_EMPLOYMENT_TYPE}
""")
HEADCOUNT_VS_BUDGET_OF_VALID_TYPES = _build_headcount_query(IS_VALID_EMPLOYMENT_TYPE)
