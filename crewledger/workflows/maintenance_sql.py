"""DuckDB reference SQL for the rows that clustering must preserve."""

from crewledger.plans.enrichment_sql import EMPLOYEES_WITH_PAY

CLUSTERED_EMPLOYEES = f"""
SELECT employee_id, department_id, hire_date, job_title, pay AS total_monthly_compensation
FROM ({EMPLOYEES_WITH_PAY})
"""
