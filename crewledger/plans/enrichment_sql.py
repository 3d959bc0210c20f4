"""DuckDB SQL for the employee enrichment outputs."""

from crewledger.functions.pay_sql import COMPENSATION
from crewledger.functions.text_sql import parse_date

DATED_SALARIES = (
    f"SELECT * REPLACE ({parse_date('effective_date')} AS effective_date) FROM salaries"
)

LATEST_SALARIES = f"""
SELECT * FROM ({DATED_SALARIES})
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY effective_date DESC NULLS LAST, salary_id DESC) = 1
"""

CURRENT_PAY = f"SELECT *, {COMPENSATION} AS pay FROM ({LATEST_SALARIES})"

EMPLOYEES_WITH_PAY = f"""
SELECT * REPLACE ({parse_date("hire_date")} AS hire_date)
FROM employees JOIN ({CURRENT_PAY}) USING (employee_id) LEFT JOIN departments USING (department_id)
"""

TENURE_YEARS = "round(CAST(DATE '2024-01-01' - hire_date AS DOUBLE) / 365.25, 1) + 0"

ENRICHED_EMPLOYEES = f"""
SELECT employee_id, full_name, email, department_id, job_title, hire_date, employment_type,
       manager_id, {TENURE_YEARS} AS tenure_years, base_salary, bonus_pct, effective_date,
       pay AS total_monthly_compensation, department_name, location, head_count_budget
FROM ({EMPLOYEES_WITH_PAY})
"""

ENRICHMENT_GAPS = f"""
SELECT e.employee_id, e.department_id,
       CASE WHEN e.employee_id IS NULL THEN 'no_id'
            WHEN p.employee_id IS NULL THEN 'no_salary'
            WHEN base_salary IS NULL OR bonus_pct IS NULL THEN 'no_compensation'
            WHEN e.department_id IS NULL THEN 'no_department'
            WHEN d.department_id IS NULL THEN 'unknown_department' END AS gap,
       gap IN ('no_id', 'no_salary') AS dropped
FROM employees e
LEFT JOIN ({CURRENT_PAY}) p ON e.employee_id = p.employee_id
LEFT JOIN departments d ON e.department_id = d.department_id
WHERE gap IS NOT NULL
"""
