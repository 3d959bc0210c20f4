"""DuckDB SQL for the results of applying the column mask and row filter."""

from crewledger.functions.pay_sql import MEAN_PAY
from crewledger.plans.enrichment_sql import EMPLOYEES_WITH_PAY
from crewledger.plans.gold_sql import HEADCOUNT_VS_BUDGET

MASKED_EMPLOYEES = """
SELECT * REPLACE (if(reader = 'pii_reader', full_name, NULL) AS full_name,
                  if(reader = 'pii_reader', email, NULL) AS email)
FROM (SELECT unnest(['pii_reader', 'admin', 'guest']) AS reader, * FROM employees)
"""

FILTERED_ROWS = f"""
WITH served AS (
    SELECT employee_id, department_id, job_title, pay AS total_monthly_compensation
    FROM ({EMPLOYEES_WITH_PAY}))
SELECT 'admin' AS reader, * FROM served
UNION ALL
SELECT 'manager', * FROM served WHERE department_id = (SELECT min(department_id) FROM departments)
"""

_ACCESS_CTES = f"""
paid AS ({EMPLOYEES_WITH_PAY}),
accounts AS (
    SELECT user_name, bool_or(group_name = 'hr_admin') AS is_admin,
           bool_or(group_name = 'pii_hr_access') AS sees_pii
    FROM group_members GROUP BY ALL),
allowed AS (
    FROM department_access UNION SELECT CAST(department_id AS VARCHAR), department_id FROM paid),
restricted_rows AS (
    SELECT user_name, paid.*
    FROM accounts JOIN allowed USING (user_name) JOIN paid USING (department_id) WHERE NOT is_admin)
"""

PAYROLL_PER_USER = f"""
WITH {_ACCESS_CTES}
SELECT user_name, department_name, location, count(*) AS employee_count, sum(pay) AS total_payroll,
       {MEAN_PAY} AS avg_compensation
FROM restricted_rows GROUP BY ALL
"""

BUDGETS_PER_USER = f"""
SELECT user_name, report.*
FROM (SELECT user_name FROM group_members GROUP BY ALL HAVING NOT bool_or(group_name = 'hr_admin'))
JOIN (FROM department_access
      UNION SELECT CAST(department_id AS VARCHAR), department_id FROM departments) USING (user_name)
JOIN ({HEADCOUNT_VS_BUDGET}) report USING (department_id)
"""

ACCESS_EXPOSURE = f"""
WITH {_ACCESS_CTES},
seen AS (
    FROM restricted_rows UNION ALL SELECT user_name, paid.* FROM accounts JOIN paid ON is_admin)
SELECT user_name, is_admin, sees_pii, count(employee_id) AS visible_rows,
       count(DISTINCT department_id) AS visible_departments,
       coalesce(sum(pay), 0) AS visible_payroll
FROM accounts LEFT JOIN seen USING (user_name) GROUP BY ALL
"""
