"""DuckDB reference SQL for the rows that representative users see in the secure views."""

from crewledger.plans.bronze_sql import IS_VALID_EMPLOYMENT_TYPE
from crewledger.plans.enrichment_sql import EMPLOYEES_WITH_PAY

REPRESENTATIVE_USER_ROWS = f"""
WITH accounts AS (
    SELECT user_name, bool_or(group_name = 'hr_admin') AS is_admin,
           bool_or(group_name = 'pii_hr_access') AS sees_pii,
           count(DISTINCT department_id) AS granted
    FROM group_members LEFT JOIN department_access USING (user_name) GROUP BY user_name),
names AS (
    SELECT first(user_name ORDER BY granted DESC, user_name) AS user_name
    FROM accounts GROUP BY is_admin, sees_pii
    UNION SELECT CAST(min(department_id) AS VARCHAR) FROM departments)
SELECT user_name, employee_id, if(sees_pii, nullif(full_name, ''), NULL) AS full_name,
       if(sees_pii, nullif(email, ''), NULL) AS email, department_id,
       pay AS total_monthly_compensation, sum(pay) OVER (PARTITION BY user_name) AS reader_payroll
FROM (FROM names LEFT JOIN accounts USING (user_name)) r, ({EMPLOYEES_WITH_PAY}) e
WHERE {IS_VALID_EMPLOYMENT_TYPE} AND (
    is_admin OR CAST(department_id AS VARCHAR) = user_name OR EXISTS (
        FROM department_access g
        WHERE g.user_name = r.user_name AND g.department_id = e.department_id))
"""
