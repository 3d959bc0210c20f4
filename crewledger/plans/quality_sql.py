"""DuckDB SQL for the data quality reports."""

from crewledger.functions.text_sql import number_of, parse_timestamp
from crewledger.plans.bronze_sql import IS_VALID_EMPLOYMENT_TYPE

EMPLOYMENT_TYPE_CHECKS = f"""
SELECT table_name, employment_type, {IS_VALID_EMPLOYMENT_TYPE} AS allowed, count(*) AS row_count,
       bool_and(allowed) OVER (PARTITION BY table_name) AS table_passes
FROM (SELECT 'employees' AS table_name, employment_type FROM employees
      UNION ALL SELECT 'employee_updates', employment_type FROM employee_updates
      UNION ALL SELECT 'employee_snapshots', employment_type FROM employee_snapshots)
GROUP BY table_name, employment_type
"""

QUARANTINED_SALARY_UPDATES = f"""
SELECT * EXCLUDE (landed_at), concat_ws(',',
    CASE WHEN employee_id IS NULL THEN 'employee_id' END,
    CASE WHEN {number_of("base_salary")} IS NULL THEN 'base_salary' END,
    CASE WHEN bonus_pct IS NOT NULL AND {number_of("bonus_pct")} IS NULL THEN 'bonus_pct' END,
    CASE WHEN {parse_timestamp("effective_date")} IS NULL THEN 'effective_date' END) AS failed_columns
FROM salary_updates WHERE failed_columns <> ''
"""

KEY_STATISTICS = """
WITH contents(table_name, keys) AS (VALUES
    ('bronze.employees', (SELECT list(employee_id) FROM employees)),
    ('bronze.salaries', (SELECT list(salary_id) FROM salaries)),
    ('bronze.departments', (SELECT list(department_id) FROM departments)),
    ('bronze.employees_updates', (SELECT list(employee_id) FROM employee_updates)),
    ('silver.employees_enriched',
     (SELECT list(employee_id) FROM employees SEMI JOIN salaries USING (employee_id))),
    ('gold.live_salary_updates', (SELECT list(salary_id) FROM salary_updates))),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id) AS copy
    FROM (SELECT table_name, unnest(keys) AS id FROM contents))
SELECT table_name, count(copy) AS row_count, count(copy) - count(id) AS null_keys,
       count(DISTINCT id) AS distinct_keys, count(id) FILTER (copy = 2) AS repeated_keys,
       count(id) FILTER (copy > 1) AS surplus_rows
FROM (SELECT table_name FROM contents) LEFT JOIN numbered USING (table_name) GROUP BY ALL
"""

ORPHANED_IDS = """
WITH ever_seen AS (
    SELECT employee_id FROM employees UNION SELECT employee_id FROM employee_updates),
orphans(source_column, missing_id) AS (
    SELECT 'employees.department_id', department_id
    FROM employees ANTI JOIN departments USING (department_id)
    UNION ALL SELECT 'employee_updates.department_id', department_id
    FROM employee_updates ANTI JOIN departments USING (department_id)
    UNION ALL SELECT 'employees.manager_id', e.manager_id
    FROM employees e ANTI JOIN employees m ON e.manager_id = m.employee_id
    UNION ALL SELECT 'salaries.employee_id', employee_id
    FROM salaries ANTI JOIN employees USING (employee_id)
    UNION ALL SELECT 'employee_updates.manager_id', manager_id
    FROM employee_updates ANTI JOIN ever_seen m ON manager_id = m.employee_id
    UNION ALL SELECT 'salary_updates.employee_id', employee_id
    FROM salary_updates ANTI JOIN ever_seen USING (employee_id))
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
"""
