"""DuckDB SQL for the exact statistics that the sketches approximate."""

from crewledger.plans.enrichment_sql import DATED_SALARIES
from crewledger.schemas import EMPLOYEE_COLUMNS

SORTED_SALARIES_PER_YEAR = f"""
SELECT year(effective_date) AS effective_year, count(*) AS record_count,
       list(base_salary ORDER BY base_salary) AS salaries
FROM ({DATED_SALARIES}) WHERE base_salary IS NOT NULL GROUP BY ALL
"""

EXACT_EMPLOYEES_PER_PERIOD = f"""
SELECT period, count(*) AS record_count, count(DISTINCT employee_id) AS employees
FROM (SELECT employee_id, unnest(
          [strftime(effective_date, '%Y-%m'), strftime(effective_date, '%Y'), 'all']) AS period
      FROM ({DATED_SALARIES}) WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL)
GROUP BY ALL
"""

EXACT_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT snapshot_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({name} IS NULL) AS null_count, count(DISTINCT {name}) AS variety
    FROM employee_snapshots GROUP BY snapshot_date
    """ for name in EMPLOYEE_COLUMNS)

EXACT_KEY_COUNTS = """
SELECT source_column, key_value, sum(count(*)) OVER (PARTITION BY source_column) AS total_rows,
       count(*) AS key_rows
FROM (SELECT 'salaries.employee_id' AS source_column, employee_id AS key_value FROM salaries
      UNION ALL SELECT 'salary_updates.employee_id', employee_id FROM salary_updates
      UNION ALL SELECT 'employees.department_id', department_id FROM employees
      UNION ALL SELECT 'employees.manager_id', manager_id FROM employees)
WHERE key_value IS NOT NULL GROUP BY source_column, key_value
"""
