"""DuckDB reference queries for the bronze jobs. The nondeterministic ingestion time is excluded."""

from crewledger.schemas import RAW_TABLE_SCHEMAS

IS_VALID_EMPLOYMENT_TYPE = (
    "coalesce(employment_type IN ('full_time', 'part_time', 'contract'), false)"
)
EMPLOYEE_AFTER_CSV = """
    employee_id, nullif(full_name, '') AS full_name, nullif(email, '') AS email, department_id,
    nullif(job_title, '') AS job_title, nullif(hire_date, '') AS hire_date,
    nullif(employment_type, '') AS employment_type, manager_id"""

LOADED_EMPLOYEES = f"""
SELECT {EMPLOYEE_AFTER_CSV}, 'employees.csv' AS _source_file FROM employees WHERE {IS_VALID_EMPLOYMENT_TYPE}
"""

LOADED_SALARIES = """
SELECT salary_id, employee_id, base_salary, bonus_pct, nullif(currency, '') AS currency,
       nullif(effective_date, '') AS effective_date, 'salaries.csv' AS _source_file
FROM salaries
"""

LOADED_DEPARTMENTS = """
SELECT department_id, nullif(department_name, '') AS department_name,
       nullif(location, '') AS location, head_count_budget, 'departments.csv' AS _source_file
FROM departments
"""

DELIVERY_VALIDATION_RESULTS = f"""
SELECT source_file, count(*) AS row_count, count(*) FILTER (NOT {IS_VALID_EMPLOYMENT_TYPE}) AS violations,
       violations = 0 AS accepted, if(accepted, row_count, 0) AS stored_rows
FROM employee_updates GROUP BY source_file
"""

EXPORT_COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT '{export}' AS export, '{name}' AS column_name, count(*) AS row_count,
           count(nullif(CAST({name} AS VARCHAR), '')) AS value_count
    FROM {export}
    """
    for export in ("employees", "salaries", "departments")
    for name in RAW_TABLE_SCHEMAS[export].names
)
