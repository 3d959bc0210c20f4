"""DuckDB reference queries for the ingestion streams, excluding load times and file paths."""

from crewledger.functions.text_sql import parse_integer, number_of, parse_timestamp
from crewledger.plans.bronze_sql import EMPLOYEE_AFTER_CSV
from crewledger.plans.intake_sql import PARSED_UPLOADS, pivot_cells_by_name
from crewledger.schemas import SALARY_COLUMNS

TYPED_SALARY = f"""
    {number_of("base_salary")} AS base_salary, {number_of("bonus_pct")} AS bonus_pct,
    {parse_timestamp("effective_date")} AS effective_date"""

INGESTED_EMPLOYEE_UPDATES = (
    f"SELECT arrival_id, {EMPLOYEE_AFTER_CSV} FROM employee_updates"
)

APPENDED_SALARY_UPDATES = (
    "SELECT * EXCLUDE (source_file, landed_at) FROM salary_updates"
)

LIVE_SALARY_UPDATES = f"""
SELECT * REPLACE ({TYPED_SALARY}, nullif(currency, '') AS currency) FROM ({APPENDED_SALARY_UPDATES})
"""

RESCUED_SALARY_LINES = f"""
WITH {PARSED_UPLOADS},
texts AS (
    SELECT file_path, line_no, {pivot_cells_by_name(SALARY_COLUMNS)},
           string_agg(column_name || '=' || value, ';' ORDER BY place) FILTER (CASE
               WHEN column_name IN ('salary_id', 'employee_id') THEN {parse_integer("value")} IS NULL
               WHEN column_name IN ('base_salary', 'bonus_pct') THEN {number_of("value")} IS NULL
               WHEN column_name = 'effective_date' THEN {parse_timestamp("value")} IS NULL
               ELSE column_name <> 'currency' END) AS rescued
    FROM cells WHERE feed = 'salaries' GROUP BY ALL)
SELECT * REPLACE ({parse_integer("salary_id")} AS salary_id,
                  {parse_integer("employee_id")} AS employee_id, {TYPED_SALARY})
FROM texts
"""

MALFORMED_SALARY_LINES = f"""
WITH {PARSED_UPLOADS}
SELECT file_path, line_no, line FROM data_lines WHERE feed = 'salaries' AND malformed
"""
