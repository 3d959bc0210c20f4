"""DuckDB SQL for parsing and profiling uploaded CSV files."""

from collections.abc import Sequence

from crewledger.functions.text_sql import (
    parse_date,
    parse_integer,
    trim_lower,
    number_of,
)
from crewledger.schemas import EMPLOYEE_COLUMNS, SALARY_COLUMNS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

# Defines the CTEs ``headers``, ``data_lines`` and ``cells`` (named fields of well-formed lines).
PARSED_UPLOADS = f"""
all_lines AS (
    SELECT file_path, feed, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(
              regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n') AS lines
          FROM landing_files)),
headers AS (
    SELECT file_path, feed, min(line_no) AS header_no,
           list_transform(string_split(arg_min(line, line_no), ','),
                          lambda part: {trim_lower("part")}) AS header
    FROM all_lines WHERE line <> '' GROUP BY file_path, feed),
data_lines AS (
    SELECT *, regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1) AS fields,
           NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
               OR len(fields) <> len(header) AS malformed
    FROM all_lines JOIN headers USING (file_path, feed) WHERE line <> '' AND line_no > header_no),
cells AS (
    SELECT file_path, feed, line_no, place, column_name,
           nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS place, unnest(header) AS column_name,
                 unnest(fields) AS raw
          FROM data_lines WHERE NOT malformed)
    WHERE place = list_position(header, column_name))
"""


def pivot_cells_by_name(columns: Sequence[str]) -> str:
    """Build aggregate expressions that pivot a line's ``cells`` into the given string columns."""
    return ", ".join(
        f"max(value) FILTER (column_name = '{name}') AS {name}" for name in columns
    )


INFERRED_TYPES = f"""
WITH {PARSED_UPLOADS},
named AS (
    SELECT feed, column_name, count(DISTINCT file_path) AS file_count
    FROM (SELECT *, unnest(header) AS column_name FROM headers) GROUP BY ALL),
fits AS (
    SELECT feed, column_name, count(value) AS filled, count(*) - count(value) AS empty,
           count({parse_integer("value")}) AS integers, count({number_of("value")}) AS numbers,
           count({parse_date("value")}) FILTER (value NOT LIKE '%:%') AS dates,
           count({parse_date("value")}) AS times
    FROM cells GROUP BY ALL)
SELECT feed, column_name,
       CASE filled WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
                   WHEN dates THEN 'date' WHEN times THEN 'timestamp'
                   ELSE 'string' END AS inferred_type,
       file_count, coalesce(filled, 0) AS value_count, coalesce(empty, 0) AS null_count
FROM named LEFT JOIN fits USING (feed, column_name)
"""

EMPLOYEE_LINES = f"""
WITH {PARSED_UPLOADS},
texts AS (
    SELECT file_path, line_no, {pivot_cells_by_name(EMPLOYEE_COLUMNS)},
           bool_or(value IS NOT NULL AND CASE
               WHEN column_name IN ('employee_id', 'department_id', 'manager_id')
               THEN {parse_integer("value")} IS NULL
               WHEN column_name = 'hire_date' THEN {parse_date("value")} IS NULL END) AS bad_value
    FROM cells GROUP BY ALL)
SELECT file_path, line_no,
       CASE WHEN malformed THEN 'malformed' WHEN bad_value THEN 'bad_value' ELSE 'ok' END AS status,
       {parse_integer("employee_id")} AS employee_id, full_name, email,
       {parse_integer("department_id")} AS department_id, job_title,
       {parse_date("hire_date")} AS hire_date, employment_type,
       {parse_integer("manager_id")} AS manager_id
FROM data_lines LEFT JOIN texts USING (file_path, line_no) WHERE feed = 'employees'
"""

HEADER_DRIFT = f"""
WITH {PARSED_UPLOADS},
files AS (
    SELECT *, CASE feed WHEN 'employees' THEN {list(EMPLOYEE_COLUMNS)}
                        WHEN 'salaries' THEN {list(SALARY_COLUMNS)} ELSE [] END AS expected
    FROM landing_files LEFT JOIN headers USING (file_path, feed))
SELECT file_path, feed,
       CASE WHEN header IS NULL THEN 'empty' WHEN header = expected THEN 'same'
            WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
            ELSE 'changed' END AS status,
       CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN header IF name NOT IN expected])), ','), '') END AS added_columns,
       CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(list_sort(
           [name FOR name IN expected IF name NOT IN header]), ','), '') END AS missing_columns,
       (SELECT count(*) FROM data_lines WHERE file_path = files.file_path) AS data_lines,
       coalesce(strlen(csv_text), 0) AS size_bytes
FROM files
"""

REDELIVERED_FILES = """
SELECT file_path, feed, first(file_path) OVER copies AS original_path,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER copies)) // 1000000 AS delay_seconds
FROM landing_files WHERE csv_text <> ''
WINDOW copies AS (PARTITION BY feed, csv_text ORDER BY landed_at, file_path)
QUALIFY file_path <> original_path
"""
