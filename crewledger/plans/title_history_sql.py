"""DuckDB SQL for the SCD Type 2 job title history, merged sequentially, and queries on it."""

from crewledger.functions.text_sql import parse_date
from crewledger.plans.current_state_sql import (
    EMPLOYEE_SELECT_LIST,
    DEDUPLICATED_EMPLOYEES,
    latest_updates,
)


def build_history_query(updates_query: str) -> str:
    """Return SQL for the numbered versions produced by merging in ``day``, ``turn`` order."""
    return f"""
    WITH RECURSIVE events AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY day, turn) AS step
        FROM (SELECT *, DATE '2024-01-01' AS day, 0 AS turn FROM ({DEDUPLICATED_EMPLOYEES})
              UNION ALL BY NAME ({updates_query}))),
    merged AS (
        SELECT employee_id, step, job_title AS title, true AS opens FROM events WHERE step = 1
        UNION ALL
        SELECT e.employee_id, e.step, if(e.job_title <> m.title, e.job_title, m.title),
               e.job_title <> m.title
        FROM merged m JOIN events e ON e.employee_id = m.employee_id AND e.step = m.step + 1)
    SELECT {EMPLOYEE_SELECT_LIST}, row_number() OVER versions AS version_no,
           lead(day) OVER versions IS NULL AS is_current, day AS effective_start_date,
           lead(day) OVER versions AS effective_end_date
    FROM events JOIN merged USING (employee_id, step) WHERE opens
    WINDOW versions AS (PARTITION BY employee_id ORDER BY step)
    """


def build_merge_source_query(merge_date: str, condition: str = "true") -> str:
    """Return SQL for the source rows of a single merge, as input to ``build_history_query``."""
    return f"SELECT *, DATE '{merge_date}' AS day, 1 AS turn FROM ({latest_updates(condition)})"


MERGED_HISTORY = f"""
SELECT * EXCLUDE (version_no) FROM ({build_history_query(build_merge_source_query("2025-01-01"))})
ORDER BY employee_id, effective_start_date
"""

_DAILY_MERGES = f"""
SELECT {EMPLOYEE_SELECT_LIST}, CAST(landed_at AS DATE) AS day, 1 AS turn FROM employee_updates
WHERE employee_id IS NOT NULL AND day > DATE '2024-01-01'
QUALIFY row_number() OVER (
    PARTITION BY employee_id, day ORDER BY landed_at DESC, arrival_id DESC) = 1
"""

DAILY_HISTORY = (
    f"SELECT * EXCLUDE (version_no) FROM ({build_history_query(_DAILY_MERGES)})"
)

UPDATE_CLASSIFICATIONS = f"""
SELECT arrival_id, u.employee_id, t.job_title AS current_title, u.job_title AS new_title,
       CASE WHEN u.employee_id IS NULL THEN 'rejected'
            WHEN lead(arrival_id) OVER arrivals IS NOT NULL THEN 'superseded'
            WHEN t.employee_id IS NULL THEN 'new'
            WHEN t.job_title <> u.job_title THEN 'changed' ELSE 'unchanged' END AS verdict
FROM employee_updates u LEFT JOIN ({DEDUPLICATED_EMPLOYEES}) t ON u.employee_id = t.employee_id
WINDOW arrivals AS (PARTITION BY u.employee_id ORDER BY landed_at, arrival_id)
"""

ROSTERS = f"""
SELECT as_of_date, employee_id, job_title, effective_start_date,
       CAST(as_of_date - effective_start_date AS INTEGER) AS days_in_title
FROM (VALUES (DATE '2024-03-31'), (DATE '2024-06-30'), (DATE '2024-09-30')) days(as_of_date)
JOIN ({DAILY_HISTORY})
  ON effective_start_date <= as_of_date AND (is_current OR as_of_date < effective_end_date)
"""

TITLE_TRANSITIONS = f"""
WITH history AS ({DAILY_HISTORY})
SELECT a.job_title AS from_title, b.job_title AS to_title, count(*) AS moves,
       count(DISTINCT a.employee_id) AS employee_count,
       avg(b.effective_start_date - a.effective_start_date) AS avg_days
FROM history a
JOIN history b ON a.employee_id = b.employee_id AND a.effective_end_date = b.effective_start_date
GROUP BY ALL
"""

TITLES_OF_SALARY_UPDATES = f"""
SELECT arrival_id, s.employee_id, effective_date, job_title,
       effective_start_date AS title_start_date
FROM (SELECT * REPLACE ({parse_date("effective_date")} AS effective_date) FROM salary_updates) s
LEFT JOIN ({DAILY_HISTORY}) h ON s.employee_id = h.employee_id
    AND effective_start_date <= effective_date
    AND effective_date < coalesce(effective_end_date, DATE 'infinity')
"""
