"""DuckDB SQL for the headcount reports over employee snapshots."""

from crewledger.functions.pay_sql import BUDGET_VARIANCE_COLUMNS
from crewledger.functions.text_sql import parse_date
from crewledger.plans.snapshots_sql import VERSIONS

_EVERY_DATE = "unnest((SELECT list(DISTINCT snapshot_date) FROM employee_snapshots))"

HEADCOUNT_MOVEMENT = f"""
WITH members AS (
    SELECT DISTINCT version, snapshot_date, next_date, department_id, employee_id
    FROM employee_snapshots JOIN ({VERSIONS}) USING (snapshot_date) WHERE employee_id IS NOT NULL),
later AS (SELECT snapshot_date, department_id, employee_id FROM members WHERE version > 0),
earlier AS (
    SELECT next_date AS snapshot_date, department_id, employee_id FROM members
    WHERE next_date IS NOT NULL),
gained AS (FROM later EXCEPT FROM earlier),
lost AS (FROM earlier EXCEPT FROM later),
facts AS (
    SELECT *, 'opening' AS kind FROM earlier
    UNION ALL SELECT *, 'closing' FROM later
    UNION ALL SELECT *, 'joiner' FROM gained ANTI JOIN earlier USING (snapshot_date, employee_id)
    UNION ALL SELECT *, 'in' FROM gained SEMI JOIN earlier USING (snapshot_date, employee_id)
    UNION ALL SELECT *, 'leaver' FROM lost ANTI JOIN later USING (snapshot_date, employee_id)
    UNION ALL SELECT *, 'out' FROM lost SEMI JOIN later USING (snapshot_date, employee_id))
SELECT snapshot_date, department_id, count(*) FILTER (kind = 'opening') AS opening,
       count(*) FILTER (kind = 'joiner') AS joiners, count(*) FILTER (kind = 'in') AS transfers_in,
       count(*) FILTER (kind = 'leaver') AS leavers,
       count(*) FILTER (kind = 'out') AS transfers_out,
       count(*) FILTER (kind = 'closing') AS closing
FROM facts GROUP BY ALL
"""

BUDGET_TREND = f"""
WITH counted AS (
    SELECT snapshot_date, department_id, head_count_budget,
           count(DISTINCT employee_id) AS actual_headcount
    FROM (SELECT *, {_EVERY_DATE} AS snapshot_date FROM departments)
    LEFT JOIN employee_snapshots USING (snapshot_date, department_id) GROUP BY ALL),
judged AS (
    SELECT *, {BUDGET_VARIANCE_COLUMNS},
           count(*) FILTER (budget_status = 'WITHIN BUDGET')
               OVER (PARTITION BY department_id ORDER BY snapshot_date) AS spell
    FROM counted)
SELECT snapshot_date, department_id, actual_headcount, over_under_budget, budget_status,
       count(*) FILTER (budget_status = 'OVER BUDGET')
           OVER (PARTITION BY department_id, spell ORDER BY snapshot_date) AS over_streak
FROM judged
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT employee_id, CAST(year(min({parse_date("hire_date")})) AS INTEGER) AS hire_year
    FROM employee_snapshots
    WHERE employee_id IS NOT NULL
      AND snapshot_date = (SELECT min(snapshot_date) FROM employee_snapshots)
    GROUP BY ALL)
SELECT hire_year, snapshot_date, count(*) AS cohort_size, count(found) AS retained,
       retained / cohort_size AS retention_rate
FROM (SELECT *, {_EVERY_DATE} AS snapshot_date FROM cohorts)
LEFT JOIN (SELECT DISTINCT employee_id, snapshot_date, true AS found FROM employee_snapshots)
    USING (employee_id, snapshot_date)
GROUP BY hire_year, snapshot_date
"""
