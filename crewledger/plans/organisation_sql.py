"""DuckDB SQL for the hierarchy reports and duplicate employee clusters, using recursive CTEs."""

from crewledger.functions.text_sql import parse_date, trim_lower
from crewledger.plans.enrichment_sql import CURRENT_PAY

_HIERARCHY_CTES = """
RECURSIVE people AS (
    SELECT employee_id, min(manager_id) AS manager_id FROM employees
    WHERE employee_id IS NOT NULL GROUP BY ALL),
links AS (SELECT * FROM people WHERE manager_id IN (SELECT employee_id FROM people)),
walks AS (
    SELECT employee_id, employee_id AS reached, 0 AS distance, [employee_id] AS path FROM people
    UNION ALL
    SELECT w.employee_id, l.manager_id, distance + 1, list_append(path, l.manager_id)
    FROM walks w JOIN links l ON reached = l.employee_id
    WHERE NOT list_contains(path, l.manager_id)),
rooted AS (
    SELECT w.employee_id, reached AS root_id, distance AS depth,
           if(r.manager_id IS NULL, 'rooted', 'orphaned') AS status
    FROM walks w JOIN (FROM people EXCEPT FROM links) r ON reached = r.employee_id)
"""

HIERARCHY_LEVELS = f"""
WITH {_HIERARCHY_CTES}
SELECT employee_id, root_id, depth, coalesce(status, 'loop') AS status
FROM people LEFT JOIN rooted USING (employee_id)
"""

REPORTING_CLOSURE = f"""
WITH {_HIERARCHY_CTES} SELECT reached AS manager_id, employee_id, distance FROM walks WHERE distance > 0
"""

TEAM_TOTALS = f"""
WITH {_HIERARCHY_CTES}
SELECT reached AS manager_id, count(*) FILTER (distance = 1) AS direct_reports,
       count(*) AS total_reports, max(distance) AS levels_below,
       coalesce(sum(pay), 0) AS team_payroll
FROM walks JOIN rooted USING (employee_id) LEFT JOIN ({CURRENT_PAY}) USING (employee_id)
WHERE distance > 0 GROUP BY ALL
"""

REPORTING_CYCLES = f"""
WITH {_HIERARCHY_CTES},
members AS (
    SELECT l.* FROM links l
    JOIN walks w ON w.employee_id = l.manager_id AND reached = l.employee_id),
caught AS (
    SELECT employee_id, min(reached) AS loop_id, count(*) AS loop_size,
           count(*) OVER (PARTITION BY loop_id) - loop_size AS people_below
    FROM walks WHERE reached IN (SELECT employee_id FROM members) GROUP BY employee_id)
SELECT * FROM members JOIN caught USING (employee_id)
"""

PERSON_CLUSTERS = f"""
WITH RECURSIVE cleaned AS (
    SELECT employee_id, {trim_lower("email")} AS address, {trim_lower("full_name")} AS person,
           {parse_date("hire_date")} AS hired
    FROM employees WHERE employee_id IS NOT NULL),
clues AS MATERIALIZED (
    SELECT * FROM (
        SELECT employee_id, [address] AS clue FROM cleaned WHERE address <> ''
        UNION
        SELECT employee_id, [person, CAST(hired AS VARCHAR)] FROM cleaned
        WHERE person <> '' AND hired IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY clue) BETWEEN 2 AND 20),
reach(employee_id, other_id) AS (
    SELECT employee_id, employee_id FROM clues
    UNION
    SELECT r.employee_id, b.employee_id
    FROM reach r JOIN clues a ON a.employee_id = r.other_id JOIN clues b ON a.clue = b.clue)
SELECT employee_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
