"""DuckDB SQL for the expected stored rows after the leavers' PII is erased."""

from crewledger.plans.current_state_sql import EMPLOYEE_SELECT_LIST
from crewledger.plans.snapshots_sql import VERSIONS

ROWS_AFTER_ERASURE = f"""
WITH versions AS (
    SELECT CAST(0 AS BIGINT) AS version, {EMPLOYEE_SELECT_LIST} FROM employees
    UNION ALL
    SELECT version + 1, {EMPLOYEE_SELECT_LIST} FROM employee_snapshots JOIN ({VERSIONS}) USING (snapshot_date)),
leavers AS (
    SELECT employee_id FROM versions WHERE employee_id IS NOT NULL
    EXCEPT SELECT employee_id FROM versions WHERE version = (SELECT max(version) FROM versions)
    EXCEPT SELECT employee_id FROM employee_updates
    WHERE CAST(landed_at AS DATE) > (SELECT max(snapshot_date) FROM employee_snapshots)),
marked AS (
    SELECT version, arrival_id, {EMPLOYEE_SELECT_LIST}, coalesce(employee_id IN (FROM leavers), false) AS erased
    FROM (FROM versions UNION ALL BY NAME FROM employee_updates))
SELECT * REPLACE (if(erased, NULL, full_name) AS full_name, if(erased, NULL, email) AS email)
FROM marked
"""
