"""DuckDB SQL for the employee table's versions and the changes between them."""

from crewledger.plans.current_state_sql import (
    EMPLOYEE_SELECT_LIST,
    DEDUPLICATED_SNAPSHOTS,
)

VERSIONS = """
SELECT snapshot_date, row_number() OVER by_date - 1 AS version,
       lead(snapshot_date) OVER by_date AS next_date
FROM (SELECT DISTINCT snapshot_date FROM employee_snapshots)
WINDOW by_date AS (ORDER BY snapshot_date)
"""

TIME_TRAVEL_STATES = f"""
WITH versions AS ({VERSIONS}),
requests AS (
    SELECT 'version_0' AS request, CAST(0 AS BIGINT) AS version
    UNION ALL
    SELECT 'as_of_date', max(version) FROM versions WHERE snapshot_date <= DATE '2024-10-15')
SELECT request, version, {EMPLOYEE_SELECT_LIST}
FROM requests JOIN versions USING (version) JOIN employee_snapshots USING (snapshot_date)
"""

LOAD_HISTORY = f"""
WITH versions AS ({VERSIONS}),
loaded AS (SELECT version, {EMPLOYEE_SELECT_LIST} FROM employee_snapshots JOIN versions USING (snapshot_date)),
previous AS (SELECT * REPLACE (version + 1 AS version) FROM loaded),
added AS (FROM loaded EXCEPT ALL FROM previous),
removed AS (FROM previous EXCEPT ALL FROM loaded)
SELECT *, rows_added - rows_removed AS net_change FROM (
    SELECT version, snapshot_date,
           (SELECT count(*) FROM loaded WHERE version = v.version) AS row_count,
           (SELECT count(*) FROM added WHERE version = v.version) AS rows_added,
           (SELECT count(*) FROM removed WHERE version = v.version) AS rows_removed
    FROM versions v)
"""

_VERSIONED_EMPLOYEES = f"""
SELECT version, {EMPLOYEE_SELECT_LIST} FROM ({DEDUPLICATED_SNAPSHOTS}) JOIN ({VERSIONS}) USING (snapshot_date)
"""
_LATEST_VERSION = f"(SELECT max(version) FROM ({VERSIONS}))"

EMPLOYEE_CHANGE_FEED = f"""
WITH held AS ({_VERSIONED_EMPLOYEES}),
previous AS (SELECT * REPLACE (version + 1 AS version) FROM held),
differing AS (
    SELECT *, true AS is_new FROM (FROM held EXCEPT FROM previous)
    UNION ALL
    SELECT *, false FROM (FROM previous EXCEPT FROM held))
SELECT version AS _commit_version,
       CASE WHEN count(*) OVER (PARTITION BY version, employee_id) = 1
            THEN if(is_new, 'insert', 'delete')
            ELSE if(is_new, 'update_postimage', 'update_preimage') END AS _change_type,
       {EMPLOYEE_SELECT_LIST}
FROM differing WHERE version BETWEEN 1 AND {_LATEST_VERSION}
"""

REPLICA = f"""
SELECT {EMPLOYEE_SELECT_LIST}, coalesce(changed, 0) AS last_changed_version
FROM ({_VERSIONED_EMPLOYEES})
LEFT JOIN (SELECT employee_id, max(_commit_version) AS changed FROM ({EMPLOYEE_CHANGE_FEED})
           GROUP BY ALL) USING (employee_id)
WHERE version = {_LATEST_VERSION}
"""

_TRACKED_COLUMNS = "department_id, job_title, employment_type, manager_id"

SNAPSHOT_HISTORY = f"""
WITH present AS (SELECT * FROM ({DEDUPLICATED_SNAPSHOTS}) JOIN ({VERSIONS}) USING (snapshot_date)),
runs AS (
    SELECT employee_id, {_TRACKED_COLUMNS}, min(snapshot_date) AS first_date, max(version) AS version
    FROM (SELECT *, version - row_number() OVER (
              PARTITION BY employee_id, {_TRACKED_COLUMNS} ORDER BY version) AS run FROM present)
    GROUP BY employee_id, {_TRACKED_COLUMNS}, run)
SELECT employee_id, {_TRACKED_COLUMNS}, next_date IS NULL AS is_current,
       first_date AS effective_start_date, next_date AS effective_end_date,
       CASE WHEN EXISTS (FROM present p
                         WHERE p.employee_id = runs.employee_id AND p.version = runs.version + 1)
            THEN 'changed' WHEN next_date IS NOT NULL THEN 'absent' END AS end_reason
FROM runs JOIN ({VERSIONS}) USING (version)
"""
