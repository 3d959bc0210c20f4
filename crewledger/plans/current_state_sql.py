"""DuckDB SQL for the current-state table and its reconciliation."""

from crewledger.schemas import EMPLOYEE_COLUMNS

EMPLOYEE_SELECT_LIST = ", ".join(EMPLOYEE_COLUMNS)

DEDUPLICATED_EMPLOYEES = """
SELECT * FROM (SELECT DISTINCT * FROM employees WHERE employee_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
"""

DEDUPLICATED_SNAPSHOTS = """
SELECT * FROM (SELECT DISTINCT * FROM employee_snapshots WHERE employee_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY employee_id, snapshot_date) = 1
"""


def latest_updates(condition: str = "true") -> str:
    """Build a query for each employee's latest update among those matching ``condition``."""
    return f"""
    SELECT {EMPLOYEE_SELECT_LIST} FROM employee_updates WHERE employee_id IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY landed_at DESC, arrival_id DESC) = 1
    """


UPSERTED_EMPLOYEES = f"""
WITH stored AS ({DEDUPLICATED_EMPLOYEES}), changed AS (FROM ({latest_updates()}) EXCEPT FROM stored)
SELECT *, if(employee_id IN (SELECT employee_id FROM stored), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (employee_id)
"""

_LATEST_SNAPSHOT_DATE = "(SELECT max(snapshot_date) FROM employee_snapshots)"
_COLUMN_DIFF_CASES = ", ".join(
    f"CASE WHEN f.{name} IS DISTINCT FROM x.{name} THEN '{name}' END"
    for name in EMPLOYEE_COLUMNS
)

RECONCILIATION_FINDINGS = f"""
WITH updated AS ({latest_updates(f"CAST(landed_at AS DATE) <= {_LATEST_SNAPSHOT_DATE}")}),
feed AS (
    FROM updated
    UNION ALL SELECT * FROM ({DEDUPLICATED_EMPLOYEES}) ANTI JOIN updated USING (employee_id)),
newest AS (SELECT {EMPLOYEE_SELECT_LIST} FROM ({DEDUPLICATED_SNAPSHOTS}) WHERE snapshot_date = {_LATEST_SNAPSHOT_DATE})
SELECT coalesce(f.employee_id, x.employee_id) AS employee_id,
       CASE WHEN x.employee_id IS NULL THEN 'only_in_feed'
            WHEN f.employee_id IS NULL THEN 'only_in_export' ELSE 'different' END AS finding,
       CASE WHEN finding = 'different' THEN concat_ws(',', {_COLUMN_DIFF_CASES}) END AS differing_columns
FROM feed f FULL JOIN newest x ON f.employee_id = x.employee_id
WHERE concat_ws(',', {_COLUMN_DIFF_CASES}) <> ''
"""
