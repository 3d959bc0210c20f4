"""DuckDB SQL for the rows the models score and their actual outcomes, excluding predictions."""

from crewledger.plans.current_state_sql import (
    DEDUPLICATED_EMPLOYEES,
    DEDUPLICATED_SNAPSHOTS,
)
from crewledger.plans.enrichment_sql import LATEST_SALARIES
from crewledger.plans.pay_history_sql import PAY_AT_MONTH_ENDS

ACTUAL_SALARIES = f"""
SELECT employee_id, employee_id % 5 = 0 AS held_out, base_salary
FROM ({DEDUPLICATED_EMPLOYEES}) JOIN ({LATEST_SALARIES}) USING (employee_id) WHERE base_salary > 0
"""

ACTUAL_LEAVERS = f"""
SELECT employee_id, employee_id % 5 = 0 AS held_out,
       NOT EXISTS (FROM employee_snapshots WHERE employee_id = s.employee_id
           AND snapshot_date = (SELECT max(snapshot_date) FROM employee_snapshots)) AS has_left
FROM ({DEDUPLICATED_SNAPSHOTS}) s
WHERE snapshot_date = (SELECT min(snapshot_date) FROM employee_snapshots)
"""

ACTUAL_LOCATION_PAYROLL = f"""
WITH staff_months AS MATERIALIZED (
    SELECT employee_id, location, last_day(make_date(2023, unnest(range(7, 13)), 1)) AS month_end
    FROM ({DEDUPLICATED_EMPLOYEES}) JOIN departments USING (department_id) WHERE location IS NOT NULL),
in_force AS MATERIALIZED ({PAY_AT_MONTH_ENDS})
SELECT location, month_end, coalesce(sum(base_salary), 0) AS actual_payroll
FROM staff_months LEFT JOIN in_force USING (employee_id, month_end) GROUP BY ALL
"""
