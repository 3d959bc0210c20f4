"""DuckDB SQL for the salary feed audits. The restatement evaluates every employee-month."""

from crewledger.functions.pay_sql import AMOUNTS_AS_DECIMALS, COMPENSATION
from crewledger.functions.text_sql import parse_date
from crewledger.plans.enrichment_sql import DATED_SALARIES
from crewledger.plans.snapshots_sql import VERSIONS

_TYPED_UPDATES = f"""
SELECT employee_id, landed_at, arrival_id, {AMOUNTS_AS_DECIMALS},
       {parse_date("effective_date")} AS effective_date
FROM salary_updates
"""
_LATEST_FIRST_ORDER = (
    "effective_date DESC, landed_at DESC NULLS LAST, arrival_id DESC, salary_id DESC"
)

RESTATED_PAYROLL = f"""
WITH records AS (
    SELECT *, coalesce({COMPENSATION}, 0) AS pay
    FROM ({DATED_SALARIES} UNION ALL BY NAME {_TYPED_UPDATES}) WHERE employee_id IS NOT NULL),
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(effective_date)), max(landed_at), INTERVAL 1 MONTH))) AS month_end
    FROM records WHERE landed_at IS NOT NULL),
compared AS (
    SELECT month_end, employee_id, first(pay ORDER BY {_LATEST_FIRST_ORDER}) AS due,
           coalesce(first(pay ORDER BY {_LATEST_FIRST_ORDER})
               FILTER (landed_at IS NULL OR CAST(landed_at AS DATE) <= month_end), 0) AS paid
    FROM months JOIN records ON effective_date <= month_end GROUP BY ALL)
SELECT month_end, department_id, count(*) AS employee_count,
       sum(greatest(due - paid, 0)) AS underpaid, sum(greatest(paid - due, 0)) AS overpaid
FROM compared LEFT JOIN employees USING (employee_id) WHERE due <> paid GROUP BY ALL
"""

POST_TERMINATION_PAY = f"""
SELECT arrival_id, employee_id, next_date AS gone_since, effective_date,
       {COMPENSATION} AS total_monthly_compensation
FROM (SELECT employee_id, max(snapshot_date) AS snapshot_date FROM employee_snapshots GROUP BY ALL)
JOIN ({VERSIONS}) USING (snapshot_date) JOIN ({_TYPED_UPDATES}) USING (employee_id)
WHERE effective_date >= next_date
"""
