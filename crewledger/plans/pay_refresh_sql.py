"""DuckDB SQL for the incremental pay refresh results, computed as full rebuilds."""

from crewledger.functions.pay_sql import AMOUNTS_AS_DECIMALS, COMPENSATION
from crewledger.functions.text_sql import parse_date
from crewledger.plans.enrichment_sql import LATEST_SALARIES

_CANDIDATE_SALARIES = f"""
SELECT * FROM ({LATEST_SALARIES})
UNION ALL BY NAME
SELECT employee_id, landed_at, arrival_id, {AMOUNTS_AS_DECIMALS},
       {parse_date("effective_date")} AS effective_date
FROM salary_updates
"""
_LATEST_FIRST_ORDER = (
    "effective_date DESC NULLS LAST, landed_at DESC NULLS LAST, arrival_id DESC"
)

PAY_CHANGE_FEED = f"""
WITH staffed AS (
    SELECT * FROM ({_CANDIDATE_SALARIES}) WHERE employee_id IN (SELECT employee_id FROM employees)),
old_pay AS (
    SELECT employee_id, base_salary, bonus_pct, effective_date FROM staffed
    WHERE landed_at IS NULL),
new_pay AS (
    SELECT employee_id, base_salary, bonus_pct, effective_date FROM staffed
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY {_LATEST_FIRST_ORDER}) = 1),
changes AS (
    SELECT *, 'update_preimage' AS _change_type FROM (FROM old_pay EXCEPT FROM new_pay)
    UNION ALL
    SELECT *, if(employee_id IN (SELECT employee_id FROM old_pay), 'update_postimage', 'insert')
    FROM (FROM new_pay EXCEPT FROM old_pay))
SELECT employee_id, _change_type, base_salary, bonus_pct, effective_date,
       {COMPENSATION} AS total_monthly_compensation
FROM changes
"""

QUARTERLY_PAYROLL = f"""
WITH quarters AS (
    SELECT DISTINCT CAST(date_trunc('quarter', landed_at) AS DATE) AS quarter_start
    FROM salary_updates),
in_force AS (
    SELECT quarter_start, employee_id, {COMPENSATION} AS pay
    FROM quarters JOIN ({_CANDIDATE_SALARIES}) ON landed_at IS NULL
        OR (effective_date IS NOT NULL AND landed_at < quarter_start + INTERVAL 3 MONTH)
    QUALIFY row_number() OVER (PARTITION BY quarter_start, employee_id ORDER BY {_LATEST_FIRST_ORDER}) = 1)
SELECT quarter_start, department_id, count(*) AS employee_count,
       coalesce(sum(pay), 0) AS total_payroll
FROM employees JOIN in_force USING (employee_id) GROUP BY ALL
"""
