"""DuckDB SQL for the expected live payroll after both feeds have been processed."""

from crewledger.functions.pay_sql import AMOUNTS_AS_DECIMALS, COMPENSATION
from crewledger.functions.text_sql import parse_date
from crewledger.plans.current_state_sql import UPSERTED_EMPLOYEES
from crewledger.plans.enrichment_sql import LATEST_SALARIES

LIVE_PAYROLL = f"""
WITH terms AS (
    FROM ({LATEST_SALARIES})
    UNION ALL BY NAME
    SELECT employee_id, landed_at, arrival_id, {AMOUNTS_AS_DECIMALS},
           {parse_date("effective_date")} AS effective_date
    FROM salary_updates),
pay AS (
    SELECT employee_id, {COMPENSATION} AS pay FROM terms
    WHERE landed_at IS NULL OR effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY effective_date DESC NULLS LAST, landed_at DESC NULLS LAST, arrival_id DESC) = 1)
SELECT department_id, count(*) AS employee_count, sum(pay.pay) AS total_payroll
FROM ({UPSERTED_EMPLOYEES}) JOIN pay USING (employee_id) GROUP BY department_id
"""
