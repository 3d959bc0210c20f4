"""DuckDB reference queries for the final state of the live employee tables, over the full feed."""

from crewledger.functions.pay_sql import BUDGET_VARIANCE_COLUMNS
from crewledger.plans.current_state_sql import EMPLOYEE_SELECT_LIST, UPSERTED_EMPLOYEES
from crewledger.plans.title_history_sql import build_history_query

STREAMED_HISTORY = build_history_query(f"""
SELECT {EMPLOYEE_SELECT_LIST}, CAST(landed_at AS DATE) AS day,
       row_number() OVER (ORDER BY landed_at, arrival_id) AS turn
FROM employee_updates WHERE employee_id IS NOT NULL AND landed_at >= DATE '2024-01-01'
""")

LIVE_HEADCOUNT = f"""
SELECT department_id, head_count_budget, count(employee_id) AS actual_headcount, {BUDGET_VARIANCE_COLUMNS}
FROM departments LEFT JOIN ({UPSERTED_EMPLOYEES}) USING (department_id)
GROUP BY department_id, head_count_budget
"""
