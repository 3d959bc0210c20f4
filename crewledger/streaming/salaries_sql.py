"""DuckDB SQL for the expected final state of the salary stream's tables, computed in one batch."""

from crewledger.functions.pay_sql import (
    AMOUNTS_AS_DECIMALS,
    COMPENSATION,
    CURRENCY_CODE,
)
from crewledger.functions.text_sql import parse_date, parse_timestamp
from crewledger.plans.current_state_sql import DEDUPLICATED_EMPLOYEES
from crewledger.streaming.ingest_sql import TYPED_SALARY

_TYPED_UPDATES = f"SELECT * REPLACE ({AMOUNTS_AS_DECIMALS}) FROM salary_updates"

DEDUPLICATED_SALARY_UPDATES = """
SELECT * EXCLUDE (source_file, landed_at) FROM salary_updates
QUALIFY salary_id IS NULL
     OR row_number() OVER (PARTITION BY salary_id ORDER BY landed_at, arrival_id) = 1
"""

DAILY_TOTALS = f"""
SELECT {parse_date("effective_date")} AS effective_day, {CURRENCY_CODE} AS currency,
       count(*) AS update_count, sum(base_salary) AS total_base_salary,
       max(base_salary) AS max_base_salary
FROM ({_TYPED_UPDATES}) WHERE effective_day IS NOT NULL GROUP BY 1, 2
"""

LATEST_STREAMED_SALARIES = f"""
SELECT * EXCLUDE (source_file, landed_at), count(*) OVER (PARTITION BY employee_id) AS update_count
FROM (SELECT * REPLACE ({TYPED_SALARY}) FROM salary_updates)
WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY effective_date DESC, landed_at DESC, arrival_id DESC) = 1
"""

LATENESS_CLASSIFICATIONS = f"""
SELECT arrival_id, effective_date,
       max(effective_date) OVER (ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING
                                 AND INTERVAL 1 DAY PRECEDING) - INTERVAL 24 HOUR AS watermark,
       CASE WHEN effective_date IS NULL THEN 'undated'
            WHEN effective_date < watermark THEN 'late' ELSE 'on_time' END AS status
FROM (SELECT arrival_id, CAST(landed_at AS DATE) AS day,
             {parse_timestamp("effective_date")} AS effective_date
      FROM salary_updates)
"""

ENRICHED_SALARY_UPDATES = f"""
SELECT arrival_id, u.employee_id, e.employee_id IS NOT NULL AS matched, job_title, department_id,
       department_name, location, {COMPENSATION} AS total_monthly_compensation
FROM ({_TYPED_UPDATES}) u
LEFT JOIN ({DEDUPLICATED_EMPLOYEES}) e ON u.employee_id = e.employee_id
LEFT JOIN departments USING (department_id)
"""

PAY_JUMP_ALERTS = f"""
SELECT arrival_id, employee_id, lag(arrival_id) OVER arrivals AS previous_arrival_id, base_salary,
       lag(base_salary) OVER arrivals AS previous_base_salary,
       CASE WHEN base_salary >= 3 * CAST(previous_base_salary AS DECIMAL(20,2)) THEN 'up'
            WHEN previous_base_salary >= 3 * CAST(base_salary AS DECIMAL(20,2)) THEN 'down'
       END AS direction
FROM ({_TYPED_UPDATES}) WHERE employee_id IS NOT NULL AND base_salary > 0
WINDOW arrivals AS (PARTITION BY employee_id ORDER BY landed_at, arrival_id)
QUALIFY direction IS NOT NULL
"""
