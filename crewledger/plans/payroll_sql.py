"""DuckDB SQL for the reports on current pay."""

from crewledger.functions.pay_sql import CURRENCY_CODE, MEAN_PAY
from crewledger.plans.enrichment_sql import EMPLOYEES_WITH_PAY, TENURE_YEARS

PAYROLL_ROLLUP = f"""
SELECT CASE grouping(location, department_id)
           WHEN 0 THEN 'department' WHEN 1 THEN 'location' ELSE 'company' END AS level,
       location, department_id, count(*) AS employee_count,
       count(*) FILTER (employment_type = 'full_time') AS full_time_count,
       count(*) FILTER (employment_type = 'part_time') AS part_time_count,
       count(*) FILTER (employment_type = 'contract') AS contract_count,
       employee_count - full_time_count - part_time_count - contract_count AS other_count,
       sum(pay) AS total_payroll
FROM ({EMPLOYEES_WITH_PAY}) GROUP BY ROLLUP (location, department_id)
"""

PAYROLL_BY_CURRENCY = f"""
SELECT department_id, currency, count(*) AS employee_count, sum(pay) AS total_payroll,
       count(currency) OVER (PARTITION BY department_id) > 1 AS mixed
FROM (SELECT department_id, {CURRENCY_CODE} AS currency, pay FROM ({EMPLOYEES_WITH_PAY}))
GROUP BY department_id, currency
"""

TOP_EARNERS = f"""
SELECT department_id, employee_id, pay AS total_monthly_compensation,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY pay DESC) AS INTEGER) AS pay_rank
FROM (SELECT DISTINCT department_id, employee_id, pay FROM ({EMPLOYEES_WITH_PAY}))
WHERE department_id IS NOT NULL AND pay IS NOT NULL
QUALIFY pay_rank <= 3
"""

PAY_POSITIONS = f"""
SELECT job_title, employee_id, pay AS total_monthly_compensation,
       count(*) OVER peers AS peer_count,
       median(CAST(pay AS DOUBLE)) OVER peers AS peer_median,
       CAST(pay AS DOUBLE) / nullif(peer_median, 0) AS pay_ratio,
       (rank() OVER (peers ORDER BY pay) - 1) / peer_count AS share_below
FROM (SELECT DISTINCT job_title, employee_id, pay FROM ({EMPLOYEES_WITH_PAY}))
WHERE job_title IS NOT NULL AND pay IS NOT NULL
WINDOW peers AS (PARTITION BY job_title)
"""

TENURE_SUMMARY = f"""
SELECT location,
       CASE WHEN tenure IS NULL THEN 'unknown' WHEN tenure < 1 THEN 'under_1'
            WHEN tenure < 5 THEN '1_to_5' WHEN tenure < 10 THEN '5_to_10'
            ELSE '10_plus' END AS tenure_band,
       count(*) AS employee_count, avg(tenure) AS avg_tenure_years, {MEAN_PAY} AS avg_compensation
FROM (SELECT *, CASE WHEN hire_date <= DATE '2024-01-01' THEN {TENURE_YEARS} END AS tenure
      FROM ({EMPLOYEES_WITH_PAY}))
GROUP BY ALL
"""
