"""DuckDB reference SQL for the change feed and run history, computed from the raw inputs."""

from crewledger.functions.text_sql import parse_date
from crewledger.plans.bronze_sql import EMPLOYEE_AFTER_CSV, IS_VALID_EMPLOYMENT_TYPE
from crewledger.plans.enrichment_sql import CURRENT_PAY


def _build_enriched_sql(source_table: str) -> str:
    return f"""
    SELECT e.*,
           round(CAST(DATE '2025-01-01' - hire_date AS DOUBLE) / 365.25, 1) + 0 AS tenure_years,
           base_salary, bonus_pct, effective_date, pay AS total_monthly_compensation,
           nullif(department_name, '') AS department_name, nullif(location, '') AS location,
           head_count_budget
    FROM (SELECT * REPLACE ({parse_date("hire_date")} AS hire_date)
          FROM (SELECT {EMPLOYEE_AFTER_CSV} FROM {source_table} WHERE {IS_VALID_EMPLOYMENT_TYPE})) e
    JOIN ({CURRENT_PAY}) USING (employee_id) LEFT JOIN departments USING (department_id)
    """


def _build_append_history_sql(table: str, feed: str) -> str:
    count_landed_by = f"SELECT count(*) FROM {feed} WHERE CAST(landed_at AS DATE) <="
    return f"""
    SELECT '{table}', run_date, 'append', ({count_landed_by} run_date),
           ({count_landed_by} run_date) - ({count_landed_by} last_date), 0
    FROM runs
    """


def _build_snapshot_load_sql(date_expr: str) -> str:
    return f"""
    SELECT {EMPLOYEE_AFTER_CSV} FROM employee_snapshots WHERE {IS_VALID_EMPLOYMENT_TYPE} AND snapshot_date = {date_expr}
    """


ENRICHED_CHANGES = f"""
WITH newest AS (
    FROM employee_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM employee_snapshots)),
old_rows AS ({_build_enriched_sql("employees")}),
new_rows AS ({_build_enriched_sql("newest")}),
changes AS (
    SELECT false AS gained, * FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT true, * FROM (FROM new_rows EXCEPT ALL FROM old_rows))
SELECT if(count(*) OVER own = 2 AND count_if(gained) OVER own = 1,
          if(gained, 'update_postimage', 'update_preimage'),
          if(gained, 'insert', 'delete')) AS _change_type, * EXCLUDE (gained)
FROM changes WINDOW own AS (PARTITION BY employee_id)
"""

RUN_HISTORY = f"""
WITH runs AS (
    SELECT snapshot_date AS run_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS last_date
    FROM (SELECT DISTINCT snapshot_date FROM employee_snapshots))
SELECT 'bronze.employees' AS table_name, run_date, 'overwrite' AS operation,
       (SELECT count(*) FROM ({_build_snapshot_load_sql("run_date")})) AS row_count,
       (SELECT count(*) FROM ({_build_snapshot_load_sql("run_date")} EXCEPT ALL {_build_snapshot_load_sql("last_date")})) rows_added,
       (SELECT count(*) FROM ({_build_snapshot_load_sql("last_date")} EXCEPT ALL {_build_snapshot_load_sql("run_date")})) rows_removed
FROM runs
UNION ALL {_build_append_history_sql("bronze.employees_updates", "employee_updates")}
UNION ALL {_build_append_history_sql("gold.live_salary_updates", "salary_updates")}
"""
