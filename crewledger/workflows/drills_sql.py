"""DuckDB SQL for the expected recovery drill results, which match those of uninterrupted runs."""

from crewledger.plans.title_history_sql import (
    build_history_query,
    build_merge_source_query,
)

ROWS_AFTER_EACH_RUN = """
SELECT unnest([1, 2, 3, 4]) AS run_no, unnest([early, early, landed, landed]) AS total_rows,
       unnest([early, early, landed, landed]) AS distinct_arrivals,
       unnest([early, 0, landed - early, 0]) AS rows_added
FROM (SELECT count(*) FILTER (landed_at < DATE '2024-07-01') AS early, count(*) AS landed
      FROM salary_updates)
"""

_TWO_MERGES = f"""
{build_merge_source_query("2024-07-02", "landed_at < DATE '2024-07-01'")}
UNION ALL
{build_merge_source_query("2025-01-01", "landed_at >= DATE '2024-07-01'")}
"""

RECOVERED_HISTORY = f"""
SELECT employee_id, job_title, is_current, effective_start_date, effective_end_date
FROM ({build_history_query(_TWO_MERGES)})
"""
