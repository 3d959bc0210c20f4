"""DuckDB reference query for the records that must get an anomaly score. Scores are excluded."""

from crewledger.plans.enrichment_sql import DATED_SALARIES

SCORED_RECORDS = f"SELECT DISTINCT * EXCLUDE (currency) FROM ({DATED_SALARIES})"
