"""Default run dates. Jobs never read the system clock, so reruns are deterministic."""

from datetime import date

# Date of the full employee and salary export used for the initial warehouse load.
EXPORT_DATE = date(2024, 1, 1)
# Date on which the first year of updates is merged.
MERGE_DATE = date(2025, 1, 1)
