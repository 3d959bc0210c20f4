"""DuckDB reference query for the columns inferred from the uploads over two ingestion runs."""

from crewledger.functions.text_sql import parse_date, parse_integer, number_of
from crewledger.plans.intake_sql import PARSED_UPLOADS

EVOLVED_COLUMNS = f"""
WITH {PARSED_UPLOADS},
runs AS (
    SELECT file_path,
           if(CAST(landed_at AS DATE) = CAST(min(landed_at) OVER own AS DATE), 1, 2) AS run
    FROM landing_files WINDOW own AS (PARTITION BY feed)),
named AS (
    SELECT feed, column_name, min(run) AS run
    FROM (SELECT *, unnest(header) AS column_name FROM headers) JOIN runs USING (file_path)
    GROUP BY ALL),
fits AS (
    SELECT feed, column_name, run,
           [if({parse_integer("value")} IS NOT NULL, 'bigint', ''),
            if({number_of("value")} IS NOT NULL, 'double', ''),
            if({parse_date("value")} IS NOT NULL AND value NOT LIKE '%:%', 'date', ''),
            if({parse_date("value")} IS NOT NULL, 'timestamp', ''), 'string'] AS kinds
    FROM cells JOIN runs USING (file_path) WHERE value IS NOT NULL),
typed AS (
    SELECT feed, column_name, run AS added_in_run,
           coalesce(nullif(min(kinds[1]), ''), nullif(min(kinds[2]), ''), nullif(min(kinds[3]), ''),
                    nullif(min(kinds[4]), ''), 'string') AS stored_type
    FROM named LEFT JOIN fits USING (feed, column_name, run) GROUP BY ALL),
counted AS (
    SELECT feed, column_name, stored_type, added_in_run, count(kinds) AS filled,
           count(*) FILTER (list_contains(kinds, stored_type)) AS value_count
    FROM typed LEFT JOIN fits USING (feed, column_name) GROUP BY ALL),
stored AS (SELECT feed, count(*) AS row_count FROM data_lines WHERE NOT malformed GROUP BY feed)
SELECT feed, column_name, stored_type, added_in_run, value_count,
       coalesce(row_count, 0) - value_count AS null_count, filled - value_count AS rescued_count
FROM counted LEFT JOIN stored USING (feed)
"""
