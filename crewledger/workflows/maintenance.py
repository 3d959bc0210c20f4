"""Table maintenance (Z-ordering and compaction) and file-skipping metrics for the enriched table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from crewledger.operators.joins import union_with_label
from crewledger.operators.layout import (
    cluster_by_zorder,
    compact,
    estimate_filter_costs,
    rank_distinct_values,
    with_data_file,
)
from crewledger.parallel import run_concurrently
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.plans.enrichment import ENRICHED_TABLE, PAY_COLUMN, enrich
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.ingest import EMPLOYEE_FEED_TABLE, LIVE_SALARIES_TABLE

CLUSTER_COLUMNS = ("department_id", "hire_date")


def optimize(warehouse: Warehouse) -> None:
    """Z-order the enriched table and compact both streaming tables without changing any rows."""
    cluster_by_zorder(warehouse.table(ENRICHED_TABLE), CLUSTER_COLUMNS)
    warehouse.register(ENRICHED_TABLE)
    for name in (EMPLOYEE_FEED_TABLE, LIVE_SALARIES_TABLE):
        compact(warehouse.table(name))
        warehouse.register(name)


def compare_layouts(
    layouts: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare the scan cost of an equality filter on each column across layouts of the same rows."""
    reference_df = next(iter(layouts.values()))

    def estimate_column_costs(column: str) -> DataFrame:
        value_ranks = rank_distinct_values(reference_df, column)
        layout_costs = {
            name: estimate_filter_costs(df, column, value_ranks)
            for name, df in layouts.items()
        }
        return union_with_label(layout_costs, "layout")

    column_costs = run_concurrently(
        reference_df.sparkSession,
        *(partial(estimate_column_costs, name) for name in columns)
    )
    report_df = union_with_label(dict(zip(columns, column_costs)), "filter_column")
    return report_df.withColumn(
        "share_skipped", 1 - try_divide("avg_bytes_read", "total_bytes")
    )


def enriched_zorder_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the enriched table by department and hire date and return each row with its data file.

    Sorting by one column would only help filters on that column. With Z-ordering, every file
    covers a narrow range of both.
    """
    table = Warehouse.scratch(spark).table(ENRICHED_TABLE)
    table.overwrite(enrich(*read_raw_tables(spark, data_dir, *EXPORTS), EXPORT_DATE))
    cluster_by_zorder(table, CLUSTER_COLUMNS)
    output_columns = (
        "employee_id",
        *CLUSTER_COLUMNS,
        "job_title",
        PAY_COLUMN,
        "data_file",
    )
    return with_data_file(table.read()).select(*output_columns)


def file_skipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files and bytes read by a department or hire date filter, before and after clustering.

    Returns one row per filter column and layout, averaged over all possible filter values.
    ``share_skipped`` indicates whether the rewrite is worthwhile.
    """
    table = Warehouse.scratch(spark).table(ENRICHED_TABLE)
    table.overwrite(enrich(*read_raw_tables(spark, data_dir, *EXPORTS), EXPORT_DATE))
    unclustered_df = table.read()
    cluster_by_zorder(table, CLUSTER_COLUMNS)
    return compare_layouts(
        {"before": unclustered_df, "after": table.read()}, CLUSTER_COLUMNS
    )
