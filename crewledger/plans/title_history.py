"""``silver.employees``: a version of each employee for every job title held, and reads of it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lead,
    lit,
    struct,
    when,
)

from crewledger.operators.history import (
    IS_CURRENT_COLUMN,
    END,
    START_DATE_COLUMN,
    ChangeTracking,
    validate_history,
    versions_as_of,
    merge_versions,
    open_versions,
    versions_from_events,
)
from crewledger.operators.joins import lookup_join, as_of_join
from crewledger.operators.key_ranges import KeyRanges
from crewledger.operators.keys import latest_per_key
from crewledger.operators.sequences import Sequences
from crewledger.parallel import run_concurrently
from crewledger.plans.current_state import (
    latest_updates,
    quarantine_invalid_rows,
    deduplicate_employees,
)
from crewledger.plans.defaults import EXPORT_DATE, MERGE_DATE
from crewledger.plans.salary_types import dated
from crewledger.schemas import ARRIVAL_ORDER, EMPLOYEE_COLUMNS
from crewledger.sources.raw import read_raw_table, read_raw_tables
from crewledger.sources.versioned import Batch, VersionedTable, part_of
from crewledger.sources.warehouse import Warehouse

HISTORY_TABLE = "silver.employees"
CLOSED_PARTITION = "closed"
TITLE_TRACKING = ChangeTracking(["job_title"])
ROSTER_DATES = (date(2024, 3, 31), date(2024, 6, 30), date(2024, 9, 30))


def write_history(
    table: VersionedTable, versions: DataFrame, as_of: date | None = None
) -> None:
    """Overwrite a history table with the given versions."""
    table.publish(
        versions.schema, _stage_versions(table, versions), overwrite=True, dated=as_of
    )


def write_validated_history(table: VersionedTable, versions: DataFrame) -> None:
    """Overwrite a history table, committing only after the staged files pass validation."""
    staged_folders = _stage_versions(table, versions)
    validate_history(table.read_folders(staged_folders, versions.schema), "employee_id")
    table.publish(versions.schema, staged_folders, overwrite=True)


def _stage_versions(table: VersionedTable, versions: DataFrame) -> list[str]:
    """Stage current versions partitioned by key range, and closed ones in a separate partition."""
    key_ranges = KeyRanges(table, "employee_id")
    partition = when(col(IS_CURRENT_COLUMN), key_ranges.range_of(versions)).otherwise(
        CLOSED_PARTITION
    )
    return key_ranges.stage(versions, partition)


def merge_into_history(
    table: VersionedTable,
    updates: DataFrame,
    merge_date: date,
    tracking: ChangeTracking = TITLE_TRACKING,
    batch: Batch | None = None,
) -> None:
    """Atomically merge each employee's latest update into a history table.

    Only the current versions in the affected key ranges are read and rewritten.
    """
    table_version = table.version()
    if table_version.dated and merge_date < table_version.dated:
        raise ValueError(
            f"cannot merge on {merge_date} into a history last changed on {table_version.dated}"
        )
    open_folders = [
        folder
        for folder in table_version.folders
        if part_of(folder) != CLOSED_PARTITION
    ]
    affected_folders = KeyRanges(table, "employee_id").holding(updates, open_folders)
    target_df = table.read_folders(affected_folders, table_version.schema)
    is_current = col(IS_CURRENT_COLUMN)
    current_df = target_df.filter(is_current)
    merged_df = merge_versions(
        current_df, latest_updates(updates), "employee_id", tracking, merge_date
    )
    # Closed versions share a folder with current ones only after compaction or clustering.
    staged_folders = _stage_versions(
        table, merged_df.unionByName(target_df.filter(~is_current))
    )
    table.publish(
        merged_df.schema,
        staged_folders,
        replacing=affected_folders,
        dated=merge_date,
        batch=batch,
    )


def merge_new_updates(
    table: VersionedTable, feed: VersionedTable, merge_date: date
) -> None:
    """Incrementally merge any updates appended to the feed since the last merge."""
    batch = Batch("employee_feed", feed.version().number)
    if not table.has_applied(batch):
        updates = feed.read_appended(table.last_batch(batch.source) + 1, batch.number)
        merge_into_history(table, updates, merge_date, batch=batch)


def initialise_history(
    table: VersionedTable, export: DataFrame, start_date: date
) -> None:
    """Write an initial version for each employee in the export, unless the history exists."""
    if table.latest() is None:
        write_history(
            table, open_versions(deduplicate_employees(export), start_date), start_date
        )


def build_history(
    warehouse: Warehouse,
    export: DataFrame,
    updates: DataFrame,
    start_date: date,
    merge_date: date,
) -> None:
    """Create ``silver.employees`` from the export unless it exists, then merge the updates."""
    table = warehouse.table(HISTORY_TABLE)

    def create_and_merge() -> None:
        initialise_history(table, export, start_date)
        merge_into_history(table, updates, merge_date)

    run_concurrently(
        warehouse.spark,
        create_and_merge,
        lambda: quarantine_invalid_rows(warehouse, HISTORY_TABLE, export, updates),
    )
    warehouse.register(HISTORY_TABLE)


def classify_updates(current_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each update by how a merge into the current rows would handle it."""
    arrival_order = struct(*ARRIVAL_ORDER)
    current_titles = current_df.select(
        "employee_id", struct("job_title").alias("current")
    )
    employee_lookup = (
        updates.groupBy("employee_id")
        .agg(F.max(arrival_order).alias("last_arrival"))
        .join(current_titles, "employee_id", "left")
    )
    classification = (
        when(col("employee_id").isNull(), "rejected")
        .when(arrival_order != col("last_arrival"), "superseded")
        .when(col("current").isNull(), "new")
        .when(TITLE_TRACKING.differs(col("current"), struct("job_title")), "changed")
        .otherwise("unchanged")
    )
    return lookup_join(updates, employee_lookup, ["employee_id"]).select(
        "arrival_id",
        "employee_id",
        col("current.job_title").alias("current_title"),
        col("job_title").alias("new_title"),
        classification.alias("verdict"),
    )


def build_daily_history(
    export: DataFrame, updates: DataFrame, start_date: date
) -> DataFrame:
    """Build the history that daily merges of the updates landed after the export would produce.

    Only the latest update per employee and day is kept, which bounds each employee's event count.
    """
    valid_updates = updates.select(
        *ARRIVAL_ORDER,
        *EMPLOYEE_COLUMNS,
        col("landed_at").cast("date").alias(START_DATE_COLUMN),
    ).filter(col("employee_id").isNotNull() & (col(START_DATE_COLUMN) > start_date))
    daily_updates = latest_per_key(
        valid_updates, ["employee_id", START_DATE_COLUMN], ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)
    events = (
        deduplicate_employees(export)
        .withColumn(START_DATE_COLUMN, lit(start_date))
        .unionByName(daily_updates)
    )
    versions = versions_from_events(
        events, Sequences(["employee_id"], [START_DATE_COLUMN]), "job_title"
    )
    return versions.select(*EMPLOYEE_COLUMNS, IS_CURRENT_COLUMN, START_DATE_COLUMN, END)


def summarise_title_transitions(history: DataFrame) -> DataFrame:
    """Return transitions, distinct employees and average days in the prior title per title pair."""
    next_title = lead("job_title").over(
        Window.partitionBy("employee_id").orderBy(START_DATE_COLUMN)
    )
    return (
        history.withColumn("to_title", next_title)
        .filter(col(END).isNotNull())
        .groupBy(col("job_title").alias("from_title"), "to_title")
        .agg(
            count("*").alias("moves"),
            count_distinct("employee_id").alias("employee_count"),
            avg(datediff(END, START_DATE_COLUMN)).alias("avg_days"),
        )
    )


def _build_daily_history_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_history(
        *read_raw_tables(spark, data_dir, "employees", "employee_updates"), EXPORT_DATE
    )


def silver_employee_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = EXPORT_DATE,
    merge_date: date = MERGE_DATE,
) -> DataFrame:
    """Return the stored SCD Type 2 history after one merge, ordered by employee and start date.

    Every employee in the export gets a version starting on ``start_date``. Their latest update
    opens a version on ``merge_date`` if they are new or their title is known to have changed.
    """
    export, updates = read_raw_tables(spark, data_dir, "employees", "employee_updates")
    warehouse = Warehouse.scratch(spark)
    build_history(warehouse, export, updates, start_date, merge_date)
    return (
        warehouse.table(HISTORY_TABLE).read().orderBy("employee_id", START_DATE_COLUMN)
    )


def update_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed update as a dry run of the history merge.

    ``rejected`` updates have no ID and ``superseded`` ones have a later update; the rest are
    ``new``, ``changed`` or ``unchanged``. Nothing is written, so a batch can be reviewed first.
    """
    export, updates = read_raw_tables(spark, data_dir, "employees", "employee_updates")
    return classify_updates(deduplicate_employees(export), updates)


def history_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the title history table as if the merge had run on every day updates landed.

    A single merge sees only each employee's latest update. The backfill recovers intermediate
    titles, and is committed only if every employee's versions have no gaps or overlaps.
    """
    table = Warehouse.scratch(spark).table(HISTORY_TABLE)
    write_validated_history(table, _build_daily_history_from_raw(spark, data_dir))
    return table.read()


def roster_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = ROSTER_DATES
) -> DataFrame:
    """Return each employee's job title and its start date as of each of the given dates.

    The roster is read from the daily history, so later updates never alter a past roster.
    """
    days_in_title = datediff("as_of_date", START_DATE_COLUMN).alias("days_in_title")
    roster = versions_as_of(_build_daily_history_from_raw(spark, data_dir), as_of_dates)
    return roster.select(
        "as_of_date", "employee_id", "job_title", START_DATE_COLUMN, days_in_title
    )


def title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each job title transition occurs and the average days before it.

    A transition is a pair of consecutive versions in the daily history. Time in the first title is
    measured from the export date, since earlier history is unknown.
    """
    return summarise_title_transitions(_build_daily_history_from_raw(spark, data_dir))


def salary_title_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each salary update to the employee's job title as of its effective date.

    This lets pay be compared with the role held at the time. The title is null before the
    employee's first version, or when the ID or date is missing.
    """
    updates = dated(read_raw_table(spark, data_dir, "salary_updates"))
    titles = _build_daily_history_from_raw(spark, data_dir).select(
        "employee_id", "job_title", col(START_DATE_COLUMN).alias("title_start_date")
    )
    return as_of_join(
        updates.select("arrival_id", "employee_id", "effective_date"),
        titles,
        key="employee_id",
        day="effective_date",
        start="title_start_date",
    )
