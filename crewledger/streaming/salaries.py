"""Streaming jobs that maintain tables from the salary feed.

Aggregations use Spark's state store. Jobs that depend on arrival order keep their state in a table
instead, because Spark's per-key stateful operators would send all rows of the shared employee id,
a hot key, through one task. These jobs write output before state: a batch that fails between the
two writes is replayed against the same state, and its already committed output is skipped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    lit,
    make_interval,
    struct,
    when,
)

from crewledger.functions.pay import compensation, currency_code, total
from crewledger.functions.text import read_date, read_number, read_time
from crewledger.operators.joins import lookup_join
from crewledger.operators.keyed import KeyedTable
from crewledger.operators.keys import latest_per_key
from crewledger.operators.sequences import Sequences, previous
from crewledger.plans.current_state import deduplicate_employees
from crewledger.plans.enrichment import PAY_COLUMN, with_department
from crewledger.plans.salary_types import cast_amounts_to_decimal, parse_salary_fields
from crewledger.schemas import AMOUNT_TYPE, ARRIVAL_ORDER, SALARY_COLUMNS
from crewledger.sources.raw import read_raw_table, read_raw_tables
from crewledger.sources.routing import Route, write_split
from crewledger.sources.versioned import Batch
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.flow import Flow
from crewledger.streaming.ingest import ALLOWED_LATENESS_HOURS
from crewledger.streaming.replay import replay

UNIQUE_RECORDS_TABLE = "silver.salary_records"
ON_TIME_UPDATES_TABLE = "silver.timely_salary_updates"
LATE_UPDATES_TABLE = "silver.late_salary_updates"
DAILY_TOTALS_TABLE = "gold.salary_daily_totals"
LATEST_SALARIES_TABLE = "gold.latest_salaries"
ENRICHED_UPDATES_TABLE = "gold.enriched_salary_updates"
PAY_ALERTS_TABLE = "gold.pay_jump_alerts"

PAY_JUMP_FACTOR = 3


def store_each_record_once(updates: DataFrame, warehouse: Warehouse) -> Flow:
    """Deduplicate by ``salary_id``, appending each first arrival and all rows with a null id.

    Records can be re-sent months later, so a watermark cannot be used to expire ids. The state
    store tracks each id's first and last batch time, and a record is new if the two are equal.
    """
    columns = ["arrival_id", *SALARY_COLUMNS]
    has_salary_id = col("salary_id").isNotNull()
    new_records = (
        updates.filter(has_salary_id)
        .withColumn("batch_time", current_timestamp())
        .groupBy("salary_id")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, *SALARY_COLUMNS)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("first.*")
    )
    records = new_records.select(*columns).union(
        updates.filter(~has_salary_id).select(*columns)
    )
    table = warehouse.table(UNIQUE_RECORDS_TABLE)
    checkpoint = warehouse.checkpoint(UNIQUE_RECORDS_TABLE)
    return Flow.appending(records, checkpoint, table, "update").showing(
        warehouse, UNIQUE_RECORDS_TABLE
    )


def get_daily_totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the daily totals table, keyed by effective day and currency."""
    return KeyedTable(
        warehouse.table(DAILY_TOTALS_TABLE), ["effective_day", "currency"]
    )


def keep_daily_totals(updates: DataFrame, warehouse: Warehouse) -> Flow:
    """Upsert running totals per effective day and currency. Late rows are never dropped."""
    amount = col("amount")
    totals = (
        updates.select(
            read_date("effective_date").alias("effective_day"),
            currency_code("currency").alias("currency"),
            read_number("base_salary", AMOUNT_TYPE).alias("amount"),
        )
        .filter(col("effective_day").isNotNull())
        .groupBy("effective_day", "currency")
        .agg(
            count("*").alias("update_count"),
            total(amount).alias("total_base_salary"),
            F.max(amount).alias("max_base_salary"),
        )
    )
    flow = Flow.upserting(
        totals,
        warehouse.checkpoint(DAILY_TOTALS_TABLE),
        get_daily_totals_table(warehouse),
    )
    return flow.showing(warehouse, DAILY_TOTALS_TABLE)


def get_latest_salaries_table(warehouse: Warehouse) -> KeyedTable:
    """Return the latest salaries table, keyed by employee."""
    return KeyedTable(warehouse.table(LATEST_SALARIES_TABLE), ["employee_id"])


def keep_latest_salaries(updates: DataFrame, warehouse: Warehouse) -> Flow:
    """Upsert each employee's latest salary by effective time.

    Backdated rows only increment ``update_count``.
    """
    columns = ["arrival_id", *SALARY_COLUMNS]
    order_cols = ["effective_date", *ARRIVAL_ORDER]
    record = struct(*order_cols, "salary_id", "base_salary", "bonus_pct", "currency")
    latest_df = (
        parse_salary_fields(updates)
        .dropna(subset=["employee_id", "effective_date"])
        .groupBy("employee_id")
        .agg(F.max(record).alias("record"), count("*").alias("update_count"))
        .select("*", "record.*")
        .select(*columns, "update_count")
    )
    table = get_latest_salaries_table(warehouse)
    flow = Flow.upserting(latest_df, warehouse.checkpoint(LATEST_SALARIES_TABLE), table)
    return flow.showing(warehouse, LATEST_SALARIES_TABLE)


def route_late_updates(updates: DataFrame, warehouse: Warehouse) -> Flow:
    """Append on-time updates to the main table and late or undated ones to the late table.

    Spark's watermark advances per batch, so its results would depend on batch boundaries. This
    watermark advances per landing day: it is the latest effective time of all earlier days minus
    the allowed lateness. The state is one maximum per day, so replaying a batch is idempotent.
    """
    state_table = warehouse.table(f"{ON_TIME_UPDATES_TABLE}_state")
    columns = [*updates.columns, "watermark", "status"]
    on_time_route = Route(warehouse.table(ON_TIME_UPDATES_TABLE), columns)
    late_route = Route(
        warehouse.table(LATE_UPDATES_TABLE), [*columns, "effective_text"]
    )
    effective_date = col("effective_date")
    status = (
        when(effective_date.isNull(), "undated")
        .when(effective_date < col("watermark"), "late")
        .otherwise("on_time")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        event_times = batch_df.select("day", "effective_date")
        if state_table.latest():
            event_times = event_times.unionByName(state_table.read())
        state_table.overwrite(
            event_times.groupBy("day").agg(
                F.max(effective_date).alias("effective_date")
            ),
            batch,
        )
        # The state has one row per day, small enough for an unpartitioned window and a broadcast.
        prior_days_window = Window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, -1
        )
        allowed_lateness = make_interval(hours=lit(ALLOWED_LATENESS_HOURS))
        watermarks = state_table.read().select(
            "day", F.max(effective_date).over(prior_days_window) - allowed_lateness
        )
        classified_df = batch_df.join(
            broadcast(watermarks.toDF("day", "watermark")), "day"
        )
        classified_df = classified_df.withColumn("status", status).select(
            *late_route.columns
        )
        write_split(
            classified_df,
            col("status") != "on_time",
            on_time_route,
            late_route,
            batch=batch,
        )

    parsed_df = updates.withColumns(
        {
            "day": col("landed_at").cast("date"),
            "effective_text": effective_date,
            "effective_date": read_time(effective_date),
        }
    )
    flow = Flow(parsed_df, warehouse.checkpoint(ON_TIME_UPDATES_TABLE), write_batch)
    return flow.showing(warehouse, ON_TIME_UPDATES_TABLE, LATE_UPDATES_TABLE)


def staff_directory(employees: DataFrame, departments: DataFrame) -> KeyedTable:
    """Build a lookup table of titles and departments, materialized once for all batches.

    It has one row per employee and excludes employees with conflicting records.
    """
    staff = with_department(deduplicate_employees(employees), departments)
    detail_cols = ["job_title", "department_id", "department_name", "location"]
    table = Warehouse.scratch(employees.sparkSession).table("silver.staff_directory")
    directory = KeyedTable(table, ["employee_id"])
    directory.upsert(
        staff.select("employee_id", lit(True).alias("matched"), *detail_cols)
    )
    return directory


def enrich_updates(
    updates: DataFrame, warehouse: Warehouse, directory: KeyedTable
) -> Flow:
    """Append every update, enriched with compensation and employee details from the directory.

    A plain outer join would shuffle a large directory on every batch. Instead, only the key ranges
    containing the batch's employees are read, then filtered by a join that broadcasts the batch
    when it is small.
    """
    table = warehouse.table(ENRICHED_UPDATES_TABLE)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        lookup_df = directory.read(matching=batch_df.select("employee_id"))
        enriched_df = (
            lookup_join(batch_df, lookup_df, ["employee_id"])
            .withColumn("matched", col("matched").isNotNull())
            .select("arrival_id", *lookup_df.columns, PAY_COLUMN)
        )
        table.append(enriched_df, batch)

    pay_df = cast_amounts_to_decimal(updates).select(
        "arrival_id", "employee_id", compensation().alias(PAY_COLUMN)
    )
    flow = Flow(pay_df, warehouse.checkpoint(ENRICHED_UPDATES_TABLE), write_batch)
    return flow.showing(warehouse, ENRICHED_UPDATES_TABLE)


def alert_on_pay_jumps(
    updates: DataFrame, warehouse: Warehouse, factor: int = PAY_JUMP_FACTOR
) -> Flow:
    """Append an alert when an employee's base salary rises or falls at least ``factor``-fold."""
    alerts_table = warehouse.table(PAY_ALERTS_TABLE)
    state_table = KeyedTable(
        warehouse.table(f"{PAY_ALERTS_TABLE}_state"), ["employee_id"]
    )
    amount = col("base_salary")
    prev_amount = col("before.base_salary")
    direction = when(amount >= factor * prev_amount, "up").when(
        prev_amount >= factor * amount, "down"
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.has_applied(batch):
            return
        sequences = Sequences.sliced(batch_df, ["employee_id"], ARRIVAL_ORDER)
        combined_df = batch_df
        if state_table.table.latest():
            # Drop landed_at so that state rows sort first even if the batch is out of order.
            state_df = state_table.read(matching=batch_df.select("employee_id")).drop(
                "landed_at"
            )
            combined_df = batch_df.unionByName(state_df, allowMissingColumns=True)
        lagged_df = sequences.fold(
            combined_df, before=previous(struct("arrival_id", amount))
        )
        alerts_df = lagged_df.filter(direction.isNotNull()).select(
            "arrival_id",
            "employee_id",
            col("before.arrival_id").alias("previous_arrival_id"),
            amount,
            prev_amount.alias("previous_base_salary"),
            direction.alias("direction"),
        )
        alerts_table.append(alerts_df, batch)
        state_table.upsert(
            latest_per_key(batch_df, ["employee_id"], ARRIVAL_ORDER), batch
        )

    valid_df = updates.select(
        "employee_id",
        *ARRIVAL_ORDER,
        read_number("base_salary", AMOUNT_TYPE).alias("base_salary"),
    ).filter(col("employee_id").isNotNull() & (amount > 0))
    flow = Flow(valid_df, warehouse.checkpoint(PAY_ALERTS_TABLE), write_batch)
    return flow.showing(warehouse, PAY_ALERTS_TABLE)


def _replay_salary_feed(
    spark: SparkSession, data_dir: str, job: Callable[..., Flow]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(job, warehouse=warehouse),
        read_raw_table(spark, data_dir, "salary_updates"),
    )
    return warehouse


def stream_salary_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed salary records, deduplicated by ``salary_id``.

    The first arrival is kept, even if a later one differs. Rows with a null id cannot be
    deduplicated and are all kept.
    """
    return (
        _replay_salary_feed(spark, data_dir, store_each_record_once)
        .table(UNIQUE_RECORDS_TABLE)
        .read()
    )


def stream_salary_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of salary updates per effective day and currency.

    Updates can be backdated by over a year, so a day's totals are never finalised.
    """
    return get_daily_totals_table(
        _replay_salary_feed(spark, data_dir, keep_daily_totals)
    ).read()


def stream_latest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest streamed salary, which backdated rows never overwrite.

    The row with the latest effective time is kept, with ties broken by latest arrival. Rows without
    an employee id or a parseable date are skipped.
    """
    return get_latest_salaries_table(
        _replay_salary_feed(spark, data_dir, keep_latest_salaries)
    ).read()


def stream_late_salary_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every salary update from the on-time and late tables with its watermark and status.

    The status is ``on_time``, ``late`` or ``undated``. Spark would drop late rows silently; here
    they are stored separately for payroll to handle.
    """
    warehouse = _replay_salary_feed(spark, data_dir, route_late_updates)
    on_time_df, late_df = (
        warehouse.table(name).read()
        for name in (ON_TIME_UPDATES_TABLE, LATE_UPDATES_TABLE)
    )
    columns = ["arrival_id", "effective_date", "watermark", "status"]
    return on_time_df.select(*columns).union(late_df.select(*columns))


def stream_salary_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed salary updates enriched with compensation, title and department.

    No update is dropped or duplicated: ``matched`` is false when the employee is missing from the
    export or has conflicting records in it.
    """
    directory = staff_directory(
        *read_raw_tables(spark, data_dir, "employees", "departments")
    )
    job = partial(enrich_updates, directory=directory)
    return (
        _replay_salary_feed(spark, data_dir, job).table(ENRICHED_UPDATES_TABLE).read()
    )


def stream_pay_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for base salaries that rise or fall at least threefold, a sign of entry errors.

    Each positive amount is compared with the same employee's previous one, regardless of its age.
    """
    return (
        _replay_salary_feed(spark, data_dir, alert_on_pay_jumps)
        .table(PAY_ALERTS_TABLE)
        .read()
    )
