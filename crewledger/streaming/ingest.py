"""Ingest files from landing folders into append-only tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    col,
    concat,
    lit,
    transform,
    when,
)

from crewledger.functions.text import (
    empty_to_null,
    read_integer,
    read_number,
    read_time,
)
from crewledger.functions.times import timestamp_ntz_literal
from crewledger.operators.layout import compact, with_data_file
from crewledger.plans.intake import ColumnParsers, parse_typed_lines, unreadable
from crewledger.plans.salary_types import parse_salary_fields
from crewledger.schemas import (
    EMPLOYEE_UPDATES_SCHEMA,
    SALARY_COLUMNS,
    SALARY_UPDATES_SCHEMA,
)
from crewledger.sources.csv_files import write_csv
from crewledger.sources.raw import read_raw_table
from crewledger.sources.routing import Route, get_quarantine_name, write_split
from crewledger.sources.uploads import get_field
from crewledger.sources.versioned import Batch
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.csv_feed import EXTRA_COLUMNS, CsvFeed
from crewledger.streaming.flow import Flow
from crewledger.streaming.replay import (
    Landing,
    replay_batches,
    replay,
    build_batch_filters,
)

EMPLOYEE_FEED_TABLE = "bronze.employees_updates"
SALARY_FEED_TABLE = "bronze.salary_updates"
UPLOADED_SALARIES_TABLE = "bronze.uploaded_salaries"
LIVE_SALARIES_TABLE = "gold.live_salary_updates"

ALLOWED_LATENESS_HOURS = 24

SALARY_PARSERS: ColumnParsers = {
    "salary_id": read_integer,
    "employee_id": read_integer,
    "base_salary": read_number,
    "bonus_pct": read_number,
    "effective_date": read_time,
}


def _parse_and_watermark(updates: DataFrame) -> DataFrame:
    """Parse salary fields and add a watermark so that progress reports track event time.

    The append is stateless, so it drops no late rows; ``route_late_updates`` enforces the limit.
    """
    watermark_delay = f"{ALLOWED_LATENESS_HOURS} hours"
    return parse_salary_fields(updates).withWatermark("effective_date", watermark_delay)


EMPLOYEE_CSV_FEED = CsvFeed(
    EMPLOYEE_FEED_TABLE,
    EMPLOYEE_UPDATES_SCHEMA,
    (*EMPLOYEE_UPDATES_SCHEMA.names, "_ingested_at", "_source_file"),
)
SALARY_CSV_FEED = CsvFeed(
    LIVE_SALARIES_TABLE,
    SALARY_UPDATES_SCHEMA,
    ("arrival_id", *SALARY_COLUMNS),
    _parse_and_watermark,
)


def write_landing_csv(feed_df: DataFrame, folder: str) -> None:
    """Append a recorded feed to a landing folder as multiple CSV files."""
    write_csv(
        feed_df.repartition(
            max(2, feed_df.sparkSession.sparkContext.defaultParallelism)
        ),
        folder,
    )


def _rescued() -> Column:
    """Format a line's unknown and unparseable fields as ``;``-separated ``name=value`` pairs."""
    invalid_names = array_compact(
        array(*(when(unreadable(name), name) for name in SALARY_PARSERS))
    )
    valid_names = array_except(lit(list(SALARY_COLUMNS)), invalid_names)
    pairs = transform(
        array_except("header", valid_names),
        lambda name: concat(name, lit("="), get_field(name)),
    )
    return empty_to_null(array_join(pairs, ";"))


def ingest_salary_uploads(uploads_df: DataFrame, warehouse: Warehouse) -> Flow:
    """Build a flow that appends uploaded salary files to a fixed-schema table without data loss.

    Unknown columns and unparseable values go into ``rescued``; malformed lines are quarantined.
    """
    lineage_columns = ["file_path", "line_no"]
    main_route = Route(
        warehouse.table(UPLOADED_SALARIES_TABLE),
        [*lineage_columns, *SALARY_COLUMNS, "rescued"],
    )
    quarantine_route = Route(
        warehouse.table(get_quarantine_name(UPLOADED_SALARIES_TABLE)),
        [*lineage_columns, "line"],
    )
    lines_df = parse_typed_lines(uploads_df, "salaries", SALARY_PARSERS).withColumns(
        {"rescued": _rescued(), "line": when(col("fields").isNull(), col("line"))}
    )

    def write_batch(df: DataFrame, batch: Batch) -> None:
        write_split(
            df, col("line").isNotNull(), main_route, quarantine_route, batch=batch
        )

    checkpoint = warehouse.checkpoint(UPLOADED_SALARIES_TABLE)
    flow = Flow(lines_df.select(*main_route.columns, "line"), checkpoint, write_batch)
    return flow.showing(warehouse, UPLOADED_SALARIES_TABLE)


def bronze_employee_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream employee updates from CSV files into a bronze table, recording each row's source file.

    Each file is ingested once, even across restarts. This layer does no validation or merging.
    """
    warehouse = Warehouse.scratch(spark)
    folder = f"{warehouse.root}/landing/employees"
    write_landing_csv(read_raw_table(spark, data_dir, "employee_updates"), folder)
    EMPLOYEE_CSV_FEED.drain(warehouse, folder)
    return (
        warehouse.table(EMPLOYEE_FEED_TABLE)
        .read()
        .drop("source_file", "landed_at", EXTRA_COLUMNS)
    )


def gold_live_salary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream salary updates from CSV files into a typed, append-only gold table.

    Unparseable values become null instead of failing the stream. Late and duplicate rows are kept.
    """
    warehouse = Warehouse.scratch(spark)
    folder = f"{warehouse.root}/landing/salaries"
    write_landing_csv(read_raw_table(spark, data_dir, "salary_updates"), folder)
    SALARY_CSV_FEED.drain(warehouse, folder)
    return warehouse.table(LIVE_SALARIES_TABLE).read().drop(EXTRA_COLUMNS)


def stream_csv_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream salary uploads into a fixed schema, rescuing new columns and unparseable values.

    Schema drift, such as an office adding a column, neither fails the stream nor loses data:
    anything that does not fit the schema is kept in ``rescued`` as ``name=value``.
    """
    warehouse = Warehouse.scratch(spark)
    uploads_df = read_raw_table(spark, data_dir, "landing_files")
    replay(lambda stream_df: ingest_salary_uploads(stream_df, warehouse), uploads_df)
    return warehouse.table(UPLOADED_SALARIES_TABLE).read()


def stream_sink_compaction(
    spark: SparkSession, data_dir: str, compact_on: date = date(2024, 10, 1)
) -> DataFrame:
    """Stream the salary feed, compact the sink once, and return each row with its data file.

    Every micro-batch writes small files, which slow down reads. Data that landed before
    ``compact_on`` is compacted, and the stream then resumes from its checkpoint.
    """
    feed_df = read_raw_table(spark, data_dir, "salary_updates")
    warehouse = Warehouse.scratch(spark)
    landing = Landing.of(feed_df)
    table = warehouse.table(SALARY_FEED_TABLE)
    updates_df = landing.stream().select("arrival_id", *SALARY_COLUMNS)
    flow = Flow.appending(updates_df, warehouse.checkpoint(SALARY_FEED_TABLE), table)
    before_cutoff = col("landed_at") < timestamp_ntz_literal(compact_on)
    replay_batches(
        flow,
        (
            before_cutoff & batch_filter
            for batch_filter in build_batch_filters(feed_df.filter(before_cutoff))
        ),
        landing,
    )
    compact(table)
    replay_batches(flow, [~before_cutoff], landing)
    return with_data_file(table.read())
