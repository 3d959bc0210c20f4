"""Ingest uploads with no declared schema, using schema inference and additive schema evolution."""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    create_map,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from crewledger.operators.joins import union_with_label
from crewledger.parallel import run_concurrently
from crewledger.plans.intake import (
    EXPECTED_COLUMNS,
    PARSERS_BY_TYPE,
    infer_column_types,
)
from crewledger.sources.raw import read_raw_table
from crewledger.sources.routing import Route, get_quarantine_name, write_split
from crewledger.sources.uploads import get_field, parse_lines
from crewledger.sources.versioned import Batch
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.flow import Flow
from crewledger.streaming.replay import Landing

_METADATA_SCHEMA = "_source_file string, _line_no bigint, _rescued map<string, string>"


class EvolvingFeed:
    """The table for one feed's uploads. Inferred types persist across runs in its stored schema.

    Each run streams the new files' lines into a staging table (``inbox``) and then infers types
    over all of them, so a new column's type does not depend on micro-batch boundaries. Types never
    change afterwards: an unparseable value becomes null and its raw text is kept in ``_rescued``.
    """

    def __init__(self, warehouse: Warehouse, feed: str):
        self.warehouse = warehouse
        self.name = f"bronze.inferred_{_sanitise_name(feed)}"
        self.table = warehouse.table(self.name)
        self.inbox = warehouse.table(f"{self.name}_inbox")
        self.quarantine = warehouse.table(get_quarantine_name(self.name))

    def run(self, uploads_df: DataFrame) -> None:
        """Ingest the files in the stream that earlier runs have not processed."""
        if self.table.latest() is None:
            self.table.publish(StructType.fromDDL(_METADATA_SCHEMA), [])
        checkpoint = self.warehouse.checkpoint(self.name)
        Flow.appending(parse_lines(uploads_df), checkpoint, self.inbox).drain()
        inbox_version = self.inbox.latest()
        if inbox_version and not self.table.has_applied(
            batch := Batch("inbox", inbox_version.number)
        ):
            lines_df = self.inbox.read_appended(
                self.table.last_batch(batch.source) + 1, batch.number
            )
            self._add_new_columns(lines_df)
            self._append(lines_df.filter(~col("is_header")), batch)
        self.warehouse.register(self.name)

    def profile(self) -> DataFrame:
        """Report each inferred column's type, first run, and non-null, null and rescued counts."""
        column_stats = (
            struct(
                lit(header),
                lit(field.dataType.simpleString()),
                lit(field.metadata["run"]),
                count(field.name),
                count_if(isnull(field.name)),
                count_if(map_contains_key("_rescued", header)),
            )
            for header, field in self._columns().items()
        )
        stats_type = """array<struct<column_name: string, stored_type: string, added_in_run: int,
            value_count: bigint, null_count: bigint, rescued_count: bigint>>"""
        stats_df = self.table.read().agg(
            array(*column_stats).cast(stats_type).alias("columns")
        )
        return stats_df.select(inline("columns"))

    def _columns(self) -> dict[str, StructField]:
        schema = self.table.version().schema
        return {
            field.metadata["header"]: field
            for field in schema
            if "header" in field.metadata
        }

    def _add_new_columns(self, lines_df: DataFrame) -> None:
        # Each run that stores lines publishes one quarantine version, so versions count the runs.
        existing_fields = self._columns()
        run_number = len(self.quarantine.history()) + 1
        new_headers = array_except(
            "header", lit(list(existing_fields)).cast("array<string>")
        )
        inferred_df = infer_column_types(lines_df.filter(size(new_headers) > 0))
        new_fields = StructType()
        for name, type_name in sorted(
            inferred_df.select("column_name", "inferred_type").collect()
        ):
            if name not in existing_fields:
                metadata = {"header": name, "run": run_number}
                new_fields.add(
                    _sanitise_name(name), DataType.fromDDL(type_name), metadata=metadata
                )
        if new_fields:
            self.table.add_columns(new_fields.fields)

    def _append(self, lines_df: DataFrame, batch: Batch) -> None:
        fields = self._columns()
        parsed_values = {
            header: _parse_field(header, field) for header, field in fields.items()
        }
        rescued_entries = (
            expr
            for header, value in parsed_values.items()
            for expr in (lit(header), when(value.isNull(), get_field(header)))
        )
        rescued_map = create_map(*rescued_entries).cast("map<string, string>")
        parsed_df = lines_df.select(
            col("file_path").alias("_source_file"),
            col("line_no").alias("_line_no"),
            map_filter(rescued_map, lambda _, raw_value: raw_value.isNotNull()).alias(
                "_rescued"
            ),
            *(
                value.alias(fields[header].name)
                for header, value in parsed_values.items()
            ),
            when(isnull("fields"), col("line")).alias("_line"),
        )
        main_route = Route(self.table, parsed_df.drop("_line").columns)
        quarantine_route = Route(self.quarantine, ["_source_file", "_line_no", "_line"])
        write_split(
            parsed_df, isnotnull("_line"), main_route, quarantine_route, batch=batch
        )


def _sanitise_name(name: str) -> str:
    """Return the name unchanged if it is a safe column or table name, otherwise hex-encode it."""
    return name if re.fullmatch("[a-z][a-z0-9_]*", name) else f"_x{name.encode().hex()}"


def _parse_field(header: str, field: StructField) -> Column:
    parser = PARSERS_BY_TYPE.get(field.dataType.simpleString())
    return parser(get_field(header)) if parser else get_field(header)


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's inferred columns after two ingestion runs with no declared schema.

    The first run infers types from the first day's uploads only. The report shows which columns
    the second run added, and how many later values failed to parse and were rescued.
    """
    uploads_df = read_raw_table(spark, data_dir, "landing_files")
    warehouse = Warehouse.scratch(spark)
    landed_date = col("landed_at").cast("date")

    def ingest_and_profile(feed: str) -> DataFrame:
        feed_df = uploads_df.filter(col("feed") == feed)
        table = EvolvingFeed(warehouse, feed)
        landing = Landing.of(feed_df)
        is_first_day = landed_date == lit(feed_df.agg(F.min(landed_date)).first()[0])
        for run_filter in (is_first_day, ~is_first_day):
            landing.land(run_filter)
            table.run(landing.stream())
        return table.profile()

    observed_feeds = {
        row.feed for row in uploads_df.select("feed").distinct().collect()
    }
    feeds = sorted(observed_feeds | set(EXPECTED_COLUMNS))
    profiles = run_concurrently(
        spark, *(partial(ingest_and_profile, feed) for feed in feeds)
    )
    return union_with_label(dict(zip(feeds, profiles)), "feed")
