"""Ingest CSV files from a landing folder without failing on bad files or dropping records.

The stream's schema comes from the header of the feed's first file. Each micro-batch checks its
files' headers and re-reads any file that differs using that file's own header. A batch is parsed
only once if all its files match the initial header and that header includes ``arrival_id``.
"""

import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from crewledger.functions.times import instant_to_utc_ntz
from crewledger.sources import files
from crewledger.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    list_batch_files,
    read_oldest_header,
    read_header,
    read_csv_permissive,
    stream_csv,
    build_schema_from_names,
)
from crewledger.sources.routing import Route, get_quarantine_name, write_split
from crewledger.sources.versioned import Batch
from crewledger.sources.warehouse import Warehouse, quoted
from crewledger.streaming.flow import Flow

# Holds a row's undeclared columns as a JSON object, or null if there are none.
EXTRA_COLUMNS = "_extra_columns"
QUARANTINE_COLUMNS = ("_source_file", "reason", "record")

_BYTES_PER_BATCH = 1 << 40


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed's target table, ``declared`` input schema and ``stored`` output columns.

    The ingestion metadata columns are optional in the input. ``source_file`` defaults to the file
    name, ``landed_at`` to its modification time, and ``arrival_id`` to a generated ID that
    increases by batch, file path and line.

    Records that are truncated or contain a value of the wrong type are quarantined as raw text.
    If a file is missing any other declared column, all its records are quarantined as JSON.
    """

    name: str
    declared: StructType
    stored: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def follow(
        self,
        warehouse: Warehouse,
        folder: str,
        *,
        files_per_batch: int = 1000,
        multi_line: bool = True,
    ) -> Flow:
        """Build a flow that appends new files and refreshes the catalog view after each batch."""
        spark = warehouse.spark
        checkpoint = warehouse.checkpoint(self.name)
        main_route = Route(warehouse.table(self.name), [*self.stored, EXTRA_COLUMNS])
        quarantine_route = Route(
            warehouse.table(get_quarantine_name(self.name)), QUARANTINE_COLUMNS
        )
        stream_schema = self._usual_schema(warehouse, folder)

        def headers_match_schema(batch: Batch) -> bool:
            paths = list_batch_files(spark, checkpoint, batch.number)
            try:
                return {read_header(spark, path) for path in paths} == {
                    tuple(stream_schema.names)
                }
            except Py4JJavaError:
                # Raised for e.g. a zero-byte compressed file, which Spark's reader skips.
                return False

        def reparse_and_assign_ids(df: DataFrame, batch: Batch) -> DataFrame:
            # Collects at most files_per_batch rows to the driver.
            file_sizes = dict(
                sorted(df.select("_source_file", "_file_size").distinct().collect())
            )
            paths_by_header = defaultdict(list)
            for path in file_sizes:
                paths_by_header[read_header(spark, unquote(path))].append(path)
            for header, paths in paths_by_header.items():
                if list(header) != stream_schema.names:
                    schema = build_schema_from_names(header, self.declared)
                    reparsed_df = read_csv_permissive(
                        spark, map(unquote, paths), schema, multi_line=multi_line
                    )
                    df = df.filter(~col("_source_file").isin(paths)).union(
                        self._conform(reparsed_df)
                    )
            if any("arrival_id" not in header for header in paths_by_header):
                df = _assign_arrival_ids(df, file_sizes, batch)
            return df

        def write_batch(df: DataFrame, batch: Batch) -> None:
            if "arrival_id" not in stream_schema.names or not headers_match_schema(
                batch
            ):
                df = reparse_and_assign_ids(df, batch)
            df = df.select(
                *dict.fromkeys([*main_route.columns, *quarantine_route.columns])
            )
            write_split(
                df, isnotnull("reason"), main_route, quarantine_route, batch=batch
            )

        options = {"files_per_batch": files_per_batch, "multi_line": multi_line}
        stream_df = self._conform(stream_csv(spark, folder, stream_schema, **options))
        return Flow(stream_df, checkpoint, write_batch).showing(warehouse, self.name)

    def drain(self, warehouse: Warehouse, folder: str, **options: int | bool) -> None:
        """Ingest all available files. Create and register the table even if there are none."""
        flow = self.follow(warehouse, folder, **options)
        table = warehouse.table(self.name)
        previous_version = table.latest()
        flow.drain()
        if table.latest() == previous_version:
            if previous_version is None:
                table.publish(
                    flow.stream.select(*self.stored, EXTRA_COLUMNS).schema, []
                )
            warehouse.register(self.name)

    def _usual_schema(self, warehouse: Warehouse, folder: str) -> StructType:
        """Return the first file's schema, persisted with the checkpoint for reuse on restart."""
        spark = warehouse.spark
        path = f"{warehouse.checkpoint(self.name)}/schema.json"

        def build_initial_schema() -> dict:
            return build_schema_from_names(
                read_oldest_header(spark, folder), self.declared
            ).jsonValue()

        if not files.exists(spark, path) and files.is_empty(spark, folder):
            return self.declared
        return (
            StructType.fromJson(
                files.load_or_compute(spark, path, build_initial_schema)
            )
            or self.declared
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform records to the declared schema, setting ``reason`` on those to quarantine."""
        metadata_defaults = {
            "arrival_id": lit(None),
            "source_file": col("_metadata.file_name"),
            "landed_at": instant_to_utc_ntz(col("_metadata.file_modification_time")),
        }
        input_columns = {
            name: col(quoted(name))
            for name in df.columns
            if name != CORRUPT_RECORD_COLUMN
        }
        columns = metadata_defaults | input_columns
        missing_columns = [name for name in self.declared.names if name not in columns]
        reason = when(isnotnull(CORRUPT_RECORD_COLUMN), "malformed")
        reason = reason.otherwise(
            f"lacks {', '.join(missing_columns)}" if missing_columns else None
        )
        extra_columns = [
            column
            for name, column in input_columns.items()
            if name not in self.declared.names
        ]
        incomplete_record_json = _columns_to_json(
            [*input_columns.values()] if missing_columns else []
        )
        conformed_df = df.select(
            *(
                columns.get(field.name, lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in self.declared
            ),
            _columns_to_json(extra_columns).alias(EXTRA_COLUMNS),
            reason.alias("reason"),
            coalesce(CORRUPT_RECORD_COLUMN, incomplete_record_json).alias("record"),
            current_timestamp().alias("_ingested_at"),
            col("_metadata.file_path").alias("_source_file"),
            col("_metadata.file_size").alias("_file_size"),
            col("_metadata.file_block_start").alias("_split_start"),
        )
        return self.prepare(conformed_df)


def _columns_to_json(columns: list[Column]) -> Column:
    if not columns:
        return lit(None).cast("string")
    return nullif(to_json(struct(*columns)), lit("{}"))


def _assign_arrival_ids(
    df: DataFrame, file_sizes: dict[str, int], batch: Batch
) -> DataFrame:
    """Fill null ``arrival_id`` values with the file split's byte offset plus the row number in it.

    A split has more bytes than rows, so the IDs are unique and increase in line order.
    """
    offsets = accumulate(file_sizes.values(), initial=batch.number * _BYTES_PER_BATCH)
    offset_by_file = from_json(
        lit(json.dumps(dict(zip(file_sizes, offsets)))), "map<string, long>"
    )
    split_window = Window.partitionBy("_source_file", "_split_start").orderBy(
        "_read_order"
    )
    generated_id = (
        offset_by_file[col("_source_file")]
        + col("_split_start")
        + row_number().over(split_window)
    )
    indexed_df = df.withColumn("_read_order", monotonically_increasing_id())
    return indexed_df.withColumn("arrival_id", coalesce("arrival_id", generated_id))
