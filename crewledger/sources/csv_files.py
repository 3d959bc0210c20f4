"""Read and write CSV exports and landing folders in a dialect that round-trips any string.

The only exception is that CSV cannot distinguish an empty string from null.

Spark can either parse line breaks inside quoted values or split a file across tasks, but not both.
Every reader here takes ``multi_line`` to choose, and behaves the same regardless of file size.
Disable it for very large files with one record per line.
"""

import csv
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from crewledger.sources import files

# RFC 4180 quoting. Spark's defaults would treat backslashes as escapes and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 50_000
LANDING_OPTIONS = {
    # By default a stream skips files over a week older than its newest, as copied files often are.
    "maxFileAge": "36500d",
    # Only recursive listing returns each file once. Non-recursive listing duplicates all files in
    # a batch for every file name in it that looks like a glob pattern.
    "recursiveFileLookup": "true",
}
# Holds the raw text of a record with the wrong number of fields or a value of the wrong type.
CORRUPT_RECORD_COLUMN = "_broken_record"

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_LOG_OFFSET_PATTERN = re.compile(r'"logOffset":(\d+)')
# Disable column pruning: Spark validates a record's field count only if it parses every field.
_PERMISSIVE_OPTIONS = {
    **_CSV_OPTIONS,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}


def write_csv(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Append a DataFrame to a folder as CSV files with headers, without a shuffle."""
    df.write.mode("append").options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(folder)


def resolve_csv_schema(
    spark: SparkSession,
    path: str,
    declared_schema: StructType | None = None,
    *,
    multi_line: bool = True,
) -> StructType:
    """Return the schema of the CSV columns, in header order.

    With ``declared_schema``, only the header is read and undeclared columns default to string.
    Without it, types are inferred by a full scan.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, inferSchema=declared_schema is None
    )
    file_schema = reader.csv(path).schema
    return (
        file_schema
        if declared_schema is None
        else build_schema_from_names(file_schema.names, declared_schema)
    )


def build_schema_from_names(
    names: Sequence[str], declared_schema: StructType
) -> StructType:
    """Build a schema for the given column names, using declared types and defaulting to string."""
    types_by_name = {field.name: field.dataType for field in declared_schema}
    return StructType(
        [StructField(name, types_by_name.get(name, StringType())) for name in names]
    )


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return a file's column names, trimmed and lowercased.

    Empty, duplicate and reserved names are replaced with ``_c<index>``.
    """
    names = [
        name.strip().lower()
        for name in next(csv.reader([files.read_first_line(spark, path)]))
    ]
    return tuple(
        (
            name
            if name and name not in (*names[:index], CORRUPT_RECORD_COLUMN)
            else f"_c{index}"
        )
        for index, name in enumerate(names)
    )


def read_oldest_header(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Return the header of a landing folder's oldest non-empty file, or ``()`` if there is none."""
    files_df = (
        spark.read.options(**LANDING_OPTIONS)
        .load(folder, "binaryFile")
        .filter("length > 0")
    )
    oldest_file = files_df.orderBy("modificationTime", "path").select("path").first()
    return read_header(spark, oldest_file.path) if oldest_file else ()


def read_csv(
    spark: SparkSession,
    path: str,
    declared_schema: StructType | None = None,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, using ``resolve_csv_schema``.

    A missing column or a type mismatch raises an error instead of silently producing nulls.
    """
    schema = resolve_csv_schema(spark, path, declared_schema, multi_line=multi_line)
    if missing_columns := [
        field.name for field in declared_schema or () if field.name not in schema.names
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    return reader.options(enforceSchema=False, mode="FAILFAST").csv(path, schema)


def read_csv_permissive(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read the given files without glob expansion, matching columns by position.

    Malformed records are captured in ``CORRUPT_RECORD_COLUMN`` instead of failing the read.
    """
    escaped_paths = [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path) for path in paths]
    return spark.read.options(**_PERMISSIVE_OPTIONS, multiLine=multi_line).csv(
        escaped_paths, _add_corrupt_record_field(schema)
    )


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    files_per_batch: int,
    multi_line: bool = True,
) -> DataFrame:
    """Stream each CSV file under a landing folder once, parsed as in ``read_csv_permissive``."""
    reader = spark.readStream.schema(_add_corrupt_record_field(schema)).options(
        **_PERMISSIVE_OPTIONS, multiLine=multi_line
    )
    return reader.options(maxFilesPerTrigger=files_per_batch, **LANDING_OPTIONS).csv(
        folder
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> list[str]:
    """List a micro-batch's files from the checkpoint of a query with one ``stream_csv`` source.

    A batch can span several source log entries, and a compacted entry repeats all earlier ones.
    """

    def read_log_offset(batch_number: int) -> int:
        return int(
            _LOG_OFFSET_PATTERN.search(
                files.read_text(spark, f"{checkpoint_dir}/offsets/{batch_number}")
            )[1]
        )

    start_offset = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    entry_paths = (
        f"{checkpoint_dir}/sources/0/{offset}"
        for offset in range(start_offset, read_log_offset(batch_id) + 1)
    )
    log_paths = [
        path if files.exists(spark, path) else f"{path}.compact" for path in entry_paths
    ]
    source_log_df = spark.read.json(log_paths, "path string, batchId long").filter(
        f"batchId >= {start_offset}"
    )
    return [unquote(row.path) for row in source_log_df.collect()]


def _add_corrupt_record_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
