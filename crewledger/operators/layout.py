"""File layout: z-order clustering, compaction, and data skipping estimates."""

from collections.abc import Sequence
from functools import partial
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    getbit,
    lit,
    shiftleft,
    xxhash64,
    zeroifnull,
)

from crewledger.operators.joins import lookup_join
from crewledger.operators.ranges import Ranges
from crewledger.operators.ranks import rank_values
from crewledger.parallel import run_concurrently
from crewledger.sources.scratch import materialize
from crewledger.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_CLUSTERED_FILES = 32

_MAX_CELL_BITS = 13


def interleave_bits(cell_columns: Sequence[str], bits: int) -> Column:
    """Compute the z-value by interleaving the bits of cell indexes below ``2 ** bits``."""
    return sum(
        shiftleft(
            getbit(cell_column, lit(bit)).cast("bigint"),
            bit * len(cell_columns) + offset,
        )
        for bit in range(bits)
        for offset, cell_column in enumerate(reversed(cell_columns))
    )


def cluster_by_zorder(
    table: VersionedTable,
    columns: Sequence[str],
    *,
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = MIN_CLUSTERED_FILES,
) -> None:
    """Rewrite a table in z-order, so that a filter on any of the columns reads few files.

    Each column is bucketed into cells of equal row count, so outliers and skew do not distort the
    grid. Rows within a cell are salted with a hash of their original position, which keeps file
    sizes even when there are many duplicates. Readers see the old files until the rewrite commits.
    """
    version = table.version()
    df = table.read(version.number)
    total_bytes = sum(table.size_of(name).bytes for name in version.folders)
    file_count = max(min_files, ceil(total_bytes / target_bytes))
    bits = min(
        ceil(log2(file_count) / len(columns)) + 3, _MAX_CELL_BITS, 62 // len(columns)
    )
    row_count = df.count()
    cell_columns = [f"_cell_{name}" for name in columns]
    bucketed_df = df.withColumn(
        "_spread", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    # Each sampling job reads only its own column, so together they cost one pass over the files.
    sampling_jobs = (
        partial(Ranges.estimate, df, col(name), 1 << bits, row_count)
        for name in columns
    )
    for cell_column, column, ranges in zip(
        cell_columns, columns, run_concurrently(table.spark, *sampling_jobs)
    ):
        bucketed_df = ranges.number(bucketed_df, col(column), cell_column)
    clustered_df = (
        bucketed_df.select(
            *df.columns, interleave_bits(cell_columns, bits).alias("_z"), "_spread"
        )
        .repartitionByRange(file_count, "_z", "_spread")
        .sortWithinPartitions("_z")
        .select(*df.columns)
    )
    table.publish(
        version.schema, [table.stage(clustered_df)], replacing=version.folders
    )


def compact(table: VersionedTable, *, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact folders of small files into files of about the target size.

    Folders whose files average at least half the target are skipped, so each run rewrites only
    data appended since the previous run. Rows appended during the rewrite are preserved.
    """
    version = table.version()
    sizes = {name: table.size_of(name) for name in version.folders}
    folders_to_compact = [
        name
        for name, size in sizes.items()
        if size.bytes < size.files * target_bytes / 2
    ]
    file_count = max(
        1, round(sum(sizes[name].bytes for name in folders_to_compact) / target_bytes)
    )
    if sum(sizes[name].files for name in folders_to_compact) > file_count:
        compacted_df = table.read_folders(
            folders_to_compact, version.schema
        ).repartition(file_count)
        table.publish(
            version.schema, [table.stage(compacted_df)], replacing=folders_to_compact
        )


def with_data_file(df: DataFrame) -> DataFrame:
    """Add each row's file path as ``data_file``. The input must be read directly from a table."""
    return df.withColumn("data_file", col("_metadata.file_path"))


def rank_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return distinct non-null values with their 0-based rank (``place``) and total (``values``)."""
    ranked_df = rank_values(df.select(column).distinct(), [], column)
    return materialize(
        ranked_df.select(column, "below", "group_size").toDF(column, "place", "values")
    )


def estimate_filter_costs(df: DataFrame, column: str, ranks_df: DataFrame) -> DataFrame:
    """Return one row with the files and bytes an equality filter reads, averaged over distinct values.

    A file must be read if the value lies between the file's minimum and maximum. The fraction of
    filters that hit a file therefore follows from the difference of two ranks from
    ``rank_distinct_values``, which avoids a cross join of values and files.
    """
    file_stats_df = df.groupBy(
        "_metadata.file_path", col("_metadata.file_size").alias("size")
    ).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    min_ranks_df = ranks_df.select(
        col(column).alias("low"), col("place").alias("first"), "values"
    )
    max_ranks_df = ranks_df.select(
        col(column).alias("high"), col("place").alias("last")
    )
    file_stats_df = lookup_join(
        lookup_join(file_stats_df, min_ranks_df, ["low"]), max_ranks_df, ["high"]
    )
    hit_rate = coalesce((col("last") - col("first") + 1) / col("values"), lit(0.0))
    return file_stats_df.agg(
        zeroifnull(F.max("values")).alias("distinct_values"),
        count("*").alias("total_files"),
        zeroifnull(F.sum("size")).alias("total_bytes"),
        zeroifnull(F.sum(hit_rate)).alias("avg_files_read"),
        zeroifnull(F.sum(hit_rate * col("size"))).alias("avg_bytes_read"),
    )
