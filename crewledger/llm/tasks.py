"""Utilities for steps that run Python code inside Spark tasks."""

from collections.abc import Iterable, Iterator
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from crewledger.session import apply_conf_defaults
from crewledger.sources import files
from crewledger.sources.scratch import create_scratch_folder

# Limit the batch size: a Python worker holds several copies of a batch outside Spark-managed memory.
_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Workers are reused and retain freed memory by default, so idle ones would stay at peak usage.
_WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(4 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(8 << 20),
}
_ARCHIVE_NAME = "crewledger-tasks.zip"
_ship_lock = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on its executors."""
    apply_conf_defaults(spark, _SPARK_CONF)
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    This is a no-op if the library was imported from an archive, which ``--py-files`` has already
    distributed.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_path = f"{create_scratch_folder(spark)}/{_ARCHIVE_NAME}"
        files.create(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. A larger item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at most ``max_bytes``, or of one oversized batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)
