"""Helpers for folders and small metadata files on the file system Spark is configured to use.

This is the only module that calls the Hadoop API directly. It never reads or writes table rows.
"""

import json
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_FIRST_LINE_LENGTH = 1 << 16


class DataSize(NamedTuple):
    """A count of data files and their total size in bytes."""

    files: int
    bytes: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether an existing folder is empty."""
    fs, hadoop_path = _resolve(spark, folder)
    return len(fs.listStatus(hadoop_path)) == 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def partitions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each partition value in a partitioned folder to the name of its subfolder."""
    return {
        name.partition("=")[2]: name
        for name in list_names(spark, folder)
        if "=" in name
    }


def get_data_size(spark: SparkSession, path: str) -> DataSize:
    """Return the number and total size of the data files at or under a path."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    marker_count = int(
        summary.getDirectoryCount() > 0 and exists(spark, f"{path}/_SUCCESS")
    )
    return DataSize(summary.getFileCount() - marker_count, summary.getLength())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target already exists."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/crewledger-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    folder = create_session_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve(spark, folder)
        if not fs.delete(hadoop_path, True):
            raise OSError(f"could not remove {folder}")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a text file, which may be compressed."""
    fs, hadoop_path = _resolve(spark, path)
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(fs.getConf()).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        leading_bytes = bytes(stream.readNBytes(_MAX_FIRST_LINE_LENGTH)).removeprefix(
            BOM_UTF8
        )
    finally:
        stream.close()
    return next(filter(bytes.strip, leading_bytes.splitlines()), b"").decode(
        errors="replace"
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Serialize the content as JSON and write it atomically with ``create``."""
    create(spark, path, json.dumps(content).encode())


def load_or_compute(spark: SparkSession, path: str, compute: Callable[[], Any]) -> Any:
    """Load the value saved at the path, first saving ``compute()`` there if it does not exist."""
    if not exists(spark, path):
        create_json(spark, path, compute())
    return read_json(spark, path)
