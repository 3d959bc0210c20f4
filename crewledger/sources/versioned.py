"""Versioned Parquet tables with atomic commits and time travel.

Each load is staged in its own folder, then committed by creating a numbered JSON manifest that
lists the folders making up the table. Readers use the latest manifest, so they never see a partial
write, and a job can overwrite the table it is reading. Nothing is ever deleted.

Each table supports only one writer at a time.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from crewledger.sources import files

# In a keyed table, the version that wrote each row. This column's metadata lists the key columns.
WRITE_VERSION_COLUMN = "_written_in"

_PARTITION_COLUMN = "_part"
_MISSING_IN_KEY = "lacking_in"


def part_of(folder: str) -> str:
    """Return the partition value of a ``stage_parts`` folder, or ``""`` for any other folder."""
    return folder.partition("=")[2]


class Batch(NamedTuple):
    """A source and its monotonically increasing batch number, used to make writes idempotent."""

    source: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot, including the last batch number applied from each source.

    ``dated`` is the as-of date of the data, if the writing job provided one.
    """

    number: int
    schema: StructType
    folders: list[str]
    batches: dict[str, int]
    dated: date | None = None
    published_at: datetime | None = None

    def may_hold(self, *partition_values: str) -> list[str]:
        """Return the folders for the given partition values, plus all unpartitioned folders."""
        return [
            folder
            for folder in self.folders
            if part_of(folder) in ("", *partition_values)
        ]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table stored under ``path``."""

    spark: SparkSession
    path: str

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        version_numbers = self._numbers()
        if not version_numbers:
            raise LookupError(f"no table has been published at {self.path}")
        if version_number is not None and version_number not in version_numbers:
            raise LookupError(f"{self.path} has no version {version_number}")
        return self._load(
            version_numbers[-1] if version_number is None else version_number
        )

    def latest(self) -> Version | None:
        """Return the latest version, or None before the first write."""
        version_numbers = self._numbers()
        return self._load(version_numbers[-1]) if version_numbers else None

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self._load(version_number) for version_number in self._numbers()]

    def version_on(self, as_of_date: date) -> Version | None:
        """Return the latest version dated on or before ``as_of_date``, or None."""
        versions = map(self._load, reversed(self._numbers()))
        return next(
            (
                version
                for version in versions
                if version.dated and version.dated <= as_of_date
            ),
            None,
        )

    def last_batch(self, source: str) -> int:
        """Return the last batch number applied from a source, or -1 if there is none."""
        latest = self.latest()
        return latest.batches.get(source, -1) if latest else -1

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been applied to the table."""
        return batch is not None and self.last_batch(batch.source) >= batch.number

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later writes do not affect the result."""
        version = self.version(version_number)
        return self.read_folders(version.folders, version.schema)

    def read_appended(self, start_version: int, end_version: int) -> DataFrame:
        """Read the rows appended in an inclusive version range, skipping rewrites of older rows."""
        folder_sets = [
            set(self._load(n).folders if n >= 0 else ())
            for n in range(start_version - 1, end_version + 1)
        ]
        added_folders = set().union(
            *(
                current - previous
                for previous, current in pairwise(folder_sets)
                if previous <= current
            )
        )
        return self.read_folders(sorted(added_folders), self._load(end_version).schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders with the given schema."""
        return self.spark.read.schema(schema).parquet(*map(self.location, folders))

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table's data and schema."""
        if not self.has_applied(batch):
            self.publish(df.schema, [self.stage(df)], overwrite=True, batch=batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to the table, matching columns by name."""
        if not self.has_applied(batch):
            self.publish(df.schema, [self.stage(df)], batch=batch)

    def copy_to(
        self, target: "VersionedTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Copy every version to a new table, applying ``transform`` to the data.

        A folder shared by several versions is copied once. Version and batch numbers are
        preserved, so streams can resume against the copy.
        """
        if target.latest():
            raise FileExistsError(target.path)
        copied_folders = {}
        for version in self.history():
            for folder in set(version.folders) - set(copied_folders):
                copied_folders[folder] = target.stage(
                    transform(self.read_folders([folder], version.schema))
                )
            manifest = files.read_json(self.spark, self._version_file(version.number))
            manifest["schema"] = transform(
                self.read_folders([], version.schema)
            ).schema.jsonValue()
            manifest["folders"] = [copied_folders[folder] for folder in version.folders]
            files.create_json(
                self.spark, target._version_file(version.number), manifest
            )

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting data. Existing rows read as null in the new columns."""
        latest = self.version()
        missing_in_metadata = {_MISSING_IN_KEY: latest.folders}
        new_fields = (
            StructField(
                field.name, field.dataType, True, field.metadata | missing_in_metadata
            )
            for field in fields
        )
        self.publish(
            StructType([*latest.schema, *new_fields]), latest.folders, overwrite=True
        )

    def folders_by_lacking_columns(
        self, version: Version
    ) -> dict[tuple[str, ...], list[str]]:
        """Group a version's folders by the columns that were added after they were written."""
        folders_missing_column = {
            field.name: set(field.metadata.get(_MISSING_IN_KEY, ()))
            for field in version.schema
        }
        groups = defaultdict(list)
        for folder in version.folders:
            groups[
                tuple(
                    name
                    for name in folders_missing_column
                    if folder in folders_missing_column[name]
                )
            ].append(folder)
        return groups

    def location(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.path}/data/{folder}"

    def size_of(self, folder: str) -> files.DataSize:
        """Return the file count and total size of a data folder."""
        return files.get_data_size(self.spark, self.location(folder))

    def stage(self, df: DataFrame) -> str:
        """Write a DataFrame to a new folder that is invisible to readers until published."""
        folder = uuid4().hex
        df.write.parquet(self.location(folder))
        return folder

    def stage_parts(self, df: DataFrame, partition_expr: Column) -> dict[str, str]:
        """Stage rows in one pass, partitioned by a boolean or date, and return folders by value."""
        folder = uuid4().hex
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(self.location(folder))
        partition_folders = files.partitions(self.spark, self.location(folder))
        return {value: f"{folder}/{name}" for value, name in partition_folders.items()}

    def publish(
        self,
        schema: StructType,
        staged_folders: Sequence[str],
        *,
        replacing: Sequence[str] = (),
        overwrite: bool = False,
        batch: Batch | None = None,
        dated: date | None = None,
    ) -> None:
        """Commit staged folders as a new version, appending or replacing some or all folders."""
        latest = self.latest() or Version(-1, schema, [], {})
        replaced_folders = set(latest.folders if overwrite else replacing)
        if not replaced_folders <= set(latest.folders):
            raise RuntimeError(
                f"another job has rewritten {self.path} since it was read"
            )
        retained_folders = [
            folder for folder in latest.folders if folder not in replaced_folders
        ]
        if not overwrite:
            _require_same_columns(schema, latest.schema)
            schema = latest.schema
            dated = dated or latest.dated
        manifest = {
            "schema": schema.jsonValue(),
            "folders": [*retained_folders, *staged_folders],
            "batches": latest.batches | dict([batch] if batch else []),
            "dated": dated and dated.isoformat(),
            "published_at": datetime.now(timezone.utc).isoformat(),
        }
        files.create_json(self.spark, self._version_file(latest.number + 1), manifest)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number}.json"

    def _numbers(self) -> range:
        """Return the range of published version numbers.

        Versions are contiguous from 0, so an exponential search avoids listing every manifest.
        """

        def is_published(version_number: int) -> bool:
            return files.exists(self.spark, self._version_file(version_number))

        upper_bound = 0
        while is_published(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return range(
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2,
                key=lambda n: not is_published(n),
            )
        )

    def _load(self, version_number: int) -> Version:
        manifest = files.read_json(self.spark, self._version_file(version_number))
        return Version(
            version_number,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            manifest["batches"],
            manifest["dated"] and date.fromisoformat(manifest["dated"]),
            datetime.fromisoformat(manifest["published_at"]),
        )


def _require_same_columns(
    incoming_schema: StructType, table_schema: StructType
) -> None:
    if {field.simpleString() for field in incoming_schema} != {
        field.simpleString() for field in table_schema
    }:
        raise ValueError(
            f"{incoming_schema.simpleString()} does not fit the table's {table_schema.simpleString()}"
        )
