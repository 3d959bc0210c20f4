"""Tables with one row per key, designed for frequent small upserts."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crewledger.operators.joins import lookup_join
from crewledger.operators.key_ranges import KeyRanges
from crewledger.operators.keys import latest_per_key
from crewledger.sources.versioned import (
    WRITE_VERSION_COLUMN,
    Batch,
    VersionedTable,
    part_of,
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, range-partitioned by its first key. Upserts write only changed rows.

    Reads deduplicate to the latest row per key. To bound read cost, every ``fold_after`` upserts
    to a range are compacted into one folder. The range's oldest folder is rewritten only once the
    newer ones have reached half its size.
    """

    table: VersionedTable
    keys: Sequence[str]
    fold_after: int = 16

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed to the table."""
        return self.table.has_applied(batch)

    def create_if_missing(self, df: DataFrame) -> None:
        """Write the initial rows if the table does not exist yet."""
        if self.table.latest() is None:
            self.upsert(df)

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically insert or replace rows. ``df`` must have at most one row per key."""
        if self.has_applied(batch):
            return
        latest_version = self.table.latest()
        write_version = lit(latest_version.number + 1 if latest_version else 0)
        versioned_df = df.select(
            "*",
            write_version.alias(
                WRITE_VERSION_COLUMN, metadata={"keys": list(self.keys)}
            ),
        )
        self.table.publish(
            versioned_df.schema, self._ranges().stage(versioned_df), batch=batch
        )
        self._fold()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the key prefixes in ``matching``."""
        return latest_per_key(
            self.read_writes(matching), self.keys, [WRITE_VERSION_COLUMN]
        ).drop(WRITE_VERSION_COLUMN)

    def read_writes(self, matching: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include superseded rows. Only the matching key ranges are scanned."""
        version = self.table.version()
        if matching is None:
            return self.table.read_folders(version.folders, version.schema)
        folders = self._ranges().holding(matching, version.folders)
        df = self.table.read_folders(folders, version.schema)
        return lookup_join(df, matching.distinct(), matching.columns, "semi")

    def _ranges(self) -> KeyRanges:
        return KeyRanges(self.table, self.keys[0])

    def _fold(self) -> None:
        table, version = self.table, self.table.version()
        folders_by_range = defaultdict(list)
        folders_to_compact = []
        for folder in version.folders:
            folders_by_range[part_of(folder)].append(folder)
        for folders in folders_by_range.values():
            if len(folders) > self.fold_after:
                base_size, *delta_sizes = (
                    table.size_of(folder).bytes for folder in folders
                )
                folders_to_compact += (
                    folders if 2 * sum(delta_sizes) >= base_size else folders[1:]
                )
        if folders_to_compact:
            writes_df = table.read_folders(folders_to_compact, version.schema)
            latest_df = latest_per_key(writes_df, self.keys, [WRITE_VERSION_COLUMN])
            table.publish(
                version.schema,
                self._ranges().stage(latest_df),
                replacing=folders_to_compact,
            )
