"""Tables partitioned by key range, so that a change reads and writes only the affected ranges."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, unix_date, xxhash64, zeroifnull
from pyspark.sql.types import DateType, IntegralType

from crewledger.sources import files
from crewledger.sources.versioned import VersionedTable, part_of

KEYS_PER_RANGE_SETTING = "spark.crewledger.keysPerRange"
DEFAULT_KEYS_PER_RANGE = 1_000_000
# Ranges beyond this wrap around to earlier partitions, which caps the folders created per write.
MAX_RANGES = 1024


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning of a table by one key. The range width is fixed at the first write."""

    table: VersionedTable
    key: str

    def range_of(self, df: DataFrame) -> Column:
        """Return each row's range partition value."""
        key = col(self.key)
        key_type = df.schema[self.key].dataType
        if not isinstance(key_type, IntegralType):
            key = unix_date(key) if isinstance(key_type, DateType) else xxhash64(key)
        range_index = floor(zeroifnull(key) / self._width())
        return pmod(range_index, lit(MAX_RANGES)).cast("string")

    def stage(self, df: DataFrame, partition: Column | None = None) -> list[str]:
        """Write rows without publishing, one folder per key range or per ``partition`` value."""
        partition = self.range_of(df) if partition is None else partition
        rebalanced_df = (
            df.withColumn("_range", partition)
            .hint("rebalance", "_range")
            .drop("_range")
        )
        return list(self.table.stage_parts(rebalanced_df, partition).values())

    def holding(self, keys_df: DataFrame, folders: list[str]) -> list[str]:
        """Prune to the folders that may contain any of the keys. A single range is not pruned."""
        if len(set(map(part_of, folders))) < 2:
            return folders
        matched_ranges = {
            row[0]
            for row in keys_df.select(self.range_of(keys_df)).distinct().collect()
        }
        return [
            folder
            for folder in folders
            if part_of(folder) in matched_ranges or not part_of(folder)
        ]

    def _width(self) -> int:
        spark = self.table.spark
        configured_width = int(
            spark.conf.get(KEYS_PER_RANGE_SETTING, str(DEFAULT_KEYS_PER_RANGE))
        )
        return files.load_or_compute(
            spark, f"{self.table.path}/keys_per_range.json", lambda: configured_width
        )
