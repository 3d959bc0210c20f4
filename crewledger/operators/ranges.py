"""Range partitioning of any sortable column into ranges of about equal row count."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, to_json, when
from pyspark.sql.types import ArrayType, DataType

_SAMPLES_PER_RANGE = 20
_FULL_PRECISION_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Ranges:
    """Ascending range boundaries, stored as JSON values to support any data type.

    A value frequent enough to span several ranges appears repeatedly in ``cuts``.
    """

    cuts: list[Any]
    kind: DataType

    @classmethod
    def estimate(
        cls, df: DataFrame, value: Column, range_count: int, row_count: int
    ) -> "Ranges":
        """Estimate the boundaries from a sample whose size is bounded by ``range_count``."""
        values_df = df.select(value.alias("value")).filter(col("value").isNotNull())
        sample_size = range_count * _SAMPLES_PER_RANGE
        sample = (
            values_df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
            .orderBy("value")
            .limit(2 * sample_size)
            .select(to_json(struct("value"), _FULL_PRECISION_OPTIONS))
            .collect()
        )
        boundary_rows = (
            sample[len(sample) * i // range_count]
            for i in range(1, range_count)
            if sample
        )
        return cls(
            [json.loads(row[0])["value"] for row in boundary_rows],
            values_df.schema[0].dataType,
        )

    def number(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add the 0-based index of the range containing each value. Nulls go to range 0.

        This is a binary search with one projection per step, which keeps it in generated code.
        """
        df = df.withColumns({"_searched": value, output_column: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = lit(json.dumps(self.cuts[(1 << bit) - 1 :: 2 << bit]))
            midpoint = get(
                from_json(midpoints, ArrayType(self.kind), _FULL_PRECISION_OPTIONS),
                output_column,
            )
            in_upper_half = when(midpoint <= col("_searched"), 1).otherwise(0)
            df = df.withColumn(output_column, 2 * col(output_column) + in_upper_half)
        return df.drop("_searched")
