"""Column masking and row-level security based on the querying principal.

Policies are resolved when the query is built. A masked column is therefore never read from
storage, and a row filter is pushed down to the Parquet scan as a plain comparison. Policies protect
only what a service returns; direct file access must be restricted with storage permissions.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType

from crewledger.operators.joins import lookup_join


@dataclass(frozen=True)
class Principal:
    """An account and the groups it belongs to."""

    name: str | None
    groups: Collection[str] = ()

    def is_in(self, group: str) -> bool:
        """Return whether the principal is a member of the group, matching the name exactly."""
        return group in set(self.groups)


@dataclass(frozen=True)
class ColumnMask:
    """Masks ``columns`` with null for principals outside ``exempt_group``."""

    columns: Sequence[str]
    exempt_group: str

    def apply(self, df: DataFrame, principal: Principal) -> DataFrame:
        """Apply the mask for the principal. Downstream filters see only the masked values."""
        if principal.is_in(self.exempt_group):
            return df
        masked_columns = {
            name: lit(None).cast(df.schema[name].dataType) for name in self.columns
        }
        return df.withColumns(masked_columns)


@dataclass(frozen=True)
class RowFilter:
    """Limits non-exempt principals to rows whose ``column`` is their name or a granted value."""

    column: str
    exempt_group: str

    def apply(
        self, df: DataFrame, principal: Principal, grants_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows visible to the principal. ``grants_df`` maps ``user_name`` to extra values."""
        if principal.is_in(self.exempt_group):
            return df
        user_name = lit(principal.name).cast("string")
        if grants_df is None:
            return df.filter(
                col(self.column)
                == _cast_name_exact(user_name, df.schema[self.column].dataType)
            )
        account_df = df.sparkSession.range(1).select(user_name.alias("user_name"))
        return lookup_join(
            df, self.visible_values(account_df, grants_df), [self.column], "semi"
        )

    def visible_values(self, accounts_df: DataFrame, grants_df: DataFrame) -> DataFrame:
        """Return distinct pairs of ``user_name`` and visible value for a batch of restricted accounts."""
        accounts_df = accounts_df.select("user_name")
        own_value = _cast_name_exact(
            col("user_name"), grants_df.schema[self.column].dataType
        )
        granted_df = lookup_join(
            grants_df.select("user_name", self.column),
            accounts_df,
            ["user_name"],
            "semi",
        )
        pairs_df = accounts_df.withColumn(self.column, own_value).unionByName(
            granted_df
        )
        return pairs_df.filter(col(self.column).isNotNull()).distinct()


def _cast_name_exact(name: Column, data_type: DataType) -> Column:
    """Cast the name only if it round-trips exactly: ``7`` becomes 7, while ``07`` becomes null."""
    value = name.try_cast(data_type)
    return when(value.cast("string") == name, value)
