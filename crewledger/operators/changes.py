"""Change data capture for keyed tables: compute, store and apply row-level changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from crewledger.operators.joins import lookup_join, union_with_label
from crewledger.sources.versioned import Batch, VersionedTable

COMMIT_VERSION = "_commit_version"
CHANGE_TYPE = "_change_type"
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def align_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, with the other columns in ``before`` and ``after`` structs.

    A struct is null if the key is missing from that side. Keys must be unique and non-null on
    both sides, so the join cannot be skewed.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.select(*keys, struct(*value_cols).alias(side))

    return pack_values(before, "before").join(
        pack_values(after, "after"), list(keys), "full"
    )


def diff(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the change feed between two snapshots, using null-safe comparison.

    A new key yields an insert, a removed key a delete, and a changed key a preimage and postimage.
    Without keys, whole rows are compared as multisets, so an update is a delete and an insert.
    """
    after = after.select(*before.columns)
    if not keys:
        changes_by_type = {
            DELETE: before.exceptAll(after),
            INSERT: after.exceptAll(before),
        }
        return union_with_label(changes_by_type, CHANGE_TYPE)
    old, new = col("before"), col("after")

    def build_change(change_type: str, values: Column) -> Column:
        return struct(lit(change_type).alias(CHANGE_TYPE), values.alias("values"))

    changes = (
        when(old.isNull(), array(build_change(INSERT, new)))
        .when(new.isNull(), array(build_change(DELETE, old)))
        .otherwise(array(build_change(PREIMAGE, old), build_change(POSTIMAGE, new)))
    )
    changed_df = align_by_key(before, after, keys).filter(~old.eqNullSafe(new))
    return changed_df.select(*keys, inline(changes)).select(
        *keys, CHANGE_TYPE, "values.*"
    )


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``after`` (``_copies``) and delta (``_net``)."""
    signed_df = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    after_count = count_if(col("_sign") > 0).alias("_copies")
    return signed_df.groupBy(*before.columns).agg(
        after_count, F.sum("_sign").alias("_net")
    )


def diff_copies(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the change feed of a table that may contain duplicate keys and rows.

    Emits one row per occurrence added or removed. A non-null key with exactly one row removed and
    exactly one added is an update. All other changes are deletes and inserts.
    """
    net_change = col("_net")
    changed_df = diff_row_counts(before, after).filter(net_change != 0)
    is_update = (F.sum(net_change) == 0) & (F.sum(F.abs(net_change)) == 2)
    # Exclude null keys here rather than in the join. The join's filter would be pushed down to the
    # scans on one side only, so the two sides could no longer share a single pass over the tables.
    for key in keys:
        is_update &= col(key).isNotNull()
    update_flags_df = changed_df.groupBy(*keys).agg(is_update.alias("_updated"))
    change_type = (
        when(col("_updated"), when(net_change < 0, PREIMAGE).otherwise(POSTIMAGE))
        .when(net_change < 0, DELETE)
        .otherwise(INSERT)
    )
    exploded_type = explode(
        array_repeat(change_type, F.abs(net_change).cast("int"))
    ).alias(CHANGE_TYPE)
    return lookup_join(changed_df, update_flags_df, keys, nulls_match=True).select(
        exploded_type, *before.columns
    )


def apply_changes(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply one version of a change feed and return the resulting snapshot.

    Uses an anti join rather than a full join, so the table is not shuffled when the feed is small.
    """
    unchanged_df = df.join(changes_df.select(*keys), list(keys), "anti")
    upserts_df = changes_df.filter(col(CHANGE_TYPE).isin(INSERT, POSTIMAGE))
    return unchanged_df.unionByName(upserts_df.select(*df.columns))


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df`` and label each row with its ``outcome``."""
    old, new = col("before"), col("after")
    outcome = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged_df = align_by_key(
        target_df, updates_df.select(*target_df.columns), keys
    ).select(*keys, coalesce(new, old).alias("values"), outcome.alias("outcome"))
    return merged_df.select(*keys, "values.*", "outcome")


def write_changes(feed: VersionedTable, changes_df: DataFrame) -> None:
    """Overwrite a stored change feed, partitioned by commit version."""
    partitions = feed.stage_parts(changes_df, col(COMMIT_VERSION))
    feed.publish(changes_df.schema, list(partitions.values()), overwrite=True)


def read_changes(
    feed: VersionedTable, start_version: int, end_version: int
) -> DataFrame:
    """Read the changes in an inclusive version range, scanning only the relevant partitions."""
    snapshot = feed.version()
    changes_df = feed.read_folders(
        snapshot.may_hold(*map(str, range(start_version, end_version + 1))),
        snapshot.schema,
    )
    return changes_df.filter(col(COMMIT_VERSION).between(start_version, end_version))


def record_changes(
    table: VersionedTable,
    feed: VersionedTable,
    keys: Sequence[str],
    compare: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = diff,
) -> None:
    """Append the changes of every table version not yet recorded in the change feed.

    If a job stops after committing to the table but before calling this, the next call catches up.
    """
    start_version = max(feed.last_batch(COMMIT_VERSION), 0) + 1
    for version in range(start_version, table.version().number + 1):
        changes_df = compare(table.read(version - 1), table.read(version), keys)
        version_col = lit(version).cast("bigint").alias(COMMIT_VERSION)
        feed.append(changes_df.select(version_col, "*"), Batch(COMMIT_VERSION, version))
