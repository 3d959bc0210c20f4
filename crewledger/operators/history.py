"""SCD Type 2 history: one row per version of a key, with inclusive start and exclusive end dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from crewledger.operators.changes import align_by_key
from crewledger.operators.rules import enforce_rules
from crewledger.operators.sequences import Sequences, first_before, following, previous

IS_CURRENT_COLUMN = "is_current"
START_DATE_COLUMN = "effective_start_date"
END = "effective_end_date"


def validity_columns(start: Column, end: Column) -> list[Column]:
    """Build the current flag, start date and end date columns. A null end date means current."""
    end = end.cast("date")
    return [
        end.isNull().alias(IS_CURRENT_COLUMN),
        start.alias(START_DATE_COLUMN),
        end.alias(END),
    ]


def open_versions(df: DataFrame, effective_date: date) -> DataFrame:
    """Return each row as a current version starting on ``effective_date``."""
    return df.select("*", *validity_columns(lit(effective_date), lit(None)))


@dataclass(frozen=True)
class ChangeTracking:
    """Defines which differences between a version and an update start a new version.

    Unless ``nulls_count`` is set, a null on either side is treated as unknown, not as a change.
    """

    columns: Sequence[str]
    nulls_count: bool = False

    def differs(self, old: Column, new: Column) -> Column:
        """Return whether two structs differ in any tracked field. The result is never null."""
        pairs = [(old[name], new[name]) for name in self.columns]
        if self.nulls_count:
            return reduce(
                or_,
                (~old_value.eqNullSafe(new_value) for old_value, new_value in pairs),
            )
        return reduce(
            or_, (old_value != new_value for old_value, new_value in pairs)
        ).eqNullSafe(True)


def merge_versions(
    current_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    tracking: ChangeTracking,
    effective_date: date,
) -> DataFrame:
    """Merge one update per key into the current versions as of ``effective_date``.

    A single join handles every case: a new key opens a version, a tracked change closes one and
    opens the next, and all other versions are unchanged. A version that started on the same date
    was never in effect, so a change replaces it. Closed versions are not needed as input.
    """
    value_cols = [
        name
        for name in current_df.columns
        if name not in (key, IS_CURRENT_COLUMN, START_DATE_COLUMN, END)
    ]
    old, new = col("before"), col("after")

    def build_version(values: Column, start: Column, end: date | None) -> Column:
        fields = (values[name].alias(name) for name in value_cols)
        return struct(*fields, *validity_columns(start, lit(end)))

    unchanged = build_version(old, old[START_DATE_COLUMN], None)
    closed = build_version(old, old[START_DATE_COLUMN], effective_date)
    opened = build_version(new, lit(effective_date), None)
    versions = (
        when(old.isNull(), array(opened))
        .when(new.isNull() | ~tracking.differs(old, new), array(unchanged))
        .when(old[START_DATE_COLUMN] == effective_date, array(opened))
        .otherwise(array(closed, opened))
    )
    return align_by_key(current_df, updates_df.select(key, *value_cols), [key]).select(
        key, inline(versions)
    )


def versions_from_events(
    events_df: DataFrame, sequences: Sequences, tracked_col: str
) -> DataFrame:
    """Build the same history as merging each key's events in order, without iterating.

    An event's start date is its effective date. A key's first event starts a version. If its
    tracked value is null, no later value counts as a change and that version never ends.
    Otherwise the current value is always the last non-null one seen, and an event starts a
    version if and only if its value differs from that.
    """
    value = col(tracked_col)
    compared_df = sequences.fold(
        events_df,
        _began_known=first_before(value.isNotNull()),
        _current=previous(value),
    )
    first_is_non_null = col("_began_known")
    starts_df = compared_df.filter(
        first_is_non_null.isNull() | (first_is_non_null & (value != col("_current")))
    )
    versions_df = sequences.fold(starts_df, **{END: following(col(START_DATE_COLUMN))})
    return versions_df.withColumn(IS_CURRENT_COLUMN, col(END).isNull()).drop(
        "_began_known", "_current"
    )


def versions_from_snapshots(
    snapshots_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with equal tracked values into one version.

    ``snapshots_df`` has one row per key and snapshot, starting on that snapshot's date and ending
    on the next one's. ``end_reason`` indicates whether the key then changed or was absent.
    """
    values = struct(*tracked_cols)
    window = Window.partitionBy(key).orderBy(START_DATE_COLUMN)
    continues_run = (lag(END).over(window) == col(START_DATE_COLUMN)) & (
        lag(values).over(window) == values
    )
    runs_df = (
        snapshots_df.withColumn("_begins", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_begins").over(window))
        .groupBy(key, "_run", *tracked_cols)
        .agg(
            F.min(START_DATE_COLUMN).alias(START_DATE_COLUMN),
            max_by(END, START_DATE_COLUMN).alias(END),
        )
    )
    is_superseded = lead(START_DATE_COLUMN).over(window) == col(END)
    end_reason = when(is_superseded, "changed").when(col(END).isNotNull(), "absent")
    return runs_df.select(
        key,
        *tracked_cols,
        *validity_columns(col(START_DATE_COLUMN), col(END)),
        end_reason.alias("end_reason")
    )


def versions_as_of(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the versions valid on each date, labelled with ``as_of_date``, in a single scan."""
    as_of = col("as_of_date")
    exploded_df = history_df.withColumn(
        "as_of_date", explode(lit(list(dates)).cast("array<date>"))
    )
    return exploded_df.filter(
        (col(START_DATE_COLUMN) <= as_of) & (col(END).isNull() | (as_of < col(END)))
    )


def validate_history(history_df: DataFrame, key: str) -> None:
    """Raise ``RuleViolation`` unless each key's versions are contiguous and end in a current one.

    In a valid history every end date is matched by a start on the same date, and only the key's
    first date has one extra start. Counting these needs no sort, however many versions a key has.
    """
    start, end = col(START_DATE_COLUMN), col(END)
    is_consistent = (col(IS_CURRENT_COLUMN) == end.isNull()) & (
        start <= coalesce(end, start)
    )
    boundaries = array(
        struct(start.alias("day"), lit(1).alias("step")),
        struct(end.alias("day"), lit(-1).alias("step")),
    )
    per_day_df = (
        history_df.select(
            key, is_consistent.eqNullSafe(True).alias("sound"), inline(boundaries)
        )
        .groupBy(key, "day")
        .agg(F.sum("step").alias("net"), bool_and("sound").alias("sound"))
    )
    has_date = col("day").isNotNull()
    net_starts = col("net")
    per_key_df = per_day_df.groupBy(key).agg(
        F.sum(when(~has_date, -net_starts)).alias("open_versions"),
        F.sum(when(has_date, F.abs(net_starts))).alias("loose_ends"),
        bool_and("sound").alias("sound"),
    )
    rules = {
        "one_current_version": col("open_versions") == 1,
        "no_gaps_or_overlaps": col("loose_ends") == 1,
        "consistent_dates": col("sound"),
    }
    enforce_rules(per_key_df, rules, "the history")
