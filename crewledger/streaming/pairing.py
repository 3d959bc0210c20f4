"""Stream-stream join of employee updates with the salary updates that follow them."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    make_interval,
    pmod,
    sequence,
    unix_seconds,
)

from crewledger.functions.times import ntz_to_utc_instant, seconds_between
from crewledger.sources import files
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.flow import Flow
from crewledger.streaming.replay import replay

PAIRS_TABLE = "gold.update_salary_pairs"
JOIN_WINDOW_HOURS = 168
# How far a row may lag its feed's newest row. Feeds are ordered, so this only covers ties.
WATERMARK_DELAY = "1 hour"
# Week buckets a row is replicated to, relative to its landing week. Rows join on the employee
# update's week, so the extra bucket goes to the salary feed, which salting replicates less.
WEEK_OFFSETS = {"employee_feed": [0], "salary_feed": [-1, 0]}
# Checkpoints without saved week offsets join on the salary update's week.
_FALLBACK_WEEK_OFFSETS = {"employee_feed": [0, 1], "salary_feed": [0]}


class SaltCounts(NamedTuple):
    """Number of salt buckets per employee id and week for each feed.

    Every id is salted, so hot keys need not be known in advance. The cost is that each row is
    replicated once per salt of the other feed. The employee updates that can match a salary
    update span two week buckets, so they are split in two even without salting.
    """

    employee_feed: int = 1
    salary_feed: int = 4


def _explode_week_buckets(offsets: list[int]) -> Column:
    landing_week = floor(
        unix_seconds(ntz_to_utc_instant(col("landed_at"))) / (JOIN_WINDOW_HOURS * 3600)
    )
    return explode(array(*(landing_week + offset for offset in offsets))).alias("week")


def _add_salt_keys(
    df: DataFrame, salt_col: str, other_salt_col: str, salts: dict[str, int]
) -> DataFrame:
    """Salt rows and replicate them across the other feed's salts, so each pair joins only once."""
    salted_df = df.withColumn(
        salt_col, pmod(F.hash("arrival_id"), lit(salts[salt_col]))
    )
    return salted_df.withColumn(
        other_salt_col, explode(sequence(lit(0), lit(salts[other_salt_col] - 1)))
    )


def _prepare_join_side(df: DataFrame, side: str) -> DataFrame:
    return (
        df.filter(col("employee_id").isNotNull())
        .withColumn(f"{side}_time", ntz_to_utc_instant(col("landed_at")))
        .withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("arrival_id", "landed_at")}
        )
        .withWatermark(f"{side}_time", WATERMARK_DELAY)
    )


def pair_feeds(
    employee_updates: DataFrame,
    salary_updates: DataFrame,
    warehouse: Warehouse,
    salts: SaltCounts = SaltCounts(),
) -> Flow:
    """Join each employee update to the same id's salary updates within a week and append the pairs.

    Watermarks let Spark evict state for rows that can no longer match. The join key adds a week
    bucket and two salts to the id, spreading a hot key over many state partitions. Week offsets
    and salt counts determine how state is partitioned, so the first run's values are saved and
    reused for the lifetime of the checkpoint.
    """
    checkpoint = warehouse.checkpoint(PAIRS_TABLE)
    layout = salts._asdict() | {"weeks": WEEK_OFFSETS}
    saved_layout = files.load_or_compute(
        warehouse.spark, f"{checkpoint}/salts.json", lambda: layout
    )
    week_offsets = saved_layout.get("weeks", _FALLBACK_WEEK_OFFSETS)
    common_cols = ["arrival_id", "landed_at", "employee_id"]
    employee_df = employee_updates.select(
        *common_cols, "job_title", _explode_week_buckets(week_offsets["employee_feed"])
    )
    employee_df = _add_salt_keys(
        employee_df, "employee_feed", "salary_feed", saved_layout
    )
    salary_df = salary_updates.select(
        *common_cols, "salary_id", _explode_week_buckets(week_offsets["salary_feed"])
    )
    salary_df = _add_salt_keys(salary_df, "salary_feed", "employee_feed", saved_layout)
    window_start = col("employee_time")
    window_end = window_start + make_interval(hours=lit(JOIN_WINDOW_HOURS))
    delay = seconds_between(col("employee_landed_at"), col("salary_landed_at"))
    pairs = (
        _prepare_join_side(employee_df, "employee")
        .join(
            _prepare_join_side(salary_df, "salary"),
            ["employee_id", "week", *SaltCounts._fields],
        )
        .filter(col("salary_time").between(window_start, window_end))
        .select(
            "employee_arrival_id",
            "salary_arrival_id",
            "employee_id",
            "job_title",
            "salary_id",
            delay.alias("delay_seconds"),
        )
    )
    return Flow.appending(pairs, checkpoint, warehouse.table(PAIRS_TABLE)).showing(
        warehouse, PAIRS_TABLE
    )


def stream_update_salary_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee updates joined to the salary updates that landed within a week after them.

    The result shows which job changes were followed by a pay change.
    """
    feeds = read_raw_tables(spark, data_dir, "employee_updates", "salary_updates")
    warehouse = Warehouse.scratch(spark)
    replay(partial(pair_feeds, warehouse=warehouse), *feeds)
    return warehouse.table(PAIRS_TABLE).read()
