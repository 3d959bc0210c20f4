"""SparkSession setup and configuration tuned for the warehouse."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let batches, iterations and restarted streams reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Start high: adaptive query execution coalesces small partitions but cannot add more.
MIN_SHUFFLE_PARTITIONS_ON_CLUSTER = 2000
SHUFFLE_PARTITIONS_PER_CORE = 8


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("crewledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SPARK_CONF, **(extra_conf or {})}).getOrCreate()
    apply_conf_defaults(spark, _get_partitioning_conf(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def _get_partitioning_conf(spark: SparkSession) -> dict[str, str]:
    """Return partitioning defaults for local or cluster mode.

    Local mode splits even small tables across all cores. A cluster starts with a high shuffle
    partition count.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return {
            "spark.sql.shuffle.partitions": str(num_cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        }
    default_partitions = max(
        SHUFFLE_PARTITIONS_PER_CORE * num_cores, MIN_SHUFFLE_PARTITIONS_ON_CLUSTER
    )
    num_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", str(default_partitions)
    )
    return {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions}
