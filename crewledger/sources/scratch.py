"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crewledger.session import is_local, get_shuffle_partitions
from crewledger.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting, because there every task sees the same disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crewledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    return files.create_session_folder(spark, get_checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but also allows downstream column pruning and
    gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, partition_column: str
) -> tuple[DataFrame, set[str]]:
    """Materialize a DataFrame partitioned by a column, and return it with its partition values.

    The values let an iterative algorithm check for convergence without running another job, and
    filters on the column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(df.schema).parquet(path), set(
        files.partitions(spark, path)
    )


def materialize_bucketed(df: DataFrame, bucket_key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by a key, so grouping or joining on it avoids a shuffle.

    Spark stores bucketing metadata only in the catalog. The catalog table is dropped immediately,
    which does not affect the data files or the returned DataFrame's plan.
    """
    spark = df.sparkSession
    table_name = f"default.crewledger_{uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    df.write.bucketBy(
        min(get_shuffle_partitions(spark), max_buckets), bucket_key
    ).saveAsTable(
        table_name,
        "parquet",
        path=f"{create_scratch_folder(spark)}/rows",
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
