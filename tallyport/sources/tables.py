"""Helpers for reading and unioning plain Parquet tables and preparing partitioned writes."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from tallyport.sources import files
from tallyport.sources.memory import create_empty_df

_SALTS_PER_PARTITION = 4
_MIN_WRITE_TASKS = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table in a fixed schema. One that does not exist has no rows."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Stream the files under ``path`` recursively, passing ``options`` to the file source.

    Every new file is processed regardless of age. By default Spark would silently skip one that
    was written more than a week before the newest, such as a delayed export.
    """
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    return spark.readStream.schema(schema).options(**options).load(path, file_format)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def reduce_output_files(df: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large input to avoid writing one small file per task."""
    return df.hint("rebalance")


def is_clustered_by(scan_df: DataFrame, column: str) -> bool:
    """Return whether a scan can be written partitioned by ``column`` without a shuffle.

    This requires several tasks. Either each task sees only a few values, as in a table appended
    to batch by batch, or each input file holds one value, so the write does not multiply the file
    count. Otherwise the write would be slow or produce many small files.
    """
    # Counting partitions runs every shuffle in the plan, so prune the other columns first.
    if scan_df.select(column).rdd.getNumPartitions() < _MIN_WRITE_TASKS:
        return False
    task_values_df = scan_df.select(
        spark_partition_id().alias("_task"), column
    ).distinct()
    counts_df = task_values_df.agg(
        count("*"), count_distinct("_task"), count_distinct(column)
    )
    file_count, task_count, value_count = counts_df.first()
    max_files = max(
        2 * (task_count + value_count), task_count + len(scan_df.inputFiles())
    )
    return task_count >= _MIN_WRITE_TASKS and file_count <= max_files


def rebalance_for_partitioned_write(df: DataFrame, *columns: str) -> DataFrame:
    """Shuffle rows so that a write partitioned by ``columns`` produces few, evenly sized files.

    Salting spreads each output partition across several tasks, and rebalancing then coalesces
    small tasks and splits those that are still large. This handles heavily skewed partitions.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % _SALTS_PER_PARTITION)
    return salted_df.hint("rebalance", *columns, "_salt").drop("_salt")
