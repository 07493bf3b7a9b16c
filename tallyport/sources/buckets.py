"""Read and write plain folders as Spark bucketed tables.

A join on the bucket key shuffles only the other side. Spark supports bucketing only through a
catalog, so each read or write registers a temporary external table.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tallyport.functions.columns import quoted, sql_string_literal

_BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.[^/]*$")
# Spark reads a table back after writing it and would otherwise interpret its path as a glob.
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.tallyport_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def parse_bucket_id(path: str) -> int:
    """Extract the bucket ID from a Spark output file name."""
    return int(_BUCKET_ID_PATTERN.search(path)[1])


@dataclass(frozen=True)
class Bucketing:
    """A bucket specification that hash-partitions rows by ``key`` into ``count`` buckets."""

    key: Sequence[str]
    count: int

    def touched_by(self, keys_df: DataFrame, schema: StructType) -> set[int]:
        """Return the bucket IDs that the keys hash to in a table with the given schema."""
        key_columns = (
            col(quoted(name)).try_cast(schema[name].dataType) for name in self.key
        )
        bucket_ids_df = keys_df.select(
            pmod(F.hash(*key_columns), lit(self.count))
        ).distinct()
        return {bucket_id for (bucket_id,) in bucket_ids_df.collect()}

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *map(quoted, self.key))

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, with one file per bucket per task, sorted by key."""
        with _temp_table_name(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
            writer.saveAsTable(
                table_name, format="parquet", path=path, **_NO_GLOB_OPTIONS
            )

    def read(self, spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
        """Read folders matching a glob pattern as a bucketed scan with one partition per bucket."""
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(map(quoted, self.key))}) INTO {self.count} BUCKETS "
                f"LOCATION {sql_string_literal(pattern)}"
            )
            return spark.table(table_name)
