"""Scratch folders on shared storage that survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyport.sources.files import ManagedFolder, escape_glob

_SCOPE_PROPERTY = "tallyport.scratch.scope"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the active scratch scope's folder, or else the checkpoint directory.

    A local session without a checkpoint directory gets a temporary one that is deleted at exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return sc.getLocalProperty(_SCOPE_PROPERTY) or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_root = tempfile.mkdtemp(prefix="tallyport-")
    atexit.register(shutil.rmtree, temp_root, ignore_errors=True)
    sc.setCheckpointDir(temp_root)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, for data that a returned DataFrame reads."""
    return ManagedFolder(spark, _get_scratch_root(spark), label).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """An unused path below ``spark.checkpoint.dir`` that is removed when the block ends."""
    folder = ManagedFolder(spark, _get_scratch_root(spark), label)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data written by this thread's jobs within the block.

    A returned DataFrame may depend on that data, so write or collect results inside the block.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with temporary_folder(spark, "scope") as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new ``path`` or a scratch folder and read it back.

    This truncates lineage, freezes nondeterministic values and gives Spark accurate size
    statistics. Unlike cached blocks, the files survive executor loss.
    """
    spark = df.sparkSession
    path = path or make_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
