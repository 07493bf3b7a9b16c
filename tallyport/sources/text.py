"""Read and write UTF-8 text files as DataFrames with a single ``line`` column."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tallyport.sources import files

_BYTE_ORDER_MARK = "\ufeff"
_BOM_SIZE_BYTES = len(_BYTE_ORDER_MARK.encode())
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
# Name prefixes of the metadata files and folders created by Spark and Hadoop writers.
_WRITER_METADATA_PREFIXES = (
    "_SUCCESS",
    "_temporary",
    "_spark_metadata",
    "_started_",
    "_committed_",
)


def _reject_hidden_files(spark: SparkSession, path: str) -> None:
    for entry in files.find_hidden_entries(spark, path):
        is_metadata = entry.name.startswith(
            _WRITER_METADATA_PREFIXES
        ) or entry.name.endswith(".crc")
        if not is_metadata and files.total_size(spark, entry.path):
            raise ValueError(
                f"Spark does not read {entry.path}; rename it, or skip hidden files"
            )


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that file splits stay the same even if the executor count changes."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    conf_key = "spark.sql.files.minPartitionNum"
    session.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    return session


def _find_boundary_lines(raw_df: DataFrame) -> list[Row]:
    """Return the positions of each file's first and last lines that need special handling.

    ``lost_mark`` is a first line whose BOM was stripped, and ``ends_in_cr`` is a last line ending
    in a bare CR. Spark drops a leading U+FEFF and does not report whether the last line had an LF.
    Both are inferred from the difference between the file size and the total bytes of its lines.
    """
    block_stats_df = raw_df.groupBy("file", "size", "block").agg(
        F.sum(octet_length("value") + 1).alias("bytes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.max(when(col("value").endswith("\r"), col("place"))).alias("last_with_cr"),
    )
    file_stats_df = block_stats_df.groupBy("file", "size").agg(
        (col("size") - F.sum("bytes")).alias("unseen"),
        min_by("first", "block").alias("first"),
        max_by(expr("if(last = last_with_cr, last, null)"), "block").alias("last"),
    )
    has_bom = col("unseen").isin(_BOM_SIZE_BYTES, _BOM_SIZE_BYTES - 1)
    lacks_final_lf = col("unseen").isin(-1, _BOM_SIZE_BYTES - 1)
    boundaries_df = file_stats_df.filter(
        ~col("file").rlike(_COMPRESSED_FILE_PATTERN)
    ).select(
        when(has_bom, col("first")).alias("lost_mark"),
        when(lacks_final_lf, col("last")).alias("ends_in_cr"),
    )
    return boundaries_df.dropna("all").collect()


def _matches_line_positions(positions: Iterable[int | None]) -> Column:
    """Build an IN predicate on ``place``.

    With at most one position per file, the predicate is smaller than Spark's own file listing.
    """
    return expr(
        f"place in ({', '.join(str(p) for p in [-1, *positions] if p is not None)})"
    )


def read_lines(
    spark: SparkSession, path: str, crlf: bool = True, skip_hidden: bool = False
) -> DataFrame:
    """Read lines from a file, a folder tree or a glob pattern. Large files are split.

    Lines end at LF and, if ``crlf`` is set, at CRLF. Any other CR is preserved, as is U+FEFF, even
    as the last or first character of a file. Preserving those two takes an extra pass over the
    files. This is not possible for compressed files, which lose a leading BOM and a trailing CR.

    Spark cannot read files whose names begin with ``_`` or ``.``. A non-empty hidden file raises
    ``ValueError`` unless ``skip_hidden`` is set.
    """
    if not skip_hidden:
        _reject_hidden_files(spark, path)
    raw_df = (
        _clone_session_with_fixed_splits(spark)
        .read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            "value",
            monotonically_increasing_id().alias("place"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("block"),
        )
    )
    boundaries = _find_boundary_lines(raw_df)
    line = col("value")
    line_with_bom = concat(lit(_BYTE_ORDER_MARK), line)
    line = when(
        _matches_line_positions(row.lost_mark for row in boundaries), line_with_bom
    ).otherwise(line)
    preserve_cr = _matches_line_positions(row.ends_in_cr for row in boundaries) | lit(
        not crlf
    )
    line = when(
        line.endswith("\r") & ~preserve_cr, left(line, length(line) - 1)
    ).otherwise(line)
    return _read_bom_only_files(spark, path).union(raw_df.select(line))


def _read_bom_only_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a line for each file containing only U+FEFF, which the text reader treats as empty."""
    binary_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    candidates_df = binary_df.filter(col("length") == _BOM_SIZE_BYTES).selectExpr(
        "string(content) as line"
    )
    return candidates_df.filter(col("line") == _BYTE_ORDER_MARK)


def write_lines(lines: DataFrame, prefix: str) -> None:
    """Write each ``line`` followed by LF to files under ``prefix``, which must not exist yet."""
    lines.select("line").write.text(prefix, lineSep="\n")


def write_texts(df: DataFrame, column: str, prefix: str) -> None:
    """Write multiline texts, many per file, so that ``read_lines`` returns exactly their lines.

    A text without a trailing newline is terminated with CRLF. This separates its last line from
    the next text and preserves any trailing CR as content.
    """
    text = col(column)
    without_final_lf = when(
        text.endswith("\n"), left(text, length(text) - 1)
    ).otherwise(concat(text, lit("\r")))
    write_lines(df.filter(text != "").select(without_final_lf.alias("line")), prefix)
