"""Read and write the landing area, which has one folder of Parquet files per exported batch.

Folders are named ``<batch id>`` or ``batch_id=<batch id>`` and may contain files at any depth.
Every non-hidden, non-empty file is treated as data, regardless of its name. Batches may have
different schemas, including different types for the last-modified column.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import cached_property, partial
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import StructType

from tallyport.functions.records import modified_time_string
from tallyport.schema import LANDED_FILE_SCHEMA, LAST_MODIFIED
from tallyport.session import concurrently
from tallyport.sources import files
from tallyport.sources.layouts import find_incompatible_schemas
from tallyport.sources.memory import create_empty_df
from tallyport.sources.tables import (
    rebalance_for_partitioned_write,
    is_clustered_by,
    union_by_name,
    read_file_stream,
)

_BATCH_PARTITION_PREFIX = "batch_id="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RETIRED_MARKER = "_RETIRED"
_FILE_PATH_COLUMN = "_metadata.file_path"
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandingError(ValueError):
    """Raised when the landing path is missing, contains no data or is ambiguous."""


def _may_contain_data(entry: files.FileEntry) -> bool:
    return not entry.is_hidden and (entry.is_folder or entry.size > 0)


def contains_parquet(spark: SparkSession, pattern: str) -> bool:
    """Return whether a data file exists at or below a path or glob. Stops at the first match."""
    return any(
        not entry.is_folder
        or contains_parquet(spark, f"{files.escape_glob(entry.path)}/*")
        for entry in files.list_matching(spark, pattern)
        if _may_contain_data(entry)
    )


def require_parquet(spark: SparkSession, pattern: str) -> bool:
    """Return True if a path or glob contains Parquet data; raise ``LandingError`` otherwise."""
    if contains_parquet(spark, pattern):
        return True
    if next(files.list_matching(spark, pattern), None) is None:
        raise LandingError(f"{pattern} does not exist")
    raise LandingError(f"{pattern} holds no Parquet file")


def write_batches(records: DataFrame, landing_path: str) -> None:
    """Write records to a new landing area, partitioned by ``batch_id``."""
    if not is_clustered_by(records, "batch_id"):
        records = rebalance_for_partitioned_write(records, "batch_id")
    records.write.partitionBy("batch_id").parquet(landing_path)


def write_success_markers(
    spark: SparkSession, landing_path: str, batch_ids: Iterable[str]
) -> None:
    """Write ``_SUCCESS`` to every batch folder, creating any missing folders for ``batch_ids``."""
    folders = {
        batch_id: f"{landing_path}/{_BATCH_PARTITION_PREFIX}{quote(batch_id, safe='') or _HIVE_DEFAULT_PARTITION}"
        for batch_id in batch_ids
    }
    folders |= LandingArea(spark, landing_path).folders
    marker_paths = [f"{folder}/_SUCCESS" for folder in folders.values()]
    concurrently(spark, *(partial(files.create, spark, path) for path in marker_paths))


def _parse_batch_id(folder_name: str) -> str:
    if not folder_name.startswith(_BATCH_PARTITION_PREFIX):
        return folder_name
    return unquote(
        folder_name.removeprefix(_BATCH_PARTITION_PREFIX).replace(
            _HIVE_DEFAULT_PARTITION, ""
        )
    )


def _extract_batch_id_column(
    spark: SparkSession, parent: str, file_path_column: str
) -> Column:
    """Build an expression that extracts the batch ID from a column of file URIs.

    Equivalent to ``_parse_batch_id`` on the folder directly under ``parent``. Because it runs per
    row, it skips the parent prefix by length and decodes only names that contain an escape.
    A ``batch_id=`` value is percent-encoded twice: in the folder name and again in the URI.
    """

    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    start_pos = len(files.as_uri(spark, parent).rstrip("/").encode()) + 2
    folder_expr = f"substring_index(string(substring(binary({file_path_column}), {start_pos})), '/', 1)"
    value_expr = f"substring({folder_expr}, {len(_BATCH_PARTITION_PREFIX) + 1})"
    return F.expr(
        f"""case when not startswith({folder_expr}, '{_BATCH_PARTITION_PREFIX}')
                     then if(contains({folder_expr}, '%'), {url_decode_sql(folder_expr)}, {folder_expr})
                 when contains({folder_expr}, '%') then {url_decode_sql(url_decode_sql(value_expr))}
                 when {folder_expr} = '{_BATCH_PARTITION_PREFIX}{_HIVE_DEFAULT_PARTITION}' then ''
                 else {value_expr} end"""
    )


def _get_parent_path(path: str) -> str:
    return path.rsplit("/", 1)[0] + "/"


def _uri_to_escaped_path(uri: str) -> str:
    return files.escape_glob(unquote(uri))


def time_as_text(records: DataFrame) -> DataFrame:
    """Convert the last-modified column, if present, to the export's string format."""
    if LAST_MODIFIED not in records.columns:
        return records
    return records.withColumn(LAST_MODIFIED, modified_time_string(records))


def infer_file_schema(spark: SparkSession, *uris: str) -> StructType:
    """Infer the merged schema of files, given their percent-encoded URIs as reported by a scan."""
    return spark.read.parquet(*map(_uri_to_escaped_path, uris), mergeSchema=True).schema


def read_files(
    spark: SparkSession,
    landing_path: str,
    uris: Iterable[str],
    schema: StructType | str,
) -> DataFrame:
    """Read the given files under a base path, in the same format that ``watch_batches`` returns."""
    records = (
        spark.read.schema(schema)
        .options(**_RECURSIVE_LOOKUP_OPTIONS)
        .parquet(*map(_uri_to_escaped_path, uris))
    )
    return records.withColumn(
        "batch_id", _extract_batch_id_column(spark, landing_path, _FILE_PATH_COLUMN)
    )


def get_base_path(uri: str, batch_id: str) -> str:
    """Derive the landing area's base path from the percent-encoded URI of a file in the batch."""
    segments = unquote(uri).split("/")
    batch_index = max(
        i for i, segment in enumerate(segments) if _parse_batch_id(segment) == batch_id
    )
    return "/".join(segments[:batch_index])


class LandingArea:
    """A source of batches located under a base path or matched by a glob pattern.

    Only the top level is listed up front, so a run's cost scales with the batches it reads rather
    than the full landing history. A top-level Parquet file is treated as its own batch.
    Retired (archived) folders are excluded unless ``include_retired`` is set.
    """

    def __init__(self, spark: SparkSession, path: str, include_retired: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.include_retired = include_retired
        self._layouts: dict[str, StructType | None] = {}

    @cached_property
    def folders(self) -> dict[str, str]:
        """Mapping of batch ID to batch path."""
        pattern = self.path if files.is_glob_pattern(self.path) else f"{self.path}/*"
        marker_paths = {
            marker.path
            for marker in files.list_matching(
                self.spark, f"{pattern}/{_RETIRED_MARKER}"
            )
        }
        batch_paths: dict[str, str] = {}
        for entry in filter(
            _may_contain_data, files.list_matching(self.spark, pattern)
        ):
            if (
                f"{entry.path}/{_RETIRED_MARKER}" in marker_paths
                and not self.include_retired
            ):
                continue
            first_path = batch_paths.setdefault(_parse_batch_id(entry.name), entry.path)
            if first_path != entry.path:
                raise LandingError(
                    f"{first_path} and {entry.path} have the same batch id"
                )
        return batch_paths

    def check(self) -> None:
        """Raise ``LandingError`` unless the landing area exists and contains Parquet data."""
        require_parquet(self.spark, self.path)

    def batch_ids(self) -> list[str]:
        """Return all batch IDs in ascending order, including those of empty batches."""
        return sorted(self.folders)

    def layout(self, batch_id: str) -> StructType | None:
        """Return the merged schema of a batch's files, or None if it has no Parquet files."""
        if batch_id not in self._layouts:
            self._layouts[batch_id] = self._merged_layout(
                files.escape_glob(self.folders[batch_id])
            )
        return self._layouts[batch_id]

    def _merged_layout(self, path: str) -> StructType | None:
        try:
            return self.spark.read.parquet(
                path, mergeSchema=True, **_RECURSIVE_LOOKUP_OPTIONS
            ).schema
        except (AnalysisException, Py4JJavaError):
            # Scans skip empty files such as markers, but schema inference from footers does not.
            listing_df = self.spark.read.load(
                path, "binaryFile", **_RECURSIVE_LOOKUP_OPTIONS
            )
            non_empty_uris = [
                uri
                for (uri,) in listing_df.filter("length > 0")
                .select(_FILE_PATH_COLUMN)
                .collect()
            ]
            return (
                infer_file_schema(self.spark, *non_empty_uris)
                if non_empty_uris
                else None
            )

    def with_data(self, batch_ids: Iterable[str]) -> list[str]:
        """Filter ``batch_ids`` to batches that contain at least one Parquet file."""
        batch_ids = list(batch_ids)
        uncached_ids = [
            batch_id for batch_id in batch_ids if batch_id not in self._layouts
        ]
        concurrently(
            self.spark, *(partial(self.layout, batch_id) for batch_id in uncached_ids)
        )
        return [batch_id for batch_id in batch_ids if self.layout(batch_id) is not None]

    def _scan_layouts(
        self, batch_ids: list[str], may_share: bool
    ) -> dict[str, StructType]:
        """Return the read schema for each batch.

        Column types rarely conflict across files, so if ``may_share`` is set, first try to infer
        a merged schema in a single job over all footers instead of running one job per batch.
        """
        if may_share and len(batch_ids) > 1:
            paths = (
                files.escape_glob(self.folders[batch_id]) for batch_id in batch_ids
            )
            with suppress(AnalysisException, Py4JJavaError):
                merged_schema = self.spark.read.parquet(
                    *paths, mergeSchema=True, **_RECURSIVE_LOOKUP_OPTIONS
                ).schema
                return dict.fromkeys(batch_ids, merged_schema)
        return {
            batch_id: self.layout(batch_id) for batch_id in self.with_data(batch_ids)
        }

    def read(
        self,
        batch_ids: Iterable[str] | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read some or all batches as one DataFrame, deriving ``batch_id`` from the folder name.

        Batches with the same schema share a scan. ``prepare`` is applied to each scan, and the
        results are unioned by name with missing columns set to null. Without ``prepare``, the
        last-modified column is converted to a string if its type differs across batches. Any other
        type conflict raises ``LandingError``, since casting could change values. Filtering on
        ``batch_id`` lets Spark prune the files of other batches.
        """
        if batch_ids is None:
            self.check()
            batch_ids = self.batch_ids()
        scan_groups = defaultdict(list)
        for batch_id, batch_schema in self._scan_layouts(
            [*batch_ids], may_share=prepare is None
        ).items():
            path = self.folders[batch_id]
            scan_groups[batch_schema, _get_parent_path(path)].append(
                files.escape_glob(path)
            )
        if not scan_groups:
            raise LandingError(
                f"none of the requested batches in {self.path} holds data"
            )
        scan_dfs = [
            self.spark.read.schema(schema)
            .options(**_RECURSIVE_LOOKUP_OPTIONS)
            .parquet(*paths)
            .withColumn(
                "batch_id",
                _extract_batch_id_column(self.spark, parent, _FILE_PATH_COLUMN),
            )
            for (schema, parent), paths in scan_groups.items()
        ]
        if (
            prepare is None
            and len({dict(df.dtypes).get(LAST_MODIFIED) for df in scan_dfs}) > 1
        ):
            prepare = time_as_text
        prepared_dfs = list(map(prepare, scan_dfs)) if prepare else scan_dfs
        schemas_by_path = {
            paths[0]: df.schema for paths, df in zip(scan_groups.values(), prepared_dfs)
        }
        for path, conflicts in find_incompatible_schemas(schemas_by_path).items():
            raise LandingError(
                f"{path} does not fit the other batches: {'; '.join(conflicts)}"
            )
        return union_by_name(prepared_dfs)

    def sizes(self, batch_ids: Iterable[str] | None = None) -> DataFrame:
        """Return ``batch_id, row_count, file_count`` for batches with data, using only metadata."""
        paths_by_parent = defaultdict(list)
        for path in map(
            self.folders.get, self.folders if batch_ids is None else batch_ids
        ):
            paths_by_parent[_get_parent_path(path)].append(files.escape_glob(path))
        count_dfs = [
            create_empty_df(
                self.spark, "batch_id string, row_count bigint, file_count bigint"
            )
        ]
        for parent, paths in paths_by_parent.items():
            batch_id_column = _extract_batch_id_column(self.spark, parent, "file_path")
            listing_df = (
                self.spark.read.format("binaryFile")
                .options(**_RECURSIVE_LOOKUP_OPTIONS)
                .load(paths)
            )
            rows_df = (
                self.spark.read.schema("_none int")
                .options(**_RECURSIVE_LOOKUP_OPTIONS)
                .parquet(*paths)
            )
            for df, metric in ((listing_df, "file_count"), (rows_df, "row_count")):
                grouped_by_file = df.filter("_metadata.file_size > 0").groupBy(
                    _FILE_PATH_COLUMN
                )
                per_file_df = grouped_by_file.agg(count("*").alias(metric))
                count_dfs.append(per_file_df.withColumn("batch_id", batch_id_column))
        return (
            union_by_name(count_dfs)
            .groupBy("batch_id")
            .agg(
                zeroifnull(F.sum("row_count")).alias("row_count"),
                F.sum("file_count").alias("file_count"),
            )
        )

    def retire(self, batch_ids: Iterable[str]) -> None:
        """Mark batch folders as archived to exclude them from listings. No data is deleted."""
        marker_paths = [
            f"{self.folders.pop(batch_id)}/{_RETIRED_MARKER}" for batch_id in batch_ids
        ]
        missing_paths = [
            path for path in marker_paths if not files.exists(self.spark, path)
        ]
        concurrently(
            self.spark,
            *(partial(files.create, self.spark, path) for path in missing_paths),
        )


class LandingTable:
    """A source of batches stored in a single table with a ``batch_id`` column, not in folders."""

    def __init__(self, records: DataFrame):
        self.spark = records.sparkSession
        self._records = records

    def check(self) -> None:
        """Raise ``LandingError`` if the table has no ``batch_id`` column."""
        if "batch_id" not in self._records.columns:
            raise LandingError("the landing table has no batch_id column")

    def batch_ids(self) -> list[str]:
        """Return all batch IDs in ascending order. Collects only one value per batch."""
        self.check()
        return sorted(
            row.batch_id
            for row in self._records.select("batch_id").distinct().collect()
        )

    def layout(self, batch_id: str) -> StructType:
        """Return the table schema, which all batches share."""
        return self._records.schema

    def read(
        self, batch_ids: Iterable[str], prepare: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the given batches and apply ``prepare``."""
        return prepare(self._records.filter(col("batch_id").isin(list(batch_ids))))


def _reject_glob_pattern(landing_path: str) -> None:
    if files.is_glob_pattern(landing_path):
        raise LandingError(
            f"{landing_path} is a pattern, but a stream needs the base path itself"
        )


def read_file_arrival_stream(
    spark: SparkSession, landing_path: str, **options: str | int
) -> DataFrame:
    """Stream the ``batch_id`` and ``uri`` of each arriving data file without opening it."""
    _reject_glob_pattern(landing_path)
    listing_df = read_file_stream(
        spark, landing_path, _LISTING_SCHEMA, "binaryFile", **options
    )
    return listing_df.filter("length > 0").select(
        _extract_batch_id_column(spark, landing_path, _FILE_PATH_COLUMN).alias(
            "batch_id"
        ),
        col(_FILE_PATH_COLUMN).alias("uri"),
    )


def watch_batches(
    spark: SparkSession,
    landing_path: str,
    schema: StructType | str = LANDED_FILE_SCHEMA,
    **options: str | int,
) -> DataFrame:
    """Stream records from batch folders as they arrive under a base path.

    ``options`` are passed to Spark's file source. Rate limits such as ``maxBytesPerTrigger`` can
    split a batch across micro-batches, so do not set them for jobs that require complete batches.
    """
    _reject_glob_pattern(landing_path)
    records = read_file_stream(
        spark, landing_path, schema, **_RECURSIVE_LOOKUP_OPTIONS, **options
    )
    return records.withColumn(
        "batch_id", _extract_batch_id_column(spark, landing_path, _FILE_PATH_COLUMN)
    )
