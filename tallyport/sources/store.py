"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder that is being read destroys it. Every
write therefore goes to a new folder, and a small versioned commit file lists each table's parts::

    <location>/_commits/000000000007.json
    <location>/<table>/<commit number>-<random>/part-*.parquet

Uncommitted output from a failed job is never read, so a retry starts from the same state and
cannot lose or duplicate rows. Reading a table is a plain scan.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import StructType

from tallyport.functions.columns import quoted
from tallyport.session import concurrently
from tallyport.sources import files
from tallyport.sources.buckets import Bucketing, parse_bucket_id
from tallyport.sources.layouts import find_type_conflicts
from tallyport.sources.memory import create_empty_df

# A table's small parts are compacted once it has more than this many folders.
MAX_PARTS = 64
# Initial target bucket size. A table is rebucketed once its buckets have grown fourfold.
BUCKET_BYTES = 128 << 20
MIN_BUCKETS = 8


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this one opened it."""


@dataclass
class _TableMetadata:
    """A table's entry in a commit file.

    ``parts`` lists folders, or files if the table is bucketed. The first ``pinned_parts`` entries
    are excluded from automatic compaction.
    """

    schema: dict
    parts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    buckets: int = 0
    is_log: bool = False
    pinned_parts: int = 0


def _get_part_folders(parts: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(part.partition("/")[0] for part in parts))


class TableStore:
    """A transaction on the tables in ``location``.

    An instance sees a snapshot of the latest commit at the time it was opened, plus its own
    writes, which become visible to others after ``commit``. ``marks`` holds small JSON values,
    such as a watermark, that are committed atomically with the tables. Only one job at a time may
    write to a location, but it may write different tables concurrently. ``likely_version`` is a
    hint that avoids listing the commits when it matches the latest version.
    """

    def __init__(self, spark: SparkSession, location: str, likely_version: int = 0):
        self.spark = spark
        self.location = location.rstrip("/")
        self.version = self._latest_version(likely_version)
        self.marks: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        if self.version:
            state = json.loads(files.read_text(spark, self._commit_file(self.version)))
            self.marks = state["marks"]
            self._tables = {
                name: _TableMetadata(**table) for name, table in state["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def is_log(self, name: str) -> bool:
        """Return whether the table was last written by ``append``."""
        return self._tables[name].is_log

    def key(self, name: str) -> list[str]:
        """Return the table's bucketing columns, if any."""
        return self._tables[name].key

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._tables[name].schema)

    def folders(self, name: str) -> list[str]:
        """Return the table's current data folders."""
        return [
            self._path(name, folder)
            for folder in _get_part_folders(self._tables[name].parts)
        ]

    def unused_folders(self) -> list[str]:
        """Return deletable folders left by earlier versions, applied changes and failed attempts.

        Folders belonging to a transaction that could still commit are excluded.
        """
        referenced = {
            files.qualify_path(self.spark, path)
            for name in self
            for path in self.folders(name)
        }
        pattern = f"{files.escape_glob(self.location)}/[^_]*/{'[0-9]' * 12}-*"
        entries = files.list_matching(self.spark, pattern)
        return [
            e.path
            for e in entries
            if e.path not in referenced and int(e.name[:12]) <= self.version
        ]

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table. If it is missing, raise ``KeyError`` unless ``if_absent`` gives a schema."""
        if name not in self:
            if if_absent is None:
                raise KeyError(f"there is no table {name} in {self.location}")
            return create_empty_df(self.spark, if_absent)
        return self._scan(name, self._tables[name].parts, self.schema(name))

    def read_by_key(
        self,
        name: str,
        keys: DataFrame | None = None,
        if_absent: StructType | str | None = None,
    ) -> DataFrame:
        """Like ``read``, but use a bucketed scan so a join on the key does not shuffle the table.

        If given, ``keys`` is evaluated once to prune buckets that cannot contain those keys.
        """
        table = self._tables.get(name)
        if not table or not table.buckets:
            return self.read(name, if_absent)
        parts = table.parts if keys is None else self._parts_holding(name, keys)
        return self._scan_buckets(name, parts, self.schema(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows.

        Pass ``key`` for a table that will be upserted, so that it is bucketed from the start.
        """
        if key:
            bucketing = self._bucketing_for(df, key)
            parts = self._write_buckets(name, bucketing.arranged(df), bucketing)
            self._tables[name] = _TableMetadata(
                df.schema.jsonValue(), parts, list(key), bucketing.count
            )
        else:
            folder = self._write(name, df, partition_by)
            self._tables[name] = _TableMetadata(df.schema.jsonValue(), [folder])
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Create the table or evolve its schema as needed."""
        df = self._widened(name, df)
        folder = self._write(name, df)
        table = self._tables.setdefault(name, _TableMetadata({}))
        table.schema, table.is_log, table.key, table.buckets = (
            df.schema.jsonValue(),
            True,
            [],
            0,
        )
        table.parts.append(folder)
        if len(table.parts) - table.pinned_parts > MAX_PARTS:
            self._merge_small_parts(name)
        return self._scan(name, [folder], df.schema)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        delete_where: Column | None = None,
        remarks: Sequence[str] = (),
        meanwhile: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for each key it contains.

        A row matching ``delete_where`` deletes its key and is not stored. Columns are matched by
        name: new ones are added to the table and missing ones are null. ``remarks`` names columns
        that are excluded from the table but kept in the returned copy of ``df``. ``meanwhile`` is
        called with that copy concurrently with the rewrite, and may write to other tables.

        The upsert is an anti join and a union over the affected buckets. Other buckets are left
        untouched, and only the incoming changes are shuffled.
        """
        key = list(key)
        if name in self and self.key(name) not in ([], key):
            raise ValueError(f"{name} is keyed by {self.key(name)}, not by {key}")
        null_key_error = raise_error(f"null key in {name}")
        validated_keys = {
            column: coalesce(col(quoted(column)), null_key_error) for column in key
        }
        df = self._widened(name, df).withColumns(validated_keys)
        schema = df.drop(*remarks).schema
        if name not in self and delete_where is None:
            changes_df = self.replace(name, df, key=key)
            actions = []
        else:
            changes_df = self._scan(name, [self._write(name, df)], df.schema)
            upserts_df = (
                changes_df
                if delete_where is None
                else changes_df.filter(~delete_where.eqNullSafe(True))
            )
            keys = changes_df.select(*map(quoted, key))
            actions = [partial(self._rewrite, name, keys, upserts_df.drop(*remarks))]
        if meanwhile:
            actions.append(partial(meanwhile, changes_df))
        concurrently(self.spark, *actions)
        self._tables[name].schema = schema.jsonValue()
        return changes_df

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, which should be materialized or cheap to recompute."""
        self._rewrite(name, keys, create_empty_df(self.spark, self.schema(name)))

    def compact(self, name: str) -> bool:
        """Compact a table into one Parquet folder. Return False if it is already compacted."""
        table = self._tables[name]
        if len(_get_part_folders(table.parts)) == 1 and self._fill_their_folder(
            name, table.parts
        ):
            return False
        if table.buckets and table.parts:
            bucketing = Bucketing(table.key, table.buckets)
            table.parts = self._write_buckets(name, self.read_by_key(name), bucketing)
        else:
            table.parts = [self._write(name, self.read(name))]
            table.buckets = table.pinned_parts = 0
        return True

    def pin(self, name: str) -> bool:
        """Exclude a log's current folders from automatic compaction, as readers depend on them.

        Return False if they are already pinned.
        """
        table = self._tables[name]
        previously_pinned, table.pinned_parts = table.pinned_parts, len(table.parts)
        return previously_pinned != table.pinned_parts

    def commit(self) -> None:
        """Atomically publish this transaction's writes and ``marks``."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        state = json.dumps({"tables": tables, "marks": self.marks})
        try:
            files.create_atomically(
                self.spark, self._commit_file(self.version + 1), state
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"another job has changed {self.location}"
            ) from error
        self.version += 1

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"

    def _latest_version(self, likely_version: int) -> int:
        def is_committed(version: int) -> bool:
            return files.exists(self.spark, self._commit_file(version))

        if (
            likely_version
            and is_committed(likely_version)
            and not is_committed(likely_version + 1)
        ):
            return likely_version
        commit_glob = f"{files.escape_glob(self.location)}/_commits/*.json"
        latest = next(files.list_matching(self.spark, commit_glob, reverse=True), None)
        return int(latest.name.removesuffix(".json")) if latest else 0

    def _path(self, name: str, part: str) -> str:
        return f"{self.location}/{name}/{part}"

    def _size(self, name: str, *parts: str) -> int:
        return sum(
            files.total_size(self.spark, self._path(name, part)) for part in parts
        )

    def _new_folder(self) -> str:
        return f"{self.version + 1:012d}-{uuid.uuid4().hex[:12]}"

    def _files_in(self, name: str, folder: str) -> list[str]:
        entries = files.list_matching(
            self.spark, f"{files.escape_glob(self._path(name, folder))}/part-*"
        )
        return [f"{folder}/{entry.name}" for entry in entries]

    def _fill_their_folder(self, name: str, parts: list[str]) -> bool:
        (folder,) = _get_part_folders(parts)
        return parts == [folder] or len(parts) == len(self._files_in(name, folder))

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self._new_folder()
        df.write.parquet(
            self._path(name, folder), partitionBy=list(partition_by) or None
        )
        return folder

    def _write_buckets(
        self, name: str, df: DataFrame, bucketing: Bucketing
    ) -> list[str]:
        folder = self._new_folder()
        bucketing.write(df, files.qualify_path(self.spark, self._path(name, folder)))
        return self._files_in(name, folder)

    def _scan(self, name: str, parts: Sequence[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        paths = [files.escape_glob(self._path(name, part)) for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)

    def _scan_buckets(
        self, name: str, parts: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        table = self._tables[name]
        table_path = files.qualify_path(self.spark, f"{self.location}/{name}")
        folder_glob = (
            f"{files.escape_glob(table_path)}/{{{','.join(_get_part_folders(parts))}}}"
        )
        df = Bucketing(table.key, table.buckets).read(self.spark, folder_glob, schema)
        file_names = [part.partition("/")[2] for part in parts]
        return df.filter(col("_metadata.file_name").isin(file_names))

    def _parts_holding(self, name: str, keys: DataFrame) -> list[str]:
        table = self._tables[name]
        bucket_ids = Bucketing(table.key, table.buckets).touched_by(
            keys, self.schema(name)
        )
        return [part for part in table.parts if parse_bucket_id(part) in bucket_ids]

    def _bucketing_for(self, df: DataFrame, key: Sequence[str]) -> Bucketing:
        """Choose a bucket count of at least ``MIN_BUCKETS`` from Spark's size estimate.

        The estimate can be far too high, so the count is capped at the shuffle partition count.
        """
        max_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return Bucketing(
            key,
            max(
                MIN_BUCKETS, min(_estimate_size_bytes(df) // BUCKET_BYTES, max_buckets)
            ),
        )

    def _rewrite(self, name: str, keys: DataFrame, upserts_df: DataFrame) -> None:
        """Replace the rows matching ``keys`` with ``upserts_df``."""
        table = self._tables.get(name) or _TableMetadata({})
        schema = upserts_df.schema
        table_df = self._scan(name, table.parts, schema)
        target_bucketing = self._bucketing_for(
            table_df.unionByName(upserts_df), keys.columns
        )
        if 4 * table.buckets > target_bucketing.count:
            bucketing = Bucketing(table.key, table.buckets)
            is_fragmented = len(_get_part_folders(table.parts)) >= MAX_PARTS
            replaced_parts = (
                table.parts if is_fragmented else self._parts_holding(name, keys)
            )
            existing_df = self._scan_buckets(name, replaced_parts, schema)
        else:
            bucketing = target_bucketing
            replaced_parts = table.parts
            existing_df = target_bucketing.arranged(table_df)
        unchanged_df = existing_df.join(keys, keys.columns, "left_anti")
        new_parts = self._write_buckets(
            name, bucketing.arranged(upserts_df).unionByName(unchanged_df), bucketing
        )
        parts = sorted({*table.parts, *new_parts}.difference(replaced_parts))
        self._tables[name] = _TableMetadata(
            schema.jsonValue(), parts, keys.columns, bucketing.count
        )

    def _widened(self, name: str, df: DataFrame) -> DataFrame:
        """Merge the table's schema into ``df``. Existing files must stay readable with the result."""
        if name not in self:
            return df
        stored_schema = self.schema(name)
        if stored_schema.simpleString() == df.schema.simpleString():
            return df
        if conflicts := find_type_conflicts(df.schema, stored_schema):
            raise ValueError(f"new rows do not fit {name}: {'; '.join(conflicts)}")
        return create_empty_df(self.spark, stored_schema).unionByName(
            df, allowMissingColumns=True
        )

    def _merge_small_parts(self, name: str) -> None:
        table = self._tables[name]
        by_size = sorted(
            table.parts[table.pinned_parts :], key=lambda part: self._size(name, part)
        )
        small_parts = by_size[: len(by_size) // 2]
        large_parts = by_size[len(by_size) // 2 :]
        merged_df = self._scan(name, small_parts, self.schema(name)).hint("rebalance")
        table.parts[table.pinned_parts :] = [*large_parts, self._write(name, merged_df)]


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
