"""File system operations that the DataFrame API does not provide.

These helpers use the Hadoop FileSystem API, so they support any path Spark can read.
They handle only paths and small metadata files, never table data.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


class FileEntry(NamedTuple):
    """A file or folder with its fully qualified path."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers ignore this entry, e.g. a marker or temporary file."""
        return self.name.startswith(("_", "."))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_glob_pattern(path: str) -> bool:
    """Return whether ``path`` contains glob characters."""
    return _GLOB_CHARACTER.search(path) is not None


def escape_glob(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI in the format of ``_metadata.file_path``."""
    _, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString()


def list_matching(
    spark: SparkSession, pattern: str, reverse: bool = False
) -> Iterator[FileEntry]:
    """Yield the entries matching a path or glob pattern, sorted by path."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    for status in reversed(statuses) if reverse else statuses:
        yield FileEntry(
            status.getPath().toString(), status.isDirectory(), status.getLen()
        )


def find_hidden_entries(spark: SparkSession, pattern: str) -> Iterator[FileEntry]:
    """Yield the topmost hidden entries at or below a path or glob, using a few listings per level."""
    seen_prefixes: list[str] = []
    hidden_entries = (
        entry for entry in list_matching(spark, pattern) if entry.is_hidden
    )
    while True:
        for entry in hidden_entries:
            if not entry.path.startswith(tuple(seen_prefixes)):
                seen_prefixes.append(f"{entry.path}/")
                yield entry
        fs, child_glob = _get_fs_and_path(spark, f"{pattern}/*")
        if not fs.globStatus(child_glob):
            return
        hidden_entries, pattern = (
            list_matching(spark, f"{pattern}/[_.]*"),
            f"{pattern}/*",
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a folder in bytes, including subfolders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` rather than overwrite the target."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def move_into(spark: SparkSession, sources: Iterable[str], folder: str) -> None:
    """Move files or folders into an existing folder, preserving their names."""
    for source in sources:
        move(spark, source, f"{folder}/{source.rsplit('/', 1)[1]}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small file, creating parent folders as needed. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Like ``create``, but write and rename a temporary file so readers never see a partial write."""
    temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
    create(spark, temp_path, text)
    move(spark, temp_path, path)


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._location, True)
