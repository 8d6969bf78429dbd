"""Folder listings, renames and small text file I/O on any Hadoop-compatible file system."""

import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

GLOB_CHARACTERS = "\\{}[]*?"
# Holds an entry only while its replacement is being renamed into place.
SWAP_FOLDER = "_swapping"
# Prevents a thread from treating another thread's in-progress swap as an interrupted one.
_SWAP_LOCK = threading.RLock()


@dataclass(frozen=True)
class Entry:
    """A file or folder, named relative to the :class:`Folder` that listed it."""

    name: str
    is_folder: bool
    size: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return "".join(f"\\{char}" if char in GLOB_CHARACTERS else char for char in path)


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming file reader that also picks up old files.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path_type(self.location).getFileSystem(hadoop_conf)
        self._drafts: set[str] = set()

    def path(self, name: str = "") -> str:
        """Return the full path of ``name``."""
        return f"{self.location}/{name}" if name else self.location

    def depth(self) -> int:
        """Return the number of components in this folder's absolute path."""
        return self._files.makeQualified(self._locate("")).depth()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists as a file or folder."""
        return self._files.exists(self._locate(name))

    def entry(self, name: str) -> Entry:
        """Return the metadata of an existing file or folder."""
        return _entry_from_status(name, self._files.getFileStatus(self._locate(name)))

    def entries(self, name: str = "") -> Iterator[Entry]:
        """List a folder in arbitrary order, skipping ``_`` and ``.`` prefixes as Spark does."""
        for status in (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        ):
            child = status.getPath().getName()
            if not child.startswith(("_", ".")):
                yield _entry_from_status(f"{name}/{child}" if name else child, status)

    def names(self, name: str = "") -> list[str]:
        """Return the sorted base names of :meth:`entries`."""
        return sorted(entry.name.rpartition("/")[2] for entry in self.entries(name))

    def file_count(self, name: str) -> int:
        """Count the files at or under ``name``."""
        return self._files.getContentSummary(self._locate(name)).getFileCount()

    def read_lines(self, name: str, limit: int | None = None) -> list[str]:
        """Read all lines of a small file, or the first ``limit`` lines of any file."""
        io = self._jvm.java.io
        stream = self._files.open(self._locate(name))
        reader = io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
        try:
            return list(islice(iter(reader.readLine, None), limit))
        finally:
            reader.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        staging_name = self.draft("_drafts")
        stream = self._files.create(self._locate(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(staging_name, name)

    def draft(self, parent: str) -> str:
        """Generate a unique staging path under ``parent`` for unpublished output."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._drafts.add(name)
        return name

    def discard(self, staging_name: str) -> None:
        """Delete a staging path. Only paths from this instance's :meth:`draft` are accepted."""
        self._drafts.remove(staging_name)
        self._files.delete(self._locate(staging_name), True)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename staged output to ``name``, archiving any existing entry under ``_replaced``."""
        with _SWAP_LOCK:
            self.recover()
            if not self.exists(name):
                self._rename(staging_name, name)
                return
            self._rename(name, f"{SWAP_FOLDER}/{name}")
            try:
                self._rename(staging_name, name)
            finally:
                self.recover()

    def recover(self) -> "Folder":
        """Complete or roll back any interrupted :meth:`publish`. Readers call this first."""
        with _SWAP_LOCK:
            for name in self.names(SWAP_FOLDER):
                target = (
                    f"_replaced/{uuid.uuid4().hex}/{name}"
                    if self.exists(name)
                    else name
                )
                self._rename(f"{SWAP_FOLDER}/{name}", target)
        return self

    def _locate(self, name: str) -> JavaObject:
        return self._path_type(self.path(name))

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self._files.mkdirs(self._locate(target).getParent())
        if not self._files.rename(self._locate(source), self._locate(target)):
            raise OSError(
                f"Could not rename {self.path(source)} to {self.path(target)}"
            )
        self._drafts.discard(source)


def _entry_from_status(name: str, status: JavaObject) -> Entry:
    return Entry(
        name, status.isDirectory(), status.getLen(), status.getModificationTime()
    )
