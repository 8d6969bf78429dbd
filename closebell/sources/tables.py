"""Versioned Parquet tables with atomic commits.

A failed plain Parquet append exposes a partial batch, and a plain overwrite deletes the old rows
first. Here Spark writes each batch to a new folder, and a small manifest, written last, lists
the folders that make up the table. Data files are never modified or deleted, so a failed job
leaves the table unchanged and a DataFrame keeps reading the version it was created from.
"""

import datetime as dt
import hashlib
import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import period_start, period_start_of
from closebell.schemas import TableSpec, to_ddl, quote_identifier
from closebell.sources.folders import Folder, escape_glob
from closebell.sources.scratch import scratch_folder

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"
# Enough hash buckets to make collisions between a batch's partitions rare.
WRITE_BUCKETS = 512
LOG_SALTS = 8
MAX_FOLDERS_PER_PARTITION = 32


class DataFolder(NamedTuple):
    """A folder of rows added to one partition by one table version."""

    path: str
    partition: str
    version: int


class Table:
    """A stored table as of the time it was opened, plus the changes made through this object.

    Only one writer is supported at a time: a commit fails if another writer committed first.
    ``marks`` are small metadata values committed with the rows, such as the names of loaded files.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.version = 0
        self.marks: dict[str, Any] = {}
        self._folder = Folder(spark, location)
        self._data: list[DataFolder] = []
        self._last_id = 0
        if latest := self._latest_version():
            self._adopt(json.loads(self._folder.read_lines(_version_file(latest))[0]))

    def create(self) -> "Table":
        """Commit the table spec if the table does not exist. Writes do this implicitly."""
        if not self.version:
            self._commit([], 0, {})
        return self

    def partition_label(self) -> Column:
        """Return an expression for each row's partition name."""
        if self.spec.partition_by is None:
            return F.lit(DEFAULT_PARTITION)
        if self.spec.period:
            return period_start(self.spec.partition_by, self.spec.period).cast("string")
        return F.sha2(self.spec.partition_by, 256)

    def partition_of(self, value: dt.date | str) -> str:
        """Return the :meth:`partition_label` for a single value of the partition column."""
        if self.spec.period:
            return period_start_of(value, self.spec.period).isoformat()
        return hashlib.sha256(value.encode()).hexdigest()

    def partitions(
        self, since: dt.date | None = None, after_version: int = 0
    ) -> list[str]:
        """List partitions in order, optionally from a date onward or written after a version."""
        lower_bound = self.partition_of(since) if since else ""
        names = {
            folder.partition for folder in self._data if folder.version > after_version
        }
        return sorted(partition for partition in names if partition >= lower_bound)

    def partitions_touched_by(self, rows: DataFrame) -> list[str]:
        """Collect the partitions that ``rows`` belong to. The date range bounds their number."""
        return sorted(rows.agg(F.collect_set(self.partition_label())).first()[0])

    def read(
        self, partitions: Collection[str] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the table, optionally only the given partitions or rows written after a version."""
        paths = [
            escape_glob(self._folder.path(folder.path))
            for folder in self._data
            if folder.version > after_version
            and (partitions is None or folder.partition in partitions)
        ]
        if not paths:
            return self.spark.sql(self._select_nothing())
        return self.spark.read.schema(to_ddl(self.spec.columns)).parquet(*paths)

    def publish_view(self) -> None:
        """Register the current version as a view in the session catalog, under the table's name."""
        layer = self.spec.name.partition(".")[0]
        layer_folder = self._folder.location.rpartition("/")[0]
        paths = ",".join(folder.path for folder in self._data)
        pattern = quote_identifier(f"{escape_glob(self._folder.location)}/{{{paths}}}")
        query = f"SELECT * FROM parquet.{pattern}" if paths else self._select_nothing()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION ?", [layer_folder]
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.spec.name} AS {query}")

    def read_recent(self, days: int, as_of: dt.date | None = None) -> DataFrame:
        """Read only the partitions covering the ``days`` days up to ``as_of`` or the latest row."""
        partitions = self.partitions()
        if not partitions:
            return self.read()
        end_date = as_of or dt.date.fromisoformat(partitions[-1])
        recent = self.partitions(since=end_date - dt.timedelta(days=days))
        return self.read([name for name in recent if name <= end_date.isoformat()])

    def append(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Append ``rows``, matching columns by name, and return the row count."""
        return self._write(rows, (), marks)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite the whole table, or the given partitions, with ``rows``."""
        replaced_partitions = self.partitions() if partitions is None else partitions
        return self._write(rows, replaced_partitions, marks)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Rewrite partitions that small appends have fragmented into too many folders.

        Compacted rows do not count as written after the current version.
        """
        folder_counts = Counter(folder.partition for folder in self._data)
        if fragmented := [
            name for name, count in folder_counts.items() if count > max_folders
        ]:
            self._write(
                self.read(fragmented), fragmented, None, written_in=self.version
            )

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by this version, for use by a retention job."""
        batch_dirs = [f"data/{name}" for name in self._folder.names("data")]
        all_paths = {
            f"{batch_dir}/{name}"
            for batch_dir in batch_dirs
            for name in self._folder.names(batch_dir)
        }
        return sorted(
            map(self._folder.path, all_paths - {folder.path for folder in self._data})
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; streaming tables have too many to list."""
        latest, step = 0, 1
        while step:
            if self._folder.exists(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _select_nothing(self) -> str:
        nulls = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        )
        return f"SELECT {', '.join(nulls)} LIMIT 0"

    def _write(
        self,
        rows: DataFrame,
        replaced_partitions: Collection[str],
        marks: Mapping[str, Any] | None,
        written_in: int | None = None,
    ) -> int:
        batch_dir = self._folder.draft("data")
        observation = Observation()
        last_id = F.max("id") if "id" in self.spec.columns else F.max(F.lit(0))
        (
            self._conform(rows)
            .observe(
                observation,
                F.count(F.lit(1)).alias("row_count"),
                last_id.alias("last_id"),
            )
            .sortWithinPartitions(PARTITION_COLUMN, *self.spec.key)
            .write.partitionBy(PARTITION_COLUMN)
            .parquet(self._folder.path(batch_dir))
        )
        added = [
            DataFolder(
                f"{batch_dir}/{name}",
                name.partition("=")[2],
                written_in or self.version + 1,
            )
            for name in self._folder.names(batch_dir)
        ]
        if not added:
            self._folder.discard(batch_dir)
        metrics = observation.get if added else {"row_count": 0, "last_id": 0}
        folders = [
            folder
            for folder in self._data
            if folder.partition not in replaced_partitions
        ] + added
        marks = {**self.marks, **(marks or {})}
        if not self.version or folders != self._data or marks != self.marks:
            self._commit(folders, max(self._last_id, metrics["last_id"]), marks)
        return metrics["row_count"]

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Apply the table's schema, defaults and IDs to ``rows`` and rebalance them for writing."""
        input_columns = set(rows.columns)
        typed_df = rows.selectExpr(
            *(
                f"CAST({name if name in input_columns else self.spec.defaults.get(name, 'NULL')} "
                f"AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
        )
        rebalanced_df = self._spread(
            typed_df.withColumn(PARTITION_COLUMN, self.partition_label())
        )
        if "id" not in self.spec.columns:
            return rebalanced_df
        # Generate IDs in the write tasks so they stay unique when a task is retried.
        generated_id = F.monotonically_increasing_id() + (self._last_id + 1)
        return rebalanced_df.withColumn("id", F.coalesce("id", generated_id))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance to split large partitions across tasks and coalesce small ones to few files."""
        if self.spec.partition_by is None:
            return df.hint("rebalance")
        if self.spec.partition_by in self.spec.key:
            return df.hint("rebalance", WRITE_BUCKETS, PARTITION_COLUMN)
        # Salt log tables: one ticker's rows can skew a partition yet compress to very few bytes.
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(*self.spec.data_columns), LOG_SALTS)
        )
        return salted_df.hint(
            "rebalance", WRITE_BUCKETS, PARTITION_COLUMN, "_salt"
        ).drop("_salt")

    def _commit(
        self, folders: list[DataFolder], last_id: int, marks: Mapping[str, Any]
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "spec": asdict(self.spec),
            "data": folders,
            "last_id": last_id,
            "marks": marks,
        }
        self._folder.write_text(_version_file(self.version + 1), json.dumps(manifest))
        self._adopt(manifest)

    def _adopt(self, manifest: Mapping[str, Any]) -> None:
        self.version = manifest["version"]
        self.spec = TableSpec(**manifest["spec"])
        self.marks = dict(manifest["marks"])
        self._data = [DataFolder(*folder) for folder in manifest["data"]]
        self._last_id = manifest["last_id"]


class Warehouse:
    """A root folder with one subfolder of tables per layer.

    ``period`` sets the granularity of date-partitioned tables at creation. Use ``day`` once daily
    volume fills whole files, so that corrections rewrite days rather than months.
    """

    def __init__(self, spark: SparkSession, location: str, period: str | None = None):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.period = period

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space, for trial runs."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return a warehouse path for non-table data, such as snapshots and models."""
        return f"{self.location}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Open a table. An existing table keeps the spec it was created with."""
        if self.period and spec.period:
            spec = replace(spec, period=self.period)
        return Table(self.spark, self.path(spec.name.replace(".", "/")), spec)


def _version_file(version: int) -> str:
    return f"versions/{version:010}.json"
