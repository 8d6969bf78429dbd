"""Parse raw CSV snapshots into typed rows.

Snapshots are read line by line because Spark's CSV reader resolves fields by position, skips
blank lines and loses line order. Here fields are resolved from each file's own header, every
line is accounted for, and the raw text of malformed lines is kept for repair.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from closebell.functions.cells import parse_count, parse_date, parse_number
from closebell.schemas import BAR_VALUES, CORPORATE_ACTIONS, PRICES_CENTS, RAW_HEADERS
from closebell.session import repartition_small_scan

# Snapshots are named prices_<stamp>.csv; any other CSV file gets the fallback stamp.
RAW_PREFIX = "prices_"
CLEAN_PREFIX = "clean_prices_"
SUFFIX = ".csv"
FALLBACK_STAMP = "processed"

FILE_COLUMNS = ["file_id", "file_name", "modified_at"]
ARRIVAL_ORDER = ["modified_at", "file_name", "line_id"]


def is_snapshot() -> Column:
    """Return whether ``file_name`` is a snapshot rather than, for example, a temporary file."""
    return F.col("file_name").endswith(SUFFIX)


def snapshot_stamp() -> Column:
    """Extract the stamp (not necessarily a date) from ``file_name``; null for non-snapshots."""
    name = F.col("file_name")
    name_stamp = F.substring(
        name, len(RAW_PREFIX) + 1, F.length(name) - len(RAW_PREFIX + SUFFIX)
    )
    stamp = F.when(name.startswith(RAW_PREFIX), name_stamp).otherwise(FALLBACK_STAMP)
    return F.when(is_snapshot(), stamp)


def edition(file: Row) -> str:
    """Return a key that identifies a file version by its name and modification time."""
    return f"{file.file_name}@{file.modified_at.isoformat()}"


def header_layout(header: Column) -> Column:
    """Return a struct of the header's field count and 1-based column positions (0 if missing)."""
    field_names = F.split(header, ",")
    positions = [
        F.array_position(field_names, raw_name).cast("int").alias(name)
        for name, raw_name in RAW_HEADERS.items()
    ]
    return F.struct(F.array_size(field_names).alias("cell_count"), *positions)


def parse_lines(lines: DataFrame, numbers: Sequence[str] = BAR_VALUES) -> DataFrame:
    """Parse the ticker, date and ``numbers`` columns from non-empty snapshot lines.

    A line is ``malformed`` if its field count differs from the header's; all its values are null.
    """
    passthrough_columns = [name for name in lines.columns if name != "layout"]
    split_df = lines.filter(is_snapshot() & (F.col("line_text") != "")).withColumn(
        "cells", F.split("line_text", ",")
    )
    is_well_formed = F.array_size("cells").eqNullSafe(F.col("layout.cell_count"))

    def get_field(name: str) -> Column:
        return F.when(is_well_formed, F.get("cells", F.col(f"layout.{name}") - 1))

    def get_field_or_zero(name: str) -> Column:
        return F.when(is_well_formed & (F.col(f"layout.{name}") == 0), "0").otherwise(
            get_field(name)
        )

    parsed = {
        **{name: parse_number(get_field(name), 18, 2) for name in PRICES_CENTS},
        "volume": parse_count(get_field("volume")),
        **{
            name: parse_number(get_field_or_zero(name), 20, 4)
            for name in CORPORATE_ACTIONS
        },
    }
    values = F.struct(
        (~is_well_formed).alias("malformed"),
        F.nullif(get_field("ticker"), F.lit("")).alias("ticker"),
        parse_date(get_field("trade_date")).alias("trade_date"),
        *(parsed[name].alias(name) for name in numbers),
    )
    # Use a single-row generator so downstream filters reuse the values instead of reparsing them.
    return split_df.select(*passthrough_columns, F.inline(F.array(values)))


class SnapshotSource(ABC):
    """A collection of raw snapshot files, independent of the storage backend."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return one row of ``FILE_COLUMNS`` per file, including non-snapshot files."""

    @abstractmethod
    def lines(self, file_ids: Collection[int] | None = None) -> DataFrame:
        """Return the lines of all or the given files, excluding headers.

        Each row has ``FILE_COLUMNS``, ``line_text``, the header ``layout`` and a ``line_id`` that
        orders the lines within the file.
        """

    def snapshots(self) -> DataFrame:
        """Return the file listing filtered to snapshots."""
        return self.listing().filter(is_snapshot())

    def newest(self, limit: int = 1, named: str | None = None) -> list[Row]:
        """Return up to ``limit`` snapshots with their ``stamp``, most recently modified first."""
        candidates = self.snapshots().withColumn("stamp", snapshot_stamp())
        if named:
            candidates = candidates.filter(F.col("file_name") == named)
        return candidates.orderBy(F.desc("modified_at"), F.desc("file_name")).take(
            limit
        )

    def pending(self, processed: Collection[str] = ()) -> list[Row]:
        """Return the snapshots whose :func:`edition` is not in ``processed``, in arrival order."""
        files = self.snapshots().orderBy("modified_at", "file_name").collect()
        return [file for file in files if edition(file) not in processed]

    def rows(
        self, files: Collection[Row] | None = None, numbers: Sequence[str] = BAR_VALUES
    ) -> DataFrame:
        """Return typed rows for all snapshots, or for the given files from the listing."""
        file_ids = None if files is None else [file.file_id for file in files]
        return parse_lines(self.lines(file_ids), numbers)


class SnapshotTables(SnapshotSource):
    """A snapshot source backed by a table of files and a table of their lines."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        self._files = files
        self._lines = lines

    def listing(self) -> DataFrame:
        return self._files.select(FILE_COLUMNS)

    def lines(self, file_ids: Collection[int] | None = None) -> DataFrame:
        layout = header_layout(F.col("header_text"))
        files = self._files.select(*FILE_COLUMNS, layout.alias("layout"))
        lines = repartition_small_scan(self._lines, "line_id").join(files, "file_id")
        return (
            lines
            if file_ids is None
            else lines.filter(F.col("file_id").isin(list(file_ids)))
        )
