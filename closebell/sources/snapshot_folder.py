"""Folders of CSV snapshots. A snapshot is a single file or a Spark-style folder of part files."""

import csv
import datetime as dt
import hashlib
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.cells import format_date, format_number, parse_number
from closebell.schemas import (
    BAR_VALUES,
    CORPORATE_ACTIONS,
    PRICES_CENTS,
    RAW_HEADERS,
    SNAPSHOT_FILES,
    to_ddl,
    quote_identifier,
)
from closebell.sources.folders import Entry, Folder, file_stream, escape_glob
from closebell.sources.snapshots import (
    FILE_COLUMNS,
    SUFFIX,
    SnapshotSource,
    header_layout,
    parse_lines,
)

log = logging.getLogger(__name__)

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs, to distinguish quoted empty strings from empty fields.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\0null\0",
    "enforceSchema": False,
}

# Empty marker file for snapshots written by this module, which quotes fields where needed.
QUOTED_MARKER = "_QUOTED"
FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"
SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"
MAX_BROADCAST_PARTS = 200_000


def with_raw_headers(bars: DataFrame, leading_columns: Sequence[str] = ()) -> DataFrame:
    """Format bars as raw snapshot fields and rename the columns to the raw headers."""
    fields = {name: F.col(name) for name in RAW_HEADERS}
    fields["trade_date"] = format_date(fields["trade_date"])
    for name in [*PRICES_CENTS, *CORPORATE_ACTIONS]:
        fields[name] = format_number(fields[name])
    return bars.select(
        *leading_columns,
        *(col.alias(RAW_HEADERS[name]) for name, col in fields.items()),
    )


class SnapshotFolder(SnapshotSource):
    """Lists, reads and publishes the snapshots in a folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def listing(self) -> DataFrame:
        return self._listing_of(self._entries())

    def lines(self, file_ids: Collection[int] | None = None) -> DataFrame:
        entries = self._entries(file_ids)
        text_df = self.spark.read.text(self._paths(entries))
        return self._number_lines(_with_source_metadata(text_df), entries)

    def rows(
        self, files: Collection[Row] | None = None, numbers: Sequence[str] = BAR_VALUES
    ) -> DataFrame:
        """Return typed rows for all or the given snapshots, each parsed in its own CSV dialect."""
        entries = self._entries(
            None if files is None else {file.file_id for file in files}
        )
        quoted_dfs = {
            entry: self._quoted_rows(entry, numbers)
            for entry in filter(self._is_quoted, entries)
        }
        unquoted_ids = {
            _file_id(entry.name) for entry in entries if entry not in quoted_dfs
        }
        unquoted_dfs = (
            [parse_lines(self.lines(unquoted_ids), numbers)]
            if unquoted_ids or not quoted_dfs
            else []
        )
        return reduce(DataFrame.unionByName, [*unquoted_dfs, *quoted_dfs.values()])

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream with the snapshot's ``file_name`` for each file moved into the folder."""
        reader = file_stream(self.spark, files_per_batch).option(
            "recursiveFileLookup", True
        )
        pattern = f"{escape_glob(self.folder.recover().path())}/[!_.]*{SUFFIX}"
        files = reader.load(pattern, "binaryFile", FILE_LISTING)
        return files.select(
            self._snapshot_name("_metadata.file_path").alias("file_name")
        )

    def read_csv(self, name: str | None, columns: Mapping[str, str]) -> DataFrame:
        """Read a quoted CSV snapshot, resolving ``columns`` (header to data type) by name.

        Missing columns and unparseable fields become null, and a missing snapshot returns no
        rows. All part files must share the same header. Each part file is read by one task; a
        single-file snapshot is split across tasks unless its quoted fields contain line breaks.
        """
        entries = [entry for entry in self._entries() if entry.name == name]
        non_empty_part = next(
            (part for entry in entries for part in self._parts(entry) if part.size),
            None,
        )
        headers = self._headings(non_empty_part) if non_empty_part else list(columns)
        reader = self.spark.read.schema(to_ddl(dict.fromkeys(headers, "string")))
        multi_line = any(map(self._may_break_lines, entries))
        raw_df = reader.options(**CSV_READ_OPTIONS).csv(
            self._paths(entries), multiLine=multi_line
        )
        missing_columns = {
            header: F.lit(None) for header in columns if header not in headers
        }
        return raw_df.withColumns(missing_columns).select(
            *(
                F.col(quote_identifier(header)).try_cast(dtype)
                for header, dtype in columns.items()
            )
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        reports: Mapping[str, DataFrame] | None = None,
        even_if_empty: bool = False,
    ) -> int:
        """Publish ``df`` as the CSV snapshot ``name``, with a header, and return the row count.

        The snapshot becomes visible only once complete; empty snapshots are skipped by default.
        ``reports`` are stored inside it, hidden from its readers, and are overwritten with it.
        """
        staging_dir = self.folder.draft("_drafts")
        row_count = _write_csv(df, self.folder.path(staging_dir))
        if not row_count and not even_if_empty:
            self.folder.discard(staging_dir)
            return 0
        for title, report_df in (reports or {}).items():
            report_row_count = _write_csv(
                report_df, self.folder.path(f"{staging_dir}/_reports/{title}")
            )
            log.info(
                "%s: %d rows reported in _reports/%s", name, report_row_count, title
            )
        self.folder.write_text(f"{staging_dir}/{QUOTED_MARKER}", "")
        self.folder.publish(staging_dir, name)
        return row_count

    def _entries(self, file_ids: Collection[int] | None = None) -> list[Entry]:
        entries = self.folder.recover().entries()
        return [
            entry
            for entry in entries
            if file_ids is None or _file_id(entry.name) in file_ids
        ]

    def _is_quoted(self, snapshot: Entry) -> bool:
        marker = f"{snapshot.name}/{QUOTED_MARKER}"
        return (
            snapshot.is_folder
            and snapshot.name.endswith(SUFFIX)
            and self.folder.exists(marker)
        )

    def _quoted_rows(self, snapshot: Entry, numbers: Sequence[str]) -> DataFrame:
        """Parse a raw snapshot written by this module. Only prices over 15 digits are lost."""
        raw_df = self.read_csv(
            snapshot.name, dict.fromkeys(RAW_HEADERS.values(), "string")
        )
        modified_at = dt.datetime(1970, 1, 1) + dt.timedelta(
            milliseconds=self._modified_ms(snapshot)
        )
        parsed = {
            **{name: parse_number(F.col(name), 18, 2) for name in PRICES_CENTS},
            "volume": F.col("volume").try_cast("bigint"),
            **{name: F.col(name).try_cast("double") for name in CORPORATE_ACTIONS},
        }
        return raw_df.toDF(*RAW_HEADERS).select(
            F.lit(_file_id(snapshot.name)).cast("bigint").alias("file_id"),
            F.lit(snapshot.name).alias("file_name"),
            F.lit(modified_at.isoformat()).cast("timestamp_ntz").alias("modified_at"),
            F.monotonically_increasing_id().alias("line_id"),
            F.array_join(F.array(*RAW_HEADERS), ",", "").alias("line_text"),
            F.lit(False).alias("malformed"),
            "ticker",
            F.col("trade_date").try_cast("date"),
            *(parsed[name].alias(name) for name in numbers),
        )

    def _snapshot_name(self, path_column: str) -> Column:
        absolute_path = F.regexp_replace(path_column, SCHEME_AND_HOST, "")
        encoded_name = F.split_part(
            absolute_path, F.lit("/"), F.lit(self.folder.depth() + 2)
        )
        # A plus sign in a path is literal, so escape it or url_decode turns it into a space.
        return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))

    def _may_break_lines(self, snapshot: Entry) -> bool:
        """Return whether a quoted field may span lines. Only single-file snapshots are scanned."""
        if snapshot.is_folder:
            return True
        quote_count = F.regexp_count("value", F.lit('"'))
        return (
            not self.spark.read.text(self._paths([snapshot]))
            .filter(quote_count % 2 == 1)
            .isEmpty()
        )

    def _paths(self, snapshots: Iterable[Entry]) -> list[str]:
        return [escape_glob(self.folder.path(entry.name)) for entry in snapshots]

    def _parts(self, snapshot: Entry) -> Iterable[Entry]:
        if not snapshot.is_folder:
            return [snapshot]
        return (
            part for part in self.folder.entries(snapshot.name) if not part.is_folder
        )

    def _headings(self, part: Entry) -> list[str]:
        header = self.folder.read_lines(part.name, limit=1)[0].removeprefix("\ufeff")
        return next(csv.reader([header]))

    def _modified_ms(self, snapshot: Entry) -> int:
        """Return the snapshot's completion time. Object stores have no timestamps for folders."""
        marker = f"{snapshot.name}/_SUCCESS"
        if snapshot.is_folder and self.folder.exists(marker):
            return self.folder.entry(marker).modified_ms
        modified_times = (part.modified_ms for part in self._parts(snapshot))
        return max(modified_times, default=snapshot.modified_ms)

    def _listing_of(self, snapshots: Sequence[Entry]) -> DataFrame:
        columns = [
            pa.array([_file_id(entry.name) for entry in snapshots], pa.int64()),
            pa.array([entry.name for entry in snapshots], pa.string()),
            pa.array(map(self._modified_ms, snapshots), pa.timestamp("ms")),
        ]
        schema = to_ddl({name: SNAPSHOT_FILES[name] for name in FILE_COLUMNS})
        return self.spark.createDataFrame(pa.table(columns, FILE_COLUMNS), schema)

    def _number_lines(
        self, text_df: DataFrame, snapshots: Sequence[Entry]
    ) -> DataFrame:
        """Add file metadata, the header layout and an ordered ``line_id`` to each data line.

        Lines are numbered within each input block, so no task has to process a whole file.
        A block has fewer lines than bytes, so adding its byte offset preserves line order.
        """
        in_first_block = F.col("block_start") == 0
        is_header = in_first_block & (F.col("line_no") == 1)
        headers = _with_block_line_numbers(text_df.filter(in_first_block)).filter(
            is_header
        )
        parts = self._describe_parts(headers, snapshots)
        if (
            sum(self.folder.file_count(entry.name) for entry in snapshots)
            <= MAX_BROADCAST_PARTS
        ):
            parts = F.broadcast(parts)
        line_id = F.col("part_start") + F.col("block_start") + F.col("line_no")
        return (
            _with_block_line_numbers(text_df)
            .filter(~is_header)
            .join(parts, "part_path")
            .select(*FILE_COLUMNS, line_id.alias("line_id"), "line_text", "layout")
        )

    def _describe_parts(
        self, headers: DataFrame, snapshots: Sequence[Entry]
    ) -> DataFrame:
        """Return each part file's snapshot metadata, header layout and starting byte offset."""
        cumulative_bytes = F.sum("part_size").over(
            Window.partitionBy("file_id").orderBy("part_path")
        )
        return (
            headers.withColumn("file_name", self._snapshot_name("part_path"))
            .join(self._listing_of(snapshots), "file_name")
            .select(
                *FILE_COLUMNS,
                "part_path",
                (cumulative_bytes - F.col("part_size")).alias("part_start"),
                header_layout(F.col("line_text")).alias("layout"),
            )
        )


def _write_csv(df: DataFrame, location: str) -> int:
    observation = Observation()
    observed_df = df.observe(observation, F.count(F.lit(1)).alias("row_count"))
    observed_df.write.options(**CSV_WRITE_OPTIONS).csv(location)
    return observation.get["row_count"]


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a text scan with its source file path, file size and block offset."""
    return text_df.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("part_path"),
        F.col("_metadata.file_size").alias("part_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _with_block_line_numbers(text_df: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("part_path", "block_start").orderBy("read_order")
    indexed_df = text_df.withColumn("read_order", F.monotonically_increasing_id())
    return indexed_df.withColumn("line_no", F.row_number().over(block_window))


def _file_id(name: str) -> int:
    """Hash a snapshot name into a stable ID that does not depend on the other files."""
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:7], "big")
