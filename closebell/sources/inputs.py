"""Readers for landed inputs: one Parquet file or folder per table, with explicit schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.sources.folders import file_stream, escape_glob
from closebell.sources.snapshots import SnapshotTables


class Inputs:
    """Reads the tables in a data directory, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.location = escape_glob(str(data_dir).rstrip("/"))

    def companies(self) -> DataFrame:
        """Read the tracked companies, one row per ticker."""
        return self._read("companies", schemas.COMPANIES)

    def company_notices(self) -> DataFrame:
        """Read the pending changes to the company list."""
        return self._read("company_notices", schemas.COMPANY_NOTICES)

    def daily_prices(self) -> DataFrame:
        """Read the raw price history, one row per ticker and trading day."""
        return self._read("daily_prices", schemas.RAW_PRICES.columns)

    def price_feed(self) -> DataFrame:
        """Read the provider's price bars, one row per delivery."""
        return self._read("price_feed", schemas.PRICE_FEED)

    def price_panels(self) -> DataFrame:
        """Read the provider's wide-format downloads. Columns depend on the requested tickers."""
        return self.spark.read.parquet(
            f"{self.location}/price_panels.parquet", mergeSchema=True
        )

    def snapshot_files(self) -> DataFrame:
        """Read the raw snapshot file listing, including each file's header."""
        return self._read("snapshot_files", schemas.SNAPSHOT_FILES)

    def snapshots(self) -> SnapshotTables:
        """Read the raw snapshots as a file listing and a table of lines."""
        lines_df = self._read("snapshot_lines", schemas.SNAPSHOT_LINES)
        return SnapshotTables(self.snapshot_files(), lines_df)

    def price_feed_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream price feed deliveries as their files land."""
        return self._stream("price_feed", schemas.PRICE_FEED, files_per_batch)

    def snapshot_arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the snapshot file listing. A file is listed only after its lines have landed."""
        return self._stream("snapshot_files", schemas.SNAPSHOT_FILES, files_per_batch)

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(columns))
        return reader.parquet(f"{self.location}/{name}.parquet")

    def _stream(
        self, name: str, columns: Mapping[str, str], files_per_batch: int | None
    ) -> DataFrame:
        reader = file_stream(self.spark, files_per_batch).schema(
            schemas.to_ddl(columns)
        )
        # The braces turn the path into a glob, so the table can be a single file or a folder.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")
