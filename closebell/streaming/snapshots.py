"""Streaming ingestion of snapshot files into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.loading import load
from closebell.schemas import RAW_PRICES
from closebell.sources.snapshots import ARRIVAL_ORDER, SnapshotSource, edition
from closebell.sources.tables import Warehouse
from closebell.streaming.base import StreamJob


class SnapshotLoad(StreamJob):
    """Append new ticker-days from each incoming snapshot and quarantine invalid rows.

    The stream identifies snapshots in ``raw`` by ``file_name``. Each is loaded in full, along with
    any earlier pending snapshots, so the result does not depend on how their parts are ordered or
    batched. The first snapshot to supply a ticker-day wins, regardless of how old the date is.
    """

    result = RAW_PRICES.extended(file_id="bigint", line_id="bigint")

    def __init__(self, warehouse: Warehouse, raw: SnapshotSource):
        super().__init__(warehouse)
        self.raw = raw

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_name")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(self.result)
        batch_file_names = {row.file_name for row in batch_df.distinct().collect()}
        loaded_versions = table.marks.get("streamed", [])
        pending_files = self.raw.pending(set(loaded_versions))
        while pending_files and pending_files[-1].file_name not in batch_file_names:
            pending_files.pop()
        if pending_files:
            raw_df = self.raw.rows(pending_files)
            marks = {"streamed": [*loaded_versions, *map(edition, pending_files)]}
            load(
                self.warehouse, table, raw_df, F.col("file_name"), ARRIVAL_ORDER, marks
            )
            table.compact()

    def read(self) -> DataFrame:
        return super().read().drop("id", "ingested_at")
