"""Base class for starting streaming jobs, resuming them and running them to completion."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebell.schemas import TableSpec
from closebell.sources.tables import Warehouse


class StreamJob(ABC):
    """Incrementally updates the ``result`` table from a stream.

    Checkpoints are stored in the warehouse alongside the tables, so a job restarted on the same
    warehouse resumes where it stopped.
    """

    result: TableSpec

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations in the streaming plan, where they can prune the scan."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the tables. Must be idempotent."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (``"1 minute"``), else ``availableNow``."""
        name = type(self).__name__
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", self.warehouse.path(f"progress/{name}"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result table."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current result table, excluding the job's internal columns."""
        return self.warehouse.table(self.result).read()
