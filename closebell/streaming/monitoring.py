"""Provider monitoring: price revisions, hourly feed health and per-ticker coverage periods.

Each job first appends a batch's new deliveries to its own log table, which deduplicates
redeliveries. The result table then records the last log version processed, so a failure between
the two commits neither loses nor duplicates data.
"""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.dates import hour_start, day_start
from closebell.functions.exact import finite_or_null
from closebell.operators.changes import any_field_differs, old_and_new_columns
from closebell.operators.cleaning import is_incomplete
from closebell.operators.feed import (
    nan_to_null,
    filter_valid_deliveries,
    with_trade_date,
)
from closebell.operators.loading import insert_if_absent
from closebell.operators.selection import cumulative_window
from closebell.operators.skew import apply_trailing_window
from closebell.schemas import BAR_KEY, TableSpec
from closebell.sources.tables import Table
from closebell.streaming.base import StreamJob
from closebell.streaming.buckets import bucketed_table_spec, update_ticker_state

MAX_GAP_HOURS = 96


class DeliveryLogJob(StreamJob):
    """A job whose result is derived from a log of distinct deliveries."""

    log: TableSpec

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        log, result = (
            self.warehouse.table(spec).create() for spec in (self.log, self.result)
        )
        # Duplicate deliveries match in every column, so they belong to the same partition.
        partitions = log.partitions_touched_by(batch_df) if log.partitions() else []
        insert_if_absent(log, batch_df.distinct(), partitions=partitions)
        processed_version = result.marks.get("log_version", 0)
        if log.partitions(after_version=processed_version):
            self.fold(log, processed_version, result, {"log_version": log.version})
            log.compact()

    @abstractmethod
    def fold(
        self,
        log: Table,
        processed_version: int,
        result: Table,
        marks: Mapping[str, int],
    ) -> None:
        """Update ``result`` in one commit with deliveries logged after ``processed_version``."""


class GroupRecomputeJob(DeliveryLogJob):
    """A delivery log job that recomputes only the groups affected by new deliveries.

    The log and result tables are partitioned identically, by a column in ``group``.
    """

    group: list[str]

    def fold(
        self,
        log: Table,
        processed_version: int,
        result: Table,
        marks: Mapping[str, int],
    ) -> None:
        partitions = log.partitions(after_version=processed_version)
        deliveries = log.read(partitions)
        unchanged_df = result.read(partitions)
        if processed_version:
            affected_keys = (
                log.read(after_version=processed_version).select(self.group).distinct()
            )
            deliveries = deliveries.join(affected_keys, self.group, "left_semi")
            unchanged_df = unchanged_df.join(affected_keys, self.group, "left_anti")
        result.replace(
            unchanged_df.unionByName(self.compute(deliveries)), partitions, marks
        )

    @abstractmethod
    def compute(self, deliveries: DataFrame) -> DataFrame:
        """Compute result rows from complete groups of logged deliveries."""


class PriceRevisions(GroupRecomputeJob):
    """Tracks closing bar deliveries whose close or volume differs from the previous delivery."""

    group = BAR_KEY
    log = TableSpec(
        name="live.closing_bars",
        columns={
            "delivery_id": "bigint",
            "ticker": "string",
            "trade_date": "date",
            "fetched_at": "timestamp_ntz",
            "close_cents": "decimal(12,2)",
            "volume": "bigint",
        },
        key=["delivery_id"],
        partition_by="trade_date",
        period="week",
    )
    result = TableSpec(
        name="live.price_revisions",
        columns={
            "delivery_id": "bigint",
            "ticker": "string",
            "trade_date": "date",
            "fetched_at": "timestamp_ntz",
            "old_close_cents": "decimal(12,2)",
            "new_close_cents": "decimal(12,2)",
            "old_volume": "bigint",
            "new_volume": "bigint",
        },
        key=["delivery_id"],
        partition_by="trade_date",
        period="week",
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        closing_bars = stream_df.filter(F.col("bar_time") == day_start("bar_time"))
        return filter_valid_deliveries(closing_bars).select(*self.log.columns)

    def compute(self, deliveries: DataFrame) -> DataFrame:
        def with_previous_version(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn("old", F.lag("new").over(window))

        value_columns = ["close_cents", "volume"]
        order_by = ["fetched_at", "delivery_id"]
        versions = deliveries.select(
            *BAR_KEY, *order_by, F.struct(*value_columns).alias("new")
        )
        return (
            apply_trailing_window(versions, BAR_KEY, order_by, 1, with_previous_version)
            .filter(F.isnotnull("old") & any_field_differs(value_columns))
            .select(*BAR_KEY, *order_by, *old_and_new_columns(*value_columns))
        )


class FeedHealth(GroupRecomputeJob):
    """Counts deliveries, tickers, incomplete bars and bars for past days per fetch hour."""

    group = ["hour_start"]
    log = TableSpec(
        name="live.deliveries",
        columns={
            "delivery_id": "bigint",
            "hour_start": "timestamp_ntz",
            "ticker": "string",
            "is_incomplete": "boolean",
            "age_days": "int",
        },
        key=["delivery_id"],
        partition_by="hour_start",
        period="week",
    )
    result = TableSpec(
        name="live.feed_health",
        columns={
            "hour_start": "timestamp_ntz",
            "delivery_count": "bigint",
            "ticker_count": "bigint",
            "incomplete_count": "bigint",
            "past_day_count": "bigint",
            "max_age_days": "int",
        },
        key=["hour_start"],
        partition_by="hour_start",
        period="week",
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return nan_to_null(with_trade_date(stream_df)).select(
            "delivery_id",
            hour_start("fetched_at").alias("hour_start"),
            "ticker",
            is_incomplete().alias("is_incomplete"),
            F.datediff(F.col("fetched_at").cast("date"), "trade_date").alias(
                "age_days"
            ),
        )

    def compute(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("delivery_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.count_if("is_incomplete").alias("incomplete_count"),
            F.count_if(F.col("age_days") > 0).alias("past_day_count"),
            F.max("age_days").alias("max_age_days"),
        )


class CoverageSpells(DeliveryLogJob):
    """Sessionizes each ticker's delivered closes into periods with no gap over ``MAX_GAP_HOURS``."""

    log = TableSpec(
        name="live.priced_deliveries",
        columns={
            "delivery_id": "bigint",
            "ticker": "string",
            "fetched_at": "timestamp_ntz",
        },
        key=["delivery_id"],
        partition_by="fetched_at",
        period="week",
    )
    result = bucketed_table_spec(
        name="live.coverage_spells",
        columns={
            "ticker": "string",
            "spell_start": "timestamp_ntz",
            "spell_end": "timestamp_ntz",
            "delivery_count": "bigint",
        },
        key=["ticker", "spell_start"],
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(finite_or_null("close_cents").isNotNull()).select(
            *self.log.columns
        )

    def fold(
        self,
        log: Table,
        processed_version: int,
        result: Table,
        marks: Mapping[str, int],
    ) -> None:
        # A day is shorter than the maximum gap, so its deliveries always share a coverage period.
        # Pre-aggregating reduces even a continuously polled ticker to one span per day.
        new_deliveries = log.read(after_version=processed_version)
        daily_spans = new_deliveries.groupBy(
            "ticker", F.col("fetched_at").cast("date").alias("day")
        ).agg(
            F.min("fetched_at").alias("spell_start"),
            F.max("fetched_at").alias("spell_end"),
            F.count(F.lit(1)).alias("delivery_count"),
        )
        update_ticker_state(result, daily_spans.drop("day"), join_spans, marks)

    def read(self) -> DataFrame:
        return super().read().drop("bucket")


def join_spans(spells: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each ticker's coverage periods and new spans at most ``MAX_GAP_HOURS`` apart."""
    window = Window.partitionBy("ticker").orderBy("spell_start", "spell_end")
    previous_max_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = F.make_dt_interval(F.lit(0), F.lit(MAX_GAP_HOURS))
    return (
        spells.unionByName(spans)
        .withColumn("after_silence", F.col("spell_start") > previous_max_end + max_gap)
        .withColumn(
            "spell_no", F.count_if("after_silence").over(cumulative_window(window))
        )
        .groupBy("ticker", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("delivery_count").alias("delivery_count"),
        )
        .drop("spell_no")
    )
