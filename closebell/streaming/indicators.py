"""Streaming company indicators and sector aggregates, recomputed for late and corrected bars."""

from dataclasses import replace

from pyspark.sql import DataFrame

from closebell.functions.exact import cents_to_rands
from closebell.operators.cleaning import filter_mapped_companies
from closebell.operators.feed import deduplicate_deliveries, filter_valid_deliveries
from closebell.operators.indicators import with_indicators
from closebell.operators.loading import merge_into
from closebell.operators.recent import history_to_restate
from closebell.operators.sectors import sector_days
from closebell.schemas import BAR_KEY, SECTOR_KEY, TableSpec
from closebell.sources.scratch import staged
from closebell.sources.tables import Table, Warehouse
from closebell.streaming.base import StreamJob

DELIVERY_COLUMNS = [*BAR_KEY, "close_cents", "volume", "fetched_at", "delivery_id"]

LIVE_BARS = TableSpec(
    name="live.indicators",
    columns={
        "ticker": "string",
        "trade_date": "date",
        "close_rands": "decimal(14,4)",
        "volume": "bigint",
        "daily_return_pct": "decimal(20,4)",
        "ma_7_day": "decimal(12,2)",
        "ma_30_day": "decimal(12,2)",
        "sector": "string",
        "close_cents": "decimal(12,2)",
        "fetched_at": "timestamp_ntz",
        "delivery_id": "bigint",
    },
    key=BAR_KEY,
    partition_by="trade_date",
    period="week",
)


class LiveIndicators(StreamJob):
    """Maintains each mapped ticker's latest valid bar per day, with returns and moving averages."""

    result = LIVE_BARS

    def __init__(self, warehouse: Warehouse, companies: DataFrame):
        super().__init__(warehouse)
        self.companies = companies

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_deliveries(stream_df).select(DELIVERY_COLUMNS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_bars(self.warehouse.table(self.result), batch_df, self.companies)

    def read(self) -> DataFrame:
        return super().read().drop("sector", "close_cents", "fetched_at", "delivery_id")


class LiveSectors(StreamJob):
    """Maintains daily sector aggregates from the live feed, using each bar's latest delivery."""

    result = TableSpec(
        name="live.sector_daily",
        columns={
            "sector": "string",
            "trade_date": "date",
            "avg_daily_return_pct": "decimal(20,4)",
            "total_volume": "bigint",
            "company_count": "int",
        },
        key=SECTOR_KEY,
        partition_by="trade_date",
        period=LIVE_BARS.period,
    )
    # Tables are single-writer, so a separate bars table lets this run alongside LiveIndicators.
    bars = replace(LIVE_BARS, name="live.sector_members")

    def __init__(self, warehouse: Warehouse, companies: DataFrame):
        super().__init__(warehouse)
        self.companies = companies

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_deliveries(stream_df).select(DELIVERY_COLUMNS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        bars, sectors = (
            self.warehouse.table(spec).create() for spec in (self.bars, self.result)
        )
        merge_bars(bars, batch_df, self.companies)
        # Tracking the bars version also picks up changes an interrupted run did not aggregate.
        if changed_partitions := bars.partitions(
            after_version=sectors.marks.get("bars_version", 0)
        ):
            marks = {"bars_version": bars.version}
            sectors.replace(
                sector_days(bars.read(changed_partitions)), changed_partitions, marks
            )


def merge_bars(table: Table, deliveries: DataFrame, companies: DataFrame) -> None:
    """Upsert valid deliveries into a live bars table and recompute indicators for later rows.

    Only partitions with changed rows are rewritten, so redelivering an old bar rewrites a single
    partition.
    """

    def with_derived_columns(bars: DataFrame) -> DataFrame:
        close_rands = cents_to_rands("close_cents").cast(
            table.spec.columns["close_rands"]
        )
        return with_indicators(bars).withColumn("close_rands", close_rands)

    sectors = filter_mapped_companies(companies).select("ticker", "sector")
    incoming_df = deduplicate_deliveries(deliveries).join(sectors, "ticker")
    if not table.partitions():
        table.append(with_derived_columns(incoming_df))
        return
    with (
        staged(incoming_df) as (incoming_df, _),
        history_to_restate(table.read(), incoming_df) as restatement,
    ):
        existing_df = restatement.nearby.select(*table.spec.columns)
        versions = incoming_df.unionByName(existing_df.select(incoming_df.columns))
        # Repartition by ticker so deduplication and the indicator windows share one shuffle.
        bars = restatement.needed(
            deduplicate_deliveries(versions.repartition("ticker"))
        )
        restated_df = (
            with_derived_columns(bars).filter("is_restated").select(existing_df.columns)
        )
        with staged(restated_df.subtract(existing_df)) as (changed_df, _):
            merge_into(table, changed_df)
