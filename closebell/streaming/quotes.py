"""Streaming jobs for latest quotes and volume alerts."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import date_literal
from closebell.functions.exact import percent_change, to_wide_decimal
from closebell.operators.feed import (
    deduplicate_deliveries,
    filter_valid_deliveries,
    with_trade_date,
)
from closebell.operators.selection import top_n_per_key, rolling_sum_by_days
from closebell.operators.skew import join_lookup
from closebell.schemas import BAR_KEY, TableSpec
from closebell.sources.scratch import staged
from closebell.sources.tables import Warehouse
from closebell.streaming.base import StreamJob
from closebell.streaming.buckets import bucketed_table_spec, update_ticker_state

QUOTE_COLUMNS = {
    "trade_date": "date",
    "delivery_id": "bigint",
    "close_cents": "decimal(12,2)",
    "volume": "bigint",
    "fetched_at": "timestamp_ntz",
}
ALERT_HISTORY_DAYS = 30
ALERT_MULTIPLE = 3


class LatestQuotes(StreamJob):
    """Maintain one row per ticker with its latest bar and the change from the previous close.

    Each row also stores the previous trade date's bar. Two dates of state are sufficient,
    since older bars cannot affect the result.
    """

    result = bucketed_table_spec(
        name="live.latest_quotes",
        columns={
            "ticker": "string",
            **QUOTE_COLUMNS,
            "previous_close_cents": "decimal(12,2)",
            "change_pct": "double",
            "previous": f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in QUOTE_COLUMNS.items())}>",
        },
        key=["ticker"],
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_deliveries(stream_df).select("ticker", *QUOTE_COLUMNS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        update_ticker_state(
            self.warehouse.table(self.result),
            deduplicate_deliveries(batch_df),
            _merge_latest_quotes,
        )

    def read(self) -> DataFrame:
        return super().read().drop("fetched_at", "previous", "bucket")


def _merge_latest_quotes(board: DataFrame, bars: DataFrame) -> DataFrame:
    stored_bars = board.select(
        "ticker", F.inline(F.array(F.struct(*QUOTE_COLUMNS), "previous"))
    )
    bars = deduplicate_deliveries(
        bars.unionByName(stored_bars.dropna(subset="trade_date"))
    )
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    latest_two_bars = top_n_per_key(bars, ["ticker"], [F.desc("trade_date")], 2)
    with_previous = latest_two_bars.withColumn(
        "previous", F.lead(F.struct(*QUOTE_COLUMNS)).over(date_desc_window)
    )
    return (
        top_n_per_key(with_previous, ["ticker"], [F.desc("trade_date")])
        .withColumn("previous_close_cents", F.col("previous.close_cents"))
        .withColumn("change_pct", percent_change("close_cents", "previous_close_cents"))
    )


class VolumeAlerts(StreamJob):
    """Alert on the first delivery per ticker and day that exceeds three times the baseline volume.

    The baseline is the ticker's mean stored volume over the preceding 30 days. ``prices`` is
    called for each micro-batch, so a long-running job picks up every nightly load.
    """

    result = TableSpec(
        name="live.volume_alerts",
        columns={
            "ticker": "string",
            "trade_date": "date",
            "delivery_id": "bigint",
            "fetched_at": "timestamp_ntz",
            "volume": "bigint",
            "mean_volume": "double",
        },
        key=BAR_KEY,
        partition_by="trade_date",
        period="week",
    )

    def __init__(self, warehouse: Warehouse, prices: Callable[[], DataFrame]):
        super().__init__(warehouse)
        self.prices = prices

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        traded_bars = with_trade_date(stream_df.filter(F.col("volume") > 0))
        return traded_bars.select(*BAR_KEY, "delivery_id", "fetched_at", "volume")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(self.result)
        start_date, end_date = batch_df.agg(
            F.min("trade_date"), F.max("trade_date")
        ).first()
        if start_date is None:
            return
        spikes = self._spiking_days(batch_df, start_date, end_date)
        with staged(spikes, F.collect_set(table.partition_label())) as (
            staged_spikes,
            (partitions,),
        ):
            spike_deliveries = join_lookup(
                batch_df, staged_spikes, BAR_KEY, "inner"
            ).filter(_is_spike("volume"))
            candidates = spike_deliveries.select(*table.spec.columns).unionByName(
                table.read(partitions)
            )
            alerts = top_n_per_key(candidates, BAR_KEY, ["fetched_at", "delivery_id"])
            table.replace(alerts, partitions)

    def _spiking_days(
        self, batch_df: DataFrame, start_date: dt.date, end_date: dt.date
    ) -> DataFrame:
        """Return the batch's few ticker-days whose peak volume is a spike, with their baselines."""
        peak_volumes = batch_df.groupBy(BAR_KEY).agg(F.max("volume").alias("peak"))
        lookback_start = F.date_sub(date_literal(start_date), ALERT_HISTORY_DAYS)
        history = self.prices().filter(
            F.col("trade_date").between(lookback_start, date_literal(end_date))
        )
        has_volume = F.isnotnull("volume").cast("int")
        return (
            peak_volumes.unionByName(
                history.select(*BAR_KEY, "volume"), allowMissingColumns=True
            )
            .select(
                *BAR_KEY,
                "peak",
                rolling_sum_by_days(
                    to_wide_decimal("volume"), -ALERT_HISTORY_DAYS, -1
                ).alias("usual_total"),
                rolling_sum_by_days(has_volume, -ALERT_HISTORY_DAYS, -1)
                .cast("int")
                .alias("usual_days"),
            )
            .filter((F.col("usual_total") > 0) & _is_spike("peak"))
            .withColumn(
                "mean_volume", F.col("usual_total").cast("double") / F.col("usual_days")
            )
        )


def _is_spike(volume_col: str) -> Column:
    return (
        to_wide_decimal(volume_col) * F.col("usual_days")
        > F.col("usual_total") * ALERT_MULTIPLE
    )
