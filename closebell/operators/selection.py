"""Window helpers and row selection by date, by rank and top N per key."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date.

    Use only on tables with one row per ticker and day, where the calendar bounds partition size.
    Deliveries and snapshot lines have no such bound; see :mod:`closebell.operators.skew`.
    """
    return Window.partitionBy("ticker").orderBy("trade_date")


def calendar_day_window(start: int, end: int, *keys: str) -> WindowSpec:
    """Return a range frame from ``start`` to ``end`` days relative to the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(start, end)
    )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_sum_by_rows(
    value: Column, window: WindowSpec, start: int, end: int
) -> Column:
    """Sum ``value`` over row offsets ``start`` to ``end``, returning 0 for an empty frame.

    Spark recomputes a sliding frame for every row but updates a running total incrementally, so
    this function and :func:`rolling_sum_by_days` take the difference of two running totals.
    """
    frames = (
        window.rowsBetween(Window.unboundedPreceding, offset)
        for offset in (end, start - 1)
    )
    sum_to_end, sum_before_start = (
        F.zeroifnull(F.sum(value).over(frame)) for frame in frames
    )
    return sum_to_end - sum_before_start


def rolling_sum_by_days(value: Column, start: int, end: int) -> Column:
    """Sum ``value`` per ticker over calendar day offsets ``start`` to ``end``."""
    frames = (
        calendar_day_window(Window.unboundedPreceding, offset, "ticker")
        for offset in (end, start - 1)
    )
    sum_to_end, sum_before_start = (
        F.zeroifnull(F.sum(value).over(frame)) for frame in frames
    )
    return sum_to_end - sum_before_start


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Keep the first ``n`` rows per key, ranked by ``order_by``.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= n)
        .drop("_place")
    )


def latest_trade_date(rows: DataFrame) -> DataFrame:
    """Return one row with the maximum ``trade_date``, which is null if the input is empty."""
    return rows.agg(F.max("trade_date").alias("latest_date"))


def filter_trailing_days(
    rows: DataFrame, days: int, as_of: dt.date | None = None
) -> DataFrame:
    """Keep rows from ``days`` calendar days before an anchor date up to that date, inclusive.

    The anchor is added as ``anchor_date``. It is ``as_of``, or by default the latest trade date.
    """
    anchor = F.lit(as_of) if as_of else latest_trade_date(rows).scalar()
    start_date = F.date_sub("anchor_date", days)
    return rows.withColumn("anchor_date", anchor).filter(
        F.col("trade_date").between(start_date, F.col("anchor_date"))
    )


def filter_latest_day(rows: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Keep the rows dated ``as_of``, which defaults to the latest date in ``rows``."""
    return filter_trailing_days(rows, 0, as_of).drop("anchor_date")


def desc_nulls_first(column: Column | str) -> Column:
    """Sort descending with null as the largest value, as in the published reports."""
    return F.desc_nulls_first(column)


def asc_nulls_last(column: Column | str) -> Column:
    """Sort ascending with null as the largest value."""
    return F.asc_nulls_last(column)


def rank_by(order_by: Column, partition_by: Sequence[str] = ()) -> Column:
    """Rank rows with gaps after ties. Intended for small aggregated inputs, such as sectors."""
    return (
        F.rank()
        .over(Window.partitionBy(*partition_by).orderBy(order_by))
        .cast("bigint")
    )


def select_daily_top_bottom(rows: DataFrame, column: str, n: int) -> DataFrame:
    """Select the rows that rank in the top or bottom ``n`` by ``column`` on each date.

    Adds ``movement_order`` and ``movement_type`` (1 ``TOP``, 2 ``BOTTOM``) and ``movement_rank``.
    Ties share a rank and are all kept. Ranks are derived from counts per distinct value, so input
    rows are never shuffled by date, regardless of the number of ties.
    """
    value_counts = rows.groupBy(
        F.col("trade_date").alias("_date"), F.col(column).alias("_value")
    ).count()

    def rank_values(
        order_by: Column, movement_order: int, movement_type: str
    ) -> DataFrame:
        running_count = F.sum("count").over(
            cumulative_window(Window.partitionBy("_date").orderBy(order_by))
        )
        return top_n_per_key(value_counts, ["_date"], [order_by], n).select(
            "_date",
            "_value",
            F.lit(movement_order).alias("movement_order"),
            F.lit(movement_type).alias("movement_type"),
            (running_count - F.col("count") + 1).alias("movement_rank"),
        )

    top = rank_values(desc_nulls_first("_value"), 1, "TOP")
    bottom = rank_values(asc_nulls_last("_value"), 2, "BOTTOM")
    ranks = top.unionByName(bottom).filter(F.col("movement_rank") <= n)
    join_condition = (F.col("trade_date") == F.col("_date")) & F.col(column).eqNullSafe(
        F.col("_value")
    )
    # Safe to broadcast: at most 2 * n rows per date.
    return rows.join(F.broadcast(ranks), join_condition).drop("_date", "_value")
