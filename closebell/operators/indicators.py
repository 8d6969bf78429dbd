"""Daily returns and moving averages, and the company rows built from them.

Moving averages count rows rather than days, and use partial windows at the start of a series. Gaps
aren't filled, so a return can span several days. A zero previous close gives a null return.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.exact import (
    from_unscaled,
    percent_change_unscaled,
    divide_half_up,
    to_unscaled,
    to_wide_decimal,
)
from closebell.operators.cleaning import filter_mapped_companies, with_rand_prices
from closebell.operators.constraints import filter_within_limits
from closebell.operators.selection import cumulative_window, ticker_window
from closebell.operators.skew import apply_trailing_window
from closebell.schemas import COMPANIES, COMPANY_DAILY, PRICES_AND_VOLUME

MOVING_AVERAGE_ROWS = {"ma_7_day": 7, "ma_30_day": 30}
LOOKBACK_ROWS = max(MOVING_AVERAGE_ROWS.values()) - 1

_HELPER_COLUMNS = [
    "_close",
    "_previous",
    "_rows",
    *(f"_{name}" for name in MOVING_AVERAGE_ROWS),
]


def _with_close_sums(bars: DataFrame, series: WindowSpec) -> DataFrame:
    """Add the close, the previous close and each average's rolling sum, in hundredths of a cent.

    Each sum is a running total of the value entering the frame minus the value leaving it. This
    takes constant time per row and fits in 64 bits regardless of the series length.
    """
    close = F.col("_close")
    deltas = bars.withColumn("_close", to_unscaled("close_cents", 2)).withColumns(
        {
            "_previous": F.lag(close).over(series),
            "_rows": F.row_number().over(series),
            **{
                f"_{name}": close - F.lag(close, window_size, 0).over(series)
                for name, window_size in MOVING_AVERAGE_ROWS.items()
            },
        }
    )
    return deltas.withColumns(
        {
            f"_{name}": F.sum(f"_{name}").over(cumulative_window(series))
            for name in MOVING_AVERAGE_ROWS
        }
    )


def _window_row_count(average_name: str) -> Column:
    return F.least("_rows", F.lit(MOVING_AVERAGE_ROWS[average_name]))


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add the daily return (4 decimal places) and moving averages in rands (2 decimal places).

    Expects stored bars with one row per ticker and day.
    """
    averages = {
        name: from_unscaled(
            divide_half_up(F.col(f"_{name}"), _window_row_count(name) * 100), 2, 12
        )
        for name in MOVING_AVERAGE_ROWS
    }
    return_pct = percent_change_unscaled(F.col("_close"), F.col("_previous"))
    with_sums = _with_close_sums(bars, ticker_window())
    return with_sums.withColumns({"daily_return_pct": return_pct, **averages}).drop(
        *_HELPER_COLUMNS
    )


def with_unrounded_indicators(bars: DataFrame, series: WindowSpec) -> DataFrame:
    """Add the return and moving averages in rands to stored bars, as doubles over ``series``."""
    averages = {
        name: F.col(f"_{name}") / (_window_row_count(name) * 10_000)
        for name in MOVING_AVERAGE_ROWS
    }
    return_pct = F.try_divide((F.col("_close") - F.col("_previous")) * 100, "_previous")
    with_sums = _with_close_sums(bars, series)
    return with_sums.withColumns({"daily_return_pct": return_pct, **averages}).drop(
        *_HELPER_COLUMNS
    )


def build_clean_rows(lines: DataFrame, in_order: bool = False) -> DataFrame:
    """Build clean rows from valid snapshot lines, with prices in rands and unrounded indicators.

    Each file is a separate series, with duplicate dates retained in line order. Indicators are
    decimals with a scale of at least 18, so later rounding matches rounding the exact values.
    ``in_order`` sorts by ticker and date early, while the rows are still cheap to compute.
    """
    lineage_columns = ["file_id", "file_name", "modified_at", "line_id"]
    bars = lines.select(*lineage_columns, *COMPANIES, "trade_date", *PRICES_AND_VOLUME)
    with_sums = apply_trailing_window(
        bars,
        ["file_id", "ticker"],
        ["trade_date", "line_id"],
        LOOKBACK_ROWS,
        _with_close_sums,
    )
    if in_order:
        with_sums = with_sums.orderBy("ticker", "trade_date", "line_id")
    scaled_change = (to_wide_decimal(F.col("_close") - F.col("_previous")) * 100).cast(
        "decimal(20,0)"
    )
    averages = {
        name: (
            from_unscaled(f"_{name}", 4, 19)
            / _window_row_count(name).cast("decimal(13,0)")
        )
        for name in MOVING_AVERAGE_ROWS
    }
    return_pct = F.try_divide(scaled_change, F.col("_previous").cast("decimal(18,0)"))
    return (
        with_rand_prices(with_sums)
        .withColumns({"daily_return_pct": return_pct, **averages})
        .select(*COMPANY_DAILY.data_columns, *lineage_columns)
    )


def build_company_candidates(
    prices: DataFrame, companies: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build company table rows from raw history, without applying the table's limits.

    ``extra_columns`` lists raw columns to pass through. Company names are joined after the window
    to keep them out of its shuffle. If the company list is too large to broadcast, the join reuses
    the existing partitioning and sort order by ticker.
    """
    enriched = with_indicators(prices).join(
        filter_mapped_companies(companies), "ticker"
    )
    in_rands = with_rand_prices(enriched, COMPANY_DAILY.columns["close_rands"])
    return in_rands.select(*COMPANY_DAILY.data_columns, *extra_columns)


def build_company_rows(
    prices: DataFrame, companies: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows a rebuild would write to the company table, without writing them."""
    return filter_within_limits(
        build_company_candidates(prices, companies, extra_columns), COMPANY_DAILY
    )
