"""Returns computed directly from raw closes, including tickers not on the company list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import period_start
from closebell.functions.exact import percent_change_unscaled, to_unscaled
from closebell.operators.selection import ticker_window

# A one-day move of more than 25% is treated as a stock split or a data error.
MAX_PLAUSIBLE_MOVE = 0.25
# Minimum number of plausible returns needed for meaningful per-ticker statistics.
MIN_RETURNS = 60


def filter_positive_closes(prices: DataFrame) -> DataFrame:
    """Keep the rows with a positive close."""
    return prices.filter(F.col("close_cents") > 0)


def log_volume() -> Column:
    """Return ``log(1 + volume)``, clamping negative volumes to zero."""
    return F.log1p(F.greatest("volume", F.lit(0)))


def with_plausible_return(prices: DataFrame) -> DataFrame:
    """Add ``day_return``, the fractional change from the previous close; null if implausible.

    Both closes must be positive, and the move at most ``MAX_PLAUSIBLE_MOVE``.
    """
    close = F.col("_close")
    prev_close = F.col("_previous")
    is_plausible = (prev_close > 0) & (
        F.abs(close - prev_close) <= prev_close * MAX_PLAUSIBLE_MOVE
    )
    return (
        prices.withColumn("_close", to_unscaled("close_cents", 2))
        .withColumn("_previous", F.lag(close).over(ticker_window()))
        .withColumn("day_return", F.when(is_plausible, close / prev_close - 1))
        .drop("_close", "_previous")
    )


def plausible_returns(prices: DataFrame) -> DataFrame:
    """Compute ``day_return`` and keep only the rows where it is plausible."""
    return with_plausible_return(prices).filter(F.isnotnull("day_return"))


def previous_period_value(column: str, period: str) -> Column:
    """Return a ticker's ``column`` value for the previous calendar week or month, or null."""
    window = Window.partitionBy("ticker").orderBy("period_start")
    previous_start = period_start(F.date_sub("period_start", 1), period)
    return F.when(
        F.lag("period_start").over(window) == previous_start, F.lag(column).over(window)
    )


def period_returns(prices: DataFrame, period: str) -> DataFrame:
    """Compute each ticker's weekly or monthly close-to-close return as a percentage.

    Returns ``ticker``, ``period_start`` and ``return_pct``. Periods that follow a gap are omitted.
    """
    closes = (
        filter_positive_closes(prices)
        .groupBy("ticker", period_start("trade_date", period).alias("period_start"))
        .agg(to_unscaled(F.max_by("close_cents", "trade_date"), 2).alias("close"))
        .withColumn("previous", previous_period_value("close", period))
    )
    return_pct = percent_change_unscaled(F.col("close"), F.col("previous"))
    return closes.filter(F.isnotnull("previous")).select(
        "ticker", "period_start", return_pct.alias("return_pct")
    )
