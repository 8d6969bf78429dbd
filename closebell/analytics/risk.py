"""Per-ticker risk metrics: 52-week range, maximum drawdown, value at risk and beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.exact import exact_mean, percent_change
from closebell.operators.returns import (
    MIN_RETURNS,
    plausible_returns,
    filter_positive_closes,
)
from closebell.operators.selection import (
    top_n_per_key,
    cumulative_window,
    ticker_window,
    filter_trailing_days,
)

YEAR_LOOKBACK_DAYS = 364
# The tail of a 95% value at risk contains 1/20 of the returns.
VAR_TAIL_DENOMINATOR = 20
# Floating-point tolerance: mathematically equal means can differ by about this much.
MEAN_EPSILON = 1e-15


def yearly_range_and_yield(prices: DataFrame) -> DataFrame:
    """Compute each ticker's 52-week closing high and low, their latest dates, and dividend yield."""
    close = F.col("close_cents")
    last_close = F.max_by(close, "trade_date")
    total_dividends = F.zeroifnull(
        F.sum(F.when(F.col("dividends") > 0, F.col("dividends")))
    )
    return (
        filter_positive_closes(filter_trailing_days(prices, YEAR_LOOKBACK_DAYS))
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("last_date"),
            last_close.alias("last_close_cents"),
            F.max(close).alias("high_close_cents"),
            F.max(F.struct(close, "trade_date"))["trade_date"].alias("high_date"),
            F.min(close).alias("low_close_cents"),
            F.max(F.struct(-close, "trade_date"))["trade_date"].alias("low_date"),
            total_dividends.cast("decimal(20,4)").alias("dividend_cents"),
            (total_dividends.cast("double") * 100 / last_close.cast("double")).alias(
                "yield_pct"
            ),
        )
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    Each series is split into episodes that start when the close is at its running peak, so the
    next episode's start is the recovery date. Ties are broken by the earliest peak date.
    """
    close = F.col("close_cents")
    running_window = cumulative_window(ticker_window())
    date_if_peak = F.when(close == F.col("peak"), F.col("trade_date"))
    episode_window = Window.partitionBy("ticker").orderBy("peak_date")
    episodes = (
        filter_positive_closes(prices)
        .withColumn("peak", F.max(close).over(running_window))
        .withColumn("peak_date", F.max(date_if_peak).over(running_window))
        .groupBy("ticker", "peak_date", "peak")
        .agg(F.min(F.struct(close, "trade_date")).alias("trough"))
        .withColumn("recovery_date", F.lead("peak_date").over(episode_window))
    )
    # A decimal scale of 25 distinguishes any two different ratios of stored prices.
    trough_ratio = F.col("trough.close_cents").cast("decimal(22,12)") / F.col("peak")
    has_drawdown = F.col("trough.close_cents") < F.col("peak")
    return top_n_per_key(episodes, ["ticker"], [trough_ratio, "peak_date"]).select(
        "ticker",
        F.abs(percent_change("trough.close_cents", "peak")).alias("max_drawdown_pct"),
        F.when(has_drawdown, F.col("peak_date")).alias("peak_date"),
        F.when(has_drawdown, F.col("trough.trade_date")).alias("trough_date"),
        F.when(has_drawdown, F.col("recovery_date")).alias("recovery_date"),
    )


def value_at_risk(company_daily: DataFrame) -> DataFrame:
    """Compute each company's historical one-day 95% value at risk and expected shortfall."""
    return_col = "daily_return_pct"
    rank_window = Window.partitionBy("ticker").orderBy(return_col)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.col("return_count")
    return (
        company_daily.filter(F.isnotnull(return_col))
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "return_count": F.count(return_col).over(full_window),
            }
        )
        .filter(
            (count >= VAR_TAIL_DENOMINATOR)
            & ((F.col("place") - 1) * VAR_TAIL_DENOMINATOR < count)
        )
        .groupBy("ticker")
        .agg(
            F.max("sector").alias("sector"),
            F.max(count).alias("return_count"),
            F.max(return_col).alias("var_95_pct"),
            exact_mean(return_col).alias("shortfall_pct"),
            F.min(return_col).alias("worst_return_pct"),
        )
    )


def ticker_beta(prices: DataFrame) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the equal-weighted market return."""
    returns = plausible_returns(prices)
    # One row per trading day, so this is small enough to broadcast.
    market = returns.groupBy("trade_date").agg(
        F.avg("day_return").alias("market_return")
    )
    ticker_ret = F.col("day_return")
    market_ret = F.col("market_return")
    both_vary = (F.max(ticker_ret) > F.min(ticker_ret)) & (
        F.max(market_ret) - F.min(market_ret) > MEAN_EPSILON
    )
    covariance = F.covar_pop(ticker_ret, market_ret)
    beta = F.when(both_vary, F.try_divide(covariance, F.var_pop(market_ret)))
    return (
        returns.join(F.broadcast(market), "trade_date")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("return_count"),
            beta.alias("beta"),
            (F.avg(ticker_ret) - beta * F.avg(market_ret)).alias("alpha"),
            F.try_divide(beta * covariance, F.var_pop(ticker_ret)).alias("r_squared"),
        )
        .filter(F.col("return_count") >= MIN_RETURNS)
    )
