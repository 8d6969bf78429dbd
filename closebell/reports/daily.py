"""The five daily reports, computed from DataFrames with the company and sector table schemas.

Lookback windows use calendar days with inclusive bounds, ending at ``as_of`` (by default, the
latest date in the table). Nulls rank above all numbers, so a new listing leads the top movers.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.exact import (
    exact_mean,
    from_unscaled,
    divide_half_up,
    sample_variance,
    to_unscaled,
    to_wide_decimal,
)
from closebell.operators.selection import (
    select_daily_top_bottom,
    desc_nulls_first,
    filter_latest_day,
    rank_by,
    filter_trailing_days,
)

WEEK_DAYS = 7
MONTH_DAYS = 30
TREND_DAYS = 90
TOP_N_MOVERS = 5
TOP_N_LEADERS = 10


def return_moments() -> list[Column]:
    """Build exact count, sum and sum-of-squares aggregates of returns, in units of 0.0001%."""
    unscaled_return = to_unscaled("daily_return_pct", 4)
    return [
        F.count("daily_return_pct").alias("return_count"),
        F.sum(to_wide_decimal(unscaled_return)).alias("return_total"),
        F.sum(to_wide_decimal(unscaled_return * unscaled_return)).alias(
            "return_squares"
        ),
    ]


def stddev_from_moments(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation from :func:`return_moments`, in the same units."""
    return F.sqrt(sample_variance(count, total, sum_of_squares))


def compare_to_mean_volume(volumes: DataFrame) -> DataFrame:
    """Compare ``current_volume`` with the exact mean ``volume_total / volume_days``.

    Adds the mean rounded to an integer, the ratio to the mean to 2 decimal places (null if the
    mean is zero), and ``is_above_mean``.
    """
    total_volume = F.col("volume_total")
    day_count = F.col("volume_days")
    scaled_volume = to_wide_decimal("current_volume") * day_count.cast("int")
    comparison_columns = {
        "avg_volume_30d": divide_half_up(total_volume, day_count),
        "volume_spike_multiplier": from_unscaled(
            divide_half_up(scaled_volume * 100, total_volume), 2, 22
        ),
        "is_above_mean": scaled_volume > total_volume,
    }
    return volumes.withColumns(comparison_columns).drop("volume_total", "volume_days")


def sector_performance(
    sector_daily: DataFrame,
    lookback_days: int = WEEK_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Rank sectors by the unweighted mean of their daily returns, before rounding."""
    return_column = "avg_daily_return_pct"
    means_df = (
        filter_trailing_days(sector_daily, lookback_days, as_of)
        .groupBy("sector")
        .agg(
            exact_mean(return_column).alias("avg_weekly_return_pct"),
            F.try_divide(F.sum(return_column), F.count(return_column)).alias(
                "unrounded"
            ),
        )
    )
    rank = rank_by(desc_nulls_first("unrounded")).alias("performance_rank")
    ranked_df = means_df.select("sector", "avg_weekly_return_pct", rank)
    return ranked_df.orderBy("performance_rank", "sector")


def top_bottom_movers(
    company_daily: DataFrame, top_n: int = TOP_N_MOVERS, as_of: dt.date | None = None
) -> DataFrame:
    """Select one day's highest and lowest returns. Ties can make a list longer than ``top_n``."""
    return (
        select_daily_top_bottom(
            filter_latest_day(company_daily, as_of), "daily_return_pct", top_n
        )
        .select(
            "movement_order",
            "movement_type",
            "movement_rank",
            "ticker",
            "company_name",
            "sector",
            "daily_return_pct",
        )
        .orderBy("movement_order", "movement_rank", "ticker")
    )


def ticker_average_volume(
    company_daily: DataFrame,
    lookback_days: int = MONTH_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Compare each company's last-day volume with its trailing mean, which includes that day."""
    is_last_day = F.col("trade_date") == F.col("anchor_date")
    volumes_df = (
        filter_trailing_days(company_daily, lookback_days, as_of)
        .groupBy("anchor_date", "ticker")
        .agg(
            F.max(F.when(is_last_day, F.col("company_name"))).alias("company_name"),
            F.max(F.when(is_last_day, F.col("volume"))).alias("current_volume"),
            F.sum(to_wide_decimal("volume")).alias("volume_total"),
            F.count("volume").alias("volume_days"),
        )
        .withColumnRenamed("anchor_date", "trade_date")
    )
    return compare_to_mean_volume(volumes_df.filter(F.isnotnull("current_volume")))


def volume_leaders(
    company_daily: DataFrame,
    lookback_days: int = MONTH_DAYS,
    top_n: int = TOP_N_LEADERS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Return the companies with the largest volume spikes above their mean, breaking ties by ticker."""
    return (
        ticker_average_volume(company_daily, lookback_days, as_of)
        .filter("is_above_mean")
        .drop("is_above_mean")
        .orderBy(desc_nulls_first("volume_spike_multiplier"), "ticker")
        .limit(top_n)
    )


def sector_volatility(
    company_daily: DataFrame,
    lookback_days: int = MONTH_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Rank sectors by the sample standard deviation of all their companies' daily returns."""
    stddev = stddev_from_moments(
        F.col("return_count"), F.col("return_total"), F.col("return_squares")
    )
    return (
        filter_trailing_days(company_daily, lookback_days, as_of)
        .groupBy("sector")
        .agg(*return_moments(), F.count_distinct("ticker").alias("asset_count"))
        .select(
            "sector",
            from_unscaled(F.round(stddev), 4, 12).alias("return_volatility_stddev"),
            "asset_count",
            rank_by(desc_nulls_first(stddev)).alias("volatility_rank"),
        )
        .orderBy("volatility_rank", "sector")
    )


def company_trend(
    company_daily: DataFrame,
    ticker: str | None,
    lookback_days: int = TREND_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Return one company's rows in the lookback window, oldest first.

    The window is anchored on the latest date across all companies, so a company delisted before
    the window has no rows.
    """
    return (
        filter_trailing_days(company_daily, lookback_days, as_of)
        .filter(F.col("ticker") == F.lit(ticker))
        .select(
            "trade_date",
            "ticker",
            "company_name",
            "close_rands",
            "ma_7_day",
            "ma_30_day",
            "daily_return_pct",
            "volume",
        )
        .orderBy("trade_date")
    )
