"""Company-level drill-downs for the daily reports."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.exact import percent_change, to_unscaled, to_wide_decimal
from closebell.operators.selection import filter_trailing_days
from closebell.operators.skew import join_lookup
from closebell.reports.daily import TREND_DAYS, WEEK_DAYS
from closebell.schemas import SECTOR_KEY


def trend_summary(
    company_daily: DataFrame,
    lookback_days: int = TREND_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Return one row per company with its recent range, change and least-squares slope per day."""
    day_offset = F.datediff("trade_date", "anchor_date").cast("bigint")
    close_cents = to_unscaled("close_rands", 2)
    row_count = F.count(F.lit(1))
    # Use integer sums so that a constant series has a slope of exactly zero.
    scaled_covariance = row_count.cast("int") * F.sum(
        to_wide_decimal(day_offset * close_cents)
    ) - to_wide_decimal(F.sum(day_offset)) * F.sum(close_cents)
    scaled_variance = row_count * F.sum(day_offset * day_offset) - F.sum(
        day_offset
    ) * F.sum(day_offset)
    first_close = F.min_by("close_rands", "trade_date")
    last_close = F.max_by("close_rands", "trade_date")
    return (
        filter_trailing_days(company_daily, lookback_days, as_of)
        .groupBy("ticker")
        .agg(
            F.max_by("company_name", "trade_date").alias("company_name"),
            row_count.alias("row_count"),
            F.max("trade_date").alias("last_date"),
            first_close.alias("first_close"),
            last_close.alias("last_close"),
            F.min("close_rands").alias("low_close"),
            F.max("close_rands").alias("high_close"),
            percent_change(last_close, first_close).alias("change_pct"),
            F.try_divide(
                scaled_covariance.cast("double"), scaled_variance * 100.0
            ).alias("slope_per_day"),
            F.count_if(F.col("close_rands") > F.col("ma_30_day")).alias(
                "rows_above_ma_30"
            ),
        )
    )


def sector_return_drivers(
    company_daily: DataFrame,
    lookback_days: int = WEEK_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Compute each company's contribution to its sector's average daily return for the week."""
    returns_df = filter_trailing_days(company_daily, lookback_days, as_of).filter(
        F.isnotnull("daily_return_pct")
    )
    day_count = F.count(F.lit(1)).over(Window.partitionBy("sector"))
    divisors_df = (
        returns_df.groupBy(SECTOR_KEY)
        .count()
        .select(*SECTOR_KEY, (F.col("count") * day_count).alias("divisor"))
    )
    contribution = F.col("daily_return_pct").cast("double") / F.col("divisor")
    return (
        join_lookup(returns_df, divisors_df, SECTOR_KEY, "inner")
        .groupBy("ticker", "company_name", "sector")
        .agg(
            F.count(F.lit(1)).alias("return_days"),
            F.sum(contribution).alias("contribution_pct"),
        )
    )
