"""Daily reports computed over the full history. No row depends on data from a later date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.exact import exact_mean, to_wide_decimal
from closebell.operators.returns import period_returns
from closebell.operators.selection import (
    calendar_day_window,
    select_daily_top_bottom,
    rank_by,
    rolling_sum_by_days,
)
from closebell.reports.daily import (
    TOP_N_LEADERS,
    MONTH_DAYS,
    TOP_N_MOVERS,
    compare_to_mean_volume,
    stddev_from_moments,
    return_moments,
)
from closebell.schemas import SECTOR_KEY


def weekly_sector_returns(prices_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Rank sectors within each week by their companies' mean week-over-week return."""
    sectors_df = companies_df.filter(F.isnotnull("sector")).select("ticker", "sector")
    return (
        period_returns(prices_df, "week")
        .join(sectors_df, "ticker")
        .groupBy("sector", F.col("period_start").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("company_count"),
            exact_mean("return_pct", precision=20).alias("avg_return_pct"),
        )
        .withColumn("week_rank", rank_by(F.desc("avg_return_pct"), ["week_start"]))
    )


def movers_history(company_daily_df: DataFrame, top_n: int = TOP_N_MOVERS) -> DataFrame:
    """Return each day's top and bottom movers, including ties and excluding null returns."""
    returns_df = company_daily_df.filter(F.isnotnull("daily_return_pct"))
    return select_daily_top_bottom(returns_df, "daily_return_pct", top_n).select(
        "trade_date",
        "movement_type",
        "movement_rank",
        "ticker",
        "sector",
        "daily_return_pct",
    )


def volume_spike_history(
    company_daily_df: DataFrame, days: int = MONTH_DAYS, top_n: int = TOP_N_LEADERS
) -> DataFrame:
    """Return each day's largest volume spikes relative to a positive trailing mean volume."""
    volumes_df = company_daily_df.select(
        "trade_date",
        "ticker",
        F.col("volume").alias("current_volume"),
        rolling_sum_by_days(to_wide_decimal("volume"), -days, 0).alias("volume_total"),
        rolling_sum_by_days(F.lit(1), -days, 0).alias("volume_days"),
    )
    # Spark applies the top-N limit before the shuffle, so a date's rows don't all go to one task.
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.desc("volume_spike_multiplier"), "ticker"
    )
    return (
        compare_to_mean_volume(volumes_df.filter(F.col("volume_total") > 0))
        .filter("is_above_mean")
        .select(
            "trade_date",
            F.row_number().over(rank_window).alias("spike_rank"),
            "ticker",
            "current_volume",
            "avg_volume_30d",
            "volume_spike_multiplier",
        )
        .filter(F.col("spike_rank") <= top_n)
    )


def sector_volatility_history(
    company_daily_df: DataFrame, days: int = MONTH_DAYS
) -> DataFrame:
    """Compute rolling volatility and an exact distinct company count per sector and date.

    Rows are pre-aggregated by sector and date before the rolling windows are applied. The count
    is cumulative entries minus exits: a company enters on a row with no other row in the
    preceding ``days`` days, and exits ``days`` days after a row with no other row in that period.
    """
    ticker_window = Window.partitionBy("ticker", "sector").orderBy("trade_date")

    def gap_exceeds_window(adjacent_date: Column) -> Column:
        gap_days = F.abs(F.datediff(adjacent_date.over(ticker_window), "trade_date"))
        return F.coalesce(gap_days > days, F.lit(True))

    boundary_flags = {
        "enters": gap_exceeds_window(F.lag("trade_date")),
        "leaves": gap_exceeds_window(F.lead("trade_date")),
    }
    sector_totals_df = (
        company_daily_df.withColumns(boundary_flags)
        .groupBy(SECTOR_KEY)
        .agg(
            *return_moments(),
            F.count_if("enters").alias("entries"),
            F.count_if("leaves").alias("exits"),
        )
    )
    count, total, sum_of_squares = (
        F.sum(name).over(calendar_day_window(-days, 0, "sector"))
        for name in ("return_count", "return_total", "return_squares")
    )
    cumulative_entries = F.sum("entries").over(
        calendar_day_window(Window.unboundedPreceding, 0, "sector")
    )
    cumulative_exits = F.sum("exits").over(
        calendar_day_window(Window.unboundedPreceding, -days - 1, "sector")
    )
    return sector_totals_df.select(
        *SECTOR_KEY,
        count.alias("return_count"),
        (stddev_from_moments(count, total, sum_of_squares) / 10**4).alias(
            "return_volatility"
        ),
        (cumulative_entries - F.zeroifnull(cumulative_exits)).alias("asset_count"),
    )
