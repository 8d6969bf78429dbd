"""Reports computed directly from the raw history in a data directory, without a warehouse."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.queries import company_daily
from closebell.operators.recent import latest_company_date, recent_company_rows
from closebell.reports import daily, details, history
from closebell.sources.inputs import Inputs

# Default ticker for the company trend report.
TREND_TICKER = "ZRKV.XQ"


def _load_recent_company_rows(
    spark: SparkSession, data_dir: str, days: int, with_averages: bool = False
) -> tuple[DataFrame, dt.date | None]:
    """Return the company rows for the last ``days`` days and the latest trade date."""
    inputs = Inputs(spark, data_dir)
    return recent_company_rows(
        inputs.daily_prices(), inputs.companies(), days, with_averages
    )


def top_bottom_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five movers on the latest trading day, including ties."""
    recent_df, latest_date = _load_recent_company_rows(spark, data_dir, 0)
    return daily.top_bottom_movers(recent_df, as_of=latest_date)


def volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies whose latest volume most exceeds their 30-day mean."""
    recent_df, latest_date = _load_recent_company_rows(
        spark, data_dir, daily.MONTH_DAYS
    )
    return daily.volume_leaders(recent_df, as_of=latest_date)


def ticker_average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest volume with the 30-day mean for all companies, not just the leaders."""
    recent_df, latest_date = _load_recent_company_rows(
        spark, data_dir, daily.MONTH_DAYS
    )
    return daily.ticker_average_volume(recent_df, as_of=latest_date)


def sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by the volatility of their companies' returns over the last 30 days."""
    recent_df, latest_date = _load_recent_company_rows(
        spark, data_dir, daily.MONTH_DAYS
    )
    return daily.sector_volatility(recent_df, as_of=latest_date)


def company_trend(
    spark: SparkSession, data_dir: str, ticker: str = TREND_TICKER
) -> DataFrame:
    """Return one company's closes, moving averages, returns and volumes for the last 90 days."""
    inputs = Inputs(spark, data_dir)
    latest_date = latest_company_date(inputs.daily_prices(), inputs.companies())
    return daily.company_trend(
        company_daily(spark, data_dir), ticker, as_of=latest_date
    )


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's 90-day trend in one row."""
    recent_df, latest_date = _load_recent_company_rows(
        spark, data_dir, daily.TREND_DAYS, with_averages=True
    )
    return details.trend_summary(recent_df, as_of=latest_date)


def sector_return_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's contribution to its sector's weekly return."""
    recent_df, latest_date = _load_recent_company_rows(spark, data_dir, daily.WEEK_DAYS)
    return details.sector_return_drivers(recent_df, as_of=latest_date)


def weekly_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by week-over-week return for every week."""
    inputs = Inputs(spark, data_dir)
    return history.weekly_sector_returns(inputs.daily_prices(), inputs.companies())


def movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five movers for every trading day."""
    return history.movers_history(company_daily(spark, data_dir))


def volume_spike_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest volume spikes for every trading day."""
    return history.volume_spike_history(company_daily(spark, data_dir))


def sector_volatility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's 30-day volatility and company count for every trading day."""
    return history.sector_volatility_history(company_daily(spark, data_dir))
