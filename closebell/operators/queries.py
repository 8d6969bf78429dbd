"""Read-only queries that compute the jobs' intermediate results from a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import cleaning, feed, indicators, recent
from closebell.schemas import BAR_KEY, BAR_VALUES, INDICATORS, PRICES_AND_VOLUME
from closebell.sources.inputs import Inputs

# Default run date.
RUN_DATE = dt.date(2025, 3, 13)


def price_history_scan(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return three months of deduplicated bars for tracked tickers, even those with no closes."""
    inputs = Inputs(spark, data_dir)
    return feed.build_price_history(inputs.price_feed(), inputs.companies(), run_date)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide downloads to one row per ticker and date, including untracked tickers."""
    return feed.wide_to_long(Inputs(spark, data_dir).price_panels())


def concat_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all bars from the provider's deliveries and downloads into one long-format table."""
    deliveries = feed.nan_to_null(
        feed.with_trade_date(Inputs(spark, data_dir).price_feed())
    )
    delivery_bars = deliveries.select(*BAR_KEY, *BAR_VALUES, "delivery_id")
    return feed.concat_feeds(delivery_bars, wide_to_long(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows of the snapshot that the next run would clean and load."""
    snapshots = Inputs(spark, data_dir).snapshots()
    return snapshots.rows(snapshots.newest()).select(
        "file_name", "line_id", *BAR_KEY, *BAR_VALUES
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every non-empty snapshot line into typed columns, using its own file's header."""
    rows = Inputs(spark, data_dir).snapshots().rows()
    return rows.select("line_id", "file_id", "malformed", *BAR_KEY, *BAR_VALUES)


def enrich_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed snapshot lines with company name and sector, null if unmatched."""
    companies = Inputs(spark, data_dir).companies()
    return cleaning.enrich_with_company(read_snapshots(spark, data_dir), companies)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed snapshot lines missing a price or volume, listing the missing fields."""
    missing_fields = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in PRICES_AND_VOLUME)
    )
    return (
        read_snapshots(spark, data_dir)
        .filter(~F.col("malformed") & cleaning.is_incomplete())
        .select("line_id", "file_id", *BAR_KEY, missing_fields.alias("missing_fields"))
    )


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return and moving averages for every raw row, including unmapped tickers."""
    bars = indicators.with_indicators(Inputs(spark, data_dir).daily_prices())
    return bars.select(*BAR_KEY, *PRICES_AND_VOLUME, *INDICATORS)


def company_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company table's rows from the full raw history."""
    inputs = Inputs(spark, data_dir)
    return indicators.build_company_rows(inputs.daily_prices(), inputs.companies())


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing sheet: each company's row for the latest trading day."""
    inputs = Inputs(spark, data_dir)
    prices = inputs.daily_prices()
    companies = inputs.companies()
    return recent.recent_company_rows(prices, companies, days=0, with_averages=True)[0]
