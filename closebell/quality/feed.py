"""Data quality checks for the provider's feed.

Deliveries can be heavily skewed towards one ticker, so all checks use map-side partial
aggregation to reduce the data before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import period_start
from closebell.functions.exact import finite_or_null
from closebell.operators.cleaning import filter_mapped_companies
from closebell.operators.feed import tickers_with_closes, nan_to_null, with_trade_date
from closebell.operators.skew import join_lookup
from closebell.schemas import BAR_KEY, CORPORATE_ACTIONS, PRICES_CENTS

PROFILED_FIELDS = [*PRICES_CENTS, "adj_close_cents", "volume", *CORPORATE_ACTIONS]
MIN_HOT_TICKER_SHARE = 0.015


def find_unmapped_tickers(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the feed tickers that cleaning would drop for a missing listing, name or sector."""
    unmapped_df = join_lookup(
        with_trade_date(feed),
        filter_mapped_companies(companies),
        ["ticker"],
        "left_anti",
    )
    delivery_stats_df = unmapped_df.groupBy("ticker").agg(
        F.count_distinct("delivery_id").alias("delivery_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    reason = F.when(F.isnull("company_name"), "no_name").otherwise("no_sector")
    return delivery_stats_df.join(
        companies.select("ticker", reason.alias("lack")), "ticker", "left"
    ).select(
        "ticker",
        F.coalesce("lack", F.lit("not_listed")).alias("reason"),
        "delivery_count",
        "first_date",
        "last_date",
    )


def find_missing_tickers(
    feed: DataFrame, companies: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the tracked companies with no close in the feed, and their last stored date."""
    missing_df = companies.join(
        tickers_with_closes(nan_to_null(feed)), "ticker", "left_anti"
    )
    # A missing ticker never has a close, so only deliveries without one need to be counted.
    no_close_counts_df = (
        feed.filter(finite_or_null("close_cents").isNull())
        .groupBy("ticker")
        .agg(F.count_distinct("delivery_id").alias("deliveries"))
    )
    last_stored_df = prices.groupBy("ticker").agg(
        F.max("trade_date").alias("last_stored_date")
    )
    return (
        missing_df.join(no_close_counts_df, "ticker", "left")
        .join(last_stored_df, "ticker", "left")
        .select(
            "ticker",
            "company_name",
            F.when(F.isnull("deliveries"), "absent")
            .otherwise("no_close")
            .alias("reason"),
            F.zeroifnull("deliveries").alias("delivery_count"),
            "last_stored_date",
        )
    )


def find_duplicate_bars(feed: DataFrame) -> DataFrame:
    """Return duplicated ticker-days. ``close_versions`` above 1 means the close changed."""
    # Rows sharing a delivery id are exact duplicates, so each delivery has exactly one close.
    deliveries_df = (
        with_trade_date(feed)
        .groupBy(
            *BAR_KEY,
            "delivery_id",
            "fetched_at",
            finite_or_null("close_cents").alias("close"),
        )
        .count()
    )
    return (
        deliveries_df.groupBy(BAR_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count(F.lit(1)).alias("delivery_count"),
            F.count_distinct("close").alias("close_versions"),
            F.min("close").alias("low_close"),
            F.max("close").alias("high_close"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def profile_feed(feed: DataFrame) -> DataFrame:
    """Profile each value column by month: counts per value category and the finite min and max."""
    value = F.col("value")
    categories: dict[str, Column] = {
        "null": value.isNull(),
        "nan": F.isnan(value),
        "infinite": F.abs(value) == float("inf"),
        "negative": finite_or_null(value) < 0,
        "zero": value == 0,
        "positive": finite_or_null(value) > 0,
    }
    return (
        feed.withColumn("month_start", period_start("bar_time", "month"))
        .unpivot("month_start", PROFILED_FIELDS, "field_name", "value")
        .groupBy("month_start", "field_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            *(
                F.count_if(condition).alias(f"{name}_count")
                for name, condition in categories.items()
            ),
            F.min(finite_or_null(value)).alias("min_value"),
            F.max(finite_or_null(value)).alias("max_value"),
        )
    )


def find_hot_tickers(
    feed: DataFrame, min_share: float = MIN_HOT_TICKER_SHARE
) -> DataFrame:
    """Return the tickers that account for at least ``min_share`` of the rows fetched in a month.

    ``estimated_rows`` is an exact count, since counting by month and ticker is cheap.
    """
    ticker_counts_df = feed.groupBy(
        period_start("fetched_at", "month").alias("month_start"), "ticker"
    ).agg(F.count(F.lit(1)).alias("estimated_rows"))
    # One row per calendar month, so small enough to broadcast.
    monthly_totals_df = ticker_counts_df.groupBy("month_start").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    return ticker_counts_df.join(F.broadcast(monthly_totals_df), "month_start").filter(
        F.col("estimated_rows") >= F.col("month_rows") * min_share
    )
