"""Continuous price histories across ticker renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.exact import cents_to_rands
from closebell.listings.notices import get_latest_valid_notices
from closebell.operators.graphs import resolve_link_chains
from closebell.operators.indicators import with_unrounded_indicators
from closebell.operators.selection import top_n_per_key
from closebell.operators.skew import join_lookup
from closebell.schemas import BAR_KEY, INDICATORS
from closebell.sources.scratch import materialize


def find_ticker_renames(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Find each ``ticker`` that stopped trading before its ``successor_ticker`` started.

    This excludes acquisitions by a company that was already trading. If several tickers merged
    into a new one, the last to trade is treated as the rename.
    """
    date_ranges = prices.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    drops = get_latest_valid_notices(notices).filter(F.col("notice_kind") == "drop")
    predecessors = drops.join(date_ranges.drop("first_date"), "ticker")
    successors = date_ranges.select(
        F.col("ticker").alias("successor_ticker"), "first_date"
    )
    edges = join_lookup(predecessors, successors, ["successor_ticker"], "inner").filter(
        "first_date > last_date"
    )
    renames = top_n_per_key(
        edges, ["successor_ticker"], [F.desc("last_date"), "ticker"]
    )
    return renames.select("ticker", "successor_ticker")


def continuous_history(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute each raw row's return and moving averages over its chain of ticker renames.

    A chain is keyed by its final ticker. Its tickers never trade on the same day, so its window
    partition has at most one row per day, as for a single ticker.
    """
    edges = materialize(
        find_ticker_renames(prices, notices).toDF("node", "target"), "renamings"
    )
    chains = resolve_link_chains(edges).select(F.col("node").alias("ticker"), "target")
    series_prices = prices.join(chains, "ticker", "left").withColumn(
        "series_ticker", F.coalesce("target", "ticker")
    )
    series_window = Window.partitionBy("series_ticker").orderBy("trade_date")
    close_rands = (
        cents_to_rands("close_cents").cast("decimal(14,4)").alias("close_rands")
    )
    return with_unrounded_indicators(series_prices, series_window).select(
        "series_ticker", *BAR_KEY, close_rands, *INDICATORS
    )
