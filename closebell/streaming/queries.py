"""Streaming queries that process all available data in a directory, using a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from closebell.sources.inputs import Inputs
from closebell.sources.tables import Warehouse
from closebell.streaming.indicators import LiveIndicators, LiveSectors
from closebell.streaming.monitoring import CoverageSpells, FeedHealth, PriceRevisions
from closebell.streaming.quotes import LatestQuotes, VolumeAlerts
from closebell.streaming.snapshots import SnapshotLoad


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots into an empty raw table as they arrive; the first write wins."""
    inputs = Inputs(spark, data_dir)
    job = SnapshotLoad(Warehouse.scratch(spark), inputs.snapshots())
    return job.catch_up(inputs.snapshot_arrivals())


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar and its daily percent change."""
    feed = Inputs(spark, data_dir).price_feed_stream()
    return LatestQuotes(Warehouse.scratch(spark)).catch_up(feed)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and moving averages, updating them for late bars and corrections."""
    inputs = Inputs(spark, data_dir)
    job = LiveIndicators(Warehouse.scratch(spark), inputs.companies())
    return job.catch_up(inputs.price_feed_stream())


def stream_sector_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sector table from the live feed."""
    inputs = Inputs(spark, data_dir)
    job = LiveSectors(Warehouse.scratch(spark), inputs.companies())
    return job.catch_up(inputs.price_feed_stream())


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per ticker and day when live volume exceeds three times its historical mean."""
    inputs = Inputs(spark, data_dir)
    job = VolumeAlerts(Warehouse.scratch(spark), inputs.daily_prices)
    return job.catch_up(inputs.price_feed_stream())


def stream_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every provider revision to a previously delivered closing bar."""
    feed = Inputs(spark, data_dir).price_feed_stream()
    return PriceRevisions(Warehouse.scratch(spark)).catch_up(feed)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's deliveries, tickers, incomplete bars and late bars per hour."""
    feed = Inputs(spark, data_dir).price_feed_stream()
    return FeedHealth(Warehouse.scratch(spark)).catch_up(feed)


def stream_coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of feed coverage for each ticker."""
    feed = Inputs(spark, data_dir).price_feed_stream()
    return CoverageSpells(Warehouse.scratch(spark)).catch_up(feed)
