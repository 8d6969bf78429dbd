"""Data quality queries over a data folder's tables. Any writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.indicators import build_company_rows
from closebell.quality import feed, prices, snapshots
from closebell.schemas import CORPORATE_ACTIONS
from closebell.sources.inputs import Inputs
from closebell.sources.tables import Warehouse


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot folder's files with their timestamps and coverage, flagging the latest."""
    return snapshots.build_snapshot_catalog(Inputs(spark, data_dir).snapshots())


def constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots satisfy the raw table's constraints, with violations per rule."""
    return snapshots.validate_snapshot_constraints(Inputs(spark, data_dir).snapshots())


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every snapshot line that cleaning rejects and return the quarantine table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = snapshots.quarantine_rejected_lines(
        inputs.snapshots(), inputs.companies(), warehouse
    )
    return table.read().drop("file_name")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return each snapshot's counts of read, rejected, clean and new rows."""
    inputs = Inputs(spark, data_dir)
    return snapshots.record_stage_row_counts(
        inputs.snapshots(),
        inputs.companies(),
        inputs.daily_prices(),
        Warehouse.scratch(spark),
    ).read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the cleaned latest snapshot and the stored raw history."""
    inputs = Inputs(spark, data_dir)
    return snapshots.reconcile_layers(
        inputs.snapshots(), inputs.companies(), inputs.daily_prices()
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars added, removed or changed between the two latest snapshots."""
    return snapshots.diff_latest_snapshots(Inputs(spark, data_dir).snapshots())


def unmapped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed tickers that have no mapping in the company list."""
    inputs = Inputs(spark, data_dir)
    return feed.find_unmapped_tickers(inputs.price_feed(), inputs.companies())


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked companies with no valid close in the feed."""
    inputs = Inputs(spark, data_dir)
    return feed.find_missing_tickers(
        inputs.price_feed(), inputs.companies(), inputs.daily_prices()
    )


def repeated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-days duplicated in the feed and how their versions differ."""
    return feed.find_duplicate_bars(Inputs(spark, data_dir).price_feed())


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's value columns by month, with counts per category and value ranges."""
    return feed.profile_feed(Inputs(spark, data_dir).price_feed())


def busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot tickers that account for a large share of each month's feed rows."""
    return feed.find_hot_tickers(Inputs(spark, data_dir).price_feed())


def bar_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars that fail plausibility checks, with each violated rule."""
    return prices.find_bar_violations(Inputs(spark, data_dir).daily_prices())


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's ranges of missing trading sessions, for planning a backfill."""
    return prices.find_trading_gaps(Inputs(spark, data_dir).daily_prices())


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more consecutive rows in which a ticker's close is unchanged."""
    return prices.find_stale_price_runs(Inputs(spark, data_dir).daily_prices())


def unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes quoted in rands instead of cents, or vice versa, with proposed corrections."""
    return prices.find_unit_errors(Inputs(spark, data_dir).daily_prices())


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers against a company's recent returns, noting any split or dividend as the cause."""
    inputs = Inputs(spark, data_dir)
    company_daily_df = build_company_rows(
        inputs.daily_prices(), inputs.companies(), CORPORATE_ACTIONS
    )
    return prices.find_return_outliers(company_daily_df)


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's ingestion lag statistics for each trading day."""
    return prices.compute_ingestion_lag(Inputs(spark, data_dir).daily_prices())
