"""Ingest the provider's data as raw CSV snapshots."""

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.feed import (
    HISTORY_MONTHS,
    drop_tickers_without_closes,
    tickers_with_closes,
    build_price_history,
    wide_to_long,
)
from closebell.operators.skew import join_lookup
from closebell.schemas import BAR_KEY, BAR_VALUES, PRICE_FEED, RAW_HEADERS
from closebell.session import repartition_small_scan
from closebell.sources.scratch import staged
from closebell.sources.snapshot_folder import SnapshotFolder, with_raw_headers
from closebell.sources.snapshots import RAW_PREFIX, SUFFIX

log = logging.getLogger(__name__)


def raw_snapshot_name(run_date: dt.date) -> str:
    """Return the raw snapshot name for a run date."""
    return f"{RAW_PREFIX}{run_date.isoformat()}{SUFFIX}"


def ingest_prices(
    feed: DataFrame,
    companies: DataFrame,
    run_date: dt.date,
    raw_folder: SnapshotFolder,
    months: int = HISTORY_MONTHS,
) -> int:
    """Write the run date's raw snapshot of the tracked tickers and return its row count.

    A rerun overwrites only that date's snapshot. Nothing is written if no rows remain. Tracked
    tickers with no closing price are listed in the snapshot's ``tickers_without_data`` report.
    """
    name = raw_snapshot_name(run_date)
    history_df = build_price_history(feed, companies, run_date, months)
    with staged(history_df, F.count("close_cents")) as (bars_df, (close_count,)):
        if not close_count:
            log.warning("%s isn't written: no tracked ticker has a close", name)
            return 0
        missing_tickers_df = companies.select("ticker").join(
            tickers_with_closes(bars_df), "ticker", "left_anti"
        )
        snapshot_df = with_raw_headers(drop_tickers_without_closes(bars_df))
        saved_count = raw_folder.write(
            name, snapshot_df, {"tickers_without_data": missing_tickers_df}
        )
    log.info("%s: %d rows saved", name, saved_count)
    return saved_count


def ingest_wide_panels(
    panels: DataFrame, companies: DataFrame, raw_folder: SnapshotFolder, name: str
) -> int:
    """Unpivot wide downloads into the long-format snapshot ``name`` and return its row count.

    The snapshot's ``skipped_tickers`` report lists, for each download, the tickers that are
    untracked or have no closing price.
    """
    series_key = ["download_id", "ticker"]
    is_valid = F.isnull("reason")
    tracked_df = companies.select("ticker", F.lit(True).alias("is_tracked"))
    skip_reason = F.when(F.isnull("is_tracked"), "not_listed").when(
        F.col("closes") == 0, "no_close"
    )
    coverage_df = (
        wide_to_long(panels)
        .groupBy(series_key)
        .agg(F.count("close_cents").alias("closes"))
        .join(tracked_df, "ticker", "left")
        .select(*series_key, skip_reason.alias("reason"))
    )
    with staged(coverage_df) as (classified_df, _):
        bars_df = wide_to_long(repartition_small_scan(panels))
        valid_df = join_lookup(
            bars_df, classified_df.filter(is_valid), series_key, "left_semi"
        )
        reports = {"skipped_tickers": classified_df.filter(~is_valid)}
        saved_count = raw_folder.write(
            name, with_raw_headers(valid_df, ["download_id"]), reports
        )
    log.info("%s: %d rows saved", name, saved_count)
    return saved_count


def read_as_delivered(
    raw_folder: SnapshotFolder,
    name: str,
    leading_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an ingested snapshot using the feed's original data types, without rounding."""
    column_types = {**PRICE_FEED, "trade_date": "date"}
    bar_columns = [*BAR_KEY, *BAR_VALUES]
    types_by_header = {
        RAW_HEADERS[column]: column_types[column] for column in bar_columns
    }
    leading_columns = leading_columns or {}
    return raw_folder.read_csv(name, {**leading_columns, **types_by_header}).toDF(
        *leading_columns, *bar_columns
    )
