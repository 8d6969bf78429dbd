"""Clean raw snapshots: add company names, convert prices to rands and compute indicators."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.cells import format_decimal
from closebell.operators.cleaning import (
    DROP_REASONS,
    classify_lines,
    filter_valid_lines,
)
from closebell.operators.indicators import build_clean_rows
from closebell.schemas import COMPANY_DAILY, INDICATORS, PRICES_AND_VOLUME, PRICES_RANDS
from closebell.sources.scratch import staged
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.snapshots import CLEAN_PREFIX, SUFFIX, SnapshotSource

log = logging.getLogger(__name__)

# The company table's columns before rounding, followed by the id of each row's raw source line.
CLEAN_COLUMNS = {
    **{name: COMPANY_DAILY.columns[name] for name in COMPANY_DAILY.data_columns},
    **dict.fromkeys(PRICES_RANDS, "decimal(18,4)"),
    **dict.fromkeys(INDICATORS, "decimal(38,18)"),
    "line_id": "bigint",
}


@dataclass(frozen=True)
class CleanResult:
    """The clean snapshot's name (if written), saved row count and dropped counts by reason."""

    name: str | None = None
    saved: int = 0
    dropped: dict[str, int] = field(default_factory=dict)


def clean_snapshot_name(stamp: str) -> str:
    """Return the clean snapshot name for the raw snapshot with the given ``stamp``."""
    return f"{CLEAN_PREFIX}{stamp}{SUFFIX}"


def clean_snapshot(
    raw_source: SnapshotSource,
    companies: DataFrame,
    clean_folder: SnapshotFolder,
    raw_name: str | None = None,
) -> CleanResult:
    """Clean the latest or named raw snapshot and publish it sorted by ticker and date.

    A rerun overwrites that clean snapshot. Nothing is written if there are no valid rows. Tickers
    that can't be mapped to a company are listed in the snapshot's ``unmapped_tickers`` report.
    """
    raw_files = raw_source.newest(named=raw_name)
    if not raw_files:
        log.warning("There is no raw snapshot to clean")
        return CleanResult()
    name = clean_snapshot_name(raw_files[0].stamp)
    lines_df = classify_lines(
        raw_source.rows(raw_files, PRICES_AND_VOLUME), companies
    ).drop("line_text")
    count_exprs = [
        F.count_if(F.col("reason").eqNullSafe(reason))
        for reason in (None, *DROP_REASONS)
    ]
    with staged(lines_df, *count_exprs) as (classified_df, (valid_count, *drop_counts)):
        dropped = {
            reason: count for reason, count in zip(DROP_REASONS, drop_counts) if count
        }
        if not valid_count:
            log.warning(
                "%s has no line to keep; dropped %s", raw_files[0].file_name, dropped
            )
            return CleanResult(dropped=dropped)
        unmapped_df = (
            classified_df.filter(
                (F.col("reason") == "unmapped") & F.isnotnull("ticker")
            )
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("line_count"))
        )
        clean_df = build_clean_rows(
            filter_valid_lines(classified_df), in_order=True
        ).select(*CLEAN_COLUMNS)
        formatted_df = clean_df.withColumns(
            {column: format_decimal(column) for column in INDICATORS}
        )
        saved_count = clean_folder.write(
            name, formatted_df, {"unmapped_tickers": unmapped_df}
        )
    log.info("%s: %d rows saved; dropped %s", name, saved_count, dropped)
    return CleanResult(name, saved_count, dropped)


def read_clean_snapshot(clean_folder: SnapshotFolder, name: str | None) -> DataFrame:
    """Read a clean snapshot by header name, returning an empty DataFrame if it doesn't exist.

    Snapshots from other tools may format volumes as ``1200.0`` and may omit ``line_id``, which
    then falls back to the read order.
    """
    df = clean_folder.read_csv(name, {**CLEAN_COLUMNS, "volume": "decimal(19,0)"})
    return df.withColumns(
        {
            "volume": F.col("volume").try_cast("bigint"),
            "line_id": F.coalesce("line_id", F.monotonically_increasing_id()),
        }
    )
