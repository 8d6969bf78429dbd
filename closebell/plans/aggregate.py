"""Refresh, repair or rebuild the sector table to keep it in sync with the company table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.changes import diff_by_key, old_and_new_columns
from closebell.operators.constraints import whole_or_refused
from closebell.operators.loading import LoadCounts, insert_if_absent, merge_into
from closebell.operators.sectors import SECTOR_METRICS, sector_days
from closebell.schemas import COMPANY_DAILY, SECTOR_DAILY, SECTOR_KEY
from closebell.sources.scratch import materialize
from closebell.sources.tables import Warehouse

log = logging.getLogger(__name__)

# If a refresh with a run number creates the sector table, each row records its run for lineage.
TRACED_SECTOR_DAILY = SECTOR_DAILY.extended(run_no="int")


def refresh_sector_daily(warehouse: Warehouse, run_no: int | None = None) -> LoadCounts:
    """Incrementally insert missing sector-days, leaving existing rows unchanged.

    Reads only the company table partitions written since the last refresh, as the others can't
    contain a new sector-day. The batch is atomic: any constraint violation rejects all of it.
    Late-arriving company data leaves its sector-day stale until it is repaired.
    """
    company_table = warehouse.table(COMPANY_DAILY)
    sector_table = warehouse.table(
        SECTOR_DAILY if run_no is None else TRACED_SECTOR_DAILY
    ).create()
    changed_partitions = company_table.partitions(
        after_version=sector_table.marks.get("company_version", 0)
    )
    if not changed_partitions:
        return LoadCounts()
    checkpoint = {"company_version": company_table.version}
    aggregated_df = sector_days(company_table.read(changed_partitions)).withColumn(
        "run_no", F.lit(run_no).cast("int")
    )
    with whole_or_refused(aggregated_df, sector_table.spec) as (batch_df, input_count):
        existing_partitions = sector_table.partitions(
            since=dt.date.fromisoformat(changed_partitions[0])
        )
        counts = LoadCounts(
            input_count,
            0,
            insert_if_absent(
                sector_table, batch_df, (), existing_partitions, checkpoint
            ),
        )
    log.info("%s: %s", sector_table.spec.name, counts)
    return counts


def rebuild_sector_daily(warehouse: Warehouse) -> int:
    """Recompute and overwrite the sector table, and return its row count."""
    company_table = warehouse.table(COMPANY_DAILY)
    checkpoint = {"company_version": company_table.version}
    return warehouse.table(SECTOR_DAILY).replace(
        sector_days(company_table.read()), marks=checkpoint
    )


def repair_sector_daily(warehouse: Warehouse) -> DataFrame:
    """Update stale sector-days, preserving their ids, and return their old and new values.

    Sector-days with no remaining companies are deleted. Missing ones are left for a refresh.
    """
    sector_table = warehouse.table(SECTOR_DAILY)
    expected_df = sector_days(warehouse.table(COMPANY_DAILY).read())
    changes_df = diff_by_key(
        sector_table.read(), expected_df, SECTOR_KEY, SECTOR_METRICS
    )
    stale_df = materialize(changes_df.filter(F.isnotnull("old")), "stale-sector-days")
    corrected_df = (
        stale_df.filter(F.isnotnull("new"))
        .select(*SECTOR_KEY, "old.*", "new")
        .withColumns({name: F.col(f"new.{name}") for name in SECTOR_METRICS})
    )
    merge_into(sector_table, corrected_df, stale_df.select(SECTOR_KEY))
    return stale_df.select(
        *SECTOR_KEY, *old_and_new_columns(*SECTOR_METRICS)
    ).withColumnsRenamed(
        {
            f"{side}_avg_daily_return_pct": f"{side}_avg_return_pct"
            for side in ("old", "new")
        }
    )
