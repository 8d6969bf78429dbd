"""Dry runs of the jobs: each reads a data folder's tables and writes to a new scratch warehouse.

They show what a job would write without modifying a real warehouse. Those that take a ``cutoff``
replay history in two batches, to show how late-arriving rows affect the tables.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.listings.notices import (
    COMPANY_LIST,
    apply_company_notices,
    load_tracked_companies,
)
from closebell.operators.indicators import build_company_rows
from closebell.operators.queries import RUN_DATE
from closebell.plans import (
    aggregate,
    clean,
    corrections,
    export,
    ingest,
    layers,
    load,
    rebuild,
)
from closebell.plans.daily import STAGES, DailyRun
from closebell.reports.queries import TREND_TICKER
from closebell.schemas import (
    BAR_KEY,
    COMPANY_DAILY,
    INDICATORS,
    PRICES_AND_VOLUME,
    PRICES_CENTS,
    PRICES_RANDS,
    RAW_PRICES,
    SECTOR_DAILY,
)
from closebell.session import run_concurrently
from closebell.sources.database import open_database
from closebell.sources.inputs import Inputs
from closebell.sources.scratch import materialize, scratch_folder, staged
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.tables import Warehouse

# By default, rows ingested on or after this date are treated as late-arriving.
CUTOFF = dt.date(2025, 2, 15)
# By default, the company list changes between runs on these two dates.
LIST_CHANGE_DATES = (dt.date(2025, 1, 31), dt.date(2025, 3, 14))


def _scratch_snapshots(spark: SparkSession) -> SnapshotFolder:
    return SnapshotFolder(spark, scratch_folder(spark, "snapshots"))


def _ingested_before(cutoff: dt.date) -> Column:
    return F.isnotnull("ingested_at") & (
        F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    )


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse layers, import the raw history, rerun setup and describe the tables."""
    warehouse = Warehouse.scratch(spark)
    layers.create_layers(warehouse)
    layers.import_raw_history(warehouse, Inputs(spark, data_dir).daily_prices())
    layers.create_layers(warehouse)
    return layers.describe_layers(warehouse)


def ingest_prices(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Ingest three months of bars for the tracked tickers into a raw snapshot and read it back."""
    inputs = Inputs(spark, data_dir)
    raw_folder = _scratch_snapshots(spark)
    ingest.ingest_prices(inputs.price_feed(), inputs.companies(), run_date, raw_folder)
    return ingest.read_as_delivered(raw_folder, ingest.raw_snapshot_name(run_date))


def ingest_wide_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the wide-format downloads into a long-format snapshot and read it back."""
    inputs = Inputs(spark, data_dir)
    raw_folder = _scratch_snapshots(spark)
    file_name = "prices_downloads.csv"
    ingest.ingest_wide_panels(
        inputs.price_panels(), inputs.companies(), raw_folder, file_name
    )
    return ingest.read_as_delivered(raw_folder, file_name, {"download_id": "bigint"})


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the latest raw snapshot and read back the result."""
    inputs = Inputs(spark, data_dir)
    clean_folder = _scratch_snapshots(spark)
    cleaned = clean.clean_snapshot(inputs.snapshots(), inputs.companies(), clean_folder)
    return (
        clean.read_clean_snapshot(clean_folder, cleaned.name)
        .withColumns({name: F.col(name).cast("double") for name in INDICATORS})
        .select("line_id", *COMPANY_DAILY.data_columns)
    )


def load_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot on top of the raw history and return the raw and analytics rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_source = inputs.snapshots()
    clean_folder = _scratch_snapshots(spark)
    run_concurrently(
        spark,
        lambda: layers.import_raw_history(warehouse, inputs.daily_prices()),
        lambda: clean.clean_snapshot(raw_source, inputs.companies(), clean_folder),
    )
    load.load_layers(raw_source, clean_folder, warehouse)
    price_renames = {
        name: f"{name.split('_')[0]}_price" for name in [*PRICES_CENTS, *PRICES_RANDS]
    }
    raw_df, analytics_df = (
        warehouse.table(spec)
        .read()
        .select(F.lit(layer).alias("layer"), *spec.data_columns)
        .withColumnsRenamed(price_renames)
        for layer, spec in [("raw", RAW_PRICES), ("analytics", COMPANY_DAILY)]
    )
    return raw_df.drop("ingested_at").unionByName(
        analytics_df, allowMissingColumns=True
    )


def load_raw_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every fully valid snapshot on top of the raw history and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers.import_raw_history(warehouse, inputs.daily_prices(), load.TRACED_RAW_PRICES)
    load.load_raw_atomically(inputs.snapshots(), warehouse)
    return warehouse.table(load.TRACED_RAW_PRICES).read().drop("ingested_at")


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty company table from every snapshot in order and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load.replay_snapshots(inputs.snapshots(), inputs.companies(), warehouse)
    return warehouse.table(load.TRACED_COMPANY_DAILY).read().drop("id")


def append_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every snapshot to an empty log that keeps each version of a bar, and return it."""
    warehouse = Warehouse.scratch(spark)
    load.append_price_log(Inputs(spark, data_dir).snapshots(), warehouse)
    return warehouse.table(load.PRICE_LOG).read().drop("ingested_at")


def rebuild_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the company table from the full raw history and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild.rebuild_company_daily(inputs.daily_prices(), inputs.companies(), warehouse)
    return warehouse.table(COMPANY_DAILY).read().drop("id")


def rebuild_sector_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company rows, rebuild the sector table from them and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(COMPANY_DAILY).replace(
        build_company_rows(inputs.daily_prices(), inputs.companies())
    )
    aggregate.rebuild_sector_daily(warehouse)
    return warehouse.table(SECTOR_DAILY).read().drop("id")


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, cutoff: dt.date
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_on_time = _ingested_before(cutoff)
    company_daily_df = build_company_rows(
        inputs.daily_prices(), inputs.companies(), ["ingested_at"]
    )
    with staged(company_daily_df) as (staged_df, _):
        for run_no, batch_filter in enumerate([is_on_time, ~is_on_time], start=1):
            warehouse.table(COMPANY_DAILY).append(staged_df.filter(batch_filter))
            aggregate.refresh_sector_daily(warehouse, run_no)
    return warehouse


def refresh_sector_daily(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Refresh the sector table before and after the late rows arrive, and return it."""
    warehouse = _build_refreshed_warehouse(spark, data_dir, cutoff)
    return warehouse.table(aggregate.TRACED_SECTOR_DAILY).read().drop("id")


def repair_sector_daily(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Repair and return the sector-days made stale by rows ingested on or after ``cutoff``."""
    return aggregate.repair_sector_daily(
        _build_refreshed_warehouse(spark, data_dir, cutoff)
    )


def incremental_indicators(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Build the company table as of ``cutoff``, update it incrementally and return the changes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    prices = inputs.daily_prices()
    companies = inputs.companies()
    is_on_time = _ingested_before(cutoff)
    warehouse.table(COMPANY_DAILY).replace(
        build_company_rows(prices.filter(is_on_time), companies)
    )
    return rebuild.restate_company_daily(
        prices,
        prices.filter(~is_on_time),
        companies,
        warehouse,
        f"arrivals since {cutoff}",
    )


def upsert_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest bars into the raw history and return each row with its outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers.import_raw_history(warehouse, inputs.daily_prices())
    changes_df = corrections.upsert_price_corrections(inputs.price_feed(), warehouse)
    merged_df = warehouse.table(RAW_PRICES).read().select(*BAR_KEY, *PRICES_AND_VOLUME)
    return merged_df.join(changes_df, BAR_KEY, "left").fillna("kept", ["outcome"])


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = RUN_DATE,
    ticker: str = TREND_TICKER,
) -> DataFrame:
    """Run the daily pipeline from ingestion to the five reports and return the sector table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers.import_raw_history(warehouse, inputs.daily_prices())
    DailyRun(inputs.price_feed(), inputs.companies(), warehouse, run_date, ticker).run()
    return warehouse.table(SECTOR_DAILY).read().drop("id")


def list_change_run(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[dt.date, dt.date] = LIST_CHANGE_DATES,
) -> DataFrame:
    """Run the pipeline before and after applying company notices, and return the company table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def run_and_get_inserts(run_no: int) -> DataFrame:
        previous_version = warehouse.table(COMPANY_DAILY).version
        companies = load_tracked_companies(warehouse, inputs)
        pipeline = DailyRun(
            inputs.price_feed(), companies, warehouse, run_dates[run_no - 1]
        )
        pipeline.run([stage for stage in STAGES if stage != "report"])
        inserted_df = warehouse.table(COMPANY_DAILY).read(
            after_version=previous_version
        )
        return inserted_df.drop("id").withColumn("run_no", F.lit(run_no))

    warehouse.table(COMPANY_LIST).replace(inputs.companies())
    first_run_df = run_and_get_inserts(1)
    apply_company_notices(
        load_tracked_companies(warehouse, inputs), inputs.company_notices(), warehouse
    )
    return first_run_df.unionByName(run_and_get_inserts(2))


def archive_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw history by month, overwrite the latest month and return control totals."""
    prices = Inputs(spark, data_dir).daily_prices()
    archive_path = scratch_folder(spark, "archive")
    months = export.archive_months(prices, archive_path)
    export.archive_months(prices, archive_path, months[-1:])
    return export.monthly_control_totals(export.read_archive(spark, archive_path))
