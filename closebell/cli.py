"""Command-line interface: one command per job, run against a data folder and a warehouse."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.catalog import QUERIES
from closebell.listings.notices import (
    COMPANY_LIST,
    apply_company_notices,
    load_tracked_companies,
)
from closebell.models.forecasts import (
    DirectionForecaster,
    VarianceForecaster,
    VolumeForecaster,
)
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
from closebell.plans import database as relational
from closebell.plans.daily import CLEAN_FOLDER, RAW_FOLDER, STAGES, DailyRun
from closebell.quality.snapshots import (
    quarantine_rejected_lines,
    record_stage_row_counts,
)
from closebell.reports.stored import REPORT_NAMES, stored_report
from closebell.schemas import CORE_TABLES, RAW_PRICES, TableSpec
from closebell.session import build_session
from closebell.sources.database import Database
from closebell.sources.folders import Folder
from closebell.sources.inputs import Inputs
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.tables import Warehouse
from closebell.streaming.indicators import LiveIndicators, LiveSectors
from closebell.streaming.monitoring import CoverageSpells, FeedHealth, PriceRevisions
from closebell.streaming.quotes import LatestQuotes, VolumeAlerts
from closebell.streaming.snapshots import SnapshotLoad

DATE_ARG_OPTIONS = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
FEED_STREAMS = {
    "latest_quotes": lambda job: LatestQuotes(job.warehouse),
    "indicators": lambda job: LiveIndicators(job.warehouse, job.companies),
    "sector_daily": lambda job: LiveSectors(job.warehouse, job.companies),
    "volume_alerts": lambda job: VolumeAlerts(job.warehouse, lambda: job.prices),
    "price_revisions": lambda job: PriceRevisions(job.warehouse),
    "feed_health": lambda job: FeedHealth(job.warehouse),
    "coverage_spells": lambda job: CoverageSpells(job.warehouse),
}
FORECASTERS = {
    cls.name: cls for cls in (VolumeForecaster, DirectionForecaster, VarianceForecaster)
}
OPTIONS = {
    "--data": {"required": True, "help": "folder of the landed Parquet tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--raw": {
        "help": f"folder of raw snapshots (default: {RAW_FOLDER} in the warehouse)"
    },
    "--clean": {
        "help": f"folder of clean snapshots (default: {CLEAN_FOLDER} in the warehouse)"
    },
    "--period": {
        "choices": ["day", "week", "month"],
        "help": "how new dated tables are split",
    },
    "--date": {
        **DATE_ARG_OPTIONS,
        "default": dt.date.today(),
        "help": "the run date (default: today)",
    },
    "--as-of": {
        **DATE_ARG_OPTIONS,
        "help": "report as of this date rather than the latest",
    },
    "--since": {
        **DATE_ARG_OPTIONS,
        "required": True,
        "help": "first ingest date; a correction's is its fetch",
    },
    "--cutoff": {
        **DATE_ARG_OPTIONS,
        "required": True,
        "help": "train before this date",
    },
    "--month": {
        **DATE_ARG_OPTIONS,
        "action": "append",
        "help": "first day of a month to write (default: all)",
    },
    "--stage": {"choices": STAGES, "action": "append", "help": "run only this stage"},
    "--ticker": {"help": "the company whose trend is reported; :ticker in SQL"},
    "--every": {
        "help": "keep polling this often, such as '1 minute', rather than catch up once"
    },
    "--batch-files": {
        "type": int,
        "help": "the most files in one micro-batch (default: all)",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder rather than show the first"
    },
    "report": {"choices": REPORT_NAMES},
    "model": {"choices": list(FORECASTERS)},
    "stream": {"choices": ["snapshot_load", *FEED_STREAMS]},
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "one that `list` shows",
    },
    "file": {"type": Path},
    "archive": {"help": "folder of the archive"},
}
MAX_DISPLAY_ROWS = 100

COMMANDS: dict[str, tuple[Callable[["Job"], object], Sequence[str]]] = {}


def command(*options: str) -> Callable:
    """Register a :class:`Job` method as a command that accepts the given ``OPTIONS``."""

    def register(method: Callable) -> Callable:
        COMMANDS[method.__name__.replace("_", "-")] = (method, options)
        return method

    return register


class Job:
    """CLI commands, with the inputs and storage resolved from their options.

    A command returns ``False`` if there was no data to process.
    """

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.data)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.options.warehouse, getattr(self.options, "period", None)
        )

    @property
    def raw_folder(self) -> SnapshotFolder:
        return SnapshotFolder(
            self.spark, self.options.raw or self.warehouse.path(RAW_FOLDER)
        )

    @property
    def clean_folder(self) -> SnapshotFolder:
        return SnapshotFolder(
            self.spark, self.options.clean or self.warehouse.path(CLEAN_FOLDER)
        )

    @property
    def prices(self) -> DataFrame:
        return self.warehouse.table(RAW_PRICES).read()

    @property
    def companies(self) -> DataFrame:
        return load_tracked_companies(self.warehouse, self.inputs)

    @property
    def database(self) -> Database:
        return Database.from_settings(self.spark)

    @command("--warehouse", "--period")
    def create(self) -> None:
        """Create the raw and analytics layers if they don't exist."""
        layers.create_layers(self.warehouse)

    @command("--data", "--warehouse")
    def import_history(self) -> None:
        """Seed the empty raw table from the data folder's daily_prices."""
        layers.import_raw_history(self.warehouse, self.inputs.daily_prices())

    @command("--data", "--warehouse", "--date", "--ticker", "--stage")
    def run(self) -> bool:
        """Run or resume the daily pipeline: ingest, clean, load, aggregate and report."""
        feed = self.inputs.price_feed()
        companies = self.companies
        daily_run = DailyRun(
            feed, companies, self.warehouse, self.options.date, self.options.ticker
        )
        return not daily_run.run(self.options.stage)[-1].is_empty

    @command("--data", "--warehouse", "--raw", "--date")
    def ingest(self) -> bool:
        """Write the run date's raw snapshot from the feed."""
        feed = self.inputs.price_feed()
        companies = self.companies
        return (
            ingest.ingest_prices(feed, companies, self.options.date, self.raw_folder)
            > 0
        )

    @command("--data", "--warehouse", "--raw", "--date")
    def ingest_wide(self) -> bool:
        """Write the run date's raw snapshot from the wide-format downloads."""
        panels = self.inputs.price_panels()
        companies = self.companies
        name = ingest.raw_snapshot_name(self.options.date)
        return ingest.ingest_wide_panels(panels, companies, self.raw_folder, name) > 0

    @command("--data", "--warehouse", "--raw", "--clean")
    def clean(self) -> bool:
        """Write a clean snapshot from the latest raw snapshot."""
        companies = self.companies
        return (
            clean.clean_snapshot(self.raw_folder, companies, self.clean_folder).saved
            > 0
        )

    @command("--warehouse", "--raw", "--clean")
    def load(self) -> bool:
        """Load the latest raw and clean snapshots, skipping keys that already exist."""
        load_counts = load.load_layers(
            self.raw_folder, self.clean_folder, self.warehouse
        )
        return any(counts.offered for counts in load_counts.values())

    @command("--warehouse")
    def aggregate(self) -> None:
        """Insert missing daily aggregates into the sector table."""
        aggregate.refresh_sector_daily(self.warehouse)

    @command("report", "--warehouse", "--ticker", "--as-of", "--output")
    def report(self) -> None:
        """Show one of the five daily reports."""
        options = self.options
        self._deliver(
            stored_report(self.warehouse, options.report, options.ticker, options.as_of)
        )

    @command("file", "--warehouse", "--ticker", "--output")
    def sql(self) -> None:
        """Run a Spark SQL query from a file against the raw and analytics tables."""
        for spec in CORE_TABLES:
            self.warehouse.table(spec).publish_view()
        query = self.options.file.read_text(encoding="utf-8")
        self._deliver(self.spark.sql(query, {"ticker": self.options.ticker}))

    @command("--data", "--warehouse")
    def rebuild(self) -> None:
        """Rebuild the company and sector tables from the raw table."""
        rebuild.rebuild_company_daily(self.prices, self.companies, self.warehouse)
        aggregate.rebuild_sector_daily(self.warehouse)

    @command("--data", "--warehouse", "--since")
    def restate(self) -> None:
        """Update the company table for the raw rows ingested since a date."""
        prices, since = self.prices, self.options.since
        new_prices = prices.filter(F.col("ingested_at").cast("date") >= since)
        companies = self.companies
        source = f"arrivals since {since}"
        rebuild.restate_company_daily(
            prices, new_prices, companies, self.warehouse, source
        )

    @command("--warehouse", "--output")
    def repair(self) -> None:
        """Recompute daily sector aggregates made stale by late-arriving company rows."""
        self._deliver(aggregate.repair_sector_daily(self.warehouse))

    @command("--data", "--warehouse", "--output")
    def correct(self) -> None:
        """Upsert the provider's corrections into the raw table."""
        feed = self.inputs.price_feed()
        self._deliver(corrections.upsert_price_corrections(feed, self.warehouse))

    @command("--warehouse", "--raw")
    def load_strict(self) -> None:
        """Load all pending snapshots into the raw table, rejecting any with an invalid row."""
        load.load_raw_atomically(self.raw_folder, self.warehouse)

    @command("--data", "--warehouse", "--raw")
    def replay(self) -> None:
        """Backfill the company table from every snapshot in order."""
        load.replay_snapshots(self.raw_folder, self.companies, self.warehouse)

    @command("--warehouse", "--raw")
    def append_log(self) -> None:
        """Append new snapshots to the price log, which keeps every version of each bar."""
        load.append_price_log(self.raw_folder, self.warehouse)

    @command("--data", "--warehouse", "--raw", "--output")
    def audit(self) -> None:
        """Quarantine rejected snapshot lines and record row counts per stage."""
        raw_folder = self.raw_folder
        companies = self.companies
        quarantine_rejected_lines(raw_folder, companies, self.warehouse)
        self._deliver(
            record_stage_row_counts(
                raw_folder, companies, self.prices, self.warehouse
            ).read()
        )

    @command("--data", "--warehouse")
    def import_companies(self) -> None:
        """Overwrite the stored company list with the one in the data folder."""
        self.warehouse.table(COMPANY_LIST).replace(self.inputs.companies())

    @command("--data", "--warehouse")
    def apply_notices(self) -> None:
        """Apply all notices to the company list, and store it for the other commands."""
        companies = self.companies
        notices = self.inputs.company_notices()
        apply_company_notices(companies, notices, self.warehouse)

    @command("archive", "--warehouse", "--month", "--output")
    def archive(self) -> None:
        """Archive the raw table partitioned by month, and show its control totals."""
        export.archive_months(self.prices, self.options.archive, self.options.month)
        self._deliver(
            export.monthly_control_totals(
                export.read_archive(self.spark, self.options.archive)
            )
        )

    @command("--warehouse")
    def export(self) -> None:
        """Export new rows from the three core tables to the configured database."""
        relational.export_warehouse(self.warehouse, self.database)

    @command("--data", "--warehouse", "--raw", "--output")
    def database_load(self) -> None:
        """Load every raw snapshot into the database in atomic batches."""
        reports = relational.load_snapshots(
            self.raw_folder, self.companies, self.database
        )
        self._deliver(
            self.spark.createDataFrame(reports, relational.BATCH_REPORT_COLUMNS)
        )

    @command()
    def database_aggregate(self) -> bool:
        """Insert missing daily aggregates into the database's sector table."""
        return relational.refresh_database_sectors(self.database).offered > 0

    @command("report", "--ticker", "--as-of", "--output")
    def database_report(self) -> None:
        """Show one of the five daily reports from the database."""
        options = self.options
        self._deliver(
            stored_report(self.database, options.report, options.ticker, options.as_of)
        )

    @command("--warehouse")
    def compact(self) -> None:
        """Compact the three core tables, and print the superseded folders of core and live tables."""
        for spec in CORE_TABLES:
            self.warehouse.table(spec).compact(max_folders=1)
        # A live table is compacted by its own stream, which is its only writer.
        live_table_names = Folder(self.spark, self.warehouse.path("live")).names()
        for spec in [
            *CORE_TABLES,
            *(TableSpec(f"live.{name}", {}) for name in live_table_names),
        ]:
            for folder in self.warehouse.table(spec).superseded_folders():
                print(folder)

    @command("model", "--warehouse", "--cutoff", "--output")
    def backtest(self) -> None:
        """Train a forecast model on the raw table, save it, and score rows from the cutoff onward."""
        model = FORECASTERS[self.options.model](self.warehouse)
        self._deliver(model.backtest(self.prices, self.options.cutoff))

    @command(
        "stream",
        "--data",
        "--warehouse",
        "--raw",
        "--period",
        "--every",
        "--batch-files",
    )
    def stream(self) -> None:
        """Start or resume a streaming job."""
        if self.options.stream in FEED_STREAMS:
            job = FEED_STREAMS[self.options.stream](self)
            source_stream = self.inputs.price_feed_stream(self.options.batch_files)
        else:
            job = SnapshotLoad(self.warehouse, self.raw_folder)
            source_stream = self.raw_folder.arrivals(self.options.batch_files)
        job.start(source_stream, self.options.every).awaitTermination()

    @command("query", "--data", "--output")
    def query(self) -> None:
        """Run a predefined query against the data folder."""
        self._deliver(QUERIES[self.options.query](self.spark, self.options.data))

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="closebell", description="Daily share prices on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (method, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if there was no data to process."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "report", None) == "company_trend" and not options.ticker:
        parser.error("company_trend needs --ticker")
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    method, _ = COMMANDS[options.command]
    return 1 if method(Job(build_session(), options)) is False else 0
