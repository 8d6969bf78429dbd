"""The resumable daily pipeline, from feed ingestion to the five reports."""

import datetime as dt
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from closebell.plans.aggregate import refresh_sector_daily
from closebell.plans.clean import clean_snapshot, clean_snapshot_name
from closebell.plans.ingest import ingest_prices, raw_snapshot_name
from closebell.plans.load import load_layers
from closebell.reports.stored import REPORT_NAMES, stored_report
from closebell.schemas import COMPANY_DAILY
from closebell.session import run_concurrently
from closebell.sources.folders import Folder
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.tables import Warehouse

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "load", "aggregate", "report")
RAW_FOLDER = "snapshots/raw"
CLEAN_FOLDER = "snapshots/clean"


@dataclass(frozen=True)
class StageRecord:
    """A completed stage and its row counts. ``is_empty`` means the next stage has no input."""

    stage: str
    counts: dict[str, int]
    is_empty: bool = False


class DailyRun:
    """The pipeline stages for one run date, using a warehouse's folders.

    Every stage is idempotent and reads the snapshots for its own run date, even if newer ones
    have since landed. ``trend_ticker`` selects the company for the trend report.
    """

    def __init__(
        self,
        feed: DataFrame,
        companies: DataFrame,
        warehouse: Warehouse,
        run_date: dt.date,
        trend_ticker: str | None = None,
    ):
        self.feed = feed
        self.companies = companies
        self.warehouse = warehouse
        self.run_date = run_date
        self.trend_ticker = trend_ticker
        spark = warehouse.spark
        self.raw = SnapshotFolder(spark, warehouse.path(RAW_FOLDER))
        self.clean = SnapshotFolder(spark, warehouse.path(CLEAN_FOLDER))
        self.reports = SnapshotFolder(spark, warehouse.path(f"reports/{run_date}"))
        self._journal = Folder(spark, warehouse.path(f"runs/{run_date}"))

    def run(self, stages: Sequence[str] | None = None) -> list[StageRecord]:
        """Run ``stages``, by default the remaining ones, until one fails or has no output."""
        handlers = {
            "ingest": self._ingest,
            "clean": self._clean,
            "load": self._load,
            "aggregate": self._aggregate,
            "report": self._report,
        }
        records = []
        for stage in stages or self.remaining_stages():
            record = handlers[stage]()
            entry_name = f"{len(self._journal.names()) + 1:06}-{stage}.json"
            self._journal.write_text(entry_name, json.dumps(asdict(record)))
            records.append(record)
            if record.is_empty:
                log.warning(
                    "The run of %s stops: %s left no rows", self.run_date, stage
                )
                break
        return records

    def journal(self) -> list[StageRecord]:
        """Return the records of all completed stages for this run date, oldest first."""
        entries = (self._journal.read_lines(name)[0] for name in self._journal.names())
        return [StageRecord(**json.loads(entry)) for entry in entries]

    def remaining_stages(self) -> Sequence[str]:
        """Return the stages to run, starting with the first not yet completed in sequence.

        Progress resets when a run finishes or stops on an empty stage.
        """
        next_index = 0
        for record in self.journal():
            if (stage_index := STAGES.index(record.stage)) <= next_index:
                next_index = 0 if record.is_empty else (stage_index + 1) % len(STAGES)
        return STAGES[next_index:]

    def _ingest(self) -> StageRecord:
        saved_count = ingest_prices(self.feed, self.companies, self.run_date, self.raw)
        return StageRecord("ingest", {"saved": saved_count}, is_empty=not saved_count)

    def _clean(self) -> StageRecord:
        raw_name = raw_snapshot_name(self.run_date)
        result = clean_snapshot(self.raw, self.companies, self.clean, raw_name)
        counts = {"saved": result.saved, **result.dropped}
        return StageRecord("clean", counts, is_empty=not result.saved)

    def _load(self) -> StageRecord:
        snapshot_names = raw_snapshot_name(self.run_date), clean_snapshot_name(
            self.run_date.isoformat()
        )
        counts_by_table = load_layers(
            self.raw, self.clean, self.warehouse, *snapshot_names
        )
        counts = {
            f"{table}.{outcome}": count
            for table, load_counts in counts_by_table.items()
            for outcome, count in asdict(load_counts).items()
        }
        company_counts = counts_by_table[COMPANY_DAILY.name]
        return StageRecord(
            "load", counts, is_empty=company_counts.offered == company_counts.set_aside
        )

    def _aggregate(self) -> StageRecord:
        counts = asdict(refresh_sector_daily(self.warehouse))
        has_rows = bool(self.warehouse.table(COMPANY_DAILY).partitions())
        return StageRecord("aggregate", counts, is_empty=not has_rows)

    def _report(self) -> StageRecord:
        def write_report(name: str) -> int:
            report_df = stored_report(self.warehouse, name, ticker=self.trend_ticker)
            return self.reports.write(f"{name}.csv", report_df, even_if_empty=True)

        write_tasks = (partial(write_report, name) for name in REPORT_NAMES)
        counts = run_concurrently(self.warehouse.spark, *write_tasks)
        return StageRecord("report", dict(zip(REPORT_NAMES, counts)))
