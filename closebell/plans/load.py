"""Load snapshots into the raw and company tables. The first write of a ticker-day wins."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.cleaning import classify_lines, filter_valid_lines
from closebell.operators.constraints import count_violations, describe_violations
from closebell.operators.indicators import build_clean_rows
from closebell.operators.loading import LoadCounts, insert_if_absent, load
from closebell.plans.clean import read_clean_snapshot
from closebell.plans.layers import create_layers
from closebell.schemas import (
    BAR_KEY,
    COMPANY_DAILY,
    PRICES_AND_VOLUME,
    RAW_PRICES,
    TableSpec,
)
from closebell.session import run_concurrently
from closebell.sources.scratch import staged
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.snapshots import ARRIVAL_ORDER, SnapshotSource, edition
from closebell.sources.tables import Warehouse

log = logging.getLogger(__name__)

# If a backfill creates the table, each row also records its source file for lineage.
TRACED_RAW_PRICES = RAW_PRICES.extended(file_id="bigint")
TRACED_COMPANY_DAILY = COMPANY_DAILY.extended(file_id="bigint")

PRICE_LOG = replace(
    RAW_PRICES,
    name="raw.price_log",
    columns={"line_id": "bigint", "file_id": "bigint", **RAW_PRICES.columns},
    key=(),
    required=[*BAR_KEY, *PRICES_AND_VOLUME],
)


def load_layers(
    raw_source: SnapshotSource,
    clean_folder: SnapshotFolder,
    warehouse: Warehouse,
    raw_name: str | None = None,
    clean_name: str | None = None,
) -> dict[str, LoadCounts]:
    """Load the latest or named raw and clean snapshots, and return row counts per table.

    Rows that violate a table's constraints are quarantined. Each table commits independently, so
    a rerun after an interruption completes the missing load and adds nothing to the other table.
    """

    def load_table(spec: TableSpec, df: DataFrame, source_file: str) -> LoadCounts:
        return load(
            warehouse, warehouse.table(spec), df, F.lit(source_file), ["line_id"]
        )

    create_layers(warehouse)
    load_tasks = {}
    for file in raw_source.newest(named=raw_name):
        load_tasks[RAW_PRICES.name] = partial(
            load_table, RAW_PRICES, raw_source.rows([file]), file.file_name
        )
    for file in clean_folder.newest(named=clean_name):
        clean_df = read_clean_snapshot(clean_folder, file.file_name)
        load_tasks[COMPANY_DAILY.name] = partial(
            load_table, COMPANY_DAILY, clean_df, file.file_name
        )
    counts = dict(
        zip(load_tasks, run_concurrently(warehouse.spark, *load_tasks.values()))
    )
    return {
        spec.name: counts.get(spec.name, LoadCounts())
        for spec in (RAW_PRICES, COMPANY_DAILY)
    }


def load_raw_atomically(
    raw_source: SnapshotSource, warehouse: Warehouse
) -> dict[str, str]:
    """Load all pending snapshots into the raw table, rejecting any file with an invalid row.

    Returns rejection reasons keyed by file name. Accepted files are loaded as one batch in which
    the earliest file wins, giving the same rows as loading them sequentially. Later runs skip
    accepted files and retry rejected ones.
    """
    table = warehouse.table(TRACED_RAW_PRICES)
    already_loaded = table.marks.get("accepted", [])
    pending_files = raw_source.pending(already_loaded)
    violations_df = count_violations(
        raw_source.rows(pending_files), table.spec, ["file_name"]
    )
    rejection_reasons = {
        row.file_name: describe_violations(row.asDict())
        for row in violations_df.filter(F.col("bad_rows") > 0).collect()
    }
    for name, reason in sorted(rejection_reasons.items()):
        log.warning("%s is refused (%s)", name, reason)
    accepted_files = [
        file for file in pending_files if file.file_name not in rejection_reasons
    ]
    if not accepted_files:
        return rejection_reasons
    checkpoint = {"accepted": [*already_loaded, *map(edition, accepted_files)]}
    affected_partitions = F.collect_set(table.partition_label())
    with staged(
        raw_source.rows(accepted_files).drop("line_text"), affected_partitions
    ) as (batch_df, (partitions,)):
        inserted_count = insert_if_absent(
            table, batch_df, ARRIVAL_ORDER, partitions, checkpoint
        )
    log.info("%s: %d rows inserted", table.spec.name, inserted_count)
    return rejection_reasons


def replay_snapshots(
    raw_source: SnapshotSource,
    companies: DataFrame,
    warehouse: Warehouse,
    files_per_commit: int = 30,
) -> int:
    """Backfill the company table as if every snapshot had been cleaned and loaded on its run date.

    Files are processed in batches, in arrival order. Each commit checkpoints its files, so an
    interrupted replay resumes after them. Returns the number of rows inserted.
    """
    table = warehouse.table(TRACED_COMPANY_DAILY)
    pending_files = raw_source.pending(table.marks.get("replayed", []))
    inserted_count = 0
    for start in range(0, len(pending_files), files_per_commit):
        batch_files = pending_files[start : start + files_per_commit]
        checkpoint = {
            "replayed": [*table.marks.get("replayed", []), *map(edition, batch_files)]
        }
        lines_df = filter_valid_lines(
            classify_lines(raw_source.rows(batch_files, PRICES_AND_VOLUME), companies)
        )
        with staged(lines_df.drop("line_text")) as (valid_df, _):
            clean_df = build_clean_rows(valid_df)
            counts = load(
                warehouse,
                table,
                clean_df,
                F.col("file_name"),
                ARRIVAL_ORDER,
                checkpoint,
            )
        inserted_count += counts.inserted
    return inserted_count


def append_price_log(raw_source: SnapshotSource, warehouse: Warehouse) -> LoadCounts:
    """Append each snapshot once to the price log, which has no key and keeps every bar version."""
    table = warehouse.table(PRICE_LOG)
    already_appended = table.marks.get("appended", [])
    pending_files = raw_source.pending(already_appended)
    if not pending_files:
        return LoadCounts()
    checkpoint = {"appended": [*already_appended, *map(edition, pending_files)]}
    return load(
        warehouse,
        table,
        raw_source.rows(pending_files),
        F.col("file_name"),
        marks=checkpoint,
    )
