"""Data quality checks for raw snapshots: coverage, rejected rows and reconciliation."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from closebell.functions.dates import date_literal
from closebell.functions.exact import cents_to_rands
from closebell.operators.changes import diff_by_key, old_and_new_columns
from closebell.operators.cleaning import (
    classify_lines,
    filter_rejected_lines,
    filter_valid_lines,
)
from closebell.operators.constraints import any_null, count_violations
from closebell.operators.loading import filter_new_keys
from closebell.operators.selection import top_n_per_key
from closebell.schemas import (
    BAR_KEY,
    BAR_VALUES,
    PRICES_AND_VOLUME,
    RAW_PRICES,
    TableSpec,
)
from closebell.sources.scratch import materialize
from closebell.sources.snapshots import SnapshotSource, snapshot_stamp
from closebell.sources.tables import Table, Warehouse

REJECTED_LINES = TableSpec(
    name="quarantine.snapshot_lines",
    columns={
        "line_id": "bigint",
        "file_id": "bigint",
        "ticker": "string",
        "reason": "string",
        "line_text": "string",
        "file_name": "string",
    },
    key=["file_id", "line_id"],
    partition_by="file_name",
)

STAGE_ROW_COUNTS = TableSpec(
    name="audit.stage_row_counts",
    columns=dict.fromkeys(
        [
            "file_id",
            "rows_read",
            "rows_malformed",
            "rows_unmapped",
            "rows_incomplete",
            "rows_clean",
            "keys_clean",
            "keys_new",
        ],
        "bigint",
    ),
    key=["file_id"],
)


def build_snapshot_catalog(source: SnapshotSource) -> DataFrame:
    """List every file with its timestamp and coverage, flagging the one the next run would load."""
    line_counts_df = (
        source.lines().groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))
    )
    coverage_df = (
        source.rows(numbers=[])
        .groupBy("file_id")
        .agg(
            F.count_distinct("ticker").alias("ticker_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    latest_file_df = source.snapshots().agg(
        F.max_by("file_id", F.struct("modified_at", "file_name"))
    )
    return (
        source.listing()
        .select(
            "file_id",
            "file_name",
            snapshot_stamp().alias("stamp"),
            F.col("file_id").eqNullSafe(latest_file_df.scalar()).alias("is_newest"),
        )
        .join(line_counts_df, "file_id", "left")
        .join(coverage_df, "file_id", "left")
        .fillna(0, ["line_count", "ticker_count"])
    )


def validate_snapshot_constraints(source: SnapshotSource) -> DataFrame:
    """Count violations of each raw table constraint per snapshot; accept snapshots with none."""
    violation_counts_df = count_violations(source.rows(), RAW_PRICES, ["file_id"])
    return (
        source.snapshots()
        .select("file_id", "file_name")
        .join(
            violation_counts_df.withColumnRenamed("too_long_rows", "long_ticker_rows"),
            "file_id",
            "left",
        )
        .fillna(0)
        .withColumn("accepted", F.col("bad_rows") == 0)
    )


def quarantine_rejected_lines(
    source: SnapshotSource, companies: DataFrame, warehouse: Warehouse
) -> Table:
    """Quarantine every line that cleaning rejects, with its reason and original text, for repair.

    The partition of each listed snapshot is overwritten, so reruns are idempotent and a
    repaired file's lines are removed from the quarantine.
    """
    table = warehouse.table(REJECTED_LINES)
    files = source.pending()
    rejected_df = filter_rejected_lines(
        classify_lines(source.rows(files, PRICES_AND_VOLUME), companies)
    )
    table.replace(rejected_df, {table.partition_of(file.file_name) for file in files})
    return table


def count_stage_rows(
    source: SnapshotSource, companies: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count each snapshot's rows by cleaning outcome, and its keys not yet in ``prices``."""
    is_clean = F.isnull("reason")
    # Null out the keys of rejected lines so they aggregate to a few rows before the shuffle.
    key_if_clean = [F.when(is_clean, F.col(name)).alias(name) for name in BAR_KEY]
    classified_df = classify_lines(source.rows(numbers=PRICES_AND_VOLUME), companies)
    key_counts_df = classified_df.groupBy("file_id", "reason", *key_if_clean).count()
    existing_keys_df = (
        prices.select(BAR_KEY).distinct().withColumn("is_stored", F.lit(True))
    )

    def count_rejected(*reasons: str) -> Column:
        return F.sum(F.when(F.col("reason").isin(*reasons), F.col("count")))

    file_counts_df = (
        key_counts_df.join(existing_keys_df, BAR_KEY, "left")
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("rows_read"),
            count_rejected("malformed").alias("rows_malformed"),
            count_rejected("unmapped").alias("rows_unmapped"),
            count_rejected("incomplete", "bad_date").alias("rows_incomplete"),
            F.sum(F.when(is_clean, F.col("count"))).alias("rows_clean"),
            F.count_if(is_clean).alias("keys_clean"),
            F.count_if(is_clean & F.isnull("is_stored")).alias("keys_new"),
        )
    )
    return (
        source.snapshots()
        .select("file_id")
        .join(file_counts_df, "file_id", "left")
        .fillna(0)
    )


def record_stage_row_counts(
    source: SnapshotSource,
    companies: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
) -> Table:
    """Upsert :func:`count_stage_rows` results by file, retaining rows for files no longer listed."""
    table = warehouse.table(STAGE_ROW_COUNTS)
    unlisted_df = filter_new_keys(table.read(), source.snapshots(), ["file_id"])
    table.replace(count_stage_rows(source, companies, prices).unionByName(unlisted_df))
    return table


def reconcile_layers(
    source: SnapshotSource, companies: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the ticker-days that differ between the cleaned latest snapshot and the raw table.

    Only the overlapping date range is compared. ``differs`` marks a correction that loading
    ignored; ``raw_only`` and ``clean_only`` mark a row missing from the other side.
    """
    compare_columns = [*BAR_KEY, *PRICES_AND_VOLUME]
    valid_df = filter_valid_lines(
        classify_lines(source.rows(source.newest(), PRICES_AND_VOLUME), companies)
    )
    clean_df = materialize(
        top_n_per_key(valid_df, BAR_KEY, ["line_id"]).select(compare_columns),
        "clean-bars",
    )
    in_overlap = _in_date_overlap(prices, clean_df)
    diff_df = diff_by_key(
        prices.filter(in_overlap).select(compare_columns),
        clean_df.filter(in_overlap),
        BAR_KEY,
        PRICES_AND_VOLUME,
        ("clean_only", "raw_only", "differs"),
    )
    return diff_df.select(
        *BAR_KEY,
        F.col("change_kind").alias("status"),
        F.col("old.close_cents").alias("raw_close_cents"),
        cents_to_rands("new.close_cents")
        .cast("decimal(18,4)")
        .alias("clean_close_rands"),
        F.col("old.volume").alias("raw_volume"),
        F.col("new.volume").alias("clean_volume"),
    )


def diff_latest_snapshots(source: SnapshotSource) -> DataFrame:
    """Return the bars ``added``, ``removed`` or ``changed`` between the two latest snapshots."""

    def read_deduplicated_bars(files: list[Row]) -> DataFrame:
        keyed_df = source.rows(files).filter(~any_null(BAR_KEY))
        return top_n_per_key(keyed_df, BAR_KEY, ["line_id"]).select(
            *BAR_KEY, *BAR_VALUES
        )

    latest_files = source.newest(2)
    old_df = read_deduplicated_bars(latest_files[1:])
    new_df = read_deduplicated_bars(latest_files[:1])
    changes_df = diff_by_key(
        old_df, new_df, BAR_KEY, BAR_VALUES, ("added", "removed", "changed")
    )
    return changes_df.select(
        *BAR_KEY, "change_kind", *old_and_new_columns("close_cents", "volume")
    )


def _in_date_overlap(left: DataFrame, right: DataFrame) -> Column:
    """Build a predicate for the overlapping date range, with literal bounds for file skipping."""
    range_aggs = [F.min("trade_date").alias("first"), F.max("trade_date").alias("last")]
    ranges_df = left.agg(*range_aggs).unionByName(right.agg(*range_aggs))
    start, end, non_empty_sides = ranges_df.agg(
        F.max("first"), F.min("last"), F.count("first")
    ).first()
    return F.col("trade_date").between(date_literal(start), date_literal(end)) & F.lit(
        non_empty_sides == 2
    )
