"""Full rebuilds and incremental updates of the company table from raw history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.changes import diff_by_key
from closebell.operators.cleaning import filter_mapped_companies
from closebell.operators.indicators import build_company_candidates, build_company_rows
from closebell.operators.loading import (
    LoadCounts,
    validate_rows,
    merge_into,
    screened,
    set_aside,
)
from closebell.operators.recent import history_to_restate
from closebell.operators.sieve import with_keys
from closebell.schemas import BAR_KEY, COMPANY_DAILY, INDICATORS, TableSpec
from closebell.session import run_concurrently
from closebell.sources.scratch import materialize, staged
from closebell.sources.tables import Warehouse

log = logging.getLogger(__name__)

UNMAPPED_TICKERS = TableSpec(
    name="audit.unmapped_tickers",
    columns={"ticker": "string", "row_count": "bigint"},
    key=["ticker"],
)


def rebuild_company_daily(
    prices: DataFrame, companies: DataFrame, warehouse: Warehouse
) -> LoadCounts:
    """Overwrite the company table with rows computed from the full raw table ``prices``.

    Rows that violate the table's constraints are quarantined, but still count as history for
    later rows. Tickers with no company mapping are written to ``audit.unmapped_tickers``.
    """
    table = warehouse.table(COMPANY_DAILY)
    written_count = table.replace(build_company_rows(prices, companies))
    # Recompute only the tickers with dropped rows, to avoid caching all history for a second pass.
    incomplete_tickers_df = _rows_per_ticker(prices).subtract(
        _rows_per_ticker(table.read())
    )
    incomplete_tickers_df = materialize(incomplete_tickers_df, "tickers-short-of-rows")
    candidates_df = build_company_candidates(
        prices.join(incomplete_tickers_df, "ticker", "left_semi"), companies
    )
    validated_df = validate_rows(table.spec, candidates_df, F.lit("rebuild"))
    unmapped_df = incomplete_tickers_df.join(
        filter_mapped_companies(companies), "ticker", "left_anti"
    )
    rejected_count, unmapped_count = run_concurrently(
        warehouse.spark,
        lambda: set_aside(warehouse, table.spec, validated_df, ["rebuild"]),
        lambda: warehouse.table(UNMAPPED_TICKERS).replace(unmapped_df),
    )
    counts = LoadCounts(written_count + rejected_count, rejected_count, written_count)
    log.info("%s: %s; %d tickers unmapped", table.spec.name, counts, unmapped_count)
    return counts


def restate_company_daily(
    prices: DataFrame,
    price_updates: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    source: str,
) -> DataFrame:
    """Incrementally update the company table to match the result of a full rebuild.

    ``prices`` is the raw table including ``price_updates``, which may be new, late or corrected
    rows. Only those rows and the 29 rows after each are recomputed. Updated rows keep their
    ids, and a row whose return is now out of range is deleted and quarantined under ``source``.
    Returns the changes: ``inserted``, ``updated`` or ``deleted``, with the new indicators.
    """
    table = warehouse.table(COMPANY_DAILY)
    value_columns = [name for name in COMPANY_DAILY.data_columns if name not in BAR_KEY]
    partitions_agg = F.collect_set(table.partition_label())
    with (
        history_to_restate(prices, price_updates) as restatement,
        staged(restatement.needed(restatement.nearby), partitions_agg) as (
            bars_df,
            (partitions,),
        ),
    ):
        computed_df = build_company_candidates(bars_df, companies, ["is_restated"])
        candidates_df = computed_df.filter("is_restated").drop("is_restated")
        existing_df = with_keys(
            table.read(partitions), bars_df.filter("is_restated").select(BAR_KEY)
        )
        with screened(warehouse, table, candidates_df, F.lit(source)) as batch:
            diff_df = diff_by_key(existing_df, batch.rows, BAR_KEY, value_columns)
            changes_df = materialize(
                diff_df.select("old.id", *BAR_KEY, "change_kind", "new.*"), "changes"
            )
    merge_into(
        table,
        changes_df.filter(F.col("change_kind") != "deleted"),
        changes_df.select(BAR_KEY),
    )
    return changes_df.select(*BAR_KEY, "change_kind", *INDICATORS)


def _rows_per_ticker(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("row_count"))
