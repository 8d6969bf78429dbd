"""Apply the provider's price corrections, which first-write-wins loading ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.changes import any_field_differs
from closebell.operators.feed import deduplicate_deliveries, filter_valid_deliveries
from closebell.operators.loading import merge_into
from closebell.schemas import (
    BAR_KEY,
    BAR_VALUES,
    CORPORATE_ACTIONS,
    PRICES_AND_VOLUME,
    RAW_PRICES,
)
from closebell.sources.scratch import materialize
from closebell.sources.tables import Warehouse


def upsert_price_corrections(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the feed's latest valid bars into the raw table.

    An existing row is updated if the bar differs and was fetched after the row was ingested; its
    id, dividends and splits are preserved. Written rows use the bar's fetch time as their ingest
    time, so a newer correction wins even if it arrives late, and an older one never does.
    Returns the written keys with their ``outcome`` and, if updated, their ``old_close_cents``.
    """
    table = warehouse.table(RAW_PRICES)
    has_valid_length = F.length("ticker") <= table.spec.max_lengths["ticker"]
    bars_df = deduplicate_deliveries(
        filter_valid_deliveries(feed.filter(has_valid_length))
    ).select(*BAR_KEY, F.struct(*BAR_VALUES, "fetched_at").alias("bar"))
    min_date = feed.agg(F.min("bar_time").cast("date")).first()[0]
    existing_df = table.read(table.partitions(since=min_date)).select(
        *BAR_KEY, F.struct("id", *BAR_VALUES, "ingested_at").alias("old")
    )
    is_insert = F.isnull("old.id")
    is_newer = F.isnull("old.ingested_at") | (
        F.col("old.ingested_at") < F.col("bar.fetched_at")
    )
    corporate_action_cols = [
        F.when(is_insert, F.col(f"bar.{name}").try_cast(table.spec.columns[name]))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in CORPORATE_ACTIONS
    ]
    changes_df = (
        bars_df.join(existing_df, BAR_KEY, "left")
        .filter(
            is_insert | (is_newer & any_field_differs(PRICES_AND_VOLUME, "old", "bar"))
        )
        .select(
            "old.id",
            *BAR_KEY,
            *(f"bar.{name}" for name in PRICES_AND_VOLUME),
            *corporate_action_cols,
            F.col("bar.fetched_at").alias("ingested_at"),
            F.when(is_insert, "inserted").otherwise("updated").alias("outcome"),
            F.col("old.close_cents").alias("old_close_cents"),
        )
    )
    changes_df = materialize(changes_df, "price-corrections")
    merge_into(table, changes_df)
    return changes_df.select(*BAR_KEY, "outcome", "old_close_cents")
