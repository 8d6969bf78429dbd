"""Per-ticker state tables, hash-bucketed so that a batch rewrites only the affected buckets."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.schemas import TableSpec
from closebell.sources.scratch import staged
from closebell.sources.tables import Table

# Applied on a table's first write; its bucket count is fixed after that.
BUCKETS_SETTING = "spark.closebell.tickerBuckets"
DEFAULT_BUCKETS = 32


def bucketed_table_spec(
    name: str, columns: Mapping[str, str], key: Sequence[str]
) -> TableSpec:
    """Build a bucket-partitioned table spec for use with :func:`update_ticker_state`."""
    return TableSpec(
        name, {**columns, "bucket": "string"}, ["bucket", *key], partition_by="bucket"
    )


def update_ticker_state(
    table: Table,
    batch_df: DataFrame,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Atomically replace the state of the batch's tickers with ``update_fn(state, batch_df)``."""
    configured_buckets = int(
        table.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
    )
    marks = {"buckets": table.marks.get("buckets", configured_buckets), **(marks or {})}
    bucket = F.pmod(F.xxhash64("ticker"), marks["buckets"]).cast("string")
    partitions_agg = F.collect_set(table.partition_label())
    with staged(batch_df.withColumn("bucket", bucket), partitions_agg) as (
        batch_df,
        (partitions,),
    ):
        existing_df = table.read(partitions).drop("bucket")
        tickers = batch_df.select("ticker")
        updated_df = update_fn(
            existing_df.join(tickers, "ticker", "left_semi"), batch_df.drop("bucket")
        )
        state_df = existing_df.join(tickers, "ticker", "left_anti").unionByName(
            updated_df
        )
        table.replace(state_df.withColumn("bucket", bucket), partitions, marks)
