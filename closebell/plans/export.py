"""Export raw prices to a monthly archive, with control totals to verify completeness."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import period_start
from closebell.operators.constraints import any_of
from closebell.schemas import RAW_PRICES, to_ddl
from closebell.sources.folders import Folder, escape_glob
from closebell.sources.tables import WRITE_BUCKETS


def archive_months(
    prices: DataFrame, location: str, months: Collection[dt.date] | None = None
) -> list[dt.date]:
    """Write raw prices as Parquet partitioned by month, and return the months written.

    ``months`` (month start dates) limits what is written. Each partition is staged and swapped in
    once complete; other partitions are never modified.
    """
    if months is not None:
        trade_date = F.col("trade_date")
        in_months = any_of(
            trade_date.between(start, F.last_day(F.lit(start))) for start in months
        )
        prices = prices.filter(in_months)
    archive = Folder(prices.sparkSession, location)
    staging_dir = archive.draft("_drafts")
    (
        prices.withColumn("month_start", period_start("trade_date", "month"))
        .hint("rebalance", WRITE_BUCKETS, "month_start")
        .sortWithinPartitions("month_start", "ticker", "trade_date")
        .write.partitionBy("month_start")
        .parquet(archive.path(staging_dir))
    )
    partition_names = archive.names(staging_dir)
    for name in partition_names:
        archive.publish(f"{staging_dir}/{name}", name)
    archive.discard(staging_dir)
    return [dt.date.fromisoformat(name.partition("=")[2]) for name in partition_names]


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the archived prices. Filtering on ``month_start`` enables partition pruning."""
    schema = to_ddl({**RAW_PRICES.columns, "month_start": "date"})
    return spark.read.schema(schema).parquet(
        escape_glob(Folder(spark, location).recover().path())
    )


def monthly_control_totals(archived_prices: DataFrame) -> DataFrame:
    """Compute monthly control totals for archived prices."""
    return archived_prices.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("ticker").alias("ticker_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sum("close_cents").alias("close_total"),
        F.sum("volume").alias("volume_total"),
        F.count_if(F.isnull("dividends")).alias("null_dividends"),
    )
