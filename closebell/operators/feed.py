"""Normalize the provider's deliveries and wide downloads to one bar per ticker and day."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.functions.exact import finite_or_null
from closebell.operators.constraints import any_null
from closebell.operators.selection import top_n_per_key
from closebell.schemas import (
    BAR_KEY,
    BAR_VALUES,
    PRICES_AND_VOLUME,
    PRICES_CENTS,
    PRICE_FEED,
    RAW_HEADERS,
    RAW_PRICES,
    quote_identifier,
)

HISTORY_MONTHS = 3


def latest_delivery_order() -> list[Column]:
    """Return the sort order that puts the latest delivery of a bar first."""
    return [F.desc("fetched_at"), F.desc("delivery_id")]


def with_trade_date(deliveries: DataFrame) -> DataFrame:
    """Add ``trade_date``, the date part of ``bar_time``."""
    return deliveries.withColumn("trade_date", F.col("bar_time").cast("date"))


def nan_to_null(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return bars.withColumns(
        {name: finite_or_null(name) for name, dtype in bars.dtypes if dtype == "double"}
    )


def concat_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)


def filter_tracked_tickers(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep the bars of tickers that are on the company list."""
    return bars.join(companies.select("ticker"), "ticker", "left_semi")


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery for each ticker and trading day."""
    return top_n_per_key(deliveries, BAR_KEY, latest_delivery_order())


def build_price_history(
    feed: DataFrame,
    companies: DataFrame,
    run_date: dt.date,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Return deduplicated bars for tracked tickers over the ``months`` months up to ``run_date``.

    Missing values are null, and the provider's adjusted close is dropped.
    """
    # Filter on bar_time rather than its date so the predicate is pushed down to the Parquet reader.
    start = F.add_months(F.lit(run_date), -months).cast("timestamp_ntz")
    end = F.date_add(F.lit(run_date), 1).cast("timestamp_ntz")
    recent = feed.filter((F.col("bar_time") >= start) & (F.col("bar_time") < end))
    bars = deduplicate_deliveries(with_trade_date(recent)).select(*BAR_KEY, *BAR_VALUES)
    return filter_tracked_tickers(nan_to_null(bars), companies)


def tickers_with_closes(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers that have at least one non-null close."""
    return bars.filter(F.isnotnull("close_cents")).select("ticker").distinct()


def drop_tickers_without_closes(bars: DataFrame) -> DataFrame:
    """Drop tickers whose closes are all null. Other tickers keep all rows, even empty ones."""
    return bars.join(tickers_with_closes(bars), "ticker", "left_semi")


def filter_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Round prices to their storage types and keep deliveries with a volume and four valid prices."""
    cast_prices = {
        name: F.col(name).try_cast(RAW_PRICES.columns[name]) for name in PRICES_CENTS
    }
    return (
        with_trade_date(feed)
        .withColumns(cast_prices)
        .filter(~any_null(PRICES_AND_VOLUME))
    )


def column_to_ticker(panel_column: str) -> str:
    """Convert a wide download's column name to a ticker, e.g. ``abcd_xq`` to ``ABCD.XQ``."""
    return panel_column.upper().replace("_", ".")


def wide_to_long(panels: DataFrame) -> DataFrame:
    """Unpivot downloads with one struct column per ticker into one row per ticker and date.

    Fields are resolved by feed column name or provider header (``Close``), so the tickers'
    structs may differ in field order or omit fields.
    """

    def build_bar_struct(column: str, schema: StructType) -> Column:
        def resolve_field(field_name: str) -> str:
            matches = [
                name
                for name in (field_name, RAW_HEADERS[field_name])
                if name in schema.names
            ]
            return (
                f"{quote_identifier(column)}.{quote_identifier(matches[0])}"
                if matches
                else "NULL"
            )

        # One SQL expression per ticker keeps query planning fast with thousands of tickers.
        fields_sql = ", ".join(
            f"CAST({resolve_field(name)} AS {PRICE_FEED[name]}) AS {name}"
            for name in BAR_VALUES
        )
        ticker = F.lit(column_to_ticker(column)).alias("ticker")
        return F.struct(ticker, F.expr(f"struct({fields_sql})").alias("bar"))

    bar_structs = [
        build_bar_struct(field.name, field.dataType)
        for field in panels.schema
        if isinstance(field.dataType, StructType)
    ]
    if not bar_structs:
        raise ValueError("The download has no struct column, so it names no ticker.")
    long_df = with_trade_date(panels).select(
        "download_id", "trade_date", F.inline(F.array(*bar_structs))
    )
    return nan_to_null(long_df.select("download_id", *BAR_KEY, "bar.*"))
