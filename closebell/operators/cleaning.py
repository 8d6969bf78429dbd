"""Validation of snapshot lines and enrichment with company details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.exact import cents_to_rands
from closebell.operators.constraints import any_null
from closebell.operators.skew import join_lookup
from closebell.schemas import COMPANIES, PRICES_AND_VOLUME, PRICES_CENTS, PRICES_RANDS

DROP_REASONS = ("malformed", "unmapped", "incomplete", "bad_date")


def is_unmapped() -> Column:
    """Check whether a row's company name or sector is null."""
    return any_null(["company_name", "sector"])


def is_incomplete() -> Column:
    """Check whether any price or the volume is null. Zero and negative values count as present."""
    return any_null(PRICES_AND_VOLUME)


def implausible_bar_conditions() -> dict[str, Column]:
    """Return named conditions that flag complete but implausible bars, which cleaning keeps."""
    low = F.col("low_cents")
    high = F.col("high_cents")
    volume = F.col("volume")
    within_range = F.col("open_cents").between(low, high) & F.col(
        "close_cents"
    ).between(low, high)
    return {
        "price_not_positive": F.least(*PRICES_CENTS) <= 0,
        "high_below_low": high < low,
        "outside_range": (low <= high) & ~within_range,
        "negative_volume": volume < 0,
        "moved_without_volume": (volume == 0) & (high != low),
    }


def filter_mapped_companies(companies: DataFrame) -> DataFrame:
    """Return the companies that have both a name and a sector."""
    return companies.filter(~is_unmapped()).select(*COMPANIES)


def enrich_with_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's company name and sector, which are null for unmatched tickers."""
    return join_lookup(df, companies.select(*COMPANIES), ["ticker"], "left")


def classify_lines(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Enrich typed snapshot rows and add the first rejection ``reason``, or null if valid."""
    drop_conditions = [
        F.col("malformed"),
        is_unmapped(),
        is_incomplete(),
        F.isnull("trade_date"),
    ]
    reason = F.coalesce(*map(F.when, drop_conditions, DROP_REASONS))
    return enrich_with_company(df, companies).withColumn("reason", reason)


def filter_valid_lines(classified: DataFrame) -> DataFrame:
    """Return the classified lines that passed validation."""
    return classified.filter(F.isnull("reason")).drop("reason")


def filter_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the classified lines that failed validation."""
    return classified.filter(F.isnotnull("reason"))


def with_rand_prices(bars: DataFrame, dtype: str = "decimal(18,4)") -> DataFrame:
    """Add the OHLC prices in rands, cast to the decimal type ``dtype``."""
    rands = (cents_to_rands(cents).cast(dtype) for cents in PRICES_CENTS)
    return bars.withColumns(dict(zip(PRICES_RANDS, rands)))
