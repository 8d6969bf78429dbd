"""Point-in-time history of each company's name and sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.listings.notices import get_latest_valid_notices
from closebell.operators.selection import cumulative_window
from closebell.schemas import SECTOR_KEY


def _build_listing_states(companies: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each ticker's ``listing`` (null when dropped) as of each ``valid_from`` date.

    The company list supplies the initial state, with a null date. Notices are deduplicated by
    ticker and date, so a ticker has at most one state per day regardless of its notice count.
    """
    listing = F.struct("company_name", "sector")
    initial_states = companies.select("ticker", listing.alias("listing"))
    changes = get_latest_valid_notices(notices, ["ticker", "effective_date"]).select(
        "ticker",
        F.col("effective_date").alias("valid_from"),
        F.when(F.col("notice_kind") == "set", listing).alias("listing"),
    )
    return changes.unionByName(initial_states, allowMissingColumns=True)


def company_history(companies: DataFrame, notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per period a ticker was listed with one name and sector.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.
    """
    ticker_window = Window.partitionBy("ticker").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        _build_listing_states(companies, notices)
        .withColumn(
            "is_change", ~F.equal_null("listing", F.lag("listing").over(ticker_window))
        )
        .filter("is_change")
        .withColumn("valid_to", F.lead("valid_from").over(ticker_window))
        .filter(F.isnotnull("listing"))
        .select(
            "ticker",
            F.row_number().over(ticker_window).alias("version_no"),
            "listing.*",
            "valid_from",
            "valid_to",
        )
    )


def sector_volume_as_listed(
    prices: DataFrame, companies: DataFrame, notices: DataFrame
) -> DataFrame:
    """Aggregate daily volume by each company's sector as of the trade date.

    ``moved_count`` counts the companies whose sector differs from the static list. States and
    prices are unioned into one series per ticker to perform an as-of join in a single shuffle.
    """
    sector = F.col("listing.sector")
    sector_changed = ~sector.eqNullSafe(F.col("sector"))
    states = (
        _build_listing_states(companies, notices)
        .join(companies, "ticker", "left")
        .select(
            "ticker",
            F.col("valid_from").alias("trade_date"),
            F.struct(sector.alias("sector"), sector_changed.alias("moved")).alias(
                "state"
            ),
        )
    )
    # A state applies on its effective date, so it sorts before that date's price.
    ticker_window = Window.partitionBy("ticker").orderBy(
        F.asc_nulls_first("trade_date"), F.isnull("state")
    )
    return (
        prices.select("ticker", "trade_date", "volume")
        .unionByName(states, allowMissingColumns=True)
        .withColumn(
            "held",
            F.last("state", ignorenulls=True).over(cumulative_window(ticker_window)),
        )
        .filter(F.isnull("state") & F.isnotnull("held.sector"))
        .select("held.*", "trade_date", "volume")
        .groupBy(SECTOR_KEY)
        .agg(
            F.count(F.lit(1)).alias("company_count"),
            F.sum("volume").alias("total_volume"),
            F.count_if("moved").alias("moved_count"),
        )
    )
