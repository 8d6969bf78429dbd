"""Market-level and sector-level aggregates.

Every analysis first aggregates by day, month or sector and day. Cross-ticker windows run only
over those aggregates, so their size is bounded by the number of trading days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import period_start
from closebell.functions.exact import cents_to_rands, to_wide_decimal
from closebell.operators.selection import calendar_day_window, cumulative_window
from closebell.schemas import SECTOR_KEY

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ACTIVITY_WINDOW_DAYS = (7, 30, 90)
# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
MIN_OVERLAP_DAYS = 20


def market_breadth(company_daily: DataFrame) -> DataFrame:
    """Compute daily advancer, decliner and unchanged counts and the advance-decline line."""
    daily_return = F.col("daily_return_pct")

    def sum_volume_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("volume")).otherwise(0))

    daily_totals = company_daily.groupBy("trade_date").agg(
        F.count_if(daily_return > 0).alias("advancers"),
        F.count_if(daily_return < 0).alias("decliners"),
        F.count_if(daily_return == 0).alias("unchanged"),
        F.count_if(daily_return.isNull()).alias("no_return"),
        F.count_if(F.col("close_rands") > F.col("ma_30_day")).alias("above_ma_30"),
        sum_volume_if(daily_return > 0).alias("up_volume"),
        sum_volume_if(daily_return < 0).alias("down_volume"),
    )
    net = F.sum(F.col("advancers") - F.col("decliners"))
    return daily_totals.withColumn(
        "advance_decline_line",
        net.over(cumulative_window(Window.orderBy("trade_date"))),
    )


def sector_index(sector_daily: DataFrame) -> DataFrame:
    """Compound daily sector returns into a base-100 index, skipping nulls and total losses."""
    daily_return = F.col("avg_daily_return_pct")
    growth = F.when(
        daily_return > -100, (daily_return + 100).cast("double") / 100
    ).otherwise(1.0)
    running_window = cumulative_window(
        Window.partitionBy("sector").orderBy("trade_date")
    )
    return sector_daily.select(
        *SECTOR_KEY,
        daily_return,
        (F.product(growth).over(running_window) * 100).alias("index_level"),
    ).withColumn("peak_level", F.max("index_level").over(running_window))


def turnover_rollup(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate turnover by sector and month, with subtotals for each and a grand total.

    Tickers missing from ``companies`` get a null sector; ``level_name`` distinguishes it from totals.
    """
    month_start = period_start("trade_date", "month").alias("month_start")
    ticker_monthly = prices.groupBy("ticker", month_start).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("close_cents") * to_wide_decimal("volume")).alias("cents"),
    )
    level_names = F.lit(["sector_month", "sector", "month", "all"])
    return (
        ticker_monthly.join(companies.select("ticker", "sector"), "ticker", "left")
        .cube("sector", "month_start")
        .agg(
            F.get(level_names, F.grouping_id().cast("int")).alias("level_name"),
            F.sum("rows").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.sum("volume").alias("total_volume"),
            cents_to_rands(F.sum("cents"))
            .cast("decimal(38,4)")
            .alias("turnover_rands"),
        )
        .select(
            "level_name",
            "sector",
            "month_start",
            "row_count",
            "ticker_count",
            "total_volume",
            "turnover_rands",
        )
    )


def sector_correlation(
    sector_daily: DataFrame, min_days: int = MIN_OVERLAP_DAYS
) -> DataFrame:
    """Compute pairwise correlations of daily sector returns for each quarter.

    The self-join runs on sector aggregates with at least ``min_days`` returns in the quarter, so
    its cost scales with the output size rather than the number of companies.
    """
    quarter_window = Window.partitionBy("sector", "quarter_start")
    returns = (
        sector_daily.filter(F.isnotnull("avg_daily_return_pct"))
        .withColumn("quarter_start", period_start("trade_date", "quarter"))
        .withColumn("days", F.count(F.lit(1)).over(quarter_window))
        .filter(F.col("days") >= min_days)
        .select("quarter_start", "trade_date", "sector", "avg_daily_return_pct")
    )
    left = returns.toDF("quarter_start", "trade_date", "sector_a", "a")
    right = returns.toDF("quarter_start", "trade_date", "sector_b", "b")
    both_vary = (F.max("a") > F.min("a")) & (F.max("b") > F.min("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    return (
        left.join(right, ["quarter_start", "trade_date"])
        .filter(F.col("sector_a") < F.col("sector_b"))
        .groupBy("quarter_start", "sector_a", "sector_b")
        .agg(
            F.count(F.lit(1)).alias("shared_days"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def approx_return_quantiles(company_daily: DataFrame) -> DataFrame:
    """Estimate daily return quantiles per sector and month using bounded-size sketches."""
    daily_return = F.col("daily_return_pct").cast("double")
    estimates = F.percentile_approx(
        daily_return, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        company_daily.filter(daily_return.isNotNull())
        .groupBy("sector", period_start("trade_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("return_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_active_tickers(prices: DataFrame) -> DataFrame:
    """Count active tickers per day and estimate distinct counts over trailing windows.

    Builds one HyperLogLog sketch per day and merges the sketches over each window, which avoids
    shuffling individual tickers.
    """
    is_active = F.col("volume") > 0
    daily_sketches = prices.groupBy("trade_date").agg(
        F.count_if(is_active).alias("active_today"),
        F.hll_sketch_agg(
            F.when(is_active, F.xxhash64("ticker")), HLL_LG_CONFIG_K
        ).alias("sketch"),
    )
    estimates = {
        f"active_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(calendar_day_window(-days, 0))
        )
        for days in ACTIVITY_WINDOW_DAYS
    }
    return daily_sketches.withColumns(estimates).drop("sketch")
