"""Data quality checks for incorrect, late or missing prices that table constraints don't catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.exact import cents_to_rands, to_unscaled, to_wide_decimal
from closebell.operators.cleaning import implausible_bar_conditions
from closebell.operators.returns import filter_positive_closes
from closebell.operators.selection import (
    cumulative_window,
    rolling_sum_by_rows,
    ticker_window,
)
from closebell.operators.sessions import trading_sessions
from closebell.schemas import BAR_KEY

OUTLIER_HISTORY_ROWS = 30


def find_bar_violations(prices: DataFrame) -> DataFrame:
    """Return one row per bar and violated plausibility rule."""
    violations = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in implausible_bar_conditions().items()
        )
    )
    exploded_df = prices.select(*BAR_KEY, F.explode(violations).alias("rule_name"))
    return exploded_df.filter(F.isnotnull("rule_name"))


def find_trading_gaps(prices: DataFrame) -> DataFrame:
    """Return each ticker's ranges of missing trading sessions after its first row.

    Open gaps extend to the latest session.
    """
    window = ticker_window()
    next_session_no = F.coalesce(
        F.lead("session_no").over(window), F.col("session_count") + 1
    )
    return (
        prices.select(BAR_KEY)
        .repartition("ticker")
        .join(trading_sessions(prices), "trade_date")
        .select(
            "ticker",
            F.col("session_after").alias("gap_start"),
            F.coalesce(F.lead("session_before").over(window), "last_session").alias(
                "gap_end"
            ),
            (next_session_no - F.col("session_no") - 1)
            .cast("bigint")
            .alias("missing_sessions"),
            F.lead("session_no").over(window).isNull().alias("is_open"),
        )
        .filter(F.col("missing_sessions") > 0)
    )


def find_stale_price_runs(prices: DataFrame, min_rows: int = 5) -> DataFrame:
    """Return runs of at least ``min_rows`` consecutive rows with an unchanged close.

    These indicate a trading halt or a stale feed.
    """
    window = ticker_window()
    flagged_df = prices.withColumns(
        {
            "moved": F.col("close_cents") != F.lag("close_cents").over(window),
            "is_last": F.lead("trade_date").over(window).isNull(),
        }
    )
    return (
        flagged_df.withColumn(
            "run_no", F.count_if("moved").over(cumulative_window(window))
        )
        .groupBy("ticker", "run_no")
        .agg(
            F.min("trade_date").alias("run_start"),
            F.max("trade_date").alias("run_end"),
            F.count(F.lit(1)).alias("row_count"),
            F.max("close_cents").alias("close_cents"),
            F.sum(to_wide_decimal("volume")).alias("total_volume"),
            F.bool_or("is_last").alias("is_current"),
        )
        .filter(F.col("row_count") >= min_rows)
        .withColumn("total_volume", F.col("total_volume").cast("bigint"))
        .drop("run_no")
    )


def find_unit_errors(
    prices: DataFrame, window_radius: int = 5, min_ratio: int = 50
) -> DataFrame:
    """Return closes that differ from the centred rolling median by at least ``min_ratio`` times.

    Such a close was almost certainly quoted in rands instead of cents, or vice versa. Each row
    includes the proposed correction.
    """
    close = F.col("close_cents")
    offsets = [offset for offset in range(-window_radius, window_radius + 1) if offset]
    neighbours = {
        f"near_{index}": F.lag(close, offset).over(ticker_window())
        for index, offset in enumerate(offsets)
    }
    # The median lies between the min and max, so compute it only for closes far from one of them.
    candidates_df = (
        filter_positive_closes(prices)
        .withColumns(neighbours)
        .filter(
            (close * min_ratio <= F.greatest(*neighbours))
            | (close >= F.least(*neighbours) * min_ratio)
        )
    )
    sorted_closes = F.col("ordered")
    size = F.size("ordered")
    middle_values = [F.get(sorted_closes, F.shiftright(n, 1)) for n in (size - 1, size)]
    median = F.col("median_cents")
    is_too_small = close * min_ratio <= median
    is_too_large = close >= median * min_ratio
    corrected_close = F.when(is_too_small, close * 100).otherwise(cents_to_rands(close))
    return (
        candidates_df.withColumn(
            "ordered", F.sort_array(F.array_compact(F.array(close, *neighbours)))
        )
        .withColumn(
            "median_cents",
            ((middle_values[0] + middle_values[1]) / 2).cast("decimal(13,3)"),
        )
        .filter(is_too_small | is_too_large)
        .select(
            *BAR_KEY,
            "close_cents",
            "median_cents",
            F.when(is_too_small, "too_small").otherwise("too_large").alias("slip"),
            corrected_close.cast("decimal(16,4)").alias("repaired_cents"),
        )
    )


def find_return_outliers(company_daily: DataFrame, z_threshold: int = 4) -> DataFrame:
    """Find returns more than ``z_threshold`` standard deviations from the mean of the previous 30.

    ``company_daily`` must include the raw ``dividends`` and ``stock_splits``, which determine the
    ``cause``. The check uses integer arithmetic, so a return exactly at the threshold isn't flagged.
    """
    n = OUTLIER_HISTORY_ROWS
    window = ticker_window()
    unscaled_return = F.col("units")
    rolling_sum = F.col("total")
    scaled_variance = F.col("spread")
    rolling_stats_df = (
        company_daily.filter(F.isnotnull("daily_return_pct"))
        .withColumn("units", to_unscaled("daily_return_pct", 4))
        .withColumns(
            {
                "row_no": F.row_number().over(window),
                "total": rolling_sum_by_rows(unscaled_return, window, -n, -1),
                "squares": rolling_sum_by_rows(
                    to_wide_decimal(unscaled_return * unscaled_return), window, -n, -1
                ),
            }
        )
        .withColumn(
            "spread", F.col("squares").cast("bigint") * n - rolling_sum * rolling_sum
        )
        .filter((F.col("row_no") > n) & (scaled_variance > 0))
    )
    scaled_deviation = unscaled_return * n - rolling_sum
    is_outlier = to_wide_decimal(scaled_deviation) * (
        scaled_deviation * (n - 1)
    ) > to_wide_decimal(scaled_variance) * (n * z_threshold**2)
    z_score = scaled_deviation / F.sqrt(scaled_variance * (n / (n - 1)))
    cause = (
        F.when(F.col("stock_splits") > 0, "split")
        .when(F.col("dividends") > 0, "dividend")
        .otherwise("unexplained")
    )
    return rolling_stats_df.filter(is_outlier).select(
        *BAR_KEY, "daily_return_pct", z_score.alias("z_score"), cause.alias("cause")
    )


def compute_ingestion_lag(prices: DataFrame) -> DataFrame:
    """Compute ingestion lag statistics, in days, for each trading day.

    The percentiles are exact, and come from a histogram of lags to avoid sorting the rows.
    """
    lag, row_count = F.col("lag"), F.col("count")
    non_null_count = F.when(lag.isNotNull(), row_count)
    date_window = Window.partitionBy("trade_date")
    lag_histogram_df = (
        prices.withColumn(
            "lag", F.datediff(F.col("ingested_at").cast("date"), "trade_date")
        )
        .groupBy("trade_date", "lag")
        .count()
        .withColumns(
            {
                "reached": F.sum(non_null_count).over(
                    cumulative_window(date_window.orderBy("lag"))
                ),
                "known": F.sum(non_null_count).over(date_window),
            }
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    def lag_percentile(percentile: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("known") * percentile, lag))

    return lag_histogram_df.groupBy("trade_date").agg(
        F.sum(row_count).alias("row_count"),
        count_rows_where(lag.isNull()).alias("unknown_rows"),
        count_rows_where(lag <= 0).alias("on_time_rows"),
        count_rows_where(lag > 0).alias("late_rows"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(99).alias("p99_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )
