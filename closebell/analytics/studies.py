"""Empirical studies of trading signals: momentum, volume spikes and trend following."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.exact import (
    exact_mean,
    from_unscaled,
    divide_half_up,
    to_unscaled,
    divide_truncated,
    to_wide_decimal,
)
from closebell.operators.returns import previous_period_value, period_returns
from closebell.operators.selection import (
    cumulative_window,
    rolling_sum_by_rows,
    ticker_window,
)
from closebell.operators.skew import with_group_position
from closebell.sources.scratch import materialize


def momentum_quintiles(prices: DataFrame) -> DataFrame:
    """Compute mean monthly returns by quintile of prior-month return."""
    returns = (
        period_returns(prices, "month")
        .withColumn("prior_pct", previous_period_value("return_pct", "month"))
        .filter(F.isnotnull("prior_pct"))
        .withColumnRenamed("period_start", "month_start")
    )
    returns = materialize(returns, "monthly-returns")
    ranked = with_group_position(returns, ["month_start"], ["prior_pct", "ticker"])
    quintile = divide_truncated(F.col("position") * 5, F.col("group_size")) + 1
    return ranked.groupBy("month_start", quintile.cast("int").alias("quintile")).agg(
        F.count(F.lit(1)).alias("ticker_count"),
        exact_mean("prior_pct", precision=20).alias("prior_return_pct"),
        exact_mean("return_pct", precision=20).alias("month_return_pct"),
    )


def volume_spike_aftermath(
    company_daily: DataFrame,
    lookback_rows: int = 30,
    multiplier: int = 3,
    forward_rows: int = 5,
) -> DataFrame:
    """Compute mean same-day and forward returns for spike and non-spike days, per sector.

    A spike is a volume of at least ``multiplier`` times the mean of the previous ``lookback_rows``.
    """
    window = ticker_window()
    daily_return = F.col("change")
    forward_returns = [
        F.lead(daily_return, offset).over(window)
        for offset in range(1, forward_rows + 1)
    ]
    is_spike = (
        to_wide_decimal("volume") * lookback_rows >= F.col("usual_total") * multiplier
    )

    def compute_mean_pct(unscaled: Column) -> Column:
        return from_unscaled(
            divide_half_up(to_wide_decimal(F.sum(unscaled)), F.count(unscaled)), 4, 8
        )

    return (
        company_daily.withColumn("change", to_unscaled("daily_return_pct", 4))
        .withColumns(
            {
                "row_no": F.row_number().over(window),
                "usual_total": rolling_sum_by_rows(
                    to_wide_decimal("volume"), window, -lookback_rows, -1
                ),
                "returns": F.array(daily_return, *forward_returns),
            }
        )
        .filter((F.col("row_no") > lookback_rows) & (F.col("usual_total") > 0))
        .withColumn("is_spike", is_spike)
        .select(
            "sector", "is_spike", F.posexplode("returns").alias("rows_after", "change")
        )
        .filter(daily_return.isNotNull())
        .groupBy("sector", "is_spike", "rows_after")
        .agg(
            F.count(daily_return).alias("pair_count"),
            compute_mean_pct(daily_return).alias("mean_return_pct"),
            compute_mean_pct(F.abs(daily_return)).alias("mean_abs_return_pct"),
        )
    )


def crossover_backtest(company_daily: DataFrame, max_return_pct: int = 25) -> DataFrame:
    """Backtest holding companies whose short MA exceeds their long MA against holding them all.

    Signals are lagged one row to avoid look-ahead bias. Both portfolios are equal-weighted, start
    at 100, and ignore costs, dividends and returns whose magnitude exceeds ``max_return_pct``.
    """
    window = ticker_window()
    is_held = F.col("held")
    was_held = F.col("was_held")
    signal = F.col("ma_7_day") > F.col("ma_30_day")
    daily_return = F.when(
        F.abs("daily_return_pct") <= max_return_pct, F.col("daily_return_pct")
    )
    returns = {"strategy": F.when(is_held, daily_return), "benchmark": daily_return}
    mean_returns = [
        F.zeroifnull(F.try_divide(F.sum(expr).cast("double"), F.count(expr))).alias(
            f"{name}_return_pct"
        )
        for name, expr in returns.items()
    ]
    positions = {"held": F.lag(signal, 1, False), "was_held": F.lag(signal, 2, False)}
    daily_stats = (
        company_daily.withColumns(
            {name: lagged.over(window) for name, lagged in positions.items()}
        )
        .groupBy("trade_date")
        .agg(
            F.count_if(is_held).alias("held_count"),
            F.count_if(is_held & ~was_held).alias("buy_count"),
            F.count_if(was_held & ~is_held).alias("sell_count"),
            *mean_returns,
        )
    )
    running_window = cumulative_window(Window.orderBy("trade_date"))
    growth = {
        name: F.product(1 + F.col(f"{name}_return_pct") / 100) for name in returns
    }
    return daily_stats.withColumns(
        {f"{name}_level": 100 * growth[name].over(running_window) for name in returns}
    )
