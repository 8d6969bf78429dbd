"""Per-ticker time series transforms: price adjustment, forward fill, resampling and smoothing."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import period_start
from closebell.functions.exact import percent_change
from closebell.operators.returns import filter_positive_closes
from closebell.operators.selection import ticker_window
from closebell.operators.sessions import trading_sessions
from closebell.schemas import BAR_KEY

BAR_PERIODS = ("week", "month", "quarter")


def adjusted_closes(prices: DataFrame) -> DataFrame:
    """Back-adjust closes, in rands, for dividends and splits so that long-run returns are correct.

    A dividend is applied only if it is less than the previous close.
    """
    desc_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    dividend = F.col("dividends")
    split = F.col("stock_splits")
    prev_close = F.col("previous")
    ex_dividend_ratio = (prev_close - dividend).cast("double") / prev_close.cast(
        "double"
    )
    dividend_factor = F.when(
        (dividend > 0) & (dividend < prev_close), ex_dividend_ratio
    ).otherwise(1.0)
    split_factor = F.when(split > 0, split.cast("double")).otherwise(1.0)
    future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(
        F.product(dividend_factor / split_factor).over(future_window), F.lit(1.0)
    )
    adjusted_close = (
        F.col("close_cents").cast("double") / 100 * F.col("adjustment_factor")
    )
    return (
        prices.withColumn("previous", F.lead("close_cents").over(desc_window))
        .withColumn("adjustment_factor", factor)
        .select(
            *BAR_KEY, "adjustment_factor", adjusted_close.alias("adjusted_close_rands")
        )
    )


def period_bars(prices: DataFrame) -> DataFrame:
    """Resample each ticker's prices into weekly, monthly and quarterly OHLCV bars."""
    periods = F.array(
        *(
            F.struct(
                F.lit(period).alias("period_kind"),
                period_start("trade_date", period).alias("period_start"),
            )
            for period in BAR_PERIODS
        )
    )
    # Repartition by ticker first, so the only shuffle runs before rows explode into three periods.
    return (
        prices.repartition("ticker")
        .select("*", F.inline(periods))
        .groupBy("period_kind", "ticker", "period_start")
        .agg(
            F.min_by("open_cents", "trade_date").alias("open_cents"),
            F.max("high_cents").alias("high_cents"),
            F.min("low_cents").alias("low_cents"),
            F.max_by("close_cents", "trade_date").alias("close_cents"),
            F.sum("volume").alias("volume"),
            F.zeroifnull(F.sum("dividends")).cast("decimal(20,4)").alias("dividends"),
            F.count(F.lit(1)).alias("trading_days"),
        )
    )


def filled_closes(prices: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close for every trading session from its first price onwards."""
    sessions = trading_sessions(prices)
    next_price_session = F.coalesce(
        F.lead("session_no").over(ticker_window()), F.col("session_count") + 1
    )
    filled = (
        filter_positive_closes(prices)
        .join(sessions, "trade_date")
        .withColumn(
            "ages", F.sequence(F.lit(0), next_price_session - F.col("session_no") - 1)
        )
        .select(
            "ticker",
            "close_cents",
            F.col("trade_date").alias("price_date"),
            "session_no",
            F.explode("ages").alias("age_sessions"),
        )
        .withColumn("session_no", F.col("session_no") + F.col("age_sessions"))
    )
    return filled.join(sessions, "session_no").select(
        *BAR_KEY, "close_cents", "price_date", "age_sessions"
    )


def average_crossovers(company_daily: DataFrame) -> DataFrame:
    """Find crossovers of the short and long moving averages, with the 10-row forward return.

    Days with equal averages have no direction, so a crossover can span them.
    """
    window = ticker_window()
    short_ma = F.col("ma_7_day")
    long_ma = F.col("ma_30_day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        company_daily.withColumn(
            "direction",
            F.when(short_ma > long_ma, "up").when(short_ma < long_ma, "down"),
        )
        .withColumns(
            {
                "side_before": F.last("direction", ignorenulls=True).over(
                    preceding_window
                ),
                "later_close": F.lead("close_rands", 10).over(window),
            }
        )
        .where(F.col("direction") != F.col("side_before"))
        .select(
            *BAR_KEY,
            "direction",
            "close_rands",
            "ma_7_day",
            "ma_30_day",
            percent_change("later_close", "close_rands").alias("next_10_return_pct"),
        )
    )


def exponential_averages(prices: DataFrame) -> DataFrame:
    """Compute the 12-row and 26-row EMAs of the close in rands, and the 9-row MACD signal line.

    An EMA is recursive, which a Spark window can't express. Spark partitions and sorts the rows,
    and pandas computes the EMAs one Arrow batch at a time. The last row of each batch seeds the
    next, so a full series never has to fit in memory.
    """

    def smooth_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compute_ema(pdf: pd.DataFrame, column: str, span: int) -> pd.Series:
            grouped = pdf.groupby("series", sort=False)[column]
            return grouped.ewm(span=span, adjust=False).mean().droplevel(0)

        seed_row = None
        for batch in batches:
            pdf = pd.concat([seed_row, batch], ignore_index=True)
            is_batch_row = pdf.index >= len(pdf) - len(batch)
            pdf["series"] = pdf["ticker"].ne(pdf["ticker"].shift()).cumsum()
            pdf["ema_12"] = compute_ema(pdf, "ema_12", 12)
            pdf["ema_26"] = compute_ema(pdf, "ema_26", 26)
            pdf.loc[is_batch_row, "signal_9"] = pdf["ema_12"] - pdf["ema_26"]
            pdf["signal_9"] = compute_ema(pdf, "signal_9", 9)
            pdf = pdf.drop(columns="series")
            seed_row = pdf.tail(1)
            yield pdf[is_batch_row]

    close = F.col("close_cents").cast("double") / 100
    ema_inputs = (
        prices.select(*BAR_KEY, "close_cents")
        .repartition("ticker")
        .sortWithinPartitions(BAR_KEY)
        .withColumns({"ema_12": close, "ema_26": close, "signal_9": F.lit(0.0)})
        .drop("close_cents")
    )
    return ema_inputs.mapInPandas(smooth_partition, ema_inputs.schema)
