"""Anomaly scoring of feed deliveries against per-ticker baselines, before they are loaded.

Each bar has three log-scale metrics: its split-adjusted move from previous closes, its high-low
range, and its volume. Baselines are computed from earlier days only. A ticker's mean is shrunk
towards the market mean according to its row count, so a new listing is scored against the market
and an established one against its own history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.exact import finite_or_null
from closebell.operators.cleaning import implausible_bar_conditions, is_incomplete
from closebell.operators.feed import nan_to_null, latest_delivery_order, with_trade_date
from closebell.operators.returns import log_volume, filter_positive_closes
from closebell.operators.selection import top_n_per_key, ticker_window
from closebell.operators.skew import join_lookup
from closebell.schemas import BAR_KEY, PRICES_AND_VOLUME, TableSpec
from closebell.sources.tables import Warehouse

# The features that are averaged, with their prior values. Magnitudes are averaged as square
# roots, so that outliers in a ticker's history barely widen its profile.
FEATURE_PRIORS = {
    "move_size": 0.12,
    "range_size": 0.16,
    "volume_step": 0.7,
    "volume_level": 10.0,
}
# Weight of the market mean, in rows. The market's volume level is a weak prior for any one ticker.
MARKET_PRIOR_WEIGHTS = {
    "move_size": 10,
    "range_size": 10,
    "volume_step": 10,
    "volume_level": 0.04,
}
# E[sqrt(|Z|)] ** 2 for a standard normal Z.
NORMAL_ABS_DEVIATION = 0.676
# Lower bound on each metric's spread, so a ticker that rarely moves isn't always flagged.
MIN_SPREADS = {"move": 0.01, "range": 0.01, "volume": 0.5}
SUSPECT_SCORE = 8.0
# Added to the score of a bar that is incomplete or implausible.
FAULT_SCORE = 100.0

BAR_PROFILES = TableSpec(
    name="models.bar_profiles",
    columns={
        "ticker": "string",
        "trade_date": "date",
        **dict.fromkeys(FEATURE_PRIORS, "double"),
    },
    key=BAR_KEY,
)


def fit_bar_profiles(prices: DataFrame, warehouse: Warehouse) -> int:
    """Store the features of every ticker-day with a positive close, and return the row count."""
    close = F.ln("close_cents")
    volume = log_volume()
    window = ticker_window()
    features = {
        "move_size": F.sqrt(F.abs(close + _log_split() - F.lag(close).over(window))),
        "range_size": F.sqrt(F.abs(_log_range())),
        "volume_step": F.sqrt(F.abs(volume - F.lag(volume).over(window))),
        "volume_level": volume,
    }
    return warehouse.table(BAR_PROFILES).replace(
        filter_positive_closes(prices).withColumns(features)
    )


def score_deliveries(
    feed: DataFrame, prices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score each distinct delivery by its deviation from the stored profiles, in units of spread.

    ``reason`` names the failed check or the highest-scoring metric. Range and volume are scored
    only when above baseline, since an intraday bar covers just part of its day. Rows from a
    delivery's own trade date or later never affect its score.
    """
    close = F.ln("close_cents") + _log_split() + F.col("earlier_splits")
    # Use the smaller move from the last two closes, so one bad close doesn't flag the next bar.
    move = F.least(
        *(F.abs(close - F.col(f"before.{name}")) for name in ("last", "second_last"))
    )
    move_spread = F.col("move_size") ** 2 / NORMAL_ABS_DEVIATION
    baseline_range = F.col("range_size") ** 2
    uncertainty = F.sqrt(
        1 + 1 / (F.col("volume_level_rows") + MARKET_PRIOR_WEIGHTS["volume_level"])
    )
    deviations = {
        "move": (move, move_spread),
        "range": (_log_range() - baseline_range, baseline_range / 2),
        "volume": (
            (log_volume() - F.col("volume_level")) / uncertainty,
            F.col("volume_step") ** 2 / NORMAL_ABS_DEVIATION / 2**0.5,
        ),
    }
    scores = {
        f"{name}_score": F.greatest(
            deviation / F.greatest(spread, F.lit(MIN_SPREADS[name])), F.lit(0.0)
        )
        for name, (deviation, spread) in deviations.items()
    }
    checks = {"incomplete": is_incomplete(), **implausible_bar_conditions()}
    failed_check = F.coalesce(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    max_score = F.greatest(*scores)
    top_metric = F.coalesce(
        *(F.when(F.col(f"{name}_score") == max_score, name) for name in deviations)
    )
    bars = with_trade_date(feed).select(
        "delivery_id", *BAR_KEY, *PRICES_AND_VOLUME, "stock_splits"
    )
    baselines = _get_ticker_baselines(
        feed, prices, warehouse.table(BAR_PROFILES).read()
    )
    return (
        join_lookup(nan_to_null(bars).distinct(), baselines, BAR_KEY, "inner")
        .withColumns({**scores, "fault": failed_check})
        .select(
            "delivery_id",
            *BAR_KEY,
            *scores,
            (max_score + FAULT_SCORE * F.isnotnull("fault").cast("int")).alias("score"),
            F.coalesce("fault", top_metric).alias("reason"),
        )
        .withColumn("is_suspect", F.col("score") >= SUSPECT_SCORE)
    )


def _get_ticker_baselines(
    feed: DataFrame, prices: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the feature baselines and previous two closes (``before``) per ticker-day in the feed.

    Stored closes take precedence over feed closes. Both are logs, adjusted for cumulative splits.
    """

    def build_bar_struct(name: str, close: Column) -> Column:
        return F.when(
            close > 0, F.struct(F.ln(close).alias("close"), _log_split())
        ).alias(name)

    feed_bar = build_bar_struct("fed", finite_or_null("close_cents"))
    latest_deliveries = top_n_per_key(
        with_trade_date(feed), BAR_KEY, [F.isnull(feed_bar), *latest_delivery_order()]
    )
    stored_bars = prices.select(
        *BAR_KEY, build_bar_struct("stored", F.col("close_cents"))
    )
    combined = (
        latest_deliveries.select(*BAR_KEY, feed_bar, F.lit(True).alias("is_fed"))
        .unionByName(stored_bars, allowMissingColumns=True)
        .unionByName(profiles, allowMissingColumns=True)
    )
    # Repartition by ticker so the daily aggregation and the windows share one shuffle.
    ticker_days = (
        combined.repartition("ticker")
        .groupBy(BAR_KEY)
        .agg(
            F.coalesce(F.max("stored"), F.max("fed")).alias("bar"),
            *(F.max(name).alias(name) for name in ["is_fed", *FEATURE_PRIORS]),
        )
    )
    history_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    last_two_closes = F.when(F.isnotnull("last"), F.struct("last", "second_last"))
    ticker_stats = (
        ticker_days.withColumn(
            "earlier_splits", F.zeroifnull(F.sum("bar.split").over(history_window))
        )
        .withColumns(
            {
                name: F.zeroifnull(agg.over(history_window))
                for name, agg in _feature_aggregates().items()
            }
        )
        .withColumn(
            "last", F.col("bar.close") + F.col("bar.split") + F.col("earlier_splits")
        )
        .withColumn(
            "second_last", F.last("last", ignorenulls=True).over(history_window)
        )
        .withColumn(
            "before", F.last(last_two_closes, ignorenulls=True).over(history_window)
        )
        .filter("is_fed")
        .drop(*FEATURE_PRIORS)
    )
    baselines = {
        name: _shrink_to_prior(name, F.col(name), weight)
        for name, weight in MARKET_PRIOR_WEIGHTS.items()
    }
    # Small enough to broadcast: one row per date.
    market_baselines = F.broadcast(
        _get_market_baselines(with_trade_date(feed).select("trade_date"), profiles)
    )
    return (
        ticker_stats.join(market_baselines, "trade_date")
        .withColumns(baselines)
        .select(
            *BAR_KEY, "earlier_splits", "before", "volume_level_rows", *FEATURE_PRIORS
        )
    )


def _get_market_baselines(dates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return, for each date, the mean of each feature over all tickers' earlier rows."""
    by_date = profiles.unionByName(dates, allowMissingColumns=True).groupBy(
        "trade_date"
    )
    daily_totals = by_date.agg(
        *(agg.alias(name) for name, agg in _feature_aggregates().items())
    )
    history_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_totals = {
        name: F.zeroifnull(F.sum(name).over(history_window))
        for name in _feature_aggregates()
    }
    means = [
        _shrink_to_prior(name, F.lit(prior), 1).alias(name)
        for name, prior in FEATURE_PRIORS.items()
    ]
    return daily_totals.withColumns(running_totals).select("trade_date", *means)


def _feature_aggregates() -> dict[str, Column]:
    agg_funcs = {"sum": F.sum, "rows": F.count}
    return {
        f"{feature}_{suffix}": func(feature)
        for feature in FEATURE_PRIORS
        for suffix, func in agg_funcs.items()
    }


def _shrink_to_prior(feature: str, prior: Column, prior_weight: float) -> Column:
    return (F.col(f"{feature}_sum") + prior * prior_weight) / (
        F.col(f"{feature}_rows") + prior_weight
    )


def _log_split() -> Column:
    """Return the log of the split ratio (new shares per old share), or 0 without a split."""
    return F.zeroifnull(
        F.ln(finite_or_null(F.col("stock_splits").cast("double")))
    ).alias("split")


def _log_range() -> Column:
    """Return the log high-low range, or null unless both prices are positive."""
    return F.ln("high_cents") - F.ln("low_cents")
