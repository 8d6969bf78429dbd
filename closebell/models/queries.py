"""Queries that train each model on a data directory and save it to a new scratch warehouse."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closebell.models import anomalies, groupings, regimes
from closebell.models.forecasts import (
    DirectionForecaster,
    VarianceForecaster,
    VolumeForecaster,
)
from closebell.sources.inputs import Inputs
from closebell.sources.tables import Warehouse

# By default, forecasts are trained before this date and tested from it on.
TRAIN_CUTOFF_DATE = dt.date(2025, 1, 1)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Forecast daily log volume from ``cutoff`` on, with the 30-row mean as a baseline."""
    prices = Inputs(spark, data_dir).daily_prices()
    return VolumeForecaster(Warehouse.scratch(spark)).backtest(prices, cutoff)


def direction_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict the daily probability of a higher close from ``cutoff`` on, with actual outcomes."""
    prices = Inputs(spark, data_dir).daily_prices()
    return DirectionForecaster(Warehouse.scratch(spark)).backtest(prices, cutoff)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Forecast daily variance from ``cutoff`` on, with the 30-row variance as a baseline."""
    prices = Inputs(spark, data_dir).daily_prices()
    return VarianceForecaster(Warehouse.scratch(spark)).backtest(prices, cutoff)


def sector_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each ticker's most correlated sector, to fill missing mappings and flag bad ones."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return groupings.sector_suggestions(
        inputs.daily_prices(), inputs.companies(), warehouse
    )


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four trading styles by volatility, liquidity and price level."""
    prices = Inputs(spark, data_dir).daily_prices()
    return groupings.ticker_clusters(prices, Warehouse.scratch(spark))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every trading day as calm or stressed, alongside the underlying features."""
    prices = Inputs(spark, data_dir).daily_prices()
    return regimes.market_regimes(prices, Warehouse.scratch(spark))


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every delivery against its ticker's baseline."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    anomalies.fit_bar_profiles(inputs.daily_prices(), warehouse)
    return anomalies.score_deliveries(
        inputs.price_feed(), inputs.daily_prices(), warehouse
    )
