"""Next-day forecasts of volume, direction and variance.

Each model is pooled across tickers, with features relative to each ticker's recent history.
Features use only earlier rows, and training uses only rows before a cutoff, so predictions from
the cutoff on are out of sample and free of look-ahead bias.
"""

import datetime as dt
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.models.store import ModelStore
from closebell.operators.returns import (
    log_volume,
    plausible_returns,
    with_plausible_return,
)
from closebell.operators.selection import rolling_sum_by_rows, ticker_window
from closebell.operators.skew import with_group_position
from closebell.schemas import BAR_KEY
from closebell.sources.scratch import materialize
from closebell.sources.tables import Warehouse

HISTORY_ROWS = 30
MIN_VARIANCE = 1e-6

Weights = Mapping[str, float]


class Forecaster(ABC):
    """Base class for linear models over feature columns, stored in a warehouse under ``name``."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.store = ModelStore(warehouse, self.name)

    def backtest(self, prices: DataFrame, cutoff: dt.date) -> DataFrame:
        """Train on rows before ``cutoff``, score the rest, and save an evaluation report."""
        examples = materialize(self.examples(prices), self.name)
        self.train(examples.filter(F.col("trade_date") < cutoff))
        predictions = self.score(examples.filter(F.col("trade_date") >= cutoff))
        self.store.save("report", self.evaluate(predictions))
        return predictions

    def train(self, examples: DataFrame) -> None:
        """Fit the model and save its parameters."""
        self.store.save("parameters", self.fit(examples))

    def score(self, examples: DataFrame) -> DataFrame:
        """Score the examples with the latest saved model."""
        return self.present(examples, _weighted_sum(self.store.load("parameters")))

    @abstractmethod
    def examples(self, prices: DataFrame) -> DataFrame:
        """Build the label and features for each row with at least ``HISTORY_ROWS`` earlier rows."""

    @abstractmethod
    def fit(self, examples: DataFrame) -> Weights:
        """Return the feature weights and an optional ``intercept``. Must handle empty input."""

    @abstractmethod
    def present(self, examples: DataFrame, raw_prediction: Column) -> DataFrame:
        """Build the output rows from the model's raw prediction."""

    @abstractmethod
    def evaluate(self, predictions: DataFrame) -> Mapping[str, float | None]:
        """Compute evaluation metrics for the predictions."""


class VolumeForecaster(Forecaster):
    """Forecasts log volume as the 30-row mean plus a regression on other means' offsets from it."""

    name = "volume_forecast"
    spans = {"last_1": 1, "last_2": 2, "last_5": 5, "long_run": None}

    def examples(self, prices: DataFrame) -> DataFrame:
        baseline = _trailing_mean(F.col("log_volume"), HISTORY_ROWS)
        deviations = {
            name: _trailing_mean(F.col("log_volume"), window_size) - baseline
            for name, window_size in self.spans.items()
        }
        log_volumes = prices.filter("volume > 0").select(
            *BAR_KEY, F.ln("volume").alias("log_volume")
        )
        return _filter_full_history(log_volumes, {"baseline": baseline, **deviations})

    def fit(self, examples: DataFrame) -> Weights:
        if examples.isEmpty():
            return {}
        residual = F.col("log_volume") - F.col("baseline")
        return _fit_glm("gaussian", examples, list(self.spans), residual)

    def present(self, examples: DataFrame, raw_prediction: Column) -> DataFrame:
        forecast = F.col("baseline") + raw_prediction
        return examples.select(
            *BAR_KEY, "log_volume", "baseline", forecast.alias("forecast")
        )

    def evaluate(self, predictions: DataFrame) -> Mapping[str, float | None]:
        errors = [
            F.sqrt(F.avg((F.col(name) - F.col("log_volume")) ** 2)).alias(
                f"{name}_rmse"
            )
            for name in ("forecast", "baseline")
        ]
        return (
            predictions.agg(F.count(F.lit(1)).alias("rows"), *errors).first().asDict()
        )


class DirectionForecaster(Forecaster):
    """Predicts a higher close by logistic regression on returns, unchanged closes and volume."""

    name = "direction_model"
    spans = (1, 5, HISTORY_ROWS)
    features = (
        "move_1",
        "move_5",
        "move_30",
        "still_1",
        "still_5",
        "still_30",
        "volume_surge",
    )

    def examples(self, prices: DataFrame) -> DataFrame:
        close = F.col("close_cents")
        previous_close = F.lag("close_cents").over(ticker_window())
        labelled = with_plausible_return(prices).select(
            *BAR_KEY,
            (close > previous_close).alias("went_up"),
            F.coalesce("day_return", F.lit(0.0)).alias("move"),
            close.eqNullSafe(previous_close).cast("double").alias("still"),
            log_volume().alias("log_volume"),
        )
        day_return = F.col("move")
        volume = F.col("log_volume")
        volatility = F.sqrt(_trailing_variance(day_return * day_return, HISTORY_ROWS))
        volume_surge = _trailing_mean(volume, 1) - _trailing_mean(volume, HISTORY_ROWS)
        features = {"volume_surge": F.tanh(volume_surge)}
        for window_size in self.spans:
            features[f"move_{window_size}"] = (
                _trailing_mean(day_return, window_size) / volatility
            )
            features[f"still_{window_size}"] = _trailing_mean(
                F.col("still"), window_size
            )
        return _filter_full_history(labelled, features).select(
            *BAR_KEY, "went_up", *self.features
        )

    def fit(self, examples: DataFrame) -> Weights:
        positives, negatives = examples.agg(*_outcome_counts()).first()
        if not positives or not negatives:
            return {"intercept": math.log((positives + 1) / (negatives + 1))}
        return _fit_glm(
            "binomial", examples, self.features, F.col("went_up").cast("double")
        )

    def present(self, examples: DataFrame, raw_prediction: Column) -> DataFrame:
        probability = 1 / (1 + F.exp(-raw_prediction))
        return examples.select(*BAR_KEY, "went_up", probability.alias("up_probability"))

    def evaluate(self, predictions: DataFrame) -> Mapping[str, float | None]:
        # Compute ROC AUC from the ranks of the positives (Mann-Whitney U), averaging tied ranks.
        single_group = predictions.select(
            F.lit(0).alias("all"), *BAR_KEY, "went_up", "up_probability"
        )
        ranked = with_group_position(
            single_group, ["all"], ["up_probability", *BAR_KEY]
        )
        tie_groups = ranked.groupBy("up_probability").agg(
            *_outcome_counts(), F.avg("position").alias("rank")
        )
        positives = F.sum("ups").cast("double")
        u_statistic = (
            F.sum(F.col("ups") * F.col("rank")) - positives * (positives - 1) / 2
        )
        report = tie_groups.agg(
            F.zeroifnull(F.sum("ups") + F.sum("others")).alias("rows"),
            F.try_divide(u_statistic, positives * F.sum("others")).alias(
                "area_under_roc"
            ),
        )
        return report.first().asDict()


class VarianceForecaster(Forecaster):
    """Forecasts return variance as a weighted mean of the 5-row, 30-row and long-run variances.

    A grid search picks the weights that minimise Gaussian loss, in one pass over the examples.
    """

    name = "volatility_forecast"
    spans = {"baseline": HISTORY_ROWS, "last_5": 5, "long_run": None}
    grid_steps = 5

    def examples(self, prices: DataFrame) -> DataFrame:
        squared_return = F.col("day_return") * F.col("day_return")
        squared_returns = plausible_returns(prices).select(
            *BAR_KEY, squared_return.alias("squared_return")
        )
        variances = {
            name: _trailing_variance(F.col("squared_return"), window_size)
            for name, window_size in self.spans.items()
        }
        return _filter_full_history(squared_returns, variances)

    def fit(self, examples: DataFrame) -> Weights:
        weight_grid = [
            {name: step / self.grid_steps for name, step in zip(self.spans, steps)}
            for steps in product(range(self.grid_steps + 1), repeat=len(self.spans))
            if sum(steps) == self.grid_steps
        ]
        variances = map(_weighted_sum, weight_grid)
        losses = list(examples.agg(*map(_gaussian_loss, variances)).first())
        return (
            {"baseline": 1.0}
            if None in losses
            else weight_grid[losses.index(min(losses))]
        )

    def present(self, examples: DataFrame, raw_prediction: Column) -> DataFrame:
        forecast = raw_prediction.alias("forecast")
        return examples.select(*BAR_KEY, "squared_return", "baseline", forecast)

    def evaluate(self, predictions: DataFrame) -> Mapping[str, float | None]:
        losses = [
            _gaussian_loss(F.col(name)).alias(f"{name}_loss")
            for name in ("forecast", "baseline")
        ]
        return (
            predictions.agg(F.count(F.lit(1)).alias("rows"), *losses).first().asDict()
        )


def _trailing_mean(value: Column, window_size: int | None) -> Column:
    """Average all of a ticker's earlier rows, or the last ``window_size`` if it has that many."""
    window = ticker_window()
    if window_size is None:
        return F.avg(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return rolling_sum_by_rows(value, window, -window_size, -1) / window_size


def _trailing_variance(squared_return: Column, window_size: int | None) -> Column:
    return F.greatest(_trailing_mean(squared_return, window_size), F.lit(MIN_VARIANCE))


def _weighted_sum(weights: Weights) -> Column:
    terms = (
        F.col(name) * weight for name, weight in weights.items() if name != "intercept"
    )
    return sum(terms, F.lit(weights.get("intercept", 0.0)))


def _filter_full_history(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    numbered = df.withColumns(
        {**features, "row_no": F.row_number().over(ticker_window())}
    )
    return numbered.filter(F.col("row_no") > HISTORY_ROWS).drop("row_no")


def _fit_glm(
    family: str, examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Weights:
    """Fit a GLM by iteratively reweighted least squares, in a few passes over the examples.

    Weights are rounded so that they don't depend on task completion order.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = GeneralizedLinearRegression(
        family=family, regParam=1e-5, tol=1e-3, maxIter=10
    )
    model = estimator.fit(
        assembler.transform(examples).select("features", label.alias("label"))
    )
    weights = zip(["intercept", *feature_cols], [model.intercept, *model.coefficients])
    return {name: round(float(weight), 6) for name, weight in weights}


def _outcome_counts() -> list[Column]:
    return [
        F.count_if("went_up").alias("ups"),
        F.count_if(~F.col("went_up")).alias("others"),
    ]


def _gaussian_loss(variance: Column) -> Column:
    return F.avg(F.ln(variance) + F.col("squared_return") / variance)
