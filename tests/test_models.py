"""Evaluate the models on holdout data and on synthetic data with known patterns."""

import datetime as dt
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebell.catalog import QUERIES
from closebell.models import anomalies, groupings, regimes
from closebell.models.forecasts import (
    DirectionForecaster,
    VarianceForecaster,
    VolumeForecaster,
)
from closebell.models.queries import TRAIN_CUTOFF_DATE
from closebell.models.store import ModelStore
from closebell.sources.inputs import Inputs
from tests.builders import (
    company,
    day,
    make_delivery,
    make_df,
    make_price,
    make_price_series,
    sorted_tuples,
)
from tests.compare import assert_matches_sql

FORECASTERS = {
    VolumeForecaster: ("forecast", "volume_baselines"),
    DirectionForecaster: ("up_probability", "direction_outcomes"),
    VarianceForecaster: ("forecast", "variance_baselines"),
}


def backtest(spark, data_dir, warehouse, forecaster_cls) -> tuple[pd.DataFrame, dict]:
    model, (prediction_col, reference_query) = (
        forecaster_cls(warehouse),
        FORECASTERS[forecaster_cls],
    )
    predictions = model.backtest(
        Inputs(spark, data_dir).daily_prices(), TRAIN_CUTOFF_DATE
    )
    assert_matches_sql(predictions.drop(prediction_col), reference_query, data_dir)
    return predictions.toPandas(), model.store.load("report")


def test_volume_forecasts_outperform_trailing_mean(spark, market, warehouse):
    predictions, report = backtest(spark, market, warehouse, VolumeForecaster)
    residuals = (
        predictions[name] - predictions.log_volume for name in ("forecast", "baseline")
    )
    rmses = [np.sqrt((residual**2).mean()) for residual in residuals]
    assert rmses[0] <= 0.95 * rmses[1]
    assert [report["forecast_rmse"], report["baseline_rmse"]] == pytest.approx(rmses)


def test_direction_forecasts_outperform_random_baseline(spark, market, warehouse):
    predictions, report = backtest(spark, market, warehouse, DirectionForecaster)
    num_positives = predictions.went_up.sum()
    auc = (
        predictions.up_probability.rank()[predictions.went_up].mean()
        - (num_positives + 1) / 2
    ) / (len(predictions) - num_positives)
    assert auc >= 0.53 and predictions.up_probability.between(0, 1).all()
    assert report["area_under_roc"] == pytest.approx(auc, abs=1e-12)


def test_variance_forecasts_outperform_trailing_variance(spark, market, warehouse):
    predictions, report = backtest(spark, market, warehouse, VarianceForecaster)
    variances = predictions.forecast, predictions.baseline
    losses = [
        (np.log(variance) + predictions.squared_return / variance).mean()
        for variance in variances
    ]
    assert losses[0] < losses[1] and (predictions.forecast > 0).all()
    assert [report["forecast_loss"], report["baseline_loss"]] == pytest.approx(losses)


@pytest.mark.parametrize("kind", FORECASTERS)
def test_forecasts_are_finite_on_edge_cases_and_have_no_lookahead_bias(
    spark, odd, warehouse, kind
):
    predictions, _ = backtest(spark, odd, warehouse, kind)
    prediction_col = FORECASTERS[kind][0]
    change_date = dt.date(2025, 2, 3)
    assert np.isfinite(predictions[prediction_col]).all()
    is_perturbed = (F.col("trade_date") >= change_date).cast("int")
    perturbed_prices = (
        Inputs(spark, odd)
        .daily_prices()
        .withColumns(
            {
                "volume": F.col("volume") * (1 + is_perturbed),
                "close_cents": F.col("close_cents") - 9 * is_perturbed,
            }
        )
    )
    perturbed_predictions = (
        kind(warehouse).backtest(perturbed_prices, TRAIN_CUTOFF_DATE).toPandas()
    )
    merged = predictions.merge(perturbed_predictions, on=["ticker", "trade_date"])
    is_unchanged = np.isclose(
        merged[f"{prediction_col}_x"], merged[f"{prediction_col}_y"], rtol=1e-7, atol=0
    )
    assert (
        is_unchanged[merged.trade_date <= change_date].all() and not is_unchanged.all()
    )


@pytest.mark.parametrize("cutoff_day", [1, 36])
@pytest.mark.parametrize("kind", FORECASTERS)
def test_forecasters_handle_minimal_training_data(spark, warehouse, kind, cutoff_day):
    prices = make_df(spark, "daily_prices", make_price_series("AAA", [100] * 40))
    predictions = kind(warehouse).backtest(prices, day(cutoff_day)).toPandas()
    assert len(predictions) >= 5 and (predictions[FORECASTERS[kind][0]] > 0).all()


def test_scoring_requires_trained_model(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="train it first"):
        VolumeForecaster(warehouse).score(spark.range(1))


@pytest.mark.parametrize("data", ["market", "odd"])
def test_clusters_are_compact_and_converged(spark, request, warehouse, data):
    data_dir = request.getfixturevalue(data)
    clusters_df = groupings.ticker_clusters(
        Inputs(spark, data_dir).daily_prices(), warehouse
    )
    assert_matches_sql(clusters_df.drop("cluster_id"), "ticker_profiles", data_dir)
    clusters_pdf = clusters_df.toPandas()
    features = clusters_pdf[list(groupings.CLUSTER_FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.98
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster_id].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )
    stored_clusters = ModelStore(warehouse, "ticker_clusters").load("parameters")[
        "clusters"
    ]
    assert [cluster["size"] for cluster in stored_clusters] == list(
        clusters_pdf.groupby("cluster_id").size()
    )


def test_sector_suggestions_outperform_majority_class_without_label_leakage(
    spark, market, warehouse
):
    def suggest_sectors(companies):
        prices = inputs.daily_prices()
        suggestions_df = groupings.sector_suggestions(
            prices, companies, warehouse, block_rows=8
        )
        return suggestions_df.toPandas().set_index("ticker").sort_index()

    inputs = Inputs(spark, market)
    suggestions = suggest_sectors(inputs.companies())
    labelled = suggestions.dropna(subset="listed_sector")
    accuracy = (labelled.listed_sector == labelled.suggested_sector).mean()
    assert accuracy >= labelled.listed_sector.value_counts(normalize=True).max() + 0.2
    report = ModelStore(warehouse, "sector_suggestions").load("report")
    assert report["share_right"] == pytest.approx(accuracy)
    for ticker, sector in suggestions.suggested_sector.items():
        assert sector in set(labelled.listed_sector.drop(ticker, errors="ignore"))

    relabelled_ticker = labelled.index[0]
    relabelled_sector = F.when(
        F.col("ticker") == relabelled_ticker, "Elsewhere"
    ).otherwise(F.col("sector"))
    new_suggestions = suggest_sectors(
        inputs.companies().withColumn("sector", relabelled_sector)
    )
    assert (
        new_suggestions.suggested_sector[relabelled_ticker]
        == suggestions.suggested_sector[relabelled_ticker]
    )


def test_sole_listed_ticker_gets_no_suggestion(spark, warehouse):
    prices = make_df(
        spark,
        "daily_prices",
        make_price_series("AAA", [100, 101] * 31) + make_price_series("FLAT", [5] * 62),
    )
    companies = make_df(spark, "companies", [company("AAA")])
    suggestions_df = groupings.sector_suggestions(prices, companies, warehouse)
    assert sorted_tuples(suggestions_df) == [
        ("AAA", "Alpha", None),
        ("FLAT", None, "Alpha"),
    ]


def test_synthetic_crisis_is_labelled_stressed(spark, warehouse):
    rng = np.random.default_rng(2)
    is_crisis = np.isin(np.arange(150), np.arange(70, 110))
    prices = []
    for ticker in "ABCDEFGH":
        closes = 10_000 * np.cumprod(1 + rng.normal(0, np.where(is_crisis, 0.04, 0.01)))
        volumes = rng.integers(900, 1100, 150) * np.where(is_crisis, 2, 1)
        bars = enumerate(zip(closes.round(2), volumes.tolist()))
        prices += [
            make_price(ticker, day(day_num), close, volume)
            for day_num, (close, volume) in bars
        ]
    regimes_pdf = regimes.market_regimes(
        make_df(spark, "daily_prices", prices), warehouse
    ).toPandas()
    is_stressed = (
        regimes_pdf.sort_values("trade_date").regime == "stressed"
    ).to_numpy()
    assert (
        is_stressed[is_crisis].mean() >= 0.9 and is_stressed[~is_crisis].mean() <= 0.1
    )


@pytest.mark.parametrize("sessions", [0, 1, 5, 19, 250])
def test_pure_noise_is_labelled_calm(sessions):
    for seed in range(8):
        observations = np.random.default_rng(seed).normal([0.9, 0], 0.1, (sessions, 2))
        assert (
            regimes.fit_regimes(observations).stress_probability(observations) > 0.5
        ).sum() <= 0.05 * sessions


def test_crisis_is_detected_in_short_history():
    observations = np.random.default_rng(0).normal([0.9, 0], 0.05, (15, 2))
    observations[10:] += 1
    model = regimes.fit_regimes(observations)
    assert (
        list(model.stress_probability(observations) > 0.5) == [False] * 10 + [True] * 5
    )
    assert model.converged


def test_smoothing_matches_brute_force_sum_over_state_paths():
    observations = np.array([[0.1], [1.2], [np.nan], [0.4], [0.9]])
    model = regimes.RegimeModel(
        np.array([[0], [1]]), np.eye(1), np.array([[0.9, 0.1], [0.3, 0.7]])
    )
    paths = np.array(list(product((0, 1), repeat=len(observations))))
    likelihoods = np.exp(-np.nansum((observations.T - paths) ** 2, axis=1) / 2)
    path_weights = likelihoods * model.transitions[paths[:, :-1], paths[:, 1:]].prod(
        axis=1
    )
    assert model.smooth(observations)[0][:, 1] == pytest.approx(
        path_weights @ paths / path_weights.sum()
    )


def test_injected_anomalies_score_highest(spark, warehouse):
    closes = 10_000 * np.cumprod(1 + np.random.default_rng(4).normal(0, 0.002, 60))
    history = make_price_series("CALM", closes.round(2)) + make_price_series(
        "JUMPY", [Decimal(10_000), 14_000] * 30
    )
    history += make_price_series("YOUNG", [500] * 3, first_day=58) + make_price_series(
        "SPLIT", [9000] * 60
    )
    prices = make_df(spark, "daily_prices", history)
    cases = [
        (make_delivery("CALM", day(61), 10_000.0), None),
        (make_delivery("CALM", day(62), 14_000.0), "move"),
        (make_delivery("CALM", day(63), 10_050.0), None),
        (make_delivery("CALM", day(64), 10_000.0, 10**7), "volume"),
        (make_delivery("CALM", day(65), 10_000.0, high_cents=1_000_000.0), "range"),
        (
            make_delivery("CALM", day(66), 10_000.0, low_cents=10_001.0),
            "high_below_low",
        ),
        (make_delivery("CALM", day(67), float("nan")), "incomplete"),
        (make_delivery("JUMPY", day(61), 19_600.0), None),
        (make_delivery("NEW", day(61), 50.0, 10**9), None),
        (make_delivery("NEW", day(62), 5_000.0), "move"),
        (make_delivery("YOUNG", day(61), 500.0, 10**7), "volume"),
        (make_delivery("SPLIT", day(61), 3000.0, stock_splits=3.0), None),
        (make_delivery("SPLIT", day(62), 9000.0), "move"),
        (make_delivery("SPLIT", day(63), 3000.0), None),
    ]
    feed = make_df(spark, "price_feed", [row for row, _ in cases] * 2)
    assert anomalies.fit_bar_profiles(prices, warehouse) == len(history)
    scored_rows = (
        anomalies.score_deliveries(feed, prices, warehouse)
        .orderBy("delivery_id")
        .collect()
    )
    actual_reasons = [row.reason if row.is_suspect else None for row in scored_rows]
    assert actual_reasons == [reason for _, reason in cases]
    assert (
        max(row.score for row in scored_rows if row.reason == "range")
        > anomalies.FAULT_SCORE
    )

    extended_prices = make_df(
        spark,
        "daily_prices",
        history + make_price_series("CALM", [1, 10**6] * 20, first_day=67),
    )
    anomalies.fit_bar_profiles(extended_prices, warehouse)
    rescored_rows = (
        anomalies.score_deliveries(feed, extended_prices, warehouse)
        .orderBy("delivery_id")
        .collect()
    )
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in scored_rows]
    )


# The `odd` dataset samples every day from the same distribution, so it has no stressed regime.
@pytest.mark.parametrize(
    ("data", "states"), [("market", {"calm", "stressed"}), ("odd", {"calm"})]
)
def test_every_trade_date_and_delivery_is_scored(spark, request, data, states):
    data_dir = request.getfixturevalue(data)
    inputs = Inputs(spark, data_dir)
    regimes_pdf = QUERIES["market_regimes"](spark, data_dir).toPandas()
    assert (
        len(regimes_pdf)
        == inputs.daily_prices().select("trade_date").distinct().count()
    )
    assert (
        regimes_pdf.stress_probability.between(0, 1).all()
        and set(regimes_pdf.regime) == states
    )
    scores_pdf = QUERIES["bad_bar_scores"](spark, data_dir).toPandas()
    assert (
        len(scores_pdf) == inputs.price_feed().select("delivery_id").distinct().count()
    )
    assert np.isfinite(scores_pdf.score).all() and (scores_pdf.score >= 0).all()
