"""Price-based ticker groupings: trading-style clusters and sector suggestions by correlation."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.matrices import as_matrix
from closebell.models.store import ModelStore
from closebell.operators.returns import MIN_RETURNS, log_volume, plausible_returns
from closebell.operators.selection import top_n_per_key
from closebell.operators.vectors import (
    BLOCK_ROWS,
    compare_in_tiles,
    build_return_vectors,
    sum_vectors,
)
from closebell.session import run_concurrently
from closebell.sources.scratch import materialize
from closebell.sources.tables import Warehouse

CLUSTER_FEATURES = ("volatility", "log_volume", "log_price")
NUM_CLUSTERS = 4
# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_KMEANS_RUNS = 3


def ticker_clusters(prices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Cluster tickers by trading style with k-means, and save each cluster's centroid and size."""
    profiles = (
        plausible_returns(prices)
        .groupBy("ticker")
        .agg(
            F.stddev_samp("day_return").alias("volatility"),
            F.avg(log_volume()).alias("log_volume"),
            F.avg(F.ln("close_cents")).alias("log_price"),
            F.count(F.lit(1)).alias("returns"),
        )
        .filter(F.col("returns") >= MIN_RETURNS)
        .drop("returns")
    )
    profiles = materialize(profiles, "ticker-profiles")
    scaled_profiles = _standardise_features(profiles, CLUSTER_FEATURES)
    clustered = profiles.withColumn("cluster_id", F.lit(0))
    if scaled_profiles is not None:
        kmeans = KMeans(k=NUM_CLUSTERS, maxIter=100, predictionCol="cluster_id")
        fit_tasks = (
            partial(kmeans.copy({kmeans.seed: seed}).fit, scaled_profiles)
            for seed in range(NUM_KMEANS_RUNS)
        )
        models = run_concurrently(warehouse.spark, *fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered = best_model.transform(scaled_profiles).drop("features")
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        *(F.avg(name).alias(name) for name in CLUSTER_FEATURES)
    )
    centroids = [row.asDict() for row in sorted(cluster_stats.collect())]
    ModelStore(warehouse, "ticker_clusters").save("parameters", {"clusters": centroids})
    return clustered


def sector_suggestions(
    prices: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Suggest for each ticker the sector whose mean returns it correlates with most.

    Each ticker is excluded from its own sector's mean series, so its listed sector doesn't leak
    into its suggestion and the saved report gives leave-one-out accuracy.
    """

    def find_best_sector(tickers: pa.Table, sectors: pa.Table) -> pa.Table:
        ticker_matrix = as_matrix(tickers["vector"])
        sector_matrix = as_matrix(sectors["vector"])
        is_member = (
            tickers["listed_sector"].to_numpy()[:, None] == sectors["name"].to_numpy()
        )
        dot_products = ticker_matrix @ sector_matrix.T
        ticker_sq_norms = (ticker_matrix**2).sum(axis=1, keepdims=True)
        sector_sq_norms = (sector_matrix**2).sum(axis=1) - is_member * (
            2 * dot_products - ticker_sq_norms
        )
        correlations = (dot_products - is_member * ticker_sq_norms) / np.sqrt(
            np.maximum(sector_sq_norms, 1e-9)
        )
        correlations[is_member & (sectors["members"].to_numpy() == 1)] = -np.inf
        return pa.table(
            {
                "ticker": tickers["name"],
                "suggested_sector": sectors["name"].take(correlations.argmax(axis=1)),
                "correlation": correlations.max(axis=1),
            }
        )

    listed_sectors = companies.select("ticker", F.col("sector").alias("listed_sector"))
    vectors = build_return_vectors(prices, keep_constant=True)
    tickers = vectors.rows.join(listed_sectors, "ticker", "left")
    sector_sums = sum_vectors(
        tickers.filter(F.isnotnull("listed_sector")), "listed_sector"
    )
    sector_sums = materialize(sector_sums, "sector-series")
    matches = compare_in_tiles(
        tickers.withColumnRenamed("ticker", "name").withColumn("cell", F.lit(0)),
        sector_sums.withColumnRenamed("listed_sector", "name").withColumn(
            "cell", F.lit(0)
        ),
        lambda ticker_block, sector_block: find_best_sector(
            ticker_block, sector_block.sort_by("name")
        ),
        "ticker string, suggested_sector string, correlation double",
        vectors.block_rows(block_rows),
    ).filter(F.col("correlation") > float("-inf"))
    best_matches = top_n_per_key(
        matches, ["ticker"], [F.desc("correlation"), "suggested_sector"]
    )
    suggestions = tickers.join(best_matches, "ticker", "left").drop(
        "vector", "correlation"
    )
    suggestions = materialize(suggestions, "sector-suggestions")
    report = suggestions.agg(
        F.count("listed_sector").alias("listed_tickers"),
        F.avg(F.expr("double(listed_sector = suggested_sector)")).alias("share_right"),
    )
    ModelStore(warehouse, "sector_suggestions").save("report", report.first().asDict())
    return suggestions


def _standardise_features(
    df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame | None:
    """Add ``features`` as z-scores (0 if constant), or return ``None`` if all are constant."""
    moments = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    scaled = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_cols, moments)
        if stddev and stddev > 1e-12
    }
    features = F.array(*(scaled.get(name, F.lit(0.0)) for name in feature_cols))
    return df.withColumn("features", array_to_vector(features)) if scaled else None
