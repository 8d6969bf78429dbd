"""Return co-movement: clusters of highly correlated tickers and the leading market factor."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.matrices import (
    as_matrix,
    as_vectors,
    label_connected_components,
    normalise_rows,
)
from closebell.operators.graphs import connected_components
from closebell.operators.skew import join_lookup
from closebell.operators.vectors import (
    BLOCK_ROWS,
    ReturnVectors,
    apply_per_group,
    build_return_vectors,
    assign_lsh_cells,
    sum_vectors,
)
from closebell.sources.scratch import materialize

LINK_CORRELATION = 0.8
# Padding on each tile's radius, in radians, so that rounding error never prunes a valid pair.
ANGLE_MARGIN = 1e-6
# Basis size for subspace iteration. With fewer sessions than this, one iteration is enough.
SUBSPACE_SIZE = 320
CONVERGENCE_TOLERANCE = 1e-11
MAX_ITERATIONS = 200


def comovement_groups(
    prices: DataFrame,
    companies: DataFrame,
    min_correlation: float = LINK_CORRELATION,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group each sector's tickers into connected components of the thresholded correlation graph.

    The result is exact. Each sector is partitioned into tiles of similar tickers, and each pair of
    tiles is multiplied unless its angular bounds already determine the outcome. Each product emits
    at most one edge per ticker, so the graph stays sparse even with many identical tickers. Each
    group is labelled with its alphabetically first ticker.
    """

    def find_spanning_edges(tile_pair: pa.Table) -> pa.Table:
        left, right = (
            tile_pair.filter(tile_pair[side]) for side in ("is_left", "is_right")
        )
        adjacency = (
            as_matrix(left["vector"]) @ as_matrix(right["vector"]).T >= min_correlation
        )
        all_tickers = np.concatenate(
            [left["ticker"].to_numpy(), right["ticker"].to_numpy()]
        )
        nodes, node_ids = np.unique(all_tickers, return_inverse=True)
        root_ids = label_connected_components(
            node_ids[: len(left)], node_ids[len(left) :], adjacency
        )
        non_root = root_ids != np.arange(len(nodes))
        endpoints = {"low": nodes[root_ids[non_root]], "high": nodes[non_root]}
        return pa.table(
            {
                name: pa.array(tickers, pa.string())
                for name, tickers in endpoints.items()
            }
        )

    sectors = companies.filter(F.isnotnull("sector")).select("ticker", "sector")
    vectors = build_return_vectors(prices)
    sector_vectors = vectors.rows.join(sectors, "ticker")
    tile_rows = max(vectors.block_rows(block_rows) // 2, 1)
    cells = assign_lsh_cells(
        replace(vectors, rows=sector_vectors), tile_rows, within=["sector"]
    )
    members = materialize(cells.drop("ordering").join(vectors.rows, "ticker"), "tiles")
    pair_cells = find_candidate_tile_pairs(members, min_correlation).withColumn(
        "cell", F.explode(F.array_distinct(F.array("left", "right")))
    )
    pair_members = (
        members.join(pair_cells, ["sector", "cell"])
        .filter(F.coalesce(F.array_contains("envoys", F.col("ticker")), F.lit(True)))
        .withColumns(
            {f"is_{side}": F.col("cell") == F.col(side) for side in ("left", "right")}
        )
    )
    pair_keys = ["sector", "left", "right"]
    edges = apply_per_group(
        pair_members, pair_keys, find_spanning_edges, "low string, high string"
    )
    roots = connected_components(edges).toDF("ticker", "group_ticker")
    non_root_counts = roots.groupBy("group_ticker").count()
    grouped = sector_vectors.join(roots, "ticker", "left").withColumn(
        "group_ticker", F.coalesce("group_ticker", "ticker")
    )
    return join_lookup(grouped, non_root_counts, ["group_ticker"], "left").select(
        "ticker",
        "sector",
        "group_ticker",
        (F.zeroifnull("count") + 1).alias("group_size"),
    )


def find_candidate_tile_pairs(members: DataFrame, min_correlation: float) -> DataFrame:
    """Return the ``left`` and ``right`` tile pairs in each ``sector`` that may share an edge.

    Each tile is bounded by an angular radius around its centroid. Pairs too far apart for any edge
    are pruned. If all their tickers must be pairwise connected, one representative per tile, listed
    in ``envoys``, is enough to merge them. A tile is always compared with itself in full, which
    connects its tickers to its representative.
    """

    def compute_tile_bounds(tile: pa.Table) -> pa.Table:
        matrix = as_matrix(tile["vector"])
        centroid = normalise_rows(matrix.mean(axis=0, keepdims=True))
        radius = np.arccos((matrix @ centroid.T).min(axis=0).clip(-1, 1)) + ANGLE_MARGIN
        first_row = tile.select(["sector", "cell", "ticker"]).sort_by("ticker")[:1]
        return first_row.append_column("centre", as_vectors(centroid)).append_column(
            "radius", [radius]
        )

    schema = (
        "sector string, cell bigint, ticker string, centre array<double>, radius double"
    )
    tiles = materialize(
        apply_per_group(members, ["sector", "cell"], compute_tile_bounds, schema),
        "tiles",
    )
    products = F.zip_with("a.centre", "b.centre", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    angle = F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))
    radii = (F.col("a.radius"), F.col("b.radius"))
    max_angle = math.acos(min_correlation)
    is_clique = (angle + 2 * F.greatest(*radii) <= max_angle) & (
        F.col("a.cell") != F.col("b.cell")
    )
    return (
        tiles.alias("a")
        .join(tiles.alias("b"), "sector")
        .filter(
            (F.col("a.cell") <= F.col("b.cell")) & (angle - sum(radii) <= max_angle)
        )
        .select(
            "sector",
            F.col("a.cell").alias("left"),
            F.col("b.cell").alias("right"),
            F.when(is_clique, F.array("a.ticker", "b.ticker")).alias("envoys"),
        )
    )


def market_factor(prices: DataFrame, subspace_size: int = SUBSPACE_SIZE) -> DataFrame:
    """Compute the first principal component's ticker loadings and explained variance ratio.

    The ticker-by-ticker correlation matrix is never materialized. It has the same leading
    eigenvalue as the session-by-session Gram matrix, which Spark can aggregate over tickers.
    """
    vectors = build_return_vectors(prices)
    factor, eigenvalue = (
        _compute_leading_factor(vectors, subspace_size)
        if vectors.count
        else ([0.0], 0.0)
    )
    products = F.zip_with("vector", F.lit(np.asarray(factor)), lambda x, y: x * y)
    return vectors.rows.select(
        "ticker",
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("loading"),
        F.lit(eigenvalue / max(vectors.count, 1)).alias("explained_share"),
    )


def _compute_leading_factor(
    vectors: ReturnVectors, subspace_size: int
) -> tuple[np.ndarray, float]:
    """Return the leading unit eigenvector of the Gram matrix and its eigenvalue.

    Uses subspace iteration. Each iteration runs one Spark job and collects a matrix bounded by
    the number of sessions times ``subspace_size``.
    """
    shape = vectors.width, min(subspace_size, vectors.width)
    initial_guess = np.random.default_rng(0).standard_normal(shape)
    basis = np.linalg.qr(initial_guess).Q
    for _ in range(MAX_ITERATIONS):
        gram_product, vector_sum = _multiply_gram_matrix(vectors.rows, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        factor = basis @ eigenvectors[:, -1]
        eigenvalue = float(eigenvalues[-1])
        residual = np.linalg.norm(
            gram_product @ eigenvectors[:, -1] - eigenvalue * factor
        )
        if residual <= CONVERGENCE_TOLERANCE * eigenvalue:
            return (factor if factor @ vector_sum >= 0 else -factor), eigenvalue
        basis = np.linalg.qr(gram_product).Q
    raise ArithmeticError(f"No factor stood out after {MAX_ITERATIONS} passes")


def _multiply_gram_matrix(
    vectors: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``X.T @ X @ basis`` and the sum of the rows of X, where X has one vector per row."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((basis.shape[1] + 1, basis.shape[0]))
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            sums[:-1] += (matrix @ basis).T @ matrix
            sums[-1] += matrix.sum(axis=0)
        yield pa.record_batch(
            {"row_no": np.arange(len(sums)), "vector": as_vectors(sums)}
        )

    partials = vectors.select("vector").mapInArrow(
        compute_partial_sums, "row_no long, vector array<double>"
    )
    totals = as_matrix(
        sum_vectors(partials, "row_no").toArrow().sort_by("row_no")["vector"]
    )
    return totals[:-1].T, totals[-1]
