"""Test comovement groups, the market factor and peer search against the full correlation matrix."""

from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebell.analytics import comovement, peers
from closebell.functions.matrices import as_vectors, normalise_rows
from closebell.operators.vector_index import REGIONS, build_index
from closebell.operators.vectors import ReturnVectors, assign_lsh_cells
from closebell.plain_sql import load_statement
from closebell.sources import scratch
from closebell.sources.inputs import Inputs
from tests.builders import company, make_price_series, sorted_tuples, write_tables
from tests.compare import run_sql


def compute_expected_correlations(data_dir: str) -> pd.DataFrame:
    returns = run_sql(load_statement("plausible_returns"), data_dir).to_pandas()
    sessions = run_sql("SELECT DISTINCT trade_date FROM daily_prices", data_dir)[
        0
    ].to_pylist()
    pivoted = returns.pivot(index="trade_date", columns="ticker", values="day_return")
    eligible_returns = pivoted.loc[:, (pivoted.count() >= 60) & (pivoted.nunique() > 1)]
    return eligible_returns.reindex(sessions).fillna(0).corr()


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write 300 tickers: 100 identical, 20 in a correlation chain and 180 driven by five factors."""
    rng = np.random.default_rng(5)
    factors = rng.normal(size=(5, 90))
    shocks = rng.normal(size=(32, 90))
    returns = [factors[0]] * 100
    returns += [shocks[start : start + 12].sum(axis=0) / 3 for start in range(20)]
    returns += [factors[i % 5] + 1.2 * rng.normal(size=90) for i in range(180)]
    tickers = [f"T{i:03}" for i in rng.permutation(300)]
    closes = (10_000 * np.cumprod(1 + np.array(returns) / 100, axis=1)).round(2)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        daily_prices=[
            bar
            for ticker, row in zip(tickers, closes)
            for bar in make_price_series(ticker, row)
        ],
        companies=[
            company(ticker, "Alpha" if 5 < i < 200 else "Beta")
            for i, ticker in enumerate(tickers)
        ],
    )


@pytest.mark.parametrize(
    ("data", "block_rows"), [("market", 2048), ("odd", 1), ("crowded", 50)]
)
def test_groups_match_connected_components(spark, request, data, block_rows):
    data_dir = request.getfixturevalue(data)
    inputs = Inputs(spark, data_dir)
    matrix = compute_expected_correlations(data_dir)
    companies_by_ticker = inputs.companies().toPandas().set_index("ticker")
    sectors = companies_by_ticker["sector"].reindex(matrix.index).dropna()
    tickers = sectors.index
    sector_labels = sectors.to_numpy()
    reachable = (matrix.loc[tickers, tickers].to_numpy() >= 0.8) & (
        sector_labels[:, None] == sector_labels
    )
    for _ in range(9):
        reachable = reachable.astype(float) @ reachable > 0
    expected = [
        (ticker, sectors[ticker], min(tickers[row]), sum(row))
        for ticker, row in zip(tickers, reachable)
    ]
    prices_df = inputs.daily_prices()
    companies_df = inputs.companies()
    groups_df = comovement.comovement_groups(
        prices_df, companies_df, block_rows=block_rows
    )
    assert sorted(map(tuple, groups_df.collect())) == sorted(expected)
    assert any(size > 1 for *_, size in expected)


@pytest.mark.parametrize(
    ("data", "directions"), [("market", 320), ("odd", 320), ("crowded", 16)]
)
def test_loadings_match_leading_eigenvector(spark, request, data, directions):
    data_dir = request.getfixturevalue(data)
    matrix = compute_expected_correlations(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    loadings = (
        eigenvectors[:, -1]
        * np.sign(eigenvectors[:, -1].sum())
        * np.sqrt(eigenvalues[-1])
    )
    actual = comovement.market_factor(
        Inputs(spark, data_dir).daily_prices(), directions
    ).toPandas()
    expected = dict(zip(matrix, loadings))
    assert dict(zip(actual.ticker, actual.loading)) == pytest.approx(expected, abs=1e-9)
    assert actual.explained_share.to_numpy() == pytest.approx(
        eigenvalues[-1] / len(matrix)
    )


@pytest.mark.parametrize(
    ("data", "search", "slack", "share"),
    [
        ("market", peers.PeerSearchConfig(), 1e-9, 1.0),
        ("odd", peers.PeerSearchConfig(peers=50), 1e-9, 1.0),
        ("market", peers.PeerSearchConfig(cell_rows=8, orderings=3), 0.02, 0.8),
        ("crowded", peers.PeerSearchConfig(cell_rows=25, orderings=3), 0.02, 0.8),
    ],
)
def test_peers_match_exact_top_k_within_tolerance(
    spark, request, data, search, slack, share
):
    data_dir = request.getfixturevalue(data)
    matrix = compute_expected_correlations(data_dir)
    actual = peers.similar_tickers(
        Inputs(spark, data_dir).daily_prices(), search
    ).toPandas()
    n_peers = min(search.peers, len(matrix) - 1)
    hits = []
    assert set(actual.ticker) == set(matrix)
    for ticker, peer_rows in actual.sort_values("peer_rank").groupby("ticker"):
        correlations = matrix[ticker].drop(ticker)
        assert (
            list(peer_rows.peer_rank) == list(range(1, n_peers + 1))
            and peer_rows.peer_ticker.is_unique
        )
        assert peer_rows.correlation.is_monotonic_decreasing
        assert list(peer_rows.correlation) == pytest.approx(
            list(correlations[peer_rows.peer_ticker]), abs=1e-9
        )
        hits += list(
            peer_rows.correlation >= correlations.nlargest(n_peers).min() - slack
        )
    assert np.mean(hits) >= share


def make_vector_df(spark, matrix, **columns):
    tickers = [f"T{i}" for i in range(len(matrix))]
    vectors = as_vectors(normalise_rows(np.array(matrix, float)))
    return spark.createDataFrame(
        pa.table({"ticker": tickers, "vector": vectors, **columns})
    )


@pytest.mark.parametrize(
    "search",
    [
        peers.PeerSearchConfig(cell_rows=10, orderings=2),
        peers.PeerSearchConfig(cell_rows=25, passes=0),
    ],
)
def test_search_expands_to_maintain_recall_with_small_cells(spark, search):
    n_dims = 20 if search.passes else 200
    matrix = normalise_rows(np.random.default_rng(0).normal(size=(700, n_dims)))
    vectors = ReturnVectors(make_vector_df(spark, matrix), *matrix.shape)
    top_k_threshold = np.sort(matrix @ matrix.T)[:, -6]
    actual = peers.find_nearest_peers(vectors, search).collect()
    hits = [
        row.correlation >= top_k_threshold[int(row.ticker[1:])] - 1e-9 for row in actual
    ]
    assert len(actual) == 5 * len(matrix) and all(
        row.ticker != row.peer_ticker for row in actual
    )
    assert np.mean(hits) >= 0.94


def test_full_recall_search_materializes_only_index_and_peers(spark, tmp_path):
    matrix = normalise_rows(np.random.default_rng(0).normal(size=(300, 40)))
    vectors = ReturnVectors(make_vector_df(spark, matrix), *matrix.shape)
    search = peers.PeerSearchConfig(cell_rows=10, orderings=5, recall=1.0)
    with mock.patch.object(scratch, "_scratch_root", return_value=str(tmp_path)):
        actual = peers.find_nearest_peers(vectors, search).collect()
    expected_peers = np.argsort(matrix @ matrix.T)[:, -6:-1]
    assert sorted((row.ticker, row.peer_ticker) for row in actual) == sorted(
        (f"T{i}", f"T{peer}")
        for i, peer_indices in enumerate(expected_peers)
        for peer in peer_indices
    )
    n_rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert n_rows_written <= (1 + 2 * search.peers) * len(matrix)


def test_index_balances_skew_and_routes_each_query_once_per_region(spark):
    matrix = np.random.default_rng(0).normal(size=(2000, 20))
    matrix[:700] = matrix[0]
    members_df, cells = build_index(
        ReturnVectors(make_vector_df(spark, matrix), 2000, 20), 20, 2
    )
    assignments = members_df.toPandas()
    assert (
        len(assignments) == assignments.ticker.nunique() == 2000
        and len(cells) > 4 * REGIONS
    )
    assert np.bincount(cells.region_of[assignments.cell]).max() < 1.5 * 2000 / REGIONS
    assert (
        peers._assign_queries_to_regions(members_df, cells, len(cells), 100).count()
        == 2000 * REGIONS
    )


@pytest.mark.parametrize("count", [1, 2, 90])
def test_identical_vectors_get_full_peer_lists(spark, count):
    vectors = ReturnVectors(make_vector_df(spark, [[1, 2, 3]] * count), count, 3)
    actual = peers.find_nearest_peers(
        vectors, peers.PeerSearchConfig(cell_rows=6, orderings=1)
    ).collect()
    pairs = {
        (row.ticker, row.peer_ticker) for row in actual if row.ticker != row.peer_ticker
    }
    assert len(actual) == len(pairs) == count * min(5, count - 1)


@pytest.mark.parametrize("count", [500, 2000])
def test_lsh_cell_size_is_independent_of_ticker_count_and_skew(spark, count):
    matrix = np.random.default_rng(0).normal(size=(count, 20))
    matrix[: count // 3] = matrix[0]
    cells_df = assign_lsh_cells(
        ReturnVectors(make_vector_df(spark, matrix), count, 20), 50, orderings=3
    )
    sizes = [
        row["count"] for row in cells_df.groupBy("ordering", "cell").count().collect()
    ]
    assert sizes == [50] * (3 * count // 50)


def test_tile_pairs_prune_distant_tiles_and_use_representatives_for_close_tiles(spark):
    matrix = [[1, 0], [1, 0.1], [1, 0.1], [1, 0.2], [-1, 1], [-1, -1]]
    members_df = make_vector_df(
        spark, matrix, sector=["Alpha"] * 6, cell=[0, 0, 1, 1, 2, 2]
    )
    assert sorted_tuples(
        comovement.find_candidate_tile_pairs(members_df, 0.8), "left", "right", "envoys"
    ) == [
        (0, 0, None),
        (0, 1, ["T0", "T2"]),
        (1, 1, None),
        (2, 2, None),
    ]
