"""Approximate results stay within their error bounds, and EMAs are unaffected by batching."""

import datetime as dt
import math

import pytest

from closebell.analytics import market as studies
from closebell.catalog import QUERIES
from closebell.plain_sql import load_statement
from tests.builders import settings
from tests.compare import assert_matches_sql, run_sql


@pytest.mark.parametrize("data", ["market", "odd"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = run_sql(
        f"""SELECT sector, date_trunc('month', trade_date)::DATE AS month_start,
                   list(daily_return_pct::DOUBLE ORDER BY daily_return_pct) AS ordered
            FROM ({load_statement("company_daily")}) WHERE daily_return_pct IS NOT NULL GROUP BY ALL""",
        data_dir,
    ).to_pylist()
    expected = {
        (group["sector"], group["month_start"]): group["ordered"] for group in groups
    }
    actual = QUERIES["approx_return_quantiles"](spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        sorted_returns = expected[row.sector, row.month_start]
        assert row.return_count == len(sorted_returns)
        for name, quantile in studies.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_returns)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(sorted_returns)) + 1,
                len(sorted_returns),
            )
            assert (
                sorted_returns[min_rank - 1]
                <= row[name]
                <= sorted_returns[max_rank - 1]
            )


@pytest.mark.parametrize("data", ["market", "odd"])
def test_approx_active_tickers_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = "SELECT trade_date, list(ticker) FILTER (volume > 0) FROM daily_prices GROUP BY ALL"
    sql_result = run_sql(query, data_dir)
    tickers_by_date = dict(
        zip(
            sql_result[0].to_pylist(),
            (set(tickers or []) for tickers in sql_result[1].to_pylist()),
        )
    )
    actual = QUERIES["approx_active_tickers"](spark, data_dir).collect()
    assert {row.trade_date: row.active_today for row in actual} == {
        date: len(tickers) for date, tickers in tickers_by_date.items()
    }
    for row in actual:
        for window_days in studies.ACTIVITY_WINDOW_DAYS:
            dates = (
                row.trade_date - dt.timedelta(days=offset)
                for offset in range(window_days + 1)
            )
            exact_count = len(
                set().union(*(tickers_by_date.get(date, ()) for date in dates))
            )
            assert row[f"active_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_approx_active_tickers_handles_zero_and_high_cardinality(spark):
    prices = spark.range(300_000).selectExpr(
        "string(id % 150000) AS ticker",
        "date_add(DATE '2024-03-01', int(id DIV 100000)) AS trade_date",
        "id DIV 100000 AS volume",
    )
    actual = studies.approx_active_tickers(prices).orderBy("trade_date").collect()
    assert [row.active_7d for row in actual] == pytest.approx(
        [0, 100_000, 150_000], rel=0.05
    )


def test_exponential_averages_keep_state_across_arrow_batches(spark, odd):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_matches_sql(
            QUERIES["exponential_averages"](spark, odd), "exponential_averages", odd
        )
