"""Tests for the indicators and the five reports, using cases small enough to verify by hand."""

import pytest

from closebell.operators import recent
from closebell.operators.indicators import build_company_rows
from closebell.operators.recent import latest_company_date
from closebell.plans.aggregate import rebuild_sector_daily
from closebell.plans.rebuild import rebuild_company_daily
from closebell.reports import daily
from closebell.schemas import SECTOR_DAILY
from closebell.sources.tables import Warehouse
from tests.builders import (
    company,
    day,
    make_df,
    make_price,
    make_price_series,
    sorted_tuples,
)

SESSIONS = (1, 4, 5, 6, 7, 8, 11, 12)


def format_rows(df, *columns):
    """Return each row as a space-separated string, preserving row order."""
    return [" ".join(map(str, row)) for row in df.select(*columns or "*").collect()]


def make_company_prices_df(spark, prices, sectors=None):
    tickers = {row["ticker"] for row in prices}
    companies = [
        company(ticker, (sectors or {}).get(ticker, "Alpha")) for ticker in tickers
    ]
    return build_company_rows(
        make_df(spark, "daily_prices", prices), make_df(spark, "companies", companies)
    )


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory) -> Warehouse:
    """Build a sample warehouse with the company and sector daily tables.

    AAA trades in every session, BBB misses one, CCC first trades on the last day, and ZZZ is
    missing from the companies table.
    """
    aaa_closes = zip(SESSIONS, (10000, 10101, 10200, 9900, 10000, 10300, 10400, 10920))
    bbb_closes = zip(SESSIONS, (5000, 5100, None, 5202, 5202, 5100, 5000, 4900))
    prices = [
        *(
            make_price("AAA", day(day_num), close, 900 if day_num == 12 else 100)
            for day_num, close in aaa_closes
        ),
        *(
            make_price("BBB", day(day_num), close, 200)
            for day_num, close in bbb_closes
            if close
        ),
        make_price("CCC", day(12), 2000, 50),
        make_price("ZZZ", day(12), 700, 10),
    ]
    companies = [company("AAA"), company("BBB"), company("CCC", "Beta"), company("DDD")]
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("worked"), period="day")
    rebuild_company_daily(
        make_df(spark, "daily_prices", prices),
        make_df(spark, "companies", companies),
        warehouse,
    )
    rebuild_sector_daily(warehouse)
    return warehouse


def test_sector_daily_aggregates(worked):
    alpha_df = (
        worked.table(SECTOR_DAILY)
        .read()
        .filter("sector = 'Alpha'")
        .orderBy("trade_date")
    )
    assert format_rows(
        alpha_df, "avg_daily_return_pct", "total_volume", "company_count"
    ) == [
        "None 300 2",
        "1.5050 300 2",
        "0.9801 100 1",
        "-0.4706 300 2",
        "0.5051 300 2",
        "0.5196 300 2",
        "-0.4950 300 2",
        "1.5000 1100 2",
    ]


def test_moving_averages_use_row_based_windows(spark):
    weekly_prices = [
        make_price("AAA", day(7 * week), 100 * week) for week in range(1, 32)
    ]
    df = make_company_prices_df(spark, weekly_prices).orderBy("trade_date")
    assert format_rows(df, "ma_7_day", "ma_30_day")[-1] == "28.00 16.50"


def test_row_with_overflowing_return_is_dropped_but_included_in_windows(spark):
    df = make_company_prices_df(
        spark, make_price_series("AAA", [0, 100, 10100, 34200])
    ).orderBy("trade_date")
    assert format_rows(df, "close_rands", "daily_return_pct", "ma_7_day") == [
        "0.00 None 0.00",
        "1.00 None 0.50",
        "342.00 238.6139 111.00",
    ]


@pytest.mark.parametrize(
    ("last_close", "last_day"), [(101, 2), (10099, 2), (10100, 1), (-9900, 1)]
)
def test_latest_company_date_ignores_overflowing_and_unmapped_rows(
    spark, last_close, last_day
):
    prices = make_df(
        spark,
        "daily_prices",
        make_price_series("AAA", [100, last_close]) + make_price_series("ZZZ", [1] * 3),
    )
    assert latest_company_date(
        prices, make_df(spark, "companies", [company("AAA")])
    ) == day(last_day)


@pytest.mark.parametrize(
    ("with_averages", "most_named"), [(False, 200), (True, 200), (True, 0)]
)
def test_recent_company_rows_match_full_history_computation(
    spark, monkeypatch, with_averages, most_named
):
    monkeypatch.setattr(recent, "MAX_NAMED_TICKERS", most_named)
    rows = make_price_series("REGULAR", range(100, 300)) + make_price_series(
        "NEW", [5, 6], first_day=199
    )
    rows += [
        *make_price_series("HALTED", range(100, 140)),
        make_price("HALTED", day(198), 150),
    ]
    rows += [make_price("UNLISTED", day(230), 1), make_price("NEW", day(215), 10**6)]
    prices = make_df(spark, "daily_prices", rows)
    companies = make_df(
        spark, "companies", list(map(company, ["REGULAR", "NEW", "HALTED"]))
    )
    actual_df, latest_date = recent.recent_company_rows(
        prices, companies, 7, with_averages
    )
    expected_df = build_company_rows(prices, companies).filter(
        f"trade_date >= '{day(193)}'"
    )
    assert latest_date == day(200) and sorted_tuples(actual_df) == sorted_tuples(
        expected_df, *actual_df.columns
    )


def test_lookback_is_inclusive_and_relative_to_global_latest_date(spark):
    prices = [
        *make_price_series("AAA", [1, 1]),
        make_price("OLD", day(1), 1),
        make_price("BBB", day(92), 1),
    ]
    df = make_company_prices_df(spark, prices)
    assert format_rows(daily.company_trend(df, "AAA"), "trade_date") == [str(day(2))]
    assert daily.company_trend(df, "OLD").isEmpty()


def test_top_bottom_movers_keeps_ties_with_rank_gaps(spark):
    gains = [9, 8, 8, 6, 5, 5, 4]
    prices = [
        bar
        for i, gain in enumerate(gains)
        for bar in make_price_series(f"T{i}", [100, 100 + gain])
    ]
    movers_df = daily.top_bottom_movers(make_company_prices_df(spark, prices))
    assert format_rows(movers_df, "movement_rank") == [*"122455", *"122455"]


def test_volume_leaders_breaks_ties_by_ticker(spark):
    tickers = "KJIHGFEDCBA"
    prices = [
        make_price(ticker, day(day_num), 1, 100 * day_num)
        for ticker in tickers
        for day_num in (1, 2)
    ]
    prices += [make_price("0", day(day_num), 1, 0) for day_num in (1, 2)]
    assert format_rows(
        daily.volume_leaders(make_company_prices_df(spark, prices)), "ticker"
    ) == [*"ABCDEFGHIJ"]
