"""Edge case tests for audits, listing history and analytics, with hand-computed expected values."""

from decimal import Decimal

import pytest

from closebell.analytics import market, risk
from closebell.analytics import series as views
from closebell.listings import history
from closebell.quality import prices as audits
from tests.builders import (
    timestamp_at,
    company,
    day,
    make_df,
    make_price,
    make_price_series,
    sorted_tuples,
)


@pytest.fixture
def stored(spark):
    return lambda rows: make_df(spark, "daily_prices", rows)


def test_trading_gaps_count_sessions_and_flag_trailing_gap_as_open(stored):
    complete_rows = [make_price("AAA", day(day_no), 1) for day_no in (1, 4, 5, 8, 11)]
    sparse_rows = [make_price("BBB", day(day_no), 1) for day_no in (1, 8)]
    assert sorted_tuples(
        audits.find_trading_gaps(
            stored(complete_rows + sparse_rows + [make_price("NEW", day(11), 1)])
        )
    ) == [
        ("BBB", day(11), day(11), 1, True),
        ("BBB", day(4), day(5), 2, False),
    ]


def test_closes_are_forward_filled_but_not_backfilled(stored):
    prices_df = stored(make_price_series("AAA", [0, 7, -1, 0, 9]))
    assert sorted_tuples(
        views.filled_closes(prices_df), "trade_date", "close_cents", "age_sessions"
    ) == [
        (day(2), 7, 0),
        (day(3), 7, 1),
        (day(4), 7, 2),
        (day(5), 9, 0),
    ]


def test_stale_price_run_requires_at_least_five_rows(stored):
    runs_df = audits.find_stale_price_runs(
        stored(make_price_series("AAA", [3] * 4 + [0] * 5 + [3] * 6))
    )
    assert sorted_tuples(runs_df, "close_cents", "row_count", "is_current") == [
        (0, 5, False),
        (3, 6, True),
    ]


def test_unit_error_requires_at_least_50x_deviation_from_median(stored):
    closes = [5000, 100, 5000, 5000, "100.01", 5000, 5000, 250_000, 5000]
    unit_errors_df = audits.find_unit_errors(stored(make_price_series("AAA", closes)))
    assert sorted_tuples(unit_errors_df, "slip", "repaired_cents") == [
        ("too_large", 2500),
        ("too_small", 10_000),
    ]


def test_ingestion_lag_quantiles_are_not_interpolated(stored):
    ingestion_times = [
        None,
        *(timestamp_at(day(5 + lag), 23) for lag in (-1, 0, 2, 30)),
    ]
    rows = [
        make_price(f"T{i}", day(5), 1, ingested_at=timestamp)
        for i, timestamp in enumerate(ingestion_times)
    ]
    assert sorted_tuples(audits.compute_ingestion_lag(stored(rows))) == [
        (day(5), 5, 1, 2, 2, 0, 30, 30)
    ]


def test_closes_are_back_adjusted_for_splits_and_dividends(stored):
    rows = make_price_series("AAA", [1000, 900, 450, 450])
    rows[1]["dividends"], rows[2]["stock_splits"] = Decimal(100), Decimal(2)
    rows[3]["dividends"] = Decimal(450)
    adjusted = views.adjusted_closes(stored(rows)).collect()
    assert [row.adjusted_close_rands for row in adjusted] == pytest.approx([4.5] * 4)


def test_max_drawdown_ties_use_earliest_trough_and_latest_prior_peak(stored):
    rows = make_price_series("AAA", [30, 30, 10, 10, 30, 90, 30]) + make_price_series(
        "UP", [1, 1, 2]
    )
    drawdown_row, no_drawdown_row = sorted(risk.max_drawdown(stored(rows)).collect())
    assert drawdown_row == ("AAA", pytest.approx(200 / 3), day(2), day(3), day(5))
    assert no_drawdown_row == ("UP", 0, None, None, None)


def test_rollup_distinguishes_null_sector_from_grand_total(spark, stored):
    prices_df = stored(
        [make_price("AAA", day(1), 150, 2), make_price("STRAY", day(1), 1, -5)]
    )
    rollup_df = market.turnover_rollup(
        prices_df, make_df(spark, "companies", [company("AAA")])
    )
    totals_df = rollup_df.filter("month_start IS NULL")
    assert sorted_tuples(totals_df, "level_name", "sector", "turnover_rands") == [
        ("all", None, Decimal("2.95")),
        ("sector", "Alpha", 3),
        ("sector", None, Decimal("-0.05")),
    ]


def test_company_history_skips_noop_notices_and_excludes_delisted_periods(
    spark, stored
):
    changes = [
        (2, "set", "Alpha"),
        (3, "drop", None),
        (3, "set", "Beta"),
        (4, "drop", None),
    ]
    notices = [
        company(
            "AAA",
            sector,
            notice_id=notice_id,
            notice_kind=kind,
            effective_date=day(day_no),
        )
        for notice_id, (day_no, kind, sector) in enumerate(
            [*changes, (5, "set", "Beta")]
        )
    ]
    listing_dfs = make_df(spark, "companies", [company("AAA")]), make_df(
        spark, "company_notices", notices
    )
    history_df = history.company_history(*listing_dfs)
    assert sorted_tuples(
        history_df, "version_no", "sector", "valid_from", "valid_to"
    ) == [
        (1, "Alpha", None, day(3)),
        (2, "Beta", day(3), day(4)),
        (3, "Beta", day(5), None),
    ]
    volumes_df = history.sector_volume_as_listed(
        stored(make_price_series("AAA", [1] * 4, first_day=2)), *listing_dfs
    )
    assert sorted_tuples(volumes_df, "trade_date", "sector", "moved_count") == [
        (day(2), "Alpha", 0),
        (day(3), "Beta", 1),
        (day(5), "Beta", 1),
    ]
