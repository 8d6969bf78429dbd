"""Compute exact indicators for selected dates without scanning or sorting the full history."""

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import date_literal
from closebell.operators.cleaning import filter_mapped_companies
from closebell.operators.constraints import filter_within_limits
from closebell.operators.indicators import (
    MOVING_AVERAGE_ROWS,
    LOOKBACK_ROWS,
    build_company_rows,
)
from closebell.operators.selection import (
    latest_trade_date,
    rolling_sum_by_rows,
    ticker_window,
)
from closebell.schemas import COMPANY_DAILY
from closebell.sources.scratch import staged

# Calendar days needed to cover one row and LOOKBACK_ROWS rows of a regularly traded ticker.
TYPICAL_GAP_DAYS = 10
TYPICAL_LOOKBACK_DAYS = 60
# A close up to this multiple of the previous one gives a return within the company table's limits.
SAFE_MULTIPLE = 98
# Maximum number of tickers in a pushed-down IN filter; larger sets use a semi join.
MAX_NAMED_TICKERS = 200


def recent_company_rows(
    prices: DataFrame, companies: DataFrame, days: int, with_averages: bool = False
) -> tuple[DataFrame, dt.date | None]:
    """Return the company table's rows for the ``days`` days up to its latest date, and that date.

    Starts from the latest raw date and falls back to an earlier one only if no row on that date
    is valid for the company table.
    """
    valid_companies = filter_within_limits(
        filter_mapped_companies(companies), COMPANY_DAILY
    )
    latest = latest_trade_date(prices).first()[0]
    while True:
        rows, is_known_nonempty = _company_rows_up_to(
            prices, valid_companies, latest, days, with_averages
        )
        day = F.col("trade_date")
        last_day = date_literal(latest)
        if (
            latest is None
            or is_known_nonempty
            or not rows.filter(day == last_day).isEmpty()
        ):
            return rows, latest
        earlier = prices.filter(day < last_day).join(
            valid_companies, "ticker", "left_semi"
        )
        latest = latest_trade_date(earlier).first()[0]


def latest_company_date(prices: DataFrame, companies: DataFrame) -> dt.date | None:
    """Return the latest date that the company table would contain."""
    return recent_company_rows(prices, companies, 0)[1]


def _company_rows_up_to(
    prices: DataFrame,
    valid_companies: DataFrame,
    latest: dt.date | None,
    days: int,
    with_averages: bool,
) -> tuple[DataFrame, bool]:
    """Return company rows for the date range, and whether ``latest`` is guaranteed to have one.

    Reads only the date range and a lookback period. Older rows are fetched only for tickers with
    too few lookback rows, such as new listings and those resuming after a long trading halt.
    """
    lookback_rows, lookback_days = (
        (LOOKBACK_ROWS, TYPICAL_LOOKBACK_DAYS)
        if with_averages
        else (1, TYPICAL_GAP_DAYS)
    )
    day = F.col("trade_date")
    last_day = date_literal(latest)
    abs_close = F.abs("close_cents")
    first_day = F.date_sub(last_day, days)
    since = F.date_sub(last_day, days + lookback_days)
    recent = prices.filter(day.between(since, last_day))
    is_sparse = (F.max(day) >= first_day) & (
        F.count_if(day < first_day) < lookback_rows
    )
    is_safe = F.max(F.when(day == last_day, abs_close)) <= SAFE_MULTIPLE * F.min(
        F.when(day < last_day, abs_close)
    )
    ticker_flags = (
        recent.groupBy("ticker")
        .agg(is_sparse.alias("is_sparse"), is_safe.alias("is_safe"))
        .join(valid_companies, "ticker", "left_semi")
    )
    top_flags = ticker_flags.orderBy(F.desc("is_sparse"), F.desc("is_safe")).take(
        MAX_NAMED_TICKERS + 1
    )
    if sparse_tickers := [row.ticker for row in top_flags if row.is_sparse]:
        older = _filter_by_tickers(
            prices.filter(day < since), ticker_flags.filter("is_sparse"), sparse_tickers
        )
        recent = recent.unionByName(older)
    rows = build_company_rows(recent, valid_companies).filter(day >= first_day)
    return rows if with_averages else rows.drop(*MOVING_AVERAGE_ROWS), any(
        row.is_safe for row in top_flags
    )


def _filter_by_tickers(
    rows: DataFrame, tickers: DataFrame, collected_tickers: Sequence[str]
) -> DataFrame:
    if len(collected_tickers) <= MAX_NAMED_TICKERS:
        return rows.filter(F.col("ticker").isin(collected_tickers))
    return rows.join(tickers, "ticker", "left_semi")


@dataclass(frozen=True)
class Restatement:
    """The inputs needed to recompute indicators after new bars arrive.

    Attributes:
        arrived: Each affected ticker with its ``arrival_dates``.
        nearby: Those tickers' rows from their first arrival to their last, plus at least
            ``LOOKBACK_ROWS`` rows on either side where available.
    """

    arrived: DataFrame
    nearby: DataFrame

    def needed(self, bars: DataFrame) -> DataFrame:
        """Filter ``bars`` (nearby rows including arrivals) to affected rows and their lookback.

        Each arrival and the ``LOOKBACK_ROWS`` rows after it are flagged with ``is_restated``.
        """
        is_arrival = F.array_contains("arrival_dates", F.col("trade_date")).cast("int")
        flags = {
            name: rolling_sum_by_rows(
                is_arrival, ticker_window(), -LOOKBACK_ROWS, lookahead_rows
            )
            > 0
            for name, lookahead_rows in [
                ("is_restated", 0),
                ("is_needed", LOOKBACK_ROWS),
            ]
        }
        flagged = bars.join(self.arrived, "ticker").withColumns(flags)
        return flagged.filter("is_needed").drop("arrival_dates", "is_needed")


@contextmanager
def history_to_restate(
    history: DataFrame, arrivals: DataFrame
) -> Iterator[Restatement]:
    """Find the part of ``history`` that is needed to restate indicators after ``arrivals``.

    Date bounds are per ticker, so a late-arriving bar doesn't widen other tickers' ranges. If a
    ticker has too few rows in the typical lookback or lookahead period, that side is unbounded.
    """
    day = F.col("trade_date")
    first = F.col("first_arrival")
    last = F.col("last_arrival")
    since = F.date_sub(first, TYPICAL_LOOKBACK_DAYS)
    until = F.date_add(last, TYPICAL_LOOKBACK_DAYS)
    arrivals_by_ticker = arrivals.groupBy("ticker").agg(
        F.min(day).alias("first_arrival"),
        F.max(day).alias("last_arrival"),
        F.collect_set(day).alias("arrival_dates"),
    )
    with staged(arrivals_by_ticker, F.min(first).cast("string")) as (
        staged_arrivals,
        (earliest,),
    ):
        arrival_ranges = staged_arrivals.drop("arrival_dates")
        is_recent = day >= F.date_sub(
            F.lit(earliest).cast("date"), TYPICAL_LOOKBACK_DAYS
        )
        context_counts = (
            history.filter(is_recent)
            .join(arrival_ranges, "ticker")
            .filter(day.between(since, until))
            .groupBy("ticker")
            .agg(
                F.count_if(day < first).alias("before"),
                F.count_if(day > last).alias("after"),
            )
        )
        date_bounds = arrival_ranges.join(context_counts, "ticker", "left").select(
            "ticker",
            F.when(F.col("before") >= LOOKBACK_ROWS, since).alias("since"),
            F.when(F.col("after") >= LOOKBACK_ROWS, until).alias("until"),
        )
        with staged(date_bounds) as (staged_bounds, _):
            sparse = staged_bounds.filter(F.isnull("since"))
            sparse_tickers = [
                row.ticker
                for row in sparse.select("ticker").take(MAX_NAMED_TICKERS + 1)
            ]
            older = _filter_by_tickers(
                history.filter(~is_recent), sparse, sparse_tickers
            )
            in_bounds = day.between(F.coalesce("since", day), F.coalesce("until", day))
            recent = (
                history.filter(is_recent)
                .join(staged_bounds, "ticker")
                .filter(in_bounds)
            )
            context_rows = recent.drop("since", "until").unionByName(older)
            yield Restatement(
                staged_arrivals.select("ticker", "arrival_dates"), context_rows
            )
