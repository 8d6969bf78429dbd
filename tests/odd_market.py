"""Generate a small edge-case market dataset. All data, including corrupted text, is synthetic."""

import datetime as dt
import math
import random
from decimal import Decimal

from closebell.schemas import PRICES_CENTS, SNAPSHOT_FILES
from tests.builders import (
    HEADER,
    PANEL_COLUMNS,
    PANEL_FIELDS,
    timestamp_at,
    company,
    make_delivery,
    make_price,
)

COMPANIES = [
    company("ZRKV.XQ"),
    company("TWIN.XQ"),
    company("TWIN.XQ ", company_name=' "Padded", Twin '),
    company("twin.xq", "alpha", company_name="Two\nlines\\"),
    company("FLAT.XQ", "Alpha ", company_name=""),
    company("WILD.XQ", "Bêta, γ"),
    company("PENNY.XQ", "Bêta, γ"),
    company("\U0001d538" * 20, "Bêta, γ", company_name="\U0001d539" * 100),
    company("Ａ.XQ", ""),
    company("RARE.XQ", ""),
    company("NEW.XQ", "Newcomers"),
    company("A-TICKER-OF-21-LETTER"),
    company("WORDY.XQ", company_name="n" * 101),
    company("VAGUE.XQ", "s" * 51),
    company("NONAME.XQ", company_name=None),
    company("NOSECTOR.XQ", None),
    company("DEAD.XQ"),
    company("ABSENT.XQ", company_name=None),
]
TICKERS_WITHOUT_PRICES = ("DEAD.XQ", "ABSENT.XQ", "NEW.XQ")
TICKERS = [
    row["ticker"] for row in COMPANIES if row["ticker"] not in TICKERS_WITHOUT_PRICES
] + ["STRAY.XQ"]

LAST_DAY = dt.date(2025, 3, 14)
DAYS = [LAST_DAY - dt.timedelta(days=offset) for offset in range(190, -1, -1)]
SESSIONS = [date for date in DAYS if date.weekday() < 5]

EDGE_CASE_CLOSES = [
    "0",
    "-250.50",
    "0.01",
    "100",
    "10099.99",
    "10100",
    "9999999999.99",
    "-9999999999.99",
]
TYPICAL_DOUBLES = [500.0, 500.004, 512.5]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -3.5,
    100.005,
    1e-7,
    12345678.125,
]
HUGE_DOUBLES = [9999999999.994, 9999999999.996, 1e12, 999999999999999.9, 1e15, 1e300]
EDGE_CASE_CELLS = [
    "",
    " 12",
    "1e3",
    "+5",
    "5.",
    ".5",
    "NaN",
    "١٢",
    "-0",
    "0.005",
    "-7.125",
    '"12"',
]
HUGE_CELLS = [
    "9999999999.995",
    "999999.99995",
    "999999999999999.995",
    "1" * 16,
    "1." + "4" * 50,
]
EDGE_CASE_DATES = [
    "",
    "2025-02-30",
    "2025-3-3",
    "0000-01-01",
    "2025-03-03 ",
    "03/03/2025",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    files, lines = _generate_snapshots(rng)
    return {
        "companies": COMPANIES,
        "company_notices": _generate_notices(rng),
        "daily_prices": _generate_prices(rng),
        "price_feed": _generate_feed(rng),
        "price_panels": _generate_panels(rng),
        "snapshot_files": files,
        "snapshot_lines": lines,
    }


def _maybe_inject_edge_case(
    rng: random.Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_prices(rng: random.Random) -> list[dict]:
    rows, trade_dates = [], SESSIONS[:-6]
    for date in trade_dates:
        shared_close = rng.randrange(9000, 11000, 50)
        closes = {
            **dict.fromkeys(["TWIN.XQ", "TWIN.XQ ", "twin.xq"], shared_close),
            "FLAT.XQ": 500,
            "PENNY.XQ": rng.choice(["0.03", "0.04", "0.04", "0.04", "0.05"]),
            "WILD.XQ": rng.choice(EDGE_CASE_CLOSES),
        }
        for ticker in TICKERS:
            if rng.random() < {"RARE.XQ": 0.93, "STRAY.XQ": 0.2}.get(ticker, 0.02):
                continue
            default_close = _maybe_inject_edge_case(
                rng, 0.03, [50, 500000], rng.randrange(480000, 520000) / 100
            )
            row = make_price(
                ticker,
                date,
                closes.get(ticker, default_close),
                _maybe_inject_edge_case(
                    rng, 0.1, [0, -400, 10**16, 5000], rng.choice([100, 200, 300])
                ),
                dividends=_maybe_inject_edge_case(
                    rng, 0.1, [None, Decimal("0.04"), Decimal(-1)], Decimal(0)
                ),
                stock_splits=_maybe_inject_edge_case(
                    rng, 0.03, [None, Decimal(2), Decimal("0.1")], None
                ),
                ingested_at=_maybe_inject_edge_case(
                    rng,
                    0.1,
                    [None, timestamp_at(date, -1), timestamp_at(dt.date(2025, 2, 15))],
                    timestamp_at(date, 18),
                ),
            )
            row[rng.choice(PRICES_CENTS[:3])] *= _maybe_inject_edge_case(
                rng, 0.1, [0, -1], 1
            )
            rows.append(row)
    # Add a new listing on the last trade date, and a later date with only an unlisted ticker.
    rows += [
        make_price("NEW.XQ", trade_dates[-1], 700),
        make_price("STRAY.XQ", SESSIONS[-6], 700),
    ]
    rng.shuffle(rows)
    return rows


def _generate_bar(rng: random.Random) -> dict:
    values = {
        name: _maybe_inject_edge_case(
            rng, 0.06, EDGE_CASE_DOUBLES + HUGE_DOUBLES, rng.choice(TYPICAL_DOUBLES)
        )
        for name in PANEL_FIELDS
    }
    return {
        **values,
        "volume": _maybe_inject_edge_case(
            rng, 0.2, [None, 0, -5, 600, 9000, 10**16], 200
        ),
    }


def _generate_feed(rng: random.Random) -> list[dict]:
    # Fetch timestamps are whole days apart, producing ties and gaps of exactly 96 hours.
    # 02:30 does not exist in the test time zone on the day daylight saving time starts.
    rows = []
    for date in [*DAYS[96:102], *DAYS[-50:]]:
        rows.append(make_delivery("DEAD.XQ", date, math.nan))
        for ticker in TICKERS:
            n_versions = rng.choice(
                [0, 0, 0, 1] if ticker == "RARE.XQ" else [0, 1, 1, 2, 4]
            )
            for _ in range(
                300 if (ticker, date) == ("ZRKV.XQ", DAYS[-12]) else n_versions
            ):
                fetched_at = timestamp_at(
                    date, 2.5 + 24 * rng.choice([-1, 0, 1, 1, 1, 9])
                )
                bar_time = timestamp_at(date, rng.choice([0, 0, 0, 23.999]))
                row = make_delivery(
                    ticker, date, None, bar_time=bar_time, fetched_at=fetched_at
                )
                rows.append({**row, **_generate_bar(rng)})
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _generate_panels(rng: random.Random) -> list[dict]:
    rows = [
        {
            "download_id": download_id,
            "fetched_at": timestamp_at(LAST_DAY, download_id),
            "bar_time": timestamp_at(date, 11 if date == LAST_DAY else 0),
            **{
                name: _maybe_inject_edge_case(rng, 0.2, [None], _generate_bar(rng))
                for name in PANEL_COLUMNS
            },
            **(
                {"twin_xq": {"close_cents": math.nan, "volume": 1}}
                if download_id == 2
                else {}
            ),
        }
        for download_id in (1, 2)
        for date in SESSIONS[-40:]
    ]
    return rows + rows[-1:]


def _generate_snapshots(rng: random.Random) -> tuple[list[dict], list[dict]]:
    file_specs = [
        ("prices_.csv", 1, "Close,Date,Close,ticker,Open,High,Low,Volume,Notes", 150),
        ("by hand.csv", 2, "ticker,Date,Volume,Close,Low,High,Open", 60),
        ("prices_headless.csv", 2, None, 3),
        ("prices_no_volume.csv", 3, "Date,Open,High,Low,Close, Volume,ticker", 5),
        ("prices_bare.csv", 3, HEADER, 0),
        ("prices_2025-03-09.csv", 5, HEADER, 300),
        (
            "prices_2025-03-14.csv",
            5,
            "Date,Close,Dividends,High,Low,Open,Volume,ticker",
            700,
        ),
        ("prices_shouted.CSV", 6, HEADER, 5),
        ("prices_2025-03-15.csv.tmp", 7, HEADER, 5),
    ]
    files, lines = [], []
    for file_id, (name, hour, header, n_lines) in enumerate(file_specs):
        modified_at = timestamp_at(LAST_DAY, hour)
        files.append(dict(zip(SNAPSHOT_FILES, [file_id, name, modified_at, header])))
        error_rate = 0 if name == "by hand.csv" else 0.03
        for _ in range(n_lines):
            columns = (header or HEADER).split(",")
            text = ",".join(
                _generate_cell(rng, column, error_rate) for column in columns
            )
            malformed_lines = [
                "",
                " ",
                text[:9],
                text + text,
                header or "",
                "junk; " * 500,
                text + "\n",
            ]
            lines.append(
                dict(
                    file_id=file_id,
                    line_text=_maybe_inject_edge_case(
                        rng, error_rate, malformed_lines, text
                    ),
                )
            )
    line_ids = rng.sample(range(-(10**12), 10**12), len(lines))
    return files, [
        {**line, "line_id": line_id} for line, line_id in zip(lines, line_ids)
    ]


def _generate_cell(rng: random.Random, column: str, error_rate: float) -> str:
    if column == "ticker":
        default = rng.choice(TICKERS if error_rate else TICKERS[:4])
        return _maybe_inject_edge_case(
            rng,
            error_rate,
            [""],
            _maybe_inject_edge_case(rng, 0.35, ["ZRKV.XQ"], default),
        )
    if column == "Date":
        return _maybe_inject_edge_case(
            rng, error_rate, EDGE_CASE_DATES, str(rng.choice(SESSIONS[-25:]))
        )
    default = rng.choice(["500", "500.0", "500.5"])
    return _maybe_inject_edge_case(
        rng, error_rate, EDGE_CASE_CELLS + HUGE_CELLS, default
    )


def _generate_notices(rng: random.Random) -> list[dict]:
    tickers = [*TICKERS[:8], "OUTSIDER.XQ", None]
    notices = [
        {
            **company(
                rng.choice(tickers), rng.choice(["Alpha", "Alpha", "Gamma", None])
            ),
            "notice_kind": rng.choice(
                ["set", "set", "set", "drop", "drop", "SET", None]
            ),
            "successor_ticker": rng.choice(tickers),
            "effective_date": rng.choice([None, *DAYS[::30]]),
        }
        for _ in range(120)
    ]
    successor_edges = [(f"OLD{step}", f"OLD{step + 1}") for step in range(5)] + [
        ("OLD5", None)
    ]
    successor_edges += [
        ("SELF", "SELF"),
        ("RING1", "RING2"),
        ("RING2", "RING1"),
        ("TAIL", "RING1"),
    ]
    notices += [
        dict(
            ticker=old,
            notice_kind="drop",
            successor_ticker=new,
            effective_date=LAST_DAY,
        )
        for old, new in successor_edges
    ]
    rows = [
        {
            **notice,
            "notice_id": notice_id,
            "received_at": timestamp_at(rng.choice(DAYS)),
        }
        for notice_id, notice in enumerate(notices)
    ]
    return rows + rng.choices(rows, k=15)
