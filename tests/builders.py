"""Test data builders and shared test helpers."""

import datetime as dt
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from closebell import schemas
from closebell.schemas import PRICES_CENTS

HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,ticker"
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}
_ids = count(1)


def arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    return pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})


PANEL_FIELDS = [*schemas.BAR_VALUES, "adj_close_cents"]
PANEL_BAR = pa.struct(
    arrow_schema({name: schemas.PRICE_FEED[name] for name in PANEL_FIELDS})
)
PANEL_COLUMNS = ("zrkv_xq", "twin_xq", "stray_xq")
TABLES = {
    "companies": arrow_schema(schemas.COMPANIES),
    "company_notices": arrow_schema(schemas.COMPANY_NOTICES),
    "daily_prices": arrow_schema(schemas.RAW_PRICES.columns),
    "price_feed": arrow_schema(schemas.PRICE_FEED),
    "price_panels": pa.schema(
        {
            "download_id": pa.int64(),
            **dict.fromkeys(["fetched_at", "bar_time"], pa.timestamp("us")),
            **dict.fromkeys(PANEL_COLUMNS, PANEL_BAR),
        }
    ),
    "snapshot_files": arrow_schema(schemas.SNAPSHOT_FILES),
    "snapshot_lines": arrow_schema(schemas.SNAPSHOT_LINES),
}


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, TABLES[table_name]),
        from_arrow_schema(TABLES[table_name], prefer_timestamp_ntz=True),
    )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Friday 2024-03-01."""
    return dt.date(2024, 2, 29) + dt.timedelta(days=day_number)


def timestamp_at(date: dt.date, hours: float = 0) -> dt.datetime:
    return dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=hours)


def company(ticker: str, sector: str | None = "Alpha", **others: object) -> dict:
    return {
        "ticker": ticker,
        "company_name": f"{ticker} Ltd",
        "sector": sector,
        **others,
    }


def make_price(
    ticker: str, date: dt.date, close: object, volume: int = 100, **others: object
) -> dict:
    """Build a daily price row with all OHLC prices set to ``close``."""
    prices = dict.fromkeys(PRICES_CENTS, Decimal(str(close)))
    key = {"id": next(_ids), "ticker": ticker, "trade_date": date}
    return {
        **key,
        **prices,
        "volume": volume,
        "ingested_at": timestamp_at(date, 18),
        **others,
    }


def make_price_series(
    ticker: str, closes: Iterable[object], first_day: int = 1
) -> list[dict]:
    """Build daily price rows for consecutive days."""
    return [
        make_price(ticker, day(day_number), close)
        for day_number, close in enumerate(closes, first_day)
    ]


def make_delivery(
    ticker: str,
    date: dt.date,
    close: float | None,
    volume: int | None = 100,
    **others: object,
) -> dict:
    """Build a price feed row for a closing bar fetched at 18:00 on its trade date."""
    key = {"delivery_id": next(_ids), "ticker": ticker, "bar_time": timestamp_at(date)}
    values = {
        **dict.fromkeys(PRICES_CENTS, close),
        "dividends": 0.0,
        "stock_splits": 0.0,
    }
    return {
        **key,
        **values,
        "volume": volume,
        "fetched_at": timestamp_at(date, 18),
        **others,
    }


def make_snapshot_line(
    ticker: str, date: object, close: object, volume: object = 100
) -> str:
    """Build a snapshot CSV line matching ``HEADER``."""
    return f"{date},{close},{close},{close},{close},{volume},0,0,{ticker}"


def write_snapshot(
    path: Path, lines: Iterable[str], mtime_minutes: int, header: str = HEADER
) -> None:
    """Write a CSV file and set its modification time to ``mtime_minutes`` after a fixed timestamp."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8")
    os.utime(path, (1_700_000_000 + 60 * mtime_minutes,) * 2)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_call(owner: object, method: str, call_no: int) -> Iterator[None]:
    """Simulate a node failure just before call ``call_no`` of ``method``; the block must raise."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call_no:
            raise OSError("machine lost")
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="machine lost"
    ):
        yield
