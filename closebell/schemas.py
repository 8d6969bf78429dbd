"""Schemas for the landed inputs and specs for the core warehouse tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

BAR_KEY = ["ticker", "trade_date"]
SECTOR_KEY = ["sector", "trade_date"]
PRICES_CENTS = ["open_cents", "high_cents", "low_cents", "close_cents"]
PRICES_RANDS = ["open_rands", "high_rands", "low_rands", "close_rands"]
CORPORATE_ACTIONS = ["dividends", "stock_splits"]
PRICES_AND_VOLUME = [*PRICES_CENTS, "volume"]
BAR_VALUES = [*PRICES_AND_VOLUME, *CORPORATE_ACTIONS]
INDICATORS = ["daily_return_pct", "ma_7_day", "ma_30_day"]

COMPANIES = {"ticker": "string", "company_name": "string", "sector": "string"}

COMPANY_NOTICES = {
    "notice_id": "bigint",
    "ticker": "string",
    "notice_kind": "string",
    "company_name": "string",
    "sector": "string",
    "successor_ticker": "string",
    "effective_date": "date",
    "received_at": "timestamp_ntz",
}

PRICE_FEED = {
    "delivery_id": "bigint",
    "ticker": "string",
    "bar_time": "timestamp_ntz",
    **dict.fromkeys(PRICES_CENTS, "double"),
    "adj_close_cents": "double",
    "volume": "bigint",
    **dict.fromkeys(CORPORATE_ACTIONS, "double"),
    "fetched_at": "timestamp_ntz",
}

SNAPSHOT_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "header_text": "string",
}

SNAPSHOT_LINES = {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}

# Maps column names to raw snapshot CSV headers, in write order.
RAW_HEADERS = {
    "trade_date": "Date",
    "open_cents": "Open",
    "high_cents": "High",
    "low_cents": "Low",
    "close_cents": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
    "ticker": "ticker",
}


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema and the constraints enforced on load.

    Attributes:
        name: Qualified name in the form ``layer.table``.
        columns: Spark types by column name. A column named ``id`` is a generated surrogate key.
        key: Non-null columns that form the unique key. Empty for a log table.
        required: Additional non-null columns.
        max_lengths: Maximum length of each string column, in characters.
        defaults: SQL expressions for columns that a batch omits. Explicit nulls stay null.
        partition_by: The partition column.
        period: Partition granularity: ``day``, ``week`` or ``month`` for a date or timestamp
            column; ``None`` for a string column, which gets one partition per value.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    period: str | None = None

    @property
    def data_columns(self) -> list[str]:
        """The column names, excluding the generated ``id``."""
        return [name for name in self.columns if name != "id"]

    def extended(self, **columns: str) -> "TableSpec":
        """Return a copy of this spec with extra columns, such as each row's source file."""
        return replace(self, columns={**self.columns, **columns})


RAW_PRICES = TableSpec(
    name="raw.daily_prices",
    columns={
        "id": "bigint",
        "ticker": "string",
        "trade_date": "date",
        **dict.fromkeys(PRICES_CENTS, "decimal(12,2)"),
        "volume": "bigint",
        **dict.fromkeys(CORPORATE_ACTIONS, "decimal(10,4)"),
        "ingested_at": "timestamp_ntz",
    },
    key=BAR_KEY,
    required=PRICES_AND_VOLUME,
    max_lengths={"ticker": 20},
    defaults={"dividends": "0", "stock_splits": "0", "ingested_at": "localtimestamp()"},
    partition_by="trade_date",
    period="month",
)

COMPANY_DAILY = TableSpec(
    name="analytics.company_daily",
    columns={
        "id": "bigint",
        **COMPANIES,
        "trade_date": "date",
        **dict.fromkeys(PRICES_RANDS, "decimal(12,2)"),
        "volume": "bigint",
        "daily_return_pct": "decimal(8,4)",
        "ma_7_day": "decimal(12,2)",
        "ma_30_day": "decimal(12,2)",
    },
    key=BAR_KEY,
    required=["company_name", "sector", *PRICES_RANDS, "volume"],
    max_lengths={"ticker": 20, "company_name": 100, "sector": 50},
    partition_by="trade_date",
    period="month",
)

SECTOR_DAILY = TableSpec(
    name="analytics.sector_daily",
    columns={
        "id": "bigint",
        "sector": "string",
        "trade_date": "date",
        "avg_daily_return_pct": "decimal(8,4)",
        "total_volume": "bigint",
        "company_count": "int",
    },
    key=SECTOR_KEY,
    max_lengths={"sector": 50},
    partition_by="trade_date",
    period="month",
)

CORE_TABLES = (RAW_PRICES, COMPANY_DAILY, SECTOR_DAILY)
