"""Tests for CSV snapshot folders and the ingest, clean and load jobs."""

import csv
import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closebell.operators.loading import LoadCounts, quarantine_table_spec
from closebell.plans import load
from closebell.plans.clean import CleanResult, clean_snapshot
from closebell.plans.ingest import ingest_prices, ingest_wide_panels
from closebell.quality import snapshots as audits
from closebell.schemas import BAR_KEY, BAR_VALUES, COMPANY_DAILY, RAW_PRICES
from closebell.sources.inputs import Inputs
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.snapshots import ARRIVAL_ORDER
from closebell.sources.tables import Table
from tests import odd_market
from tests.builders import (
    HEADER,
    company,
    day,
    make_delivery,
    make_df,
    make_snapshot_line,
    settings,
    stop_at_call,
    sorted_tuples,
    write_snapshot,
    write_tables,
)


@pytest.fixture
def raw(spark, tmp_path):
    return SnapshotFolder(spark, tmp_path / "raw")


@pytest.fixture
def clean(spark, tmp_path):
    return SnapshotFolder(spark, tmp_path / "clean")


@pytest.fixture
def companies(spark):
    return make_df(
        spark, "companies", [company("AAA"), company("BBB"), company("DEAD")]
    )


def parse_snapshot_csv(snapshot_dir: Path) -> list[list[str]]:
    """Parse a snapshot's part files without Spark and return the header followed by all rows."""
    texts = (part.read_text() for part in sorted(snapshot_dir.glob("part*")))
    parts = [list(csv.reader(text.splitlines())) for text in texts]
    return parts[0][:1] + [row for part in parts for row in part[1:]]


def test_folder_source_matches_table_source_rows_and_order(spark, tmp_path, raw):
    tables = odd_market.generate_tables()
    files = [file for file in tables["snapshot_files"] if file["header_text"]]
    lines = [row for row in tables["snapshot_lines"] if "\n" not in row["line_text"]]
    lines.sort(key=lambda row: row["line_id"])
    for file in files:
        texts = [row["line_text"] for row in lines if row["file_id"] == file["file_id"]]
        path = tmp_path / "raw" / file["file_name"]
        write_snapshot(path, texts, file["modified_at"].hour, file["header_text"])
    data_dir = write_tables(
        tmp_path / "data", snapshot_files=files, snapshot_lines=lines
    )

    def collect_rows_and_catalog(source):
        df = source.rows().orderBy("file_name", "line_id")
        parsed_rows = df.select(
            "file_name", "malformed", *BAR_KEY, *BAR_VALUES
        ).collect()
        return parsed_rows, sorted_tuples(
            audits.build_snapshot_catalog(source).drop("file_id")
        )

    expected = collect_rows_and_catalog(Inputs(spark, data_dir).snapshots())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        assert collect_rows_and_catalog(raw) == expected


def test_each_part_file_is_parsed_with_its_own_header(tmp_path, raw):
    snapshot_dir = tmp_path / "raw" / "prices_100% [a+b] é.csv"
    write_snapshot(snapshot_dir / "a", [make_snapshot_line("AAA", day(1), 5)], 1)
    write_snapshot(snapshot_dir / "b", ["7,BBB,1200.0"], 1, "\ufeffClose,ticker,Volume")
    (snapshot_dir / "c").touch()
    write_snapshot(snapshot_dir / "_SUCCESS", ["not data"], 1)
    write_snapshot(
        tmp_path / "raw" / "single.csv", [make_snapshot_line("CCC", day(1), 9)], 2
    )
    df = (
        raw.rows()
        .orderBy(ARRIVAL_ORDER)
        .select("ticker", "close_cents", "volume", "dividends")
    )
    assert df.collect() == [("AAA", 5, 100, 0), ("BBB", 7, 1200, 0), ("CCC", 9, 100, 0)]


def test_newest_orders_snapshots_by_modification_time(tmp_path, raw):
    assert raw.newest() == []
    mtimes = {"prices_2025.csv": 1, "prices_2020.csv": 2, "other.csv": 2, "x.tmp": 3}
    for name, mtime in mtimes.items():
        write_snapshot(tmp_path / "raw" / name, [], mtime)
    assert [file.stamp for file in raw.newest(9)] == ["2020", "processed", "2025"]


def test_reingest_overwrites_only_the_run_date_snapshot(
    spark, tmp_path, raw, companies
):
    def ingest(run_day, close):
        feed = [
            make_delivery("AAA", day(1), close),
            make_delivery("DEAD", day(1), float("nan")),
        ]
        return ingest_prices(
            make_df(spark, "price_feed", feed), companies, day(run_day), raw
        )

    assert [ingest(1, 10.0), ingest(2, 20.0), ingest(2, 3e7), ingest(2, None)] == [
        1,
        1,
        1,
        0,
    ]
    assert raw.folder.names() == ["prices_2024-03-01.csv", "prices_2024-03-02.csv"]
    assert parse_snapshot_csv(tmp_path / "raw/prices_2024-03-01.csv")[1][4] == "10.0"
    assert parse_snapshot_csv(tmp_path / "raw/prices_2024-03-02.csv") == [
        HEADER.split(","),
        ["2024-03-01", *["30000000.0"] * 4, "100", "0.0", "0.0", "AAA"],
    ]
    report = parse_snapshot_csv(
        tmp_path / "raw/prices_2024-03-02.csv/_reports/tickers_without_data"
    )
    assert sorted(report[1:]) == [["BBB"], ["DEAD"]]


def test_three_month_lookback_bounds_are_inclusive(spark, raw, companies):
    dates = [
        dt.date(2024, 2, 28),
        dt.date(2024, 2, 29),
        dt.date(2024, 5, 31),
        dt.date(2024, 6, 1),
    ]
    feed_df = make_df(
        spark, "price_feed", [make_delivery("AAA", date, 1.0) for date in dates]
    )
    ingest_prices(feed_df, companies, dt.date(2024, 5, 31), raw)
    assert sorted_tuples(raw.rows(), "trade_date") == [(date,) for date in dates[1:3]]


def test_failed_write_raises_and_publishes_nothing(spark, raw):
    with pytest.raises(Exception, match="disk lost"):
        raw.write(
            "prices_x.csv",
            spark.range(3).select(F.raise_error("disk lost").cast("int")),
        )
    assert raw.newest() == []


def test_wide_ingest_accepts_dotted_tickers_and_provider_field_names(
    spark, tmp_path, raw
):
    panels_df = spark.sql(
        """SELECT 1L AS download_id, TIMESTAMP_NTZ '2024-03-01 11:00:00' AS bar_time,
                  named_struct('Volume', 5, 'Close', 1.5D, 'Adj Close', 9D) AS `AAA.XQ`,
                  named_struct('close_cents', double('nan')) AS dead_xq,
                  named_struct('close_cents', 2D) AS stray_xq"""
    )
    companies_df = make_df(spark, "companies", [company("AAA.XQ"), company("DEAD.XQ")])
    assert ingest_wide_panels(panels_df, companies_df, raw, "prices_w.csv") == 1
    assert sorted_tuples(raw.rows(), "ticker", "open_cents", "close_cents") == [
        ("AAA.XQ", None, 1.5)
    ]
    skipped = parse_snapshot_csv(
        tmp_path / "raw/prices_w.csv/_reports/skipped_tickers"
    )[1:]
    assert sorted(skipped) == [
        ["1", "DEAD.XQ", "no_close"],
        ["1", "STRAY.XQ", "not_listed"],
    ]


def test_clean_snapshot_sorts_output_and_counts_dropped_rows(
    tmp_path, raw, clean, companies
):
    lines = [
        make_snapshot_line("BBB", day(1), 34200),
        make_snapshot_line("AAA", day(3), 150),
        make_snapshot_line("AAA", day(2), ""),
        make_snapshot_line("AAA", day(1), 100),
        make_snapshot_line("ZZZ", day(1), 1),
        make_snapshot_line("AAA", "2024-02-30", 1),
        "cut,short",
    ]
    write_snapshot(tmp_path / "raw/by hand.csv", lines, 1)
    dropped_counts = {"incomplete": 1, "unmapped": 1, "bad_date": 1, "malformed": 1}
    for _ in range(2):
        result = clean_snapshot(raw, companies, clean)
        assert result == CleanResult("clean_prices_processed.csv", 3, dropped_counts)
    header, *rows = parse_snapshot_csv(tmp_path / "clean/clean_prices_processed.csv")
    assert header == [*COMPANY_DAILY.data_columns, "line_id"]
    assert [(row[0], row[3], row[7], row[9], row[10]) for row in rows] == [
        ("AAA", "2024-03-01", "1.0000", "", "1"),
        ("AAA", "2024-03-03", "1.5000", "50", "1.25"),
        ("BBB", "2024-03-01", "342.0000", "", "342"),
    ]
    report = parse_snapshot_csv(
        tmp_path / "clean/clean_prices_processed.csv/_reports/unmapped_tickers"
    )
    assert report[1:] == [["ZZZ", "1"]]


def test_writes_nothing_without_valid_rows(tmp_path, raw, clean, companies, warehouse):
    assert clean_snapshot(raw, companies, clean) == CleanResult()
    assert set(load.load_layers(raw, clean, warehouse).values()) == {LoadCounts()}
    write_snapshot(tmp_path / "raw/prices_a.csv", [], 1)
    assert clean_snapshot(raw, companies, clean) == CleanResult()
    write_snapshot(
        tmp_path / "raw/prices_b.csv", [make_snapshot_line("ZZZ", day(1), 1)], 2
    )
    assert clean_snapshot(raw, companies, clean) == CleanResult(dropped={"unmapped": 1})
    assert not (tmp_path / "clean").exists()


def test_external_clean_snapshot_loads_by_column_name(tmp_path, raw, clean, warehouse):
    header = ",".join(reversed(COMPANY_DAILY.data_columns))
    template = '1,100.505,1e-05,1200.0,{close},1,1,1,2024-03-01,Alpha,"A, ""B""",AAA'
    lines = [template.format(close=close) for close in (2, 1)]
    write_snapshot(tmp_path / "clean/clean_prices_x.csv", lines, 1, header)
    assert load.load_layers(raw, clean, warehouse)[COMPANY_DAILY.name] == LoadCounts(
        2, 0, 1
    )
    loaded_df = warehouse.table(COMPANY_DAILY).read()
    actual = sorted_tuples(
        loaded_df,
        "company_name",
        "close_rands",
        "volume",
        "daily_return_pct",
        "ma_7_day",
    )
    assert actual == [('A, "B"', 2, 1200, 0, Decimal("100.51"))]


def test_atomic_load_rejects_file_with_invalid_row_and_loads_later_files(
    tmp_path, raw, warehouse
):
    write_snapshot(
        tmp_path / "raw/c.csv",
        [make_snapshot_line("AAA", day(1), 1), make_snapshot_line("AAA", day(2), "")],
        1,
    )
    write_snapshot(tmp_path / "raw/b.csv", [make_snapshot_line("AAA", day(1), 2)], 2)
    write_snapshot(
        tmp_path / "raw/a.csv",
        [make_snapshot_line("AAA", day(1), 3), make_snapshot_line("AAA", day(2), 4)],
        3,
    )
    for _ in range(2):
        assert load.load_raw_atomically(raw, warehouse) == {"c.csv": "null_value: 1"}
    assert sorted_tuples(warehouse.table(RAW_PRICES).read(), "close_cents") == [
        (2,),
        (4,),
    ]


def test_interrupted_replay_resumes_after_last_committed_file(
    tmp_path, raw, companies, warehouse
):
    write_snapshot(
        tmp_path / "raw/b.csv",
        [make_snapshot_line("AAA", day(1), 1), make_snapshot_line("AAA", day(2), 200)],
        1,
    )
    write_snapshot(
        tmp_path / "raw/a.csv",
        [
            make_snapshot_line("AAA", day(2), 300),
            make_snapshot_line("AAA", day(3), 600),
        ],
        2,
    )
    with stop_at_call(Table, "append", 2):
        load.replay_snapshots(raw, companies, warehouse, files_per_commit=1)
    assert [load.replay_snapshots(raw, companies, warehouse) for _ in range(2)] == [
        2,
        0,
    ]
    assert sorted_tuples(
        warehouse.table(COMPANY_DAILY).read(), "close_rands", "daily_return_pct"
    ) == [
        (Decimal("0.01"), None),
        (3, None),
        (6, 100),
    ]
    quarantine_df = warehouse.table(quarantine_table_spec(COMPANY_DAILY)).read()
    assert sorted_tuples(quarantine_df, "source", "broken_rule") == [
        ("b.csv", "overflow")
    ]


def test_price_log_is_append_only_and_loads_each_file_once(tmp_path, raw, warehouse):
    write_snapshot(
        tmp_path / "raw/a.csv", [make_snapshot_line("AAA", day(1), 1)] * 2 + ["junk"], 1
    )
    assert load.append_price_log(raw, warehouse) == LoadCounts(3, 1, 2)
    initial_files = set(warehouse.table(load.PRICE_LOG).read().inputFiles())
    write_snapshot(tmp_path / "raw/b.csv", [make_snapshot_line("AAA", day(1), 2)], 2)
    assert load.append_price_log(raw, warehouse) == LoadCounts(1, 0, 1)
    assert load.append_price_log(raw, warehouse) == LoadCounts()
    log_df = warehouse.table(load.PRICE_LOG).read()
    assert initial_files < set(log_df.inputFiles())
    assert log_df.dropna(subset="ingested_at").select("id").distinct().count() == 3


def test_audits_are_idempotent(spark, tmp_path, raw, companies, warehouse):
    write_snapshot(
        tmp_path / "raw/a.csv",
        [make_snapshot_line("AAA", day(1), 1), "junk", "junk"],
        1,
    )
    prices_df = make_df(spark, "daily_prices", [])
    for _ in range(2):
        rejected_table = audits.quarantine_rejected_lines(raw, companies, warehouse)
        counts_table = audits.record_stage_row_counts(
            raw, companies, prices_df, warehouse
        )
    assert sorted_tuples(rejected_table.read(), "line_text") == [("junk",)] * 2
    assert sorted_tuples(
        counts_table.read(), "rows_read", "rows_malformed", "keys_new"
    ) == [(3, 2, 1)]
