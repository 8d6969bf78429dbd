"""End-to-end CLI tests covering the warehouse lifecycle."""

import pyarrow.parquet as pq
import pytest

from closebell.catalog import QUERIES
from closebell.cli import main
from closebell.plain_sql import load_statement
from closebell.schemas import COMPANY_DAILY, SECTOR_DAILY
from closebell.sources.tables import Warehouse
from tests.builders import (
    timestamp_at,
    company,
    day,
    make_delivery,
    sorted_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows


def test_individual_stages_match_daily_run_and_tables_are_queryable(
    spark, small_market, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "store")]
    pipeline_args = ["--data", small_market, *warehouse_args]
    assert main(["clean", *pipeline_args]) == 1
    for argv in (
        ["create", *warehouse_args, "--period", "week"],
        ["ingest", *pipeline_args, "--date", "2025-03-13"],
        ["clean", *pipeline_args],
        ["load", *warehouse_args],
        ["aggregate", *warehouse_args],
        ["report", "company_trend", *warehouse_args, "--ticker", "ZRKV.XQ"],
    ):
        assert main(argv) == 0
    assert "2025-03-13|ZRKV.XQ" in capsys.readouterr().out
    warehouse = Warehouse(spark, tmp_path / "store")
    assert_matches_sql(
        warehouse.table(SECTOR_DAILY).read().drop("id"), "daily_run", small_market
    )

    query_path = tmp_path / "own.sql"
    output_path = tmp_path / "own"
    query_path.write_text(
        "SELECT * FROM analytics.company_daily WHERE ticker = :ticker;"
    )
    assert (
        main(
            [
                "sql",
                str(query_path),
                *warehouse_args,
                "--ticker",
                "ZRKV.XQ",
                "--output",
                str(output_path),
            ]
        )
        == 0
    )
    expected_df = warehouse.table(COMPANY_DAILY).read().filter("ticker = 'ZRKV.XQ'")
    assert_same_rows(pq.read_table(output_path), expected_df.toArrow())


def test_run_uses_company_list_updated_by_notices(spark, tmp_path):
    notice = {"effective_date": day(1), "received_at": timestamp_at(day(1))}
    data_dir = write_tables(
        tmp_path / "data",
        companies=[company("OLD")],
        company_notices=[
            {**notice, "notice_id": 1, "notice_kind": "set", **company("NEW")},
            {**notice, "notice_id": 2, "notice_kind": "drop", "ticker": "OLD"},
        ],
        price_feed=[make_delivery(ticker, day(1), 100.0) for ticker in ("OLD", "NEW")],
    )
    pipeline_args = ["--data", data_dir, "--warehouse", str(tmp_path / "store")]
    assert (
        main(["apply-notices", *pipeline_args])
        == main(["run", *pipeline_args, "--date", str(day(1))])
        == 0
    )
    company_daily_df = Warehouse(spark, tmp_path / "store").table(COMPANY_DAILY).read()
    assert sorted_tuples(company_daily_df, "ticker") == [("NEW",)]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "call", ["query weather --data d", "report company_trend --warehouse w"]
)
def test_invalid_or_missing_arguments_exit_with_usage_error(call):
    with pytest.raises(SystemExit, match="2"):
        main(call.split())
