"""Scalability tests for skew handling, graph iteration counts and query plan efficiency."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebell.catalog import QUERIES
from closebell.operators import graphs, sieve
from closebell.operators.indicators import build_company_rows
from closebell.operators.skew import (
    join_lookup,
    with_group_position,
    apply_trailing_window,
)
from closebell.plans import rebuild
from closebell.schemas import COMPANY_DAILY
from closebell.sources.scratch import scratch_folder
from closebell.sources.tables import Table
from tests.builders import company, make_df, make_price_series, settings, sorted_tuples
from tests.compare import assert_matches_sql


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.fixture
def skewed(spark):
    """Return rows with two hot keys, ten small groups and a sort order unlike storage order."""
    key = (
        F.when(F.col("id") < 120, -1)
        .when(F.col("id") < 150, -2)
        .otherwise(F.col("id") % 10)
    )
    return spark.range(200).select(
        key.alias("key"), (F.col("id") % 3).alias("step"), "id"
    )


@pytest.mark.parametrize("lookback", [1, 29])
def test_skew_aware_trailing_window_matches_standard_window(
    skewed, tiny_groups, lookback
):
    def add_window_columns(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        trailing_ids = F.collect_list("id").over(window.rowsBetween(-lookback, 0))
        return df.withColumns(
            {
                "trailing": trailing_ids,
                "rows_in_task": F.count("id").over(unbounded_window),
            }
        )

    actual_df = apply_trailing_window(
        skewed, ["key"], ["step", "id"], lookback, add_window_columns
    )
    expected_df = add_window_columns(
        skewed, Window.partitionBy("key").orderBy("step", "id")
    )
    assert sorted_tuples(actual_df.drop("rows_in_task")) == sorted_tuples(
        expected_df.drop("rows_in_task")
    )
    assert actual_df.agg(F.max("rows_in_task")).first()[0] <= 20 + lookback


def test_skew_aware_group_position_matches_row_number(skewed, tiny_groups):
    window = Window.partitionBy("key")
    position = F.row_number().over(window.orderBy("step", "id")) - 1
    expected_df = skewed.select("*", position, F.count("id").over(window))
    assert sorted_tuples(
        with_group_position(skewed, ["key"], ["step", "id"])
    ) == sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "name", ["clean_snapshot", "momentum_quintiles", "stream_price_revisions"]
)
def test_splitting_skewed_groups_preserves_query_results(spark, odd, tiny_groups, name):
    assert_matches_sql(QUERIES[name](spark, odd), name, odd)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_even_when_grouping_by_join_key(spark, capsys, how):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 20).selectExpr("int(id) AS key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        totals_df = join_lookup(df, lookup_df, ["key"], how).groupBy("key").sum("id")
        actual = sorted(totals_df.collect())
    assert "skew=true" in get_query_plan(totals_df, capsys)
    assert actual == sorted(
        df.join(lookup_df, "key", how).groupBy("key").sum("id").collect()
    )


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_bloom_filter_join_matches_plain_join_even_when_saturated(spark, words):
    df = spark.range(3000).selectExpr(
        "nullif(id % 1000, 7) AS key", "string(id % 2) AS tag", "id"
    )
    keys_df = spark.range(600).selectExpr(
        "string(id % 3) AS tag", "int(nullif(id % 300, 7)) AS key"
    )
    with mock.patch.object(sieve, "FILTER_WORDS", words):
        for filter_fn, how in [
            (sieve.with_keys, "left_semi"),
            (sieve.without_keys, "left_anti"),
        ]:
            expected = sorted_tuples(
                df.join(keys_df, keys_df.columns, how), *df.columns
            )
            assert (
                expected
                and sorted_tuples(filter_fn(df, keys_df), *df.columns) == expected
            )


def test_restatement_joins_only_affected_stored_rows(spark, warehouse, capsys):
    tickers = [f"T{i}" for i in range(40)]
    bars = [
        bar for ticker in tickers for bar in make_price_series(ticker, range(100, 150))
    ]
    prices, existing_prices, late_prices = (
        make_df(spark, "daily_prices", rows) for rows in (bars, bars[1:], bars[:1])
    )
    companies = make_df(
        spark, "companies", [company(ticker, "Alpha") for ticker in tickers]
    )
    warehouse.table(COMPANY_DAILY).replace(
        build_company_rows(existing_prices, companies)
    )
    shuffle_row_counts = []

    def track_shuffle_rows(write_fn, df_arg_index):
        def wrapper(*args):
            args[df_arg_index].collect()
            plan = get_query_plan(args[df_arg_index], capsys)
            counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
            shuffle_row_counts.append(max(map(float, counts)))
            return write_fn(*args)

        return wrapper

    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(
            rebuild, "materialize", track_shuffle_rows(rebuild.materialize, 0)
        ),
        mock.patch.object(Table, "replace", track_shuffle_rows(Table.replace, 1)),
    ):
        rebuild.restate_company_daily(
            prices, late_prices, companies, warehouse, "late rows"
        )
    assert len(shuffle_row_counts) == 2 and max(shuffle_row_counts) <= 50
    stored_df = warehouse.table(COMPANY_DAILY).read().drop("id")
    assert sorted_tuples(stored_df) == sorted_tuples(
        build_company_rows(prices, companies)
    )


def test_long_chain_resolves_in_few_iterations(spark):
    chain_df = spark.range(100).selectExpr("id AS node", "id + 1 AS target")
    cycle_df = spark.range(1000, 1008).selectExpr("id", "1000 + (id + 1) % 8")
    materialize_spy = mock.Mock(wraps=graphs.materialize_counting)
    with mock.patch.object(graphs, "materialize_counting", materialize_spy):
        resolved_rows = graphs.resolve_link_chains(chain_df.union(cycle_df)).collect()
    assert {(row.node, row.target, row.hops) for row in resolved_rows if row.ends} == {
        (node, 100, 100 - node) for node in range(100)
    }
    assert len(resolved_rows) == 108 and materialize_spy.call_count <= 8


def test_connected_components_are_independent_of_node_order(spark):
    nodes = random.Random(3).sample(range(40), 40)
    paths = [nodes[:30], nodes[30:38], nodes[38:]]
    edges = [tuple(sorted(pair)) for path in paths for pair in zip(path, path[1:])]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges * 2, "low int, high int")
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert sorted_tuples(components_df, "node", "root") == sorted(expected, key=repr)


def test_company_daily_plan_has_one_shuffle_and_one_sort(spark, market, capsys):
    plan = get_query_plan(QUERIES["company_daily"](spark, market), capsys)
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (1, 1)


def test_deliveries_are_pruned_and_partially_deduplicated_before_shuffle(
    spark, market, capsys
):
    plan = get_query_plan(QUERIES["price_history_scan"](spark, market), capsys)
    assert (
        re.search(r"row_number\(\), 1, Partial", plan) and "adj_close_cents" not in plan
    )


def test_companies_table_is_broadcast_only_below_threshold(spark, market, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        QUERIES["company_daily"](spark, market), capsys
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        plan = get_query_plan(QUERIES["company_daily"](spark, market), capsys)
    assert "Broadcast" not in plan and count_nodes(plan, "Exchange") == 2


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch_folder(mock_spark, "test").startswith("hdfs:///shared/closebell-")
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "test")
