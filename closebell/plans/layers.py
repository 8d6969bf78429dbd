"""Set up the warehouse's raw layer, which stores source data, and its analytics layer."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.schemas import CORE_TABLES, RAW_PRICES, TableSpec
from closebell.sources.tables import Table, Warehouse


def create_layers(warehouse: Warehouse) -> None:
    """Create the raw, company and sector tables if they don't already exist."""
    for spec in CORE_TABLES:
        warehouse.table(spec).create()


def import_raw_history(
    warehouse: Warehouse, history: DataFrame, spec: TableSpec = RAW_PRICES
) -> Table:
    """Bootstrap the raw table from a previous export, preserving ids and ingest times."""
    table = warehouse.table(spec)
    if table.partitions():
        raise ValueError(
            f"{spec.name} holds rows already, whose ids and keys might clash."
        )
    table.append(history)
    return table


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return each core table's stored schema, one row per column, with the table's row count."""

    def describe_table(spec: TableSpec) -> DataFrame:
        table_df = warehouse.table(spec).read()
        column_names, column_types = (list(values) for values in zip(*table_df.dtypes))
        count_df = table_df.agg(F.count(F.lit(1)).alias("row_count"))
        columns_df = count_df.select(
            "row_count", F.posexplode(F.lit(column_names)).alias("place", "name")
        )
        return columns_df.select(
            F.lit(spec.name).alias("table_name"),
            (F.col("place") + 1).alias("column_no"),
            F.col("name").alias("column_name"),
            F.get(F.lit(column_types), "place").alias("data_type"),
            "row_count",
        )

    return reduce(DataFrame.unionByName, map(describe_table, CORE_TABLES))
