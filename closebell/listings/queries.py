"""Queries on company list changes, run against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from closebell.listings import history, notices, renamings
from closebell.sources.inputs import Inputs
from closebell.sources.tables import Warehouse


def apply_company_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all notices to the company list, write it to a scratch warehouse, and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = notices.apply_company_notices(
        inputs.companies(), inputs.company_notices(), warehouse
    )
    return table.read()


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated history of each company's name and sector."""
    inputs = Inputs(spark, data_dir)
    return history.company_history(inputs.companies(), inputs.company_notices())


def sector_volume_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume by each company's sector as of the trade date."""
    inputs = Inputs(spark, data_dir)
    return history.sector_volume_as_listed(
        inputs.daily_prices(), inputs.companies(), inputs.company_notices()
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed or acquired ticker to its final successor."""
    return notices.ticker_lineage(Inputs(spark, data_dir).company_notices())


def continuous_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and moving averages that are continuous across ticker renames."""
    inputs = Inputs(spark, data_dir)
    return renamings.continuous_history(inputs.daily_prices(), inputs.company_notices())
