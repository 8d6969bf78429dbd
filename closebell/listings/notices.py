"""Apply notices to the company list.

A ``set`` notice upserts a ticker with a name and sector, and a ``drop`` notice deletes it.
Notices are applied in order of effective date, then id, regardless of when they were received.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.constraints import any_null
from closebell.operators.graphs import resolve_link_chains
from closebell.operators.selection import top_n_per_key
from closebell.operators.skew import join_lookup
from closebell.schemas import COMPANIES, COMPANY_NOTICES, TableSpec
from closebell.session import run_concurrently
from closebell.sources.inputs import Inputs
from closebell.sources.scratch import materialize
from closebell.sources.tables import Table, Warehouse

COMPANY_LIST = TableSpec(
    name="analytics.companies",
    columns={**COMPANIES, "notice_id": "bigint"},
    key=["ticker"],
)
QUARANTINED_NOTICES = TableSpec(
    name="quarantine.company_notices", columns={**COMPANY_NOTICES, "reason": "string"}
)


def _rejection_reason() -> Column:
    """Return the reason a notice is invalid, or null if it is valid."""
    is_known_kind = F.coalesce(F.col("notice_kind").isin("set", "drop"), F.lit(False))
    is_incomplete = any_null(["ticker", "effective_date"])
    return F.when(is_incomplete, "incomplete").when(~is_known_kind, "unknown_kind")


def get_latest_valid_notices(
    notices: DataFrame, key_columns: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the latest valid notice per key, such as ticker or ticker and effective date."""
    valid_notices = notices.filter(_rejection_reason().isNull())
    return top_n_per_key(
        valid_notices, key_columns, [F.desc("effective_date"), F.desc("notice_id")]
    )


def build_current_companies(companies: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the company list after all notices, with each ticker's last applied ``notice_id``."""
    latest_notices = get_latest_valid_notices(notices)
    upserts = latest_notices.filter(F.col("notice_kind") == "set").select(
        *COMPANY_LIST.columns
    )
    unchanged = companies.select(*COMPANIES).join(latest_notices, "ticker", "left_anti")
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def load_tracked_companies(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Load the company list used by all jobs from the warehouse, falling back to the input table."""
    table = warehouse.table(COMPANY_LIST)
    return table.read().select(*COMPANIES) if table.version else inputs.companies()


def apply_company_notices(
    companies: DataFrame, notices: DataFrame, warehouse: Warehouse
) -> Table:
    """Write the company list with all valid notices applied, and quarantine the invalid ones."""
    table = warehouse.table(COMPANY_LIST)
    rejected = (
        notices.withColumn("reason", _rejection_reason())
        .filter(F.isnotnull("reason"))
        .distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(build_current_companies(companies, notices)),
        lambda: warehouse.table(QUARANTINED_NOTICES).replace(rejected),
    )
    return table


def ticker_lineage(notices: DataFrame) -> DataFrame:
    """Resolve each dropped ticker's chain of successors to its final ticker."""
    drops = get_latest_valid_notices(notices).filter(F.col("notice_kind") == "drop")
    drops = materialize(
        drops.select("ticker", "successor_ticker").toDF("node", "target"), "drops"
    )
    dropped_tickers = drops.select(
        F.col("node").alias("target"), F.lit(True).alias("is_dropped")
    )
    chains = resolve_link_chains(drops.filter(F.isnotnull("target")))
    terminates = F.col("ends")
    return join_lookup(chains, dropped_tickers, ["target"], "left").select(
        F.col("node").alias("ticker"),
        F.when(terminates, F.col("target")).alias("final_ticker"),
        F.when(terminates, F.col("hops").cast("int")).alias("hops"),
        F.when(terminates, F.isnotnull("is_dropped")).alias("final_dropped"),
        (~terminates).alias("in_loop"),
    )
