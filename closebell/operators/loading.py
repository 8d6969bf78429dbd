"""Load rows into tables: validation, quarantine, insert-if-absent and upsert."""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.constraints import with_violated_rule
from closebell.operators.selection import top_n_per_key
from closebell.operators.sieve import without_keys
from closebell.schemas import TableSpec
from closebell.sources.scratch import staged
from closebell.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Input, quarantined and inserted row counts. Remaining rows were skipped as duplicate keys."""

    offered: int = 0
    set_aside: int = 0
    inserted: int = 0


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch's valid rows and their partitions, with input and quarantined row counts."""

    rows: DataFrame
    partitions: list[str]
    offered: int
    set_aside: int


def quarantine_table_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec. Rows are stored as JSON since they may not fit ``spec``."""
    return TableSpec(
        name=f"quarantine.{spec.name.replace('.', '_')}",
        columns={
            "source": "string",
            "broken_rule": "string",
            "row_json": "string",
            "set_aside_at": "timestamp_ntz",
        },
        defaults={"set_aside_at": "localtimestamp()"},
        partition_by="source",
    )


def validate_rows(
    spec: TableSpec, offered: DataFrame, source: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Validate input rows, cast them to the types in ``spec`` and add the quarantine columns.

    ``source`` identifies each row's origin, such as its file name. Only rows with a
    ``broken_rule`` retain the full input record, as ``row_json``. ``keep`` lists extra columns
    to pass through.
    """
    row_json = F.to_json(F.struct(*offered.columns), {"ignoreNullFields": "false"})
    table_columns = [name for name in offered.columns if name in spec.columns]
    return with_violated_rule(offered, spec).select(
        *(F.col(name).try_cast(spec.columns[name]) for name in table_columns),
        *(name for name in keep if name not in table_columns),
        source.alias("source"),
        "broken_rule",
        F.when(F.isnotnull("broken_rule"), row_json).alias("row_json"),
    )


def set_aside(
    warehouse: Warehouse,
    spec: TableSpec,
    validated: DataFrame,
    sources: Collection[str],
) -> int:
    """Quarantine the rows that failed validation and return their count.

    Previously quarantined rows from these ``sources`` are overwritten, so reruns add no duplicates.
    """
    quarantine = warehouse.table(quarantine_table_spec(spec))
    invalid_rows = validated.filter(F.isnotnull("broken_rule"))
    return quarantine.replace(
        invalid_rows, {quarantine.partition_of(name) for name in sources}
    )


@contextmanager
def screened(
    warehouse: Warehouse,
    table: Table,
    offered: DataFrame,
    source: Column,
    keep: Sequence[str] = (),
) -> Iterator[ValidatedBatch]:
    """Quarantine input rows that violate the table's constraints and yield the valid batch."""
    is_valid = F.isnull("broken_rule")
    with staged(
        validate_rows(table.spec, offered, source, keep),
        F.count(F.lit(1)),
        F.count("broken_rule"),
        F.collect_set(F.when(is_valid, table.partition_label())),
        F.collect_set("source"),
    ) as (validated, (input_count, invalid_count, partitions, sources)):
        if (
            invalid_count
            or warehouse.table(quarantine_table_spec(table.spec)).partitions()
        ):
            set_aside(warehouse, table.spec, validated, sources)
        valid_rows = validated.filter(is_valid).drop(
            "source", "broken_rule", "row_json"
        )
        yield ValidatedBatch(valid_rows, partitions, input_count, invalid_count)


def filter_new_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``."""
    return rows.join(existing.select(*keys), list(keys), "left_anti")


def insert_if_absent(
    table: Table,
    rows: DataFrame,
    order_by: Sequence[str] = (),
    partitions: Collection[str] | None = None,
    marks: Mapping[str, Any] | None = None,
) -> int:
    """Append rows whose key is not in the table (first write wins) and return their count.

    Input rows are deduplicated by key, keeping the first in ``order_by``; without it, keys must
    already be unique. Pass the rows' ``partitions`` to avoid scanning the others.
    """
    deduplicated = top_n_per_key(rows, table.spec.key, order_by) if order_by else rows
    return table.append(
        filter_new_keys(deduplicated, table.read(partitions), table.spec.key), marks
    )


def load(
    warehouse: Warehouse,
    table: Table,
    offered: DataFrame,
    source: Column,
    order_by: Sequence[str] = (),
    marks: Mapping[str, Any] | None = None,
) -> LoadCounts:
    """Validate a batch and commit its valid rows: new keys only, or all if the table has no key."""
    with screened(warehouse, table, offered, source, order_by) as batch:
        if table.spec.key:
            inserted = insert_if_absent(
                table, batch.rows, order_by, batch.partitions, marks
            )
        else:
            inserted = table.append(batch.rows, marks)
    counts = LoadCounts(batch.offered, batch.set_aside, inserted)
    log.info("%s: %s", table.spec.name, counts)
    return counts


def merge_into(
    table: Table, rows: DataFrame, keys_to_replace: DataFrame | None = None
) -> None:
    """Upsert ``rows`` in one commit, replacing existing rows that match ``keys_to_replace``.

    ``keys_to_replace`` holds the join keys, including the partition column, and defaults to the
    keys of ``rows``. Only its partitions are rewritten. Any ``id`` in ``rows`` is preserved.
    """
    keys_to_replace = (
        rows.select(*table.spec.key) if keys_to_replace is None else keys_to_replace
    )
    if not table.partitions():
        table.append(rows)
    elif partitions := table.partitions_touched_by(keys_to_replace):
        unchanged_rows = without_keys(table.read(partitions), keys_to_replace)
        table.replace(
            unchanged_rows.unionByName(rows, allowMissingColumns=True), partitions
        )
