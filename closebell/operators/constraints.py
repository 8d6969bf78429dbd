"""Validation of the row constraints declared in a table spec, which Parquet doesn't enforce."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.schemas import TableSpec
from closebell.sources.scratch import staged


class ConstraintViolation(ValueError):
    """Raised when an all-or-nothing batch of ``row_count`` rows violates a table's constraints."""

    def __init__(self, message: str, row_count: int):
        super().__init__(message)
        self.row_count = row_count


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(F.isnull(name) for name in columns)


def violation_conditions(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return a condition for each constraint in ``spec``, true for rows that violate it.

    A number overflows if it doesn't fit its column's type after rounding to the column's scale.
    """
    source_types = dict(rows.dtypes)
    required_casts = {
        name: dtype
        for name, dtype in spec.columns.items()
        if name in source_types and source_types[name] != dtype
    }
    return {
        "null_key": any_null(spec.key),
        "null_value": any_null(spec.required),
        "too_long": any_of(
            F.length(name) > limit for name, limit in spec.max_lengths.items()
        ),
        "overflow": any_of(
            F.isnotnull(name) & F.col(name).try_cast(dtype).isNull()
            for name, dtype in required_casts.items()
        ),
    }


def with_violated_rule(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``broken_rule``: the first constraint in ``spec`` that a row violates, or null."""
    violations = [
        F.when(condition, rule)
        for rule, condition in violation_conditions(rows, spec).items()
    ]
    return rows.withColumn("broken_rule", F.coalesce(*violations))


def violation_count_aggregates(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build aggregates counting all rows, violations by rule (``<rule>_rows``) and invalid rows."""
    rules = violation_conditions(rows, spec)
    return {
        "row_count": F.count(F.lit(1)),
        **{f"{rule}_rows": F.count_if(condition) for rule, condition in rules.items()},
        "bad_rows": F.count_if(any_of(rules.values())),
    }


def count_violations(
    rows: DataFrame, spec: TableSpec, group_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`violation_count_aggregates` for each group, such as each file."""
    counts = violation_count_aggregates(rows, spec)
    return rows.groupBy(*group_cols).agg(
        *(count.alias(name) for name, count in counts.items())
    )


def describe_violations(counts: Mapping[str, int]) -> str:
    """Format the results of :func:`violation_count_aggregates`, such as ``null_value: 3``."""
    return ", ".join(
        f"{name.removesuffix('_rows')}: {count}"
        for name, count in counts.items()
        if count and name.endswith("_rows") and name != "bad_rows"
    )


@contextmanager
def whole_or_refused(
    rows: DataFrame, spec: TableSpec
) -> Iterator[tuple[DataFrame, int]]:
    """Stage a batch and yield it with its row count, or raise if any row violates ``spec``."""
    aggregates = violation_count_aggregates(rows, spec)
    with staged(rows, *aggregates.values()) as (batch, totals):
        counts = dict(zip(aggregates, totals))
        if counts["bad_rows"]:
            message = f"{spec.name} refuses the batch ({describe_violations(counts)})"
            raise ConstraintViolation(message, counts["row_count"])
        yield batch, counts["row_count"]


def cast_to_storage_types(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to the storage types in ``spec``, rounding halves away from zero."""
    return rows.withColumns(
        {
            name: F.col(name).cast(spec.columns[name])
            for name, dtype in rows.dtypes
            if spec.columns.get(name, dtype) != dtype
        }
    )


def filter_within_limits(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep rows that fit the columns of ``spec`` and cast to its types. Assumes complete rows."""
    rules = violation_conditions(rows, spec)
    return cast_to_storage_types(
        rows.filter(~rules["too_long"] & ~rules["overflow"]), spec
    )
