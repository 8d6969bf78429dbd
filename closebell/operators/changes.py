"""Change detection between two versions of a keyed dataset."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.constraints import any_of


def any_field_differs(
    fields: Iterable[str], left: str = "old", right: str = "new"
) -> Column:
    """Check whether two structs differ in any of the given fields, using null-safe equality."""
    return any_of(~F.equal_null(f"{left}.{name}", f"{right}.{name}") for name in fields)


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    labels: tuple[str, str, str] = ("inserted", "deleted", "updated"),
) -> DataFrame:
    """Return one row per key that was inserted, deleted, or updated in ``compare_cols``.

    Both inputs must be unique by key. The result has the key, each side's other columns in ``old``
    and ``new`` structs, and ``change_kind`` from ``labels`` (insert, delete, update).
    """

    def pack_value_columns(df: DataFrame, side: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key_cols]
        return df.select(*key_cols, F.struct(*value_cols).alias(side))

    insert_label, delete_label, update_label = labels
    change_kind = (
        F.when(F.isnull("old"), insert_label)
        .when(F.isnull("new"), delete_label)
        .when(any_field_differs(compare_cols), update_label)
    )
    joined = pack_value_columns(old_df, "old").join(
        pack_value_columns(new_df, "new"), list(key_cols), "full"
    )
    return joined.withColumn("change_kind", change_kind).filter(
        F.isnotnull("change_kind")
    )


def old_and_new_columns(*fields: str) -> list[Column]:
    """Flatten fields of the ``old`` and ``new`` structs into ``old_<name>, new_<name>`` pairs."""
    return [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in fields
        for side in ("old", "new")
    ]
