"""Helpers for passing texts to Python tasks in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.llm.corpus import text_bytes

Value = TypeVar("Value")
Columns = Mapping[str, Any]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
# Intermediate arrays are many times larger than the text, and are fastest when they fit in cache.
CHUNK_BYTES = 2**19


def annotate(
    docs: DataFrame, batch_fn: Callable[..., Columns], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from batches of text bytes and ``extra_cols``."""
    output_schema = _prepare_arrow_map(docs.sparkSession, schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _chunk_slices(batch.field(0)):
                yield _to_record_batch(
                    batch_fn(*batch[chunk].flatten()), arrow_schema
                ).to_struct_array()

    # Spark won't push a filter through a generator, so the UDF is evaluated only once per text.
    results = F.inline(F.array(annotate_batches(F.struct(text_bytes(), *extra_cols))))
    return docs.drop(*output_schema.names).select("*", results)


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each batch to any number of output rows. The input needs a binary ``body`` column."""
    return _map_in_arrow(df, _split_batches, batch_fn, schema)


def map_groups(
    df: DataFrame, key: str, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_text_batches`, but batches hold complete groups, sorted by integer ``key``.

    Small groups share a batch. The caller must ensure that no group is large.
    """

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in _split_batches(batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
                yield pa.concat_batches([*pending, batch[:last_group_start]])
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield pa.concat_batches(pending)

    # Groups are compute-heavy for their size, so fix the partition count to prevent coalescing.
    partitioned = df.repartition(task_count(df.sparkSession), key).sortWithinPartitions(
        key
    )
    return _map_in_arrow(partitioned, rebatch_by_group, batch_fn, schema)


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions used by :func:`map_groups`."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_model(spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a model of bounded size and return a getter that lazily loads it in a task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache: list[Value] = []

    def get_model() -> Value:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_model


def build_list_array(
    parent_indices: np.ndarray, num_rows: int, fields: Columns
) -> pa.Array:
    """Build an array of ``num_rows`` struct lists from fields sorted by parent row index."""
    items = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    offsets = np.searchsorted(parent_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)


def _map_in_arrow(
    df: DataFrame,
    rebatch: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    output_schema = _prepare_arrow_map(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(output_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(batch_fn(batch), arrow_schema)
            for batch in rebatch(batches)
        ),
        output_schema,
    )


def _prepare_arrow_map(spark: SparkSession, schema: str) -> StructType:
    """Parse the output schema and cap the Arrow batch size, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return StructType.fromDDL(schema)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in _chunk_slices(batch["body"]))


def _chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of about :data:`CHUNK_BYTES`. Longer texts are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]
