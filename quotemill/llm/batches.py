"""Helpers for applying Python functions to full texts in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quotemill.llm.columns import unused_name

# A task's working memory is a small multiple of this or the longest text, whichever is larger.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "15m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's default, unless the session already sets it.

    Several copies of each batch are held off-heap, outside the configured executor memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_slices(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of ``batch``. Only single-row slices may exceed ``max_bytes``."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        middle = len(batch) // 2
        yield from iter_slices(batch[:middle], max_bytes)
        yield from iter_slices(batch[middle:], max_bytes)
    elif len(batch):
        yield batch
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``batch_fn`` to each slice of ``input_col``.

    Only ``input_col`` leaves the JVM, and no shuffle is needed.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_bytes):
                outputs = zip(batch_fn(values), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unused_name("result")
    output_cols = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, batch_udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )


def vectorize_row_function(
    row_fn: Callable[..., tuple],
) -> Callable[[pa.Array], Sequence]:
    """Adapt a function that maps one value to a result tuple for ``with_batch_columns``."""
    return lambda values: list(zip(*map(row_fn, values.to_pylist())))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between each pair of consecutive offsets. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
