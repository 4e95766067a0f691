"""Arrow UDF helpers that process a text column in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from oxywarn.runtime import limit_batches_by_bytes

# Bytes of text a task processes at a time; intermediate arrays are many times larger than the text.
SLICE_BYTES = 2**20

# Sending a batch to a Python worker creates several copies of it, all off-heap.
_BATCH_BYTES = 4 * SLICE_BYTES


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize text for all operators: null becomes an empty string, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def limit_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the session already configures one."""
    limit_batches_by_bytes(spark, _BATCH_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``SLICE_BYTES`` plus its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def apply_text_udf(
    text: Column | str,
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to the output of ``sanitize_text``, giving one value per text.

    Multiple such UDFs in one projection share a Python worker and a single transfer of the text.
    Any ``extra_columns`` are passed to ``func`` after the texts.
    """
    limit_batch_size(SparkSession.active())

    @F.arrow_udf(from_arrow_type(result_type))
    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(values[row_slice] for values in columns))
            for row_slice in iter_text_slices(columns[0])
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results).cast(result_type)

    return process_batch(sanitize_text(text), *extra_columns)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def build_struct_array(
    result_type: pa.StructType, *columns: np.ndarray | pa.Array
) -> pa.StructArray:
    """Build a struct array from one array per field."""
    arrays = [
        pa.array(column, field.type) for column, field in zip(columns, result_type)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(result_type))
