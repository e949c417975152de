"""Helpers for applying Python functions to text columns in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazeframe.llm.columns import with_struct_fields

SLICE_SIZE = 1 << 21


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return each value's length: bytes for strings and binaries, elements for lists, 0 for NULL."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_byte_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer into a binary array at the given byte offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``size`` total length.

    Values are never split, so a slice may exceed ``size``, but by less than the length of one value.
    """
    slice_ids = lengths_to_offsets(value_lengths(values))[:-1] // size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def _sanitize_utf8(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark strings may contain, with U+FFFD as Spark's built-in functions do."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in column.cast(pa.binary()).to_pylist()
            ]
        )
    return column


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns of the same name.

    ``func`` receives one Arrow array per input and returns one array or list per new column. Batches
    are sliced by the value lengths of the first input to bound its memory usage.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [_sanitize_utf8(column) for column in batch.flatten()]
            for row_slice in iter_slices(columns[0], slice_size):
                results = zip(
                    func(*(column[row_slice] for column in columns)),
                    fields,
                    strict=True,
                )
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
                pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(
        df, F.arrow_udf(process_batches, output_schema)(input_struct)
    )
