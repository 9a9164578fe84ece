"""Apply vectorized kernels to a text column in slices sized independently of Spark's batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernels use tens of bytes of memory per character. A text larger than this is never split.
SLICE_BYTES = 2**18

_BYTES_PER_ROW = 16


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of roughly `slice_bytes` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // slice_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices based on the byte size of the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def apply_text_kernel(
    text_col: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of `text_col` in an Arrow UDF, returning one value per row."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)]
        )

    return apply_to_slices(text_col)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a single Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
