"""Pack streaming rows into arrays, since state store cost scales with row count, not bytes.

An aggregation would delay each group until the watermark passes it. Packing is stateless: each
task packs its own rows, so a key may span several packs but no row is delayed.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

# Maximum rows per pack, and the approximate number of rows a task buffers before packing.
PACK_ROWS = 1024
CHUNK_ROWS = 2**18


def pack_rows(
    df: DataFrame,
    keys: Sequence[str],
    subkey: str,
    time_col: str,
    max_time_col: str,
    gather_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Pack rows with the same `keys` into array columns, grouped by `subkey`.

    In each pack, `subkey` becomes an array of its distinct values. Every other non-key column
    becomes a nested array, with one inner array per `subkey` value at the matching index.

    `max_time_col` names a new column holding the pack's maximum `time_col`, which must not be null.
    It inherits the watermark of `time_col`, if there is one.

    Unordered input produces smaller packs as the batch size grows. To avoid this, pass `gather_by`
    to group each micro-batch by those columns before packing.
    """
    value_fields = [field for field in df.schema if field.name not in (*keys, subkey)]
    packed_schema = StructType(
        [
            *(df.schema[key] for key in keys),
            StructField(
                max_time_col,
                df.schema[time_col].dataType,
                metadata=df.schema[time_col].metadata,
            ),
            StructField(subkey, ArrayType(df.schema[subkey].dataType)),
            *(
                StructField(field.name, ArrayType(ArrayType(field.dataType)))
                for field in value_fields
            ),
        ]
    )
    # Input timestamps carry the session time zone, but Spark expects UTC on output.
    arrow_schema = to_arrow_schema(packed_schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield _pack_chunk(chunk, keys, subkey, time_col, max_time_col).cast(
                arrow_schema
            )

    if gather_by:
        return df.groupBy(*gather_by).applyInArrow(pack_batches, packed_schema)
    return df.mapInArrow(pack_batches, packed_schema)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _pack_chunk(
    chunk: pa.Table, keys: Sequence[str], subkey: str, time_col: str, max_time_col: str
) -> pa.RecordBatch:
    subgroups, row_indices = _group_row_indices(chunk, [*keys, subkey])
    _, subgroup_indices = _group_row_indices(subgroups, keys)
    row_indices = row_indices.take(subgroup_indices.flatten())
    (ordered,) = chunk.take(row_indices.flatten()).combine_chunks().to_batches()

    subgroup_offsets = row_indices.offsets.to_numpy()
    key_offsets = subgroup_offsets[subgroup_indices.offsets.to_numpy()]
    rank_in_key = np.arange(len(chunk)) - np.repeat(
        key_offsets[:-1], np.diff(key_offsets)
    )
    pack_starts = np.flatnonzero(rank_in_key % PACK_ROWS == 0)
    inner_offsets = np.union1d(subgroup_offsets, pack_starts).astype(np.int32)
    outer_offsets = np.searchsorted(
        inner_offsets, np.append(pack_starts, len(chunk))
    ).astype(np.int32)

    columns = {key: ordered[key].take(pack_starts) for key in keys}
    max_times = np.maximum.reduceat(
        ordered[time_col].cast(pa.int64()).to_numpy(), pack_starts
    )
    columns[max_time_col] = pa.array(max_times).cast(ordered[time_col].type)
    columns[subkey] = pa.ListArray.from_arrays(
        outer_offsets, ordered[subkey].take(inner_offsets[:-1])
    )
    for name in ordered.schema.names:
        if name not in (*keys, subkey):
            values_by_subkey = pa.ListArray.from_arrays(inner_offsets, ordered[name])
            columns[name] = pa.ListArray.from_arrays(outer_offsets, values_by_subkey)
    return pa.RecordBatch.from_pydict(columns)


def _group_row_indices(
    table: pa.Table, keys: Sequence[str]
) -> tuple[pa.Table, pa.ListArray]:
    """Group `table` by `keys` and return the distinct key values and each group's row indices."""
    indexed = table.append_column("_row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    return groups.select(keys), groups["_row_list"].combine_chunks()
