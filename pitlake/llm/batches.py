"""Apply Python functions to Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is at most ``limit``."""
    if len(weights):
        offsets = np.cumsum(weights, dtype=np.int64) - weights
        boundaries = [*find_run_starts(offsets // limit).tolist(), len(weights)]
        yield from map(slice, boundaries, boundaries[1:])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, by the byte size or list item count of one column."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for row_slice in slice_by_weight(
            length_fn(values).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric keys so that no group is split across batches.

    The caller must ensure that group sizes are bounded.
    """
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_group_start = find_run_starts(*(table[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield table[:last_group_start]
        buffered = table[last_group_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def as_strings(texts: pa.Array) -> list[str]:
    return texts.fill_null("").to_pylist()


def as_utf8(texts: pa.Array) -> list[bytes]:
    """Return UTF-8 bytes, whose ``split`` and ``lower`` only handle ASCII whitespace and letters."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    fields_ddl: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``fields_ddl`` by applying ``compute`` to each chunk of ``column``."""
    new_fields = StructType.fromDDL(fields_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    replaced_names = {name.lower() for name in new_fields.names}
    passthrough_idx = [
        i for i, name in enumerate(df.columns) if name.lower() not in replaced_names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_idx), *new_fields])
    names = schema.names

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column):
            computed = map(pa.array, compute(chunk.column(column)), arrow_types)
            yield pa.record_batch(
                [*map(chunk.column, passthrough_idx), *computed], names
            )

    return df.mapInArrow(append_columns, schema)
