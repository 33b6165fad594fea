"""Vectors of whole numbers, packed into bytes so that tasks read them without copying."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = np.dtype("<i4")


def _packed(values: np.ndarray) -> pa.Array:
    """One binary value for each row."""
    width = values.shape[1] * _NUMBER.itemsize
    offsets = np.arange(len(values) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(values), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values, _NUMBER))]).cast(pa.binary())


def unpacked(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of a batch as rows of 64-bit numbers."""
    if not len(column):
        return np.empty((0, dimensions), np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), _NUMBER).reshape(-1, dimensions).astype(np.int64)


def whole_vectors(vectors: DataFrame, column: str, dimensions: int, scale: int, limit: int) -> DataFrame:
    """Vectors with each component ``x`` as ``floor(scale * x)``, packed; other columns stay.

    Only vectors of exactly ``dimensions`` components are kept, none of them null, not
    finite or beyond ``limit`` once scaled.
    """
    others = [f for f in vectors.schema if f.name != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column(column)), dimensions)
            batch = batch.filter(fits)  # a null length is no match
            numbers = batch.column(column).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore", invalid="ignore"):
                numbers = np.floor(numbers.reshape(-1, dimensions) * scale)
                kept = (np.abs(numbers) <= limit).all(axis=1)  # false for what is not a number
            batch = batch.filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), _packed(numbers[kept])], [*(f.name for f in others), column])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), f"`{column}` binary"])
    return vectors.select(*(F.col(f"`{f.name}`") for f in others), F.col(f"`{column}`").cast("array<double>")).mapInArrow(run, schema)
