"""Sums of numeric tables that every task fills for its own rows."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Parts of a table that are added up apart from each other, so that no task holds the tables of all others.
PARTS = 256


def summed_table(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], size: int, dtype: str = "<i8") -> np.ndarray:
    """The sum over all tasks of a table of ``size`` numbers; ``add(table, batch)`` adds a batch of rows to its task's own.

    Tasks hand on their tables in compressed parts, and the driver gets only the sum.
    """

    def filled(batches):
        table, seen = np.zeros(size, dtype), False
        for batch in batches:
            add(table, batch)
            seen = True
        if seen:
            parts = [zlib.compress(p.tobytes(), 1) for p in np.array_split(table, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), pa.array(parts)], names=["part", "numbers"])

    def added(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for numbers in batch.column("numbers").to_pylist():
                total = total + np.frombuffer(zlib.decompress(numbers), dtype)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["part", "numbers"])

    schema = "part int, numbers binary"
    sums = rows.mapInArrow(filled, schema).groupBy("part").applyInArrow(added, schema).toArrow()
    found = dict(zip(sums["part"].to_pylist(), sums["numbers"].to_pylist(), strict=True))
    return np.concatenate([np.frombuffer(found[k], dtype) for k in range(PARTS)]) if found else np.zeros(size, dtype)
