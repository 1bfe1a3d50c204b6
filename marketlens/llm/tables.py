"""Tables of counts that tasks fill side by side and Spark adds up, and rows that a task handles together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PART = 1 << 15


def summed(docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the ``size`` numbers that ``count`` returns for each partition of ``docs``.

    Each task sends its numbers in parts, and the parts are added up by as many
    groups, so neither a task nor the driver holds more than one whole table.
    """

    def parts(batches):
        total = np.asarray(count(batches), np.float64)
        for i in range(0, size, _PART):
            if (part := total[i : i + _PART]).any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([i // _PART], pa.int32()), "numbers": pa.array([part.tobytes()], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                values = np.frombuffer(numbers.as_buffer(), np.float64)
                sums[part] = sums[part] + values if part in sums else values
        for part, values in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "numbers": pa.array([values.tobytes()], pa.binary())})

    schema, out = "part int, numbers binary", np.zeros(size)
    for part, numbers in docs.mapInArrow(parts, schema).repartition("part").mapInArrow(add, schema).collect():
        values = np.frombuffer(bytes(numbers), np.float64)
        out[part * _PART :][: len(values)] = values
    return out


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """A task's rows in batches of ``rows`` or more, but for the last: Spark hands them over in much smaller ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)
