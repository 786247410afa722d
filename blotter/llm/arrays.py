"""Sums of NumPy arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays, none of them null, as a matrix with one line per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(frame: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all batches of `measure`, which gives a flat array of `size` numbers of the SQL type `kind`.

    Every task adds up its own batches, so that one array of each task is shuffled; the driver gets one array.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "value"])

    rows = frame.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    out[[r.cell for r in rows]] = [r.value for r in rows]
    return out
