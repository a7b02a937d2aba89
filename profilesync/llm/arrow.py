"""Arrow batches of tables with a ``text`` column, as ``mapInArrow`` passes them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Batches = Iterator[pa.RecordBatch]


def in_slices(batches: Batches, slice_bytes: int = 2_000_000) -> Batches:
    """The same rows in batches of about ``slice_bytes`` of text, one row at least.

    It bounds the memory that a step over whole texts needs.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // slice_bytes)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(size)]):
            yield batch.slice(start, end - start)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with a last column ``name``, in place of one of that name."""
    columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != name}
    return pa.RecordBatch.from_pydict(columns | {name: values})


def schema_with(table: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema that ``with_column`` gives for the columns ``added``, in that order."""
    kept = [f for f in table.schema.fields if f.name not in added]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])
