"""Running array code on the batches of a DataFrame."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(run: Task) -> Task:
    """``run`` as a task that gives the memory it has freed back to the system.

    Spark keeps Python workers for later tasks; without this each one would go on
    holding as much as its largest task needed.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return task


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list], added: str) -> DataFrame:
    """``df`` with the columns of the schema string ``added``.

    ``compute`` gets an Arrow batch and returns one array per added column.
    Columns of ``df`` with the same names are replaced.
    """
    new = StructType.fromDDL(added)
    kept = df.drop(*[c for c in df.columns if c.lower() in {n.lower() for n in new.names}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *new.names])

    return kept.mapInArrow(tidy(run), StructType([*kept.schema.fields, *new.fields]))
