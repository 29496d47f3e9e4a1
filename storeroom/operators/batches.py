"""Apply caller-supplied Python logic to batches of rows on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                batch_size: int = 10_000) -> DataFrame:
    """Run ``fn`` on every batch of at most ``batch_size`` rows; concatenate the outputs.

    Each batch's result is kept, so matches from every batch survive. Rows
    travel to Python as Arrow batches; select only the columns ``fn`` needs
    first, because Python logic cannot be pushed into the scan.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                out = fn(batch.slice(start, batch_size))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def filter_rows(row_test: Callable[[dict], bool], columns: list[str]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Batch function keeping ``columns`` of the rows for which ``row_test(row)`` is true."""

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = [bool(row_test(row)) for row in batch.to_pylist()]
        return batch.filter(pa.array(keep, type=pa.bool_())).select(columns)

    return fn
