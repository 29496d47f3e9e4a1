"""Small helpers shared by the corpus operators: reading tables, mapping text columns, scratch tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from storeroom.session import scratch_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``<root>/<name>.parquet``, a file or a folder, on any file system Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


BATCH_BYTES = "8m"  # texts may be long, so batches go by size; a single longer text is a batch of its own


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; a batch may map to None, which adds no rows."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def text_runs(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs of rows [start, stop) of about ``max_bytes`` each.

    A text longer than that is a run of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > max_bytes:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def map_text_runs(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema, text: int, max_bytes: int) -> DataFrame:
    """Like map_batches, but ``function`` gets runs of rows with about ``max_bytes`` in column number ``text``, one after the other."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_runs(batch.column(text), max_bytes):
                out = function(batch.slice(start, stop - start))
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back: it is computed once and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
