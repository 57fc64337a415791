"""What the text operators share: intermediate tables, Arrow batches and Python packages on workers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import ensure_checkpoint_dir, ship_package

#: Rows of ids or of short facts that may be broadcast, once counted; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Text handled at once by the vectorised functions; a longer text is handled alone.
SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from the files: they neither repeat the work nor depend on what an
    executor holds.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows of ``df`` and have it broadcast in joins only if they are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def map_slices(df: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str, text: str = "text") -> DataFrame:
    """Apply ``work`` to Arrow tables of about ``SLICE_BYTES`` of text each, within Spark's tasks."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield from work(part).to_batches()

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``SLICE_BYTES`` of text, one row at least."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch[text]).to_pylist()):
        if size and size + (n or 0) > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)
