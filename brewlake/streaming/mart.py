"""A state mart kept current while raw rows stream in, late rows included.

Each micro-batch is merged into a :class:`~brewlake.plans.mart_state.MartState` under its
batch id: chosen rows are stored in hash buckets of the brewery id (a batch rewrites only
the buckets it touches) and the mart is kept as additive per-state counts. The state and
the batch id are committed together, so a replayed batch is skipped and a restart from the
stream's checkpoint gives the same final mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.plans.mart_state import MartState
from brewlake.session import ship_package
from brewlake.schema import RAW_SCHEMA


def start(spark: SparkSession, source_dir: str, state_root: str, checkpoint: str, files_per_batch: int = 1):
    """Run the mart stream over every file available now; the stored mart is current after it."""
    ship_package(spark)
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    state = MartState(spark, state_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        state.merge_batch(batch, batch_id)

    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return state


def stored_mart(spark: SparkSession, state_root: str) -> DataFrame:
    return MartState(spark, state_root).mart()
