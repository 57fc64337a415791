"""Running per-load quality counts over a stream of raw rows.

The counts are a streaming aggregation keyed by load instant. No watermark is set, so a late
row counts toward its own load however late it is; the state holds one small row per load.
The accepted types are a static table joined to the stream; the planner broadcasts it when
its estimated size is under the broadcast threshold (it is the declared list of 14 values). Each micro-batch rewrites the small result table as a new version, and
the checkpoint makes a restart resume without counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.plans.profiles import accepted_values
from brewlake.schema import RAW_SCHEMA
from brewlake.session import ship_package
from brewlake.sources.store import VersionedTable


def quality_counts(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    acc = accepted.withColumnRenamed("value", "_acc").withColumn("_ok", F.lit(True))
    j = raw.join(acc, raw["brewery_type"] == acc["_acc"], "left")
    out = j.groupBy(F.col("ingestion_timestamp").alias("load_time")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(F.col("brewery_type").isNotNull() & F.col("_ok").isNull()).alias("invalid_types"),
    )
    return out.withColumn("null_id_pct", F.lit(100.0) * F.col("null_ids") / F.col("rows"))


def start(spark: SparkSession, source_dir: str, tests: DataFrame, result_root: str, checkpoint: str,
          files_per_batch: int = 1) -> VersionedTable:
    ship_package(spark)
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    counts = quality_counts(stream, accepted_values(tests))
    table = VersionedTable(spark, result_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        meta = table.current_meta()
        if meta is not None and int(meta) >= batch_id:
            return
        table.replace(batch, meta=str(batch_id))

    q = (counts.writeStream.outputMode("complete").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return table
