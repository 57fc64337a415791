"""Streaming page ingestion: land each run date's records anew whenever pages of it arrive.

A retry may arrive long after the rest of its run, so no clock ever closes a run. Each micro-batch stores
its pages, by run date, and then judges the runs of the dates it touched over *all* their pages, with the
same rules as the batch ingestion. Their snapshots, records and quarantined pages are replaced as a whole.

So the result always equals a batch ingestion of the pages so far. A replayed micro-batch replaces its own
pages and changes nothing else. Bodies lie in storage, and the stream keeps no state but its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.plans.ingest import extract
from brewlake.sources import feed_pages as fp
from brewlake.sources.store import PartitionedTable

RECORD_SCHEMA = "feed_id long, run_date date, page int, pos int, record string, id string"


def _pages_table(spark: SparkSession, out_root: str) -> PartitionedTable:
    """Arrived pages, in one part for each run date and micro-batch (``<date>_<batch>``)."""
    return PartitionedTable(spark, f"{out_root}/pages", "arrival")


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Store the pages of one micro-batch and land the run dates they belong to."""
    pages = _pages_table(spark, out_root)
    arrival = F.concat_ws("_", F.col("run_date").cast("string"), F.lit(str(batch_id)))
    dates = {part.split("_")[0] for part in pages.write_all(batch.withColumn("arrival", arrival))}
    if not dates:
        return
    touched = pages.read([part for part in pages.manifest() if part.split("_")[0] in dates]).drop("arrival")
    found = extract(touched, f"{out_root}/snapshots", f"{out_root}/quarantine")
    PartitionedTable(spark, f"{out_root}/records", "run_date").write_all(found, replace=sorted(dates))


def start(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str, files_per_batch: int = 1):
    """Run the ingestion stream over every file available now; returns the finished query.

    ``out_root`` receives the arrived pages, a snapshot folder for each run date, the records and the
    quarantined pages. Rerunning with the same checkpoint only processes new files.
    """
    stream = spark.readStream.schema(fp.PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: land_batch(spark, batch, batch_id, out_root))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def read_records(spark: SparkSession, out_root: str) -> DataFrame:
    """The records of all runs that are good by the pages so far."""
    table = PartitionedTable(spark, f"{out_root}/records", "run_date")
    if not table.manifest():
        return spark.createDataFrame([], RECORD_SCHEMA)
    return table.read().select("feed_id", "run_date", "page", "pos", "record", "id")
