"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "brewlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library's plans assume.

    ANSI mode stays on. AQE coalesces small shuffles, splits skewed partitions and turns a
    join into a broadcast join only after it has measured the small side at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``), shared storage on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for the library's stored tables, below the warehouse folder."""
    return "/".join([warehouse_dir(spark), "brewlake", *parts])


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path below the warehouse folder, for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured checkpoint folder, if any."""
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the cluster's checkpoint folder (``spark.checkpoint.dir``).

    It is read from the session. Only when none is configured is one set: ``fallback`` if
    given (tests), else a folder below the warehouse, which is shared storage on a cluster.
    """
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(found)
        return found
    target = fallback or work_path(spark, "_checkpoints")
    if fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(target)
    return target


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on the executors' Python workers (once per session).

    Jobs that run Python on the workers (Arrow-batched pandas functions, streaming state
    processors) pickle functions by reference to this package, so the workers must be able
    to import it. The package folder is zipped on the driver and added with ``addPyFile``,
    which Spark distributes to every executor, as ``spark-submit --py-files`` would.
    """
    import shutil
    import tempfile

    folder = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    name = os.path.basename(folder)
    sc = spark.sparkContext
    shipped = getattr(sc, "_brewlake_shipped", set())
    if name in shipped:
        return
    staging = tempfile.mkdtemp(prefix=f"{name}-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, name), "zip", os.path.dirname(folder), name)
    sc.addPyFile(archive)
    shipped.add(name)
    sc._brewlake_shipped = shipped
