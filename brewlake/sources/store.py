"""Storage for published tables: atomic replacement, partition replacement and catalog views.

Nothing stored is ever modified or deleted. A *versioned table* is a folder of immutable
versions (``_v/<version>``) plus a commit log (``_commits/``): replacing the table writes a
whole new version and then adds one commit file naming it. The newest commit is the live
version, so readers see the old or the new table, never a partial one, and a failed write
leaves the old table current. A commit file is created under a temporary name and renamed to
a fresh, never-used name, which is atomic on HDFS and local disks. All paths go through
Hadoop's FileSystem API, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically at a path that must not exist yet."""
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not create {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class CommitLog:
    """An append-only folder of small JSON commits; the newest (by name) is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def commit(self, payload: dict) -> None:
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}.json"
        create_text_file(self.spark, f"{self.folder}/{name}", json.dumps(payload, sort_keys=True))

    def latest(self) -> dict | None:
        fs, p = _fs(self.spark, self.folder)
        if not fs.exists(p):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        names = sorted(n for n in names if n.endswith(".json") and not n.startswith("."))
        if not names:
            return None
        return json.loads(read_text_file(self.spark, f"{self.folder}/{names[-1]}"))


def enforce_nullability(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a schema and enforce its required columns (Parquet reads all back as nullable).

    A NULL in a required column fails the query instead of being stored or returned. The
    trailing ``coalesce`` default is never reached; it only lets Spark declare the column
    non-nullable again.
    """
    from pyspark.sql import functions as F

    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            guarded = F.when(c.isNotNull(), c).otherwise(
                F.raise_error(F.lit(f"NULL in required column {f.name}")).cast(f.dataType)
            )
            c = F.coalesce(guarded, F.lit(0).cast("timestamp").cast(f.dataType)
                           if isinstance(f.dataType, (T.TimestampType, T.DateType)) else F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


class VersionedTable:
    """A table replaced atomically by writing a new version and committing it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def _current(self) -> tuple[str | None, str | None]:
        c = self.log.latest()
        return (c["version"], c.get("meta")) if c else (None, None)

    def current_version(self) -> str | None:
        return self._current()[0]

    def current_meta(self) -> str | None:
        """The note stored with the current version (e.g. the last load merged into it)."""
        return self._current()[1]

    def current_path(self) -> str | None:
        v = self.current_version()
        return f"{self.root}/_v/{v}" if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def new_version_path(self) -> tuple[str, str]:
        version = uuid.uuid4().hex
        return version, f"{self.root}/_v/{version}"

    def commit(self, version: str, meta: str | None = None) -> None:
        """Make a fully written version current, with an optional note."""
        self.log.commit({"version": version, "meta": meta})

    def replace(self, df: DataFrame, partition_by: list[str] | None = None, meta: str | None = None) -> str:
        """Write ``df`` as a new version and make it current; returns the version path."""
        version, path = self.new_version_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(version, meta)
        return path

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no table at {self.root}")
        if schema is None:
            return self.spark.read.parquet(path)
        return enforce_nullability(self.spark.read.schema(schema).parquet(path), schema)


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """``CREATE DATABASE IF NOT EXISTS`` with its files under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def publish_view(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Publish a DataFrame-defined layer as a session view, recomputed on each read."""
    df.createOrReplaceTempView(name)


class PartitionedTable:
    """A table split by one key (e.g. ``run_date``) whose partitions are replaced atomically.

    Each partition's rows live in an immutable folder; a manifest, kept as a commit log,
    maps partition values to folders. Replacing a partition writes its new folder first and
    then commits a new manifest, so readers see the old or the new rows of that partition
    and all other partitions untouched. An empty replacement drops the partition from the
    manifest (which Spark's dynamic partition overwrite cannot do). ``fmt='text'`` stores a
    single string column ``record`` as lines (used for JSON Lines snapshots).
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.fmt = fmt
        self.log = CommitLog(spark, f"{self.root}/_manifests")

    def manifest(self) -> dict[str, str]:
        return self.log.latest() or {}

    def _rows(self, df: DataFrame) -> DataFrame:
        if self.fmt == "text":
            return df.select("record")
        return enforce_nullability(df, self.schema) if self.schema is not None else df

    def write_all(self, df: DataFrame, order_by: list[str] | None = None, replace: list[str] | None = None,
                  present: list[str] | None = None) -> list[str]:
        """Replace the partitions present in ``df`` with its rows, in one manifest commit.

        ``order_by`` sorts rows within each file (after the partition key, so Spark adds no
        sort of its own); partitions listed in ``replace`` but absent from ``df`` are dropped,
        unless ``present`` lists them too: those are then there without rows.
        """
        from pyspark.sql import functions as F

        version = uuid.uuid4().hex
        path = f"{self.root}/_p/{version}"
        tagged = df.withColumn("_part", F.col(self.key).cast("string"))
        if order_by:
            tagged = tagged.sortWithinPartitions("_part", *order_by)
        tagged = tagged.select("_part", "record") if self.fmt == "text" else self._rows(tagged).withColumn(
            "_part", F.col(self.key).cast("string"))
        writer = tagged.write.partitionBy("_part")
        writer.text(path) if self.fmt == "text" else writer.parquet(path)
        fs, p = _fs(self.spark, path)
        found = [st.getPath().getName().split("=", 1)[1] for st in fs.listStatus(p)
                 if st.isDirectory() and st.getPath().getName().startswith("_part=")]
        m = self.manifest()
        for value in replace or []:
            m.pop(str(value), None)
        for value in found:
            m[_unescape(value)] = f"_p/{version}/_part={value}"
        without_rows = sorted({str(v) for v in present or []} - {_unescape(v) for v in found})
        if without_rows:
            none = (tagged.drop("_part") if self.fmt == "text" else self._rows(df)).limit(0)
            writer = none.write
            writer.text(f"{path}-empty") if self.fmt == "text" else writer.parquet(f"{path}-empty")
            m.update(dict.fromkeys(without_rows, f"_p/{version}-empty"))
        self.log.commit(m)
        return [_unescape(v) for v in found]

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Make ``df`` (rows whose key equals ``value``) the whole content of that partition."""
        version = uuid.uuid4().hex
        path = f"{self.root}/_p/{version}"
        writer = self._rows(df).write
        writer.text(path) if self.fmt == "text" else writer.parquet(path)
        empty = (self.spark.read.text(path) if self.fmt == "text" else self.spark.read.parquet(path)).limit(1).count() == 0
        m = self.manifest()
        if empty:
            m.pop(str(value), None)
        else:
            m[str(value)] = f"_p/{version}"
        self.log.commit(m)

    def partition_path(self, value: str) -> str | None:
        rel = self.manifest().get(str(value))
        return f"{self.root}/{rel}" if rel else None

    def read(self, values: list[str] | None = None) -> DataFrame:
        m = self.manifest()
        keep = [f"{self.root}/{p}" for v, p in sorted(m.items()) if values is None or v in values]
        if self.schema is None:
            if not keep:
                raise FileNotFoundError(f"no partitions at {self.root}")
            return self.spark.read.parquet(*keep)
        if not keep:
            return self.spark.createDataFrame([], self.schema)
        return enforce_nullability(self.spark.read.schema(self.schema).parquet(*keep), self.schema)


def _unescape(value: str) -> str:
    from urllib.parse import unquote

    return unquote(value)
