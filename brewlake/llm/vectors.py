"""What the vector operators share: usable rows, integer components, cells to compare in, best rows so far."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.session import ship_package

#: Components of the queries, or of the rows, that one task compares.
CELL_VALUES = 4_000_000
#: Components multiplied at once when pairs are scored.
PRODUCTS = 1 << 22


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a ``vec_id`` and an ``embedding`` in which every component is a finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))


def one_of_each(queries: DataFrame) -> DataFrame:
    """One query for each ``vec_id``: the one whose other columns come first."""
    rest = F.struct(*(c for c in queries.columns if c != "vec_id"))
    return queries.groupBy("vec_id").agg(F.min(rest).alias("q")).select("vec_id", "q.*")


def integers(table: pa.Table, scale: int = 256) -> np.ndarray:
    """``floor(scale * x)`` for each component, a row for each vector."""
    values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values.astype(np.float64)).astype(np.int64).reshape(table.num_rows, -1 if table.num_rows and len(values) else 0)


def compare_in_cells(
    queries: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to cells in which each query meets each row of its length exactly once.

    Queries are dealt into batches and rows into parts of bounded size, both by a hash of
    ``vec_id``. A cell is one batch with one part.
    """
    spark = rows.sparkSession
    ship_package(spark)
    total = lambda df: df.agg(F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()[0]
    batches = total(queries) // CELL_VALUES + 1
    parts = max(total(rows) // CELL_VALUES + 1, 2 * spark.sparkContext.defaultParallelism // batches, 1)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit("cell")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("embedding").alias("length")
    # New column references, as queries usually come from the same table as the rows.
    queries = queries.select(*(F.col(c).alias(c) for c in queries.columns), length, dealt(batches).alias("batch"), every(parts).alias("part"))
    rows = rows.select("*", length, every(batches).alias("batch"), dealt(parts).alias("part"))
    cell = ["length", "batch", "part"]
    return queries.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(work, schema)


def products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Integer inner products of the rows ``left[i]`` with ``right[j]``."""
    step = max(1, PRODUCTS // max(1, left.shape[1]))
    parts = [np.einsum("ij,ij->i", left[i[s : s + step]], right[j[s : s + step]]) for s in range(0, len(i), step)]
    return np.concatenate([np.empty(0, np.int64), *parts])


class Best:
    """The first ``k`` rows found so far for each of ``n`` queries: highest score first, ties by smaller id."""

    def __init__(self, n: int, k: int) -> None:
        self.k = k
        self.query = self.id = self.score = np.empty(0, np.int64)
        #: A row must score more than this to come in, if its id is larger than all before.
        self.beat = np.full(n, -np.inf)

    def add(self, query: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        query, id, score = (np.concatenate(x) for x in ((self.query, query), (self.id, id), (self.score, score)))
        order = np.lexsort((id, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        keep = order[place < self.k]
        self.query, self.id, self.score = query[keep], id[keep], score[keep]
        last = order[place == self.k - 1]
        self.beat[query[last]] = score[last]
