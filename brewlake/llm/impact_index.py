"""Exact search by inner product over an index whose postings are ordered by impact.

A posting is one non-zero component of one vector; its impact is the component's size. A search
takes the postings of a block of vectors segment by segment, largest impacts first, and adds them to
the scores of all vectors at once. What a vector has left is bounded by the length of its remaining
part (Cauchy-Schwarz). The search of a block stops when this proves that hardly any vector can still
be among the best; those that can are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.shared import read_table
from brewlake.llm.vectors import Best, compare_in_cells, integers, one_of_each, products, usable

#: Share of a block's postings that has been processed after each segment.
SEGMENTS = (0.5, 0.7, 0.85, 1.0)
#: Vectors in a block, and queries that search it at once. The first block is small: it sets the score to beat.
BLOCK = 1024
FIRST_BLOCK = 64
#: A search stops when at most one in so many vectors can be among the best.
FEW = 32


class ImpactIndex:
    """Postings of a block of vectors by descending impact, cut into segments."""

    def __init__(self, values: np.ndarray) -> None:
        self.shape = values.shape
        flat = values.ravel()
        posting = np.flatnonzero(flat)
        #: Where a posting stands: its vector times the number of components, plus its component.
        self.place = posting[np.argsort(-np.abs(flat[posting]), kind="stable")]
        self.impact = flat[self.place].astype(np.float64)
        self.ends = [round(share * len(self.place)) for share in SEGMENTS]
        owner = self.place // max(1, self.shape[1])
        square = self.impact**2
        #: Length of each vector's part that is left after each segment.
        self.left = [np.sqrt(np.bincount(owner[e:], square[e:], len(values))) for e in self.ends]

    def possible(self, queries: np.ndarray, beat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector that may score more than the query's ``beat``; no other pair does."""
        length = np.sqrt((queries**2).sum(axis=1))[:, None] * (1 + 1e-9)
        score = np.zeros((len(queries), self.shape[0]))
        start = 0
        for end, left in zip(self.ends, self.left):
            segment = np.zeros(self.shape)
            segment.ravel()[self.place[start:end]] = self.impact[start:end]
            score += queries @ segment.T
            start = end
            able = np.floor(score + length * left) > beat[:, None]
            if FEW * np.count_nonzero(able) <= able.size:
                break
        return np.nonzero(able)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query, exactly.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    counts as ``floor(256 * x)``, and scores must fit into 64 bits. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A query never finds rows with its own
    id, and finds all others if there are fewer than ``k``. Vectors of different lengths don't
    meet. Rows take no part if their id or vector is NULL or a component is NULL or not finite. Rows that
    repeat an id are all found; of queries that do, one is searched for.
    """

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, values = rows["vec_id"].to_numpy(), integers(rows)
        names, wanted = queries["vec_id"].to_numpy(), integers(queries)
        edges = [0, *range(FIRST_BLOCK, len(ids), BLOCK), len(ids)]
        blocks = [(start, ImpactIndex(values[start:end])) for start, end in zip(edges, edges[1:]) if start < end]
        found = []
        for s in range(0, len(names), BLOCK):
            name, query = names[s : s + BLOCK], wanted[s : s + BLOCK]
            best = Best(len(name), k)
            for start, index in blocks:
                q, row = index.possible(query.astype(np.float64), best.beat)
                other = ids[start + row] != name[q]
                q, row = q[other], start + row[other]
                best.add(q, ids[row], products(query, values, q, row))
            found.append(pa.table({"query_id": name[best.query], "vec_id": best.id, "score": best.score}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})

    pick = lambda df: usable(df).select(F.col("vec_id").cast("long"), "embedding")
    found = compare_in_cells(one_of_each(pick(queries)), pick(vectors), search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every row whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products(vectors, vectors.filter("vec_id % 50 = 0"))
