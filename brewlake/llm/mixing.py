"""Mixing sources to target weights: a Pfair schedule of their blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.shared import read_table

#: Groups by id hash in which rows are counted, for each part of the output.
GROUPS_PER_PART = 4
SCHEDULE = "source long, first_block long, last_block long, slot long, blocks long, period long, places array<long>"


def pfair_places(units: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source within one period of ``sum(units)`` slots.

    Block ``j`` (from 0) of a source with ``u`` of ``p`` units is released at ``floor(j p / u)`` and
    due by ``ceil((j + 1) p / u)``. Each slot goes to the released block due first, so that at any
    time every source is less than one block away from its share.
    """
    period = sum(units.values())
    waiting = [(0, n, source) for n, source in enumerate(units)]
    ready: list[tuple[int, int, str | None]] = []
    places: dict[str | None, list[int]] = {source: [] for source in units}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, n, source = heappop(waiting)
            heappush(ready, (-(-(len(places[source]) + 1) * period // units[source]), n, source))
        _, n, source = heappop(ready)
        places[source].append(slot)
        heappush(waiting, (len(places[source]) * period // units[source], n, source))
    return places


def schedule(blocks: Mapping[str | None, int], units: Mapping[str | None, int]) -> list[tuple]:
    """Where all blocks of all sources go, as rows of ``SCHEDULE``.

    When a source has run out, the others go on with their weights relative to each other, in a
    new phase. A source without blocks is left out.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    done = dict.fromkeys(left, 0)
    rows, begin = [], 0
    while left:
        places = pfair_places({s: units[s] for s in left})
        period = sum(map(len, places.values()))
        slot_of = lambda s, j: j // len(places[s]) * period + places[s][j % len(places[s])]
        length = min(slot_of(s, n - 1) for s, n in left.items()) + 1
        for s in list(left):
            used = length // period * len(places[s]) + sum(x < length % period for x in places[s])
            if used:
                rows.append((s, done[s], done[s] + used - 1, begin, len(places[s]), period, places[s]))
            done[s] += used
            left[s] -= used
            if not left[s]:
                del left[s]
        begin += length
    return rows


def smoothed_units(rows: Mapping[str | None, int], power: float = 0.5, total: int = 1000) -> dict[str | None, int]:
    """Target weights that favour small sources: shares of ``rows ** power``, in about ``total`` units."""
    sizes = {s: n**power for s, n in rows.items()}
    return {s: max(1, round(total * x / sum(sizes.values()))) for s, x in sizes.items()}


def blocks_before(rows: list[tuple], slot: int) -> int:
    """How many blocks of a source stand before ``slot``; ``rows`` are its rows of ``SCHEDULE``."""
    done = 0
    for _, first, last, begin, blocks, period, places in rows:
        if begin < slot:
            turns, rest = divmod(slot - begin, period)
            done += min(last - first + 1, turns * blocks + bisect_left(places, rest))
    return done


def _cuts(narrow: DataFrame, counts: list[int], ranks: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The draws that split each source at the given ``ranks``, and how many of its rows are drawn before.

    ``narrow`` has ``source`` and ``draw``. Rows are counted in groups by ``draw``; only those in a group
    with a cut are then put in order.
    """
    group = F.floor((F.col("draw") / 2.0**64 + 0.5) * groups).cast("long")
    narrow = narrow.select("source", "draw", F.least(group, F.lit(groups - 1)).alias("group"))
    sizes = np.zeros((len(counts), groups), np.int64)
    for r in narrow.groupBy("source", "group").agg(F.count("*").alias("n")).toLocalIterator():
        sizes[r.source, r.group] = r.n
    ends = sizes.cumsum(axis=1)
    wanted = []
    for s, n in enumerate(counts):
        for k in np.flatnonzero(ranks[s] < n):
            g = int(np.searchsorted(ends[s], ranks[s, k], "right"))
            wanted.append((s, g, int(k), int(ends[s, g] - sizes[s, g]), int(ranks[s, k])))
    draws, before = np.full(ranks.shape, np.iinfo(np.int64).max), np.tile(np.array(counts)[:, None], ranks.shape[1])
    cuts = F.broadcast(narrow.sparkSession.createDataFrame(wanted, "source long, group long, cut long, before long, rank long"))
    held = narrow.join(F.broadcast(cuts.select("source", "group").distinct()), ["source", "group"], "left_semi")
    order = Window.partitionBy("source", "group").orderBy("draw")
    held = held.withColumn("place", F.row_number().over(order) - 1).withColumn("smaller", F.rank().over(order) - 1)
    held = held.join(cuts, ["source", "group"]).filter(F.col("before") + F.col("place") == F.col("rank"))
    for r in held.select("source", "cut", "draw", (F.col("before") + F.col("smaller")).alias("n")).toLocalIterator():
        draws[r.source, r.cut], before[r.source, r.cut] = r.draw, r.n
    return draws, before


def mix_sources(docs: DataFrame, units: Mapping[str | None, int] | None = None, block_rows: int = 16) -> DataFrame:
    """Order all rows so that the sources follow their target weights from the start.

    ``units`` gives each source's weight as a whole number; a source it doesn't name gets one unit,
    and without it weights follow ``smoothed_units``. The rows of a source are drawn in order of a hash
    of their id, in blocks of ``block_rows``. Returns all rows and columns of ``docs``, sorted, with
    ``mix_position``: unique and rising, with gaps after blocks that are not full. It replaces a column of
    that name. NULL counts as a source of its own. Rows that share source and id stay together; should
    the output be split there, they may stand a little out of order, still with positions of their own.

    Whole rows are shuffled once, straight to their part of the output: the ids alone tell where each part
    begins in each source. The driver holds some numbers for each source and part, which suits some hundreds
    of sources.
    """
    spark = docs.sparkSession
    data = [c for c in docs.columns if c.lower() != "mix_position"]
    name = F.col("source").cast("string")
    found = docs.groupBy(name.alias("source")).agg(F.count("*").alias("n")).orderBy("source").collect()
    names, counts = [r.source for r in found], [r.n for r in found]
    units = smoothed_units(dict(zip(names, counts))) if units is None else {s: units.get(s, 1) for s in names}
    plan = schedule({i: -(-n // block_rows) for i, n in enumerate(counts)}, {i: units[s] for i, s in enumerate(names)})
    slots = sum(-(-n // block_rows) for n in counts)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = [[row for row in plan if row[0] == i] for i in range(len(names))]
    ranks = np.array([[blocks_before(rows, slots * k // parts) * block_rows for k in range(1, parts)] for rows in own], np.int64)

    numbered = F.broadcast(spark.createDataFrame([(s, i) for i, s in enumerate(names)], "name string, source long"))
    row = F.struct(*(F.col(c) for c in data)).alias("row")
    dealt = docs.select(name.alias("of"), F.xxhash64("doc_id", F.lit("mix")).alias("draw"), row)
    dealt = dealt.join(numbered, F.col("of").eqNullSafe(F.col("name"))).select("source", "draw", "row")
    draws, before = _cuts(dealt.select("source", "draw"), counts, ranks.reshape(len(names), parts - 1), GROUPS_PER_PART * parts)

    @F.pandas_udf("part int, start long")
    def place(source: pd.Series, draw: pd.Series) -> pd.DataFrame:
        part, start = np.zeros(len(draw), np.int32), np.zeros(len(draw), np.int64)
        for s in source.unique():
            at = (source == s).to_numpy()
            part[at] = np.searchsorted(draws[s], draw[at], "right")
            start[at] = np.append(0, before[s])[part[at]]
        return pd.DataFrame({"part": part, "start": start})

    dealt = dealt.withColumn("to", place("source", "draw")).select("source", "draw", "row", "to.part", "to.start")
    within = Window.partitionBy("part", "source").orderBy("draw")
    ranked = dealt.repartitionById(parts, F.col("part")).withColumn("rank", F.col("start") + F.row_number().over(within) - 1)
    block = F.floor(F.col("rank") / block_rows)
    at = block - F.col("p.first_block")
    slot = F.col("p.slot") + F.floor(at / F.col("p.blocks")) * F.col("p.period") + F.get("p.places", (at % F.col("p.blocks")).cast("int"))
    placed = ranked.join(
        F.broadcast(spark.createDataFrame(plan, SCHEDULE)).alias("p"),
        (ranked["source"] == F.col("p.source")) & block.between(F.col("p.first_block"), F.col("p.last_block")),
    )
    position = (slot * block_rows + F.col("rank") % block_rows).cast("long").alias("mix_position")
    return placed.select("row.*", position).sortWithinPartitions("mix_position")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training order, small sources favoured by the square root of their size."""
    return mix_sources(read_table(spark, folder, "documents"))
