"""Near-duplicate documents: an exact Jaccard join of word n-gram sets through prefix trees.

All n-grams have one global order. Two sets that are similar enough must share an n-gram among
the first few of each, so documents meet in *blocks* named after the smallest set that shares
such an n-gram with them. Within a block the sets stand in a prefix tree, most frequent n-grams
first. A lookup walks down the tree, counts the overlap of a shared branch once, and leaves a
branch as soon as what remains of it could no longer reach the overlap needed.

A document takes part only if enough of its n-grams of low value occur elsewhere at all. That
leaves out most of those that share no more than a passage with others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.shared import broadcast_if_small, map_slices, read_table, slices, stored
from brewlake.llm.words import mix, run_hashes, shingles, words_of
from brewlake.operators.graph import connected_components

#: N-grams known as frequent. They only steer the global order: any table gives the same links.
FREQUENT_NGRAMS = 200_000
#: N-grams of the sets compared at once; larger blocks are split and compared part by part.
BLOCK_NGRAMS = 1_000_000
#: A smaller set counts as so many n-grams, which bounds the number of sets compared at once.
SET_NGRAMS = 100
#: About so many sets of a split block meet all others at once, so that its parts grow together.
HUBS = 16


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text: values, their text, where each text's begin, and each set's hash."""
    value, first = shingles(words_of(texts), size)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value), dtype=np.uint64)])
    return value, text, first, mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent n-grams, rarest first. Repeats within a slice of text are counted, then summed."""

    def repeats(part: pa.RecordBatch) -> pa.Table:
        value, count = np.unique(ngram_sets(part["text"], size)[0], return_counts=True)
        return pa.table({"ngram": value[count > 1].view(np.int64), "n": count[count > 1]})

    counts = map_slices(docs.select("text"), repeats, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "ngram").limit(FREQUENT_NGRAMS).toPandas()
    return top["ngram"].to_numpy(np.int64)[::-1].copy().view(np.uint64)


class GlobalOrder:
    """Rare n-grams by value, then frequent ones from the rarest to the most frequent."""

    def __init__(self, frequent: np.ndarray) -> None:
        order = np.argsort(frequent)
        self.known, self.place = frequent[order], (order + 1).astype(np.int32)

    def rank(self, value: np.ndarray) -> np.ndarray:
        """0 for a rare n-gram, else its place among the frequent ones."""
        if not len(self.known):
            return np.zeros(len(value), np.int32)
        at = np.minimum(np.searchsorted(self.known, value), len(self.known) - 1)
        return np.where(self.known[at] == value, self.place[at], 0)


class PrefixTree:
    """Sets as paths of ``strip`` n-grams a level; equal beginnings share their nodes.

    A level is built when a lookup first reaches it.
    """

    def __init__(self, tokens: np.ndarray, first: np.ndarray, vocabulary: int) -> None:
        self.tokens, self.first, self.vocabulary = tokens, first, vocabulary
        self.size = np.diff(first)
        self.strip = max(32, -(-int(self.size.max(initial=0)) // 16))
        self.path = np.zeros(len(self.size), np.uint64)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes' n-grams, padded with one that no set holds, and each set's node (-1: it has ended)."""
        while len(self.levels) <= depth:
            at = len(self.levels) * self.strip
            here = np.flatnonzero(self.size > at)
            start = self.first[here] + at
            end = np.minimum(start + self.strip, self.first[here + 1])
            strips = run_hashes(self.tokens.astype(np.uint64) + np.uint64(1), start, end)
            self.path[here] = mix(self.path[here] + strips)
            _, one, node = np.unique(self.path[here], return_index=True, return_inverse=True)
            place = start[one][:, None] + np.arange(self.strip)
            held = self.tokens[np.minimum(place, len(self.tokens) - 1)]
            of = np.full(len(self.size), -1)
            of[here] = node
            self.levels.append((np.where(place < end[one][:, None], held, self.vocabulary), of))
        return self.levels[depth]

    def similar(self, wanted: np.ndarray, size: int, among: np.ndarray, need: np.ndarray) -> np.ndarray:
        """The sets of ``among`` that share ``need`` n-grams (by set) with one of ``size``, flagged by ``wanted``."""
        alive = among[np.minimum(self.size[among], size) >= need[among]]
        overlap = np.zeros(len(self.size), np.int64)
        depth = 0
        while len(walking := alive[self.size[alive] > depth * self.strip]):
            nodes, of = self.level(depth)
            depth += 1
            node, back = np.unique(of[walking], return_inverse=True)
            overlap[walking] += wanted[nodes[node]].sum(axis=1, dtype=np.int64)[back]
            left = np.maximum(self.size[alive] - depth * self.strip, 0)
            alive = alive[overlap[alive] + np.minimum(left, size - overlap[alive]) >= need[alive]]
        return alive


def link_block(value: np.ndarray, first: np.ndarray, rank: np.ndarray, known: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block the first set of its component, by links within the block.

    Sets with equal ``known`` belong together from the start. A lookup skips the sets that are
    already in its own component, so large groups of copies cost little.
    """
    grams, one, token = np.unique(value, return_index=True, return_inverse=True)
    place = np.empty(len(grams), np.int64)
    place[np.lexsort((grams, -rank[one]))] = np.arange(len(grams))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    token = place[token]
    token = token[np.lexsort((token, owner))]
    tree = PrefixTree(token, first, len(grams))
    _, leader, of = np.unique(known, return_index=True, return_inverse=True)
    component = leader[of]
    wanted = np.zeros(len(grams) + 1, np.uint8)
    for q in range(len(component) - 1):
        among = q + 1 + np.flatnonzero(component[q + 1 :] != component[q])
        need = -(-percent * (tree.size[q] + tree.size) // (100 + percent))
        among = among[np.minimum(tree.size[among], tree.size[q]) >= need[among]]
        if not len(among):
            continue
        own = token[first[q] : first[q + 1]]
        wanted[own] = 1
        found = np.unique(component[tree.similar(wanted, len(own), among, need)])
        wanted[own] = 0
        if len(found):
            joined = np.append(found, component[q])
            component[np.isin(component, joined)] = joined.min()
    return component


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams are similar, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are parted by ASCII
    white space, with A-Z in lower case. A text with fewer than ``words`` words counts as one
    n-gram; an empty or NULL text has none and is linked with nothing. Two documents link when
    the intersection of their sets holds at least ``percent`` % of the union. Returns one row for
    each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the
    document's group. Repeated rows fall into one group; a NULL id takes part but names no group.
    """
    spark = docs.sparkSession
    order = spark.sparkContext.broadcast(GlobalOrder(_frequent(docs, words)))
    # Of n n-grams, n - n * percent / 100 at most may be missing from a similar set. Rare ones below
    # ``low`` are somewhat more than that: all but the missing ones must occur in another set.
    low = np.uint64((105 - percent) * (1 << 64) // 100)

    def beginnings(part: pa.RecordBatch) -> pa.Table:
        value, text, first, name = ngram_sets(part["text"], words)
        rank = order.value.rank(value)
        by = np.lexsort((value, rank, text))
        n = np.diff(first)
        missing = n - -(-percent * n // 100)
        few = np.bincount(text[(rank == 0) & (value < low)], minlength=len(n))
        keep = np.where(n > 0, np.maximum(missing + 1, few), 0)
        ends = np.concatenate([[0], np.cumsum(keep)])
        at = np.arange(ends[-1]) + np.repeat(first[:-1] - ends[:-1], keep)
        return pa.table({
            "doc_id": part["doc_id"],
            "n_shingles": n,
            "set_id": pa.array(name, mask=n == 0),
            "least_shared": np.maximum(few - missing, 1),
            "beginning": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value[by][at].view(np.int64))),
        })

    sets = stored(map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"), beginnings,
        "doc_id long, n_shingles long, set_id long, least_shared long, beginning array<long>",
    ), "ngram-sets")
    groups = _groups(docs, sets, order, words, percent).select(F.col("id").alias("set_id"), "component")
    rows = sets.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    smallest = rows.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _groups(docs: DataFrame, sets: DataFrame, order, words: int, percent: int) -> DataFrame:
    """``(id, component)`` of the distinct sets that are linked with another one.

    First each set is compared in one block only, the one it shares most with. Most copies find
    each other there. Then only sets that share enough with *other* groups are left; in each of
    their blocks everything outside the largest group is compared with all of the block.
    """
    facts = stored(sets.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("least_shared").alias("least_shared")
    ), "set-facts")
    members = _block_members(sets, "set_id", facts, "candidates")

    def named(part: pa.RecordBatch) -> pa.Table:
        return pa.table({"set_id": ngram_sets(part["text"], words)[3], "text": part["text"]})

    needed = broadcast_if_small(members.select("set_id").distinct())
    texts = map_slices(docs.select("text"), named, "set_id long, text string").join(needed, "set_id", "left_semi")
    texts = stored(texts.groupBy("set_id").agg(F.first("text").alias("text")), "candidate-texts")

    def compare(block: pa.Table) -> pa.Table:
        _, of, count = np.unique(block["known"].to_numpy(), return_inverse=True, return_counts=True)
        block = block.take(np.argsort(count[of], kind="stable"))  # the largest group last: it is only looked up in
        known = block["known"].to_numpy()
        parts = [ngram_sets(part["text"], words) for batch in block.to_batches() for part in slices(batch, "text")]
        value, name = np.concatenate([p[0] for p in parts]), np.concatenate([p[3] for p in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
        del parts
        component = link_block(value, first, order.value.rank(value), known, percent)
        leaders = np.unique(known, return_index=True)[1]
        moved = leaders[component[leaders] != leaders]
        return pa.table({"src": name[moved], "dst": name[component[moved]]})

    def links(members: DataFrame, name: str) -> DataFrame:
        cells = broadcast_if_small(stored(_cells(members, percent), "cells"))
        return stored(texts.join(cells, "set_id").groupBy("block", "a", "b").applyInArrow(compare, "src long, dst long"), name)

    home = members.groupBy("set_id", "n_shingles").agg(F.max_by("block", F.struct("n", -F.col("block"))).alias("block"))
    hubs = F.pmod(F.xxhash64("set_id", F.lit("hub")), "members") < HUBS
    home = home.join(home.groupBy("block").agg(F.count("*").alias("members")), "block")
    groups = connected_components(links(home.select("*", F.col("set_id").alias("known"), hubs.alias("seeks")), "home-links"))
    groups = stored(groups, "home-groups")

    known = members.select("set_id").distinct().join(groups, F.col("set_id") == F.col("id"), "left").select(
        "set_id", F.coalesce("component", "set_id").alias("known")
    )
    known = broadcast_if_small(stored(known, "known-groups"))
    members = _block_members(sets.join(known, "set_id"), "known", facts, "other-candidates").join(known, "set_id")
    largest = members.groupBy("block", "known").agg(F.sum("n_shingles").alias("n")).groupBy("block").agg(
        F.max_by("known", F.struct("n", "known")).alias("largest"), F.count("*").alias("groups")
    ).filter("groups > 1")
    members = members.join(largest, "block").withColumn("seeks", F.col("known") != F.col("largest"))
    rest = links(members.select("block", "set_id", "n_shingles", "known", "seeks"), "other-links")
    return connected_components(groups.select(F.col("id").alias("src"), F.col("component").alias("dst")).union(rest))


def _block_members(sets: DataFrame, known: str, facts: DataFrame, name: str) -> DataFrame:
    """Sets by the blocks they meet in: ``block``, ``set_id``, ``n_shingles`` and ``n``, n-grams shared.

    A block holds the sets that share an n-gram with the same smallest group (column ``known``). Sets
    that share too few n-grams with other groups to be similar to any of them are left out. The n-grams
    are shuffled once, with nothing but their set and group; what else is known of a set joins later.
    """
    meeting = sets.select(*{"set_id": 0, known: 0}, F.explode("beginning").alias("ngram"))
    same = Window.partitionBy("ngram")
    members = meeting.select("set_id", F.min(known).over(same).alias("block"), F.max(known).over(same).alias("other"))
    members = members.filter("block < other")
    members = stored(members.groupBy("block", "set_id").agg(F.count("*").alias("n")), "met")
    enough = members.groupBy("set_id").agg(F.sum("n").alias("all")).join(facts, "set_id").filter("all >= least_shared * copies")
    return stored(members.join(enough.select("set_id", "n_shingles"), "set_id").select("block", "set_id", "n_shingles", "n"), name)


def _cells(members: DataFrame, percent: int) -> DataFrame:
    """Deal each block to cells ``(a, b)`` of bounded size, in which its sets are compared.

    Any set meets all that have ``seeks``; two others meet if they are in the same part of the
    block. So a set is sent on as often as the *seeking* ones fill a cell, mostly once.
    """
    weight = F.greatest("n_shingles", F.lit(SET_NGRAMS))
    small, large = F.min("n_shingles"), F.max("n_shingles")
    blocks = members.groupBy("block").agg(
        F.ceil(F.sum(weight) / BLOCK_NGRAMS).alias("parts"),
        F.ceil(F.sum(F.when(F.col("seeks"), weight).otherwise(1)) / BLOCK_NGRAMS).alias("seeking"),
        ((F.count("*") > 2) | ((F.count("*") == 2) & (100 * small >= percent * large))).alias("possible"),
    ).filter("possible")
    number = F.xxhash64("set_id")
    cells = F.expr("""array_distinct(concat(
        transform(sequence(0, seeking - 1), i -> struct(i AS a, part AS b)),
        if(seeks, transform(sequence(0, parts - 1), j -> struct(seeking_part AS a, j AS b)), array())
    ))""")
    placed = members.join(blocks, "block").withColumn("part", F.pmod(number, "parts"))
    placed = placed.withColumn("seeking_part", F.pmod(number, "seeking"))
    return placed.select("block", "set_id", "known", F.explode(cells).alias("cell")).select("block", "set_id", "known", "cell.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in ``documents``: sets of four-word runs with a similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)
