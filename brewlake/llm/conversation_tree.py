"""The tree of shared beginnings of conversations, and what caching them would save.

Identical conversations are first collapsed into one weighted sequence each. Only one conversation of each
sequence is then followed turn by turn. A beginning is named by its depth and two 64-bit hashes, to each of
which every turn adds its own part by XOR, so no turn list is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.shared import broadcast_if_small, stored
from brewlake.session import ship_package

#: Nodes with more children than this are found by a broadcast join when their children look them up.
MANY_CHILDREN = 1000
NODE = ["depth", "name_a", "name_b"]


def _placed(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation (from 1), words, and part of the conversation's two hashes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    depth = F.row_number().over(order).cast("long")
    return rows.withColumn("depth", depth).select(
        "conv_id", "depth", "words", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b")
    )


def _sequences(placed: DataFrame) -> DataFrame:
    """Collapse identical conversations: their smallest id ``path``, number ``n`` and digest of their ids.

    The digest is made in order of the ids, from texts of those that share all but the last 16 bits. A task
    holds one such text at a time, however many conversations are identical.
    """
    whole = placed.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("a").alias("name_a"), F.bit_xor("b").alias("name_b"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    texts = whole.groupBy(*NODE, F.shiftright("conv_id", 16).alias("range")).agg(
        F.min("conv_id").alias("path"), F.count("*").alias("n"), ids.alias("ids")
    )
    fields = ["depth", "name_a", "name_b", "path", "n"]
    types = pa.schema([*((f, pa.int64()) for f in fields), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ends = None, None
        for batch in batches:
            done = []
            for x in batch.to_pylist():
                if last and all(last[c] == x[c] for c in NODE):
                    last["n"] += x["n"]
                    ends.update(b",")
                else:
                    if last:
                        done.append(last | {"ends_sha256": ends.hexdigest()})
                    last, ends = {f: x[f] for f in fields}, sha256()
                ends.update(x["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, types)
        if last:
            yield pa.RecordBatch.from_pylist([last | {"ends_sha256": ends.hexdigest()}], types)

    ship_package(placed.sparkSession)
    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return ordered.mapInArrow(digest, ", ".join(f"{f} long" for f in fields) + ", ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``conversations``
    may name more ids in ``conv_id``, for conversations without turns. The members of a node are the
    conversations that begin with its turns. Returns ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``, the parent's ``conv_id`` (NULL at depth 0); ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes at or below it; ``saved_tokens``, the words that members need not compute
    again, at or below it; and ``ends_sha256`` of the comma-joined ids of the members that end there.

    Turns follow their number, NULL first; those that share one follow each other in the order of a hash. A
    NULL role or text counts as empty. Rows without ``conv_id`` are ignored. Without rows there is no tree.
    """
    placed = stored(_placed(turns), "turn-names")
    more = placed if conversations is None else stored(conversations.select(F.col("conv_id").cast("long")), "conversations")
    # Both are read back first: a union of two shuffled tables may pass for one that is already grouped.
    known = placed.select("conv_id").union(more.select("conv_id")).filter("conv_id IS NOT NULL").distinct()
    start = known.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "words", "a", "b")))
    placed = stored(placed.union(start), "with-starts")
    sequences = stored(_sequences(placed), "sequences")

    ends = sequences.select(F.col("path").alias("conv_id"), F.col("depth").alias("length"), "n", "ends_sha256")
    paths = placed.join(ends, "conv_id").withColumnRenamed("conv_id", "path")
    along = Window.partitionBy("path").orderBy("depth")
    paths = stored(paths.withColumn("name_a", F.bit_xor("a").over(along)).withColumn("name_b", F.bit_xor("b").over(along)), "paths")

    leaves = sequences.join(paths.filter("depth < length").select(*NODE).distinct(), NODE, "left_anti")
    # Each node belongs to the path of its smallest member. There it counts for all nodes above it.
    owned = paths.groupBy(*NODE).agg(F.min("path").alias("path"), F.sum("n").alias("members"), F.first("words").alias("w"))
    owned = owned.select("path", "depth", F.lit(1).alias("owned"), ((F.col("members") - 1) * F.col("w")).alias("saved"))
    marked = paths.join(leaves.select("path", F.lit(1).alias("leaf")), "path", "left").join(owned, ["path", "depth"], "left")
    below = along.rowsBetween(0, Window.unboundedFollowing)
    marked = marked.withColumn("saved", F.sum("saved").over(below)).withColumn("child", F.lead("owned").over(along))
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    nodes = stored(marked.groupBy(*NODE).agg(
        F.min("path").alias("conv_id"), F.sum("n").alias("n_convs"), zero("child").alias("n_children"), zero("leaf").alias("n_leaves"),
        zero("saved").alias("saved_tokens"), F.max(F.when(F.col("depth") == F.col("length"), F.col("ends_sha256"))).alias("ends"),
        F.first("a").alias("a"), F.first("b").alias("b"),
    ), "nodes")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_a").alias("up_a"), F.col("name_b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = nodes.withColumn("up_a", F.col("name_a").bitwiseXOR(F.col("a"))).withColumn("up_b", F.col("name_b").bitwiseXOR(F.col("b")))
    key = ["depth", "up_a", "up_b"]
    many = broadcast_if_small(parents.filter(F.col("n_children") > MANY_CHILDREN).drop("n_children"))
    few = parents.filter(F.col("n_children") <= MANY_CHILDREN).drop("n_children")
    placed_below = children.join(many, key).unionByName(children.join(many, key, "left_anti").join(few, key, "left"))
    return placed_below.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
