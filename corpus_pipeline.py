"""From raw documents to a training corpus, in stages that are stored one by one.

``STAGES`` lists names and functions ``(spark, docs, folder) -> DataFrame``; ``docs`` has the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, and each stage works on what the one before
it kept. ``folder`` holds the table ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.language import learn, predict
from brewlake.llm.mixing import mix_sources
from brewlake.llm.personal_data import mask_personal_data
from brewlake.llm.shared import broadcast_if_small, read_table, stored
from brewlake.llm.template_leaks import find_leaks
from brewlake.llm.trie_join import near_duplicates


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that tells rows apart that repeat an id or have none; returns its name too."""
    key = unused(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter (NULL texts too) and those in no language that the labels cover."""
    judged = unused(docs, "judged")
    return docs.withColumn(judged, predict(docs, learn(docs))).filter(~F.col(judged)["rejected"]).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of each repeated row.

    Texts without a word (NULL texts too) are no copies of each other; they stay.
    """
    keyed, key = with_row_key(docs)
    groups = stored(near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")), "groups")
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(broadcast_if_small(copies), key, "left_anti")
    repeated = groups.filter("doc_id = component_id").groupBy(F.col("doc_id").alias(key)).count().filter("count > 1")
    repeated = stored(repeated.select(key), "repeated-rows")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also one with other numbers, names or units. NULL texts stay."""
    keyed, key = with_row_key(docs)
    leaks = find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaks = stored(leaks.select(F.col("doc_id").alias(key)).distinct(), "leaks")
    return keyed.join(broadcast_if_small(leaks), key, "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text. NULL texts stay NULL."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave the sources by their target weights; adds ``mix_position``, or replaces it."""
    return mix_sources(docs)


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmark_items", without_benchmark_items),
    ("without_personal_data", without_personal_data),
    ("in_training_order", in_training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; all but the last are stored."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
