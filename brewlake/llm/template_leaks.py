"""Benchmark items found in documents, also with other numbers, names or units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.shared import map_slices, read_table
from brewlake.llm.words import LOWER, Words, mix, run_hashes, words_of

#: Units of measure that count as placeholders.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars euro euros cent cents percent degree degrees"
).split()
#: Words that often begin a sentence, a question or a title. They are no names, capitalised or not.
COMMON = (
    "a about after all although an and any are as at because before both but by can could did do does during each "
    "either every find for from had has have he her here his how however if in into is it its let many most my no not "
    "now of on one or our she should since so some such than that the their then there these they this those though "
    "through to under until we were what when where whether which while who whom whose why with would you your"
).split()
#: Only letters and digits belong to words here; bytes from 128 on are parts of letters.
BREAKS = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Window keys of the benchmark that tasks may hold in memory (8 bytes each). With more, every window is joined.
KEYS_IN_MEMORY = 2_000_000
WINDOWS = "id long, place int, windows int, width int, key long, exact boolean, slots array<long>"


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for the capitals that UTF-8 writes as C3 80 to C3 9E (except the sign C3 97)."""
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return LOWER[data] + np.where(latin, np.uint8(32), np.uint8(0))


def within_sentences(words: Words) -> np.ndarray:
    """For each word, whether the one before it belongs to the same sentence."""
    ends = np.flatnonzero(SENTENCE_END[words.data])
    inside = np.zeros(len(words.hash), bool)
    same = np.searchsorted(ends, words.start[1:]) == np.searchsorted(ends, words.end[:-1])
    inside[1:] = same & (words.text[1:] == words.text[:-1])
    return inside


def canonical(words: Words, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one value for all numbers, one for all names and one for all units, in two readings.

    In the first, every capitalised word is a name, so equal passages read the same in any text. In the
    second, a name is a capitalised word within a sentence, and the same word elsewhere in that text: this
    one also matches a sentence that begins with a small letter in one of two texts. Words in capitals
    throughout and those of ``COMMON`` are not names.
    """
    data = words.data
    initial, second = data[words.start], data[np.minimum(words.start + 1, len(data) - 1)]
    units, common = (words_of(pa.array([" ".join(x)])).hash for x in (UNITS, COMMON))
    token = np.where(np.isin(words.hash, units), UNIT, words.hash)
    token = np.where((initial >= 48) & (initial <= 57), NUMBER, token)
    capital = (initial >= 65) & (initial <= 90) & (second >= 97) & (words.end - words.start > 1)
    capital[capital] = ~np.isin(words.hash[capital], common)
    own = mix(words.hash + words.text.astype(np.uint64))
    return np.where(capital, NAME, token), np.where(capital & np.isin(own, np.unique(own[capital & inside])), NAME, token)


def template_windows(part: pa.RecordBatch, widths: list[int], least_words: int, whole: bool, keys: np.ndarray | None) -> pa.Table:
    """Windows of words as they stand and of canonical words, with the values behind their placeholders.

    ``whole`` makes one window of a text shorter than the largest width. With ``keys``, only
    windows with one of these keys are returned. Every window is given as it stands (``exact``). It is
    also given in each reading with placeholders, if it has some and more than half of its words are plain.
    Windows of fewer than ``least_words`` are given only as they stand, and only if they are whole sentences.
    """
    words = words_of(part["text"], fold_case, BREAKS)
    inside = within_sentences(words)
    named, told = canonical(words, inside)
    edge = np.append(~inside, True)
    # The words as they stand, with the placeholders of the first reading, and both readings.
    readings = [(words.hash, named), (named, named), (told, told)]
    plain = [np.concatenate([[0], np.cumsum(token > 3)]) for _, token in readings]
    differs = np.concatenate([[0], np.cumsum(named != told)])
    n = np.diff(words.first)
    ids, places, counts, sizes, found, same, slots = [], [], [], [], [], [], []
    for width in widths:
        fits = (n == width) | ((n > width) & (width == max(widths))) if whole else n >= width
        count = np.where(fits, n - width + 1, 0)
        ends = np.cumsum(count)
        text = np.repeat(np.arange(len(n)), count)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
        start = words.first[text] + place
        for k, (value, token) in enumerate(readings if width >= least_words else readings[:1]):
            key = run_hashes(value, start, start + width).view(np.int64)
            n_plain = plain[k][start + width] - plain[k][start]
            take = np.full(len(key), True) if k == 0 else (n_plain > width // 2) & (n_plain < width)
            if width < least_words:
                take = edge[start] & edge[start + width]
            if k == 2:
                take &= differs[start + width] > differs[start]
            if keys is not None and len(key):
                take &= keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key if len(keys) else False
            at = np.flatnonzero(take)
            ids.append(text[at])
            places.append(place[at])
            counts.append(count[text[at]])
            sizes.append(np.full(len(at), width))
            found.append(key[at])
            same.append(np.full(len(at), k == 0))
            slots += [
                words.hash[s : s + width][token[s : s + width] <= 3].view(np.int64) for s in start[at]
            ]
    whose = np.concatenate(ids)
    return pa.table({
        "id": part["id"].take(pa.array(whose)), "place": pa.array(np.concatenate(places), pa.int32()),
        "windows": pa.array(np.concatenate(counts), pa.int32()), "width": pa.array(np.concatenate(sizes), pa.int32()),
        "key": np.concatenate(found), "exact": np.concatenate(same), "slots": pa.array(slots, pa.list_(pa.int64())),
    })


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_words: int = 5, least_share: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items whose templates match.

    Numbers, names and units become typed placeholders; windows of ``width`` words are matched by
    their hash. An item of up to ``width`` words is one window; with fewer than ``least_words`` it must stand
    in the document word for word, as a sentence or line of its own. A window with the item's own words always matches. One with other values needs more plain
    words than placeholders, and among windows at the same distance each value of the item must stand
    for one value in the document throughout. A pair is returned if such windows make up ``least_share`` of
    the item: ``doc_id``, ``item_id``, ``share`` and ``changed``, whether any value differs.
    Texts that are NULL or have no word match nothing; repeated rows and NULL ids give one pair for each id and item.
    """
    widths = list(range(1, width + 1))
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
    items = map_slices(items, lambda part: template_windows(part, widths, least_words, True, None), WINDOWS).distinct()
    sizes = [r.width for r in items.select("width").distinct().collect()]
    distinct = items.select("key").distinct()
    keys = None
    if distinct.count() <= KEYS_IN_MEMORY:
        keys = docs.sparkSession.sparkContext.broadcast(np.sort(distinct.toPandas()["key"].to_numpy(np.int64)))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    search = lambda part: template_windows(part, sizes or [width], least_words, False, keys.value if keys else None)
    hits = map_slices(texts, search, WINDOWS).alias("d").join(items.alias("b"), ["key", "width"]).select(
        F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), "b.windows", F.col("b.place"),
        (F.col("d.place") - F.col("b.place")).alias("shift"),
        "b.exact", F.arrays_zip(F.col("b.slots").alias("item"), F.when(F.col("b.exact"), F.col("b.slots")).otherwise(F.col("d.slots")).alias("doc")).alias("pairs"),
    )
    aligned = hits.groupBy("doc_id", "item_id", "windows", "shift").agg(
        F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("exact"), F.col("place"))).alias("same"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    ).withColumn("steady", F.size(F.array_distinct(F.col("pairs.item"))) == F.size("pairs"))
    places = F.when(F.col("steady"), F.col("places")).otherwise(F.col("same"))
    share = F.size(F.array_distinct(F.flatten(F.collect_set(places)))) / F.col("windows")
    changed = F.max(F.col("steady") & F.exists("pairs", lambda p: p["item"] != p["doc"]))
    return aligned.groupBy("doc_id", "item_id", "windows").agg(share.alias("share"), changed.alias("changed")).filter(
        F.col("share") >= least_share
    ).select("doc_id", "item_id", "share", "changed")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
