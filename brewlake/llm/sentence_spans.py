"""Passages that documents share, word for word, of which only the first stays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.shared import map_slices, read_table, stored
from brewlake.llm.words import Words, mix, run_hashes, words_of

ENDS = np.isin(np.arange(256), list(b".!?"))


def sentences(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of all texts, as ranges of their words.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, and at a line break. Returns
    the words, where each sentence begins among them (and the end), the byte where it begins in
    its text, and where each text's sentences begin.
    """
    words = words_of(texts)
    n = len(words.hash)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    begins = np.ones(n, bool)
    begins[1:] = ENDS[words.data[words.end[:-1] - 1]] | (breaks[words.start[1:]] > breaks[words.end[:-1]])
    begins[words.first[:-1][words.first[:-1] < n]] = True
    start = np.flatnonzero(begins)
    text = words.text[start]
    offset = np.cumsum([0, *(len(x.as_buffer()) + 1 if x.is_valid else 1 for x in texts.cast(pa.large_binary()))])
    return words, np.append(start, n), words.start[start] - offset[text], np.searchsorted(text, np.arange(len(texts) + 1))


def spans(words: Words, sentence: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sliding spans of all texts: where they begin and end among the words, and their hashes.

    From each sentence on, and back from each sentence, a span takes in the next sentences, the last of
    them only as far as it takes to reach ``least_words`` words. A sentence of that length is a span itself.
    """
    start, end = sentence[:-1], sentence[1:]
    text = words.text[start]
    on, back = np.maximum(end, start + least_words), np.minimum(start, end - least_words)
    fits = on <= words.first[text + 1]
    reaches = (back >= words.first[text]) & (back < start)
    begin, stop = np.concatenate([start[fits], back[reaches]]), np.concatenate([on[fits], end[reaches]])
    order = np.argsort(begin, kind="stable")
    return begin[order], stop[order], run_hashes(words.hash, begin[order], stop[order])


def within(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in one of the ranges ``start`` to ``end``."""
    return np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def of_text(text: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Spans as they are told apart within a batch: those of different texts differ."""
    return mix(span + mix(text.astype(np.uint64) + np.uint64(1)))


def remove_repeated_spans(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Remove sentences that lie in a passage seen before.

    Passages are found by the sliding spans of their sentences (see ``spans``), with words in lower case and
    white space ignored. The span in the document with the smallest ``doc_id`` stays, and there the first
    one; all others are copies. A sentence goes if all its words lie in copies, so no text is lost. A
    passage may begin and end within sentences: those that it covers in part stay, and the others all go if
    it has twice ``least_words`` words.

    Returns ``doc_id``, the remaining ``text``, ``n_sentences`` before and ``removed``, the numbers
    of the sentences that went, for each row. Rows with a NULL id are neither searched nor changed;
    rows that repeat an id don't count as copies of each other. A NULL text stays NULL.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def found(part: pa.RecordBatch) -> pa.Table:
        words, sentence, _, _ = sentences(part["text"])
        begin, _, span = spans(words, sentence, least_words)
        return pa.table({"span": span.view(np.int64), "doc_id": part["doc_id"].take(pa.array(words.text[begin]))})

    held = stored(map_slices(rows.filter("doc_id IS NOT NULL"), found, "span long, doc_id long"), "sentence-spans")
    shared = held.groupBy("span").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).filter("owner < last")
    copies = held.join(shared, "span").filter("doc_id > owner").groupBy("doc_id").agg(F.collect_set("span").alias("copies"))

    def cut(part: pa.RecordBatch) -> pa.Table:
        words, sentence, byte, first = sentences(part["text"])
        begin, stop, span = spans(words, sentence, least_words)
        key = of_text(words.text[begin], span)
        per_text = pc.fill_null(pc.list_value_length(part["copies"]), 0).to_numpy(zero_copy_only=False)
        listed = part["copies"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        _, earliest, same = np.unique(key, return_index=True, return_inverse=True)
        copy = np.isin(key, of_text(np.repeat(np.arange(len(per_text)), per_text), listed)) | (begin > begin[earliest[same]])
        covered = np.concatenate([[0], np.cumsum(within(len(words.hash), begin[copy], stop[copy]))])
        all_gone = covered[sentence[1:]] - covered[sentence[:-1]] == np.diff(sentence)
        all_gone &= np.repeat(part["doc_id"].is_valid().to_numpy(zero_copy_only=False), np.diff(first))
        texts, removed = [], []
        for i, text in enumerate(part["text"].to_pylist()):
            begins, gone = byte[first[i] : first[i + 1]], all_gone[first[i] : first[i + 1]]
            if gone.any():
                raw = text.encode()
                ends = np.append(begins[1:], len(raw))
                text = (raw[: begins[0]] + b"".join(raw[a:b] for a, b in zip(begins[~gone], ends[~gone]))).decode()
            texts.append(text)
            removed.append(np.flatnonzero(gone).astype(np.int32))
        return pa.table({
            "doc_id": part["doc_id"], "text": pa.array(texts, pa.string()), "n_sentences": pa.array(np.diff(first), pa.int32()),
            "removed": pa.array(removed, pa.list_(pa.int32())),
        })

    marked = rows.join(copies, "doc_id", "left").select("doc_id", "text", "copies")
    return map_slices(marked, cut, "doc_id long, text string, n_sentences int, removed array<int>")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
