"""Language identification: averaged embeddings of hashed letter n-grams and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.shared import broadcast_if_small, read_table, stored
from brewlake.session import ship_package

UNKNOWN = "und"
BUCKET_BITS = 16  # a bucket fits in two bytes
GRAM_SIZES = (1, 2, 3, 4)
#: N-grams below which no text is taken for an unknown language.
SHORT_GRAMS = 60
#: Characters handled at once; longer texts are read piece by piece.
PIECE_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all letter n-grams; whatever is not a letter parts words. Empty without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.uint16)
    keep = letter | np.append(True, letter[:-1])
    codes = np.append(np.uint32(32), np.where(letter, codes, np.uint32(32))[keep])
    grams, h = [], np.full(len(codes), 2166136261, np.uint32)
    for n in range(1, max(GRAM_SIZES) + 1):
        h = (h[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(16777619)
        if n in GRAM_SIZES:
            grams.append((h ^ (h >> np.uint32(15))) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(grams).astype(np.uint16)


@dataclass
class LanguageModel:
    """``weights[bucket]`` are an n-gram's contributions to each language: its embedding times the output layer.

    A last column stands for any other language.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    #: Texts that score less are rejected.
    least_score: float

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its calibrated probability and whether the text is rejected.

        A text without a letter gives ``und`` and 0 and is rejected. One of a few words is too
        short to tell an unknown language from a known one, and is not.
        """
        total, n = np.zeros(len(self.languages) + 1), 0
        for at in range(0, len(text or ""), PIECE_CHARS):
            buckets = gram_buckets(text[at : at + PIECE_CHARS])
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        if not n:
            return UNKNOWN, 0.0, True
        p = softmax((total / n + self.bias) / self.temperature)[:-1]
        return self.languages[int(p.argmax())], float(p.max()), bool(p.max() < self.least_score and n >= SHORT_GRAMS)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def in_other_letters(text: str, rng: np.random.Generator) -> str:
    """The text with every letter replaced by a random one: what an unknown language may look like."""
    pool = [c for c in map(chr, [*range(0x61, 0x250), *range(0x370, 0x5EB)]) if c.islower() or c.isalpha() and c > "\u0400"]
    letters = sorted({c for c in text.lower() if c.isalpha()})
    return text.lower().translate({ord(c): pool[i] for c, i in zip(letters, rng.integers(len(pool), size=len(letters)))})


def fit(texts: list[str], languages: list[str], dims: int = 16, epochs: int = 3, piece: int = 1000,
        rate: float = 20.0, lost: float = 0.001, least_steps: int = 2500) -> LanguageModel:
    """Train by stochastic gradient descent on pieces of four fifths of the texts, calibrate on the rest.

    A small sample is gone over more than ``epochs`` times, until ``least_steps`` are done.
    Copies of some texts in random other letters teach the model what to reject.
    The temperature minimises the held-out log loss. The least score is what all but a share
    ``lost`` of the held-out texts reach, and never above 0.5.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(7)
    other = [in_other_letters(texts[i], rng) for i in range(0, len(texts), max(1, len(names)))]
    grams = [gram_buckets(t) for t in [*texts, *other]]
    aim = np.array([*(names.index(x) for x in languages), *[len(names)] * len(other)])
    usable = [i for i in rng.permutation(len(grams)) if len(grams[i])]
    held, used = usable[: len(usable) // 5], usable[len(usable) // 5 :]
    examples = []
    for i in used:
        parts = max(1, len(grams[i]) // piece)
        # n-grams of all sizes: every parts-th one, so that each piece covers them evenly
        for k in range(parts):
            bucket, count = np.unique(grams[i][k::parts], return_counts=True)
            examples.append((bucket, (count / count.sum()).astype(np.float32), aim[i]))
    embed = rng.uniform(-1, 1, (1 << BUCKET_BITS, dims)).astype(np.float32) / dims
    out, bias = np.zeros((dims, len(names) + 1), np.float32), np.zeros(len(names) + 1, np.float32)
    epochs = max(epochs, -(-least_steps // max(1, len(examples))))
    steps = epochs * len(examples)
    for step, k in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)]) if examples else []):
        bucket, share, language = examples[k]
        hidden = share @ embed[bucket]
        error = softmax(hidden @ out + bias)
        error[language] -= 1
        pace = rate * (1 - step / steps)
        back = out @ error
        out -= 0.01 * pace * np.outer(hidden, error)
        bias -= 0.0005 * pace * error
        embed[bucket] -= pace * share[:, None] * back
    model = LanguageModel(names, (embed @ out).astype(np.float32), bias, 1.0, 0.0)
    if held:
        logits = np.array([model.weights[grams[i]].mean(axis=0) + bias for i in held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), aim[held]] + 1e-9).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 40), key=loss))
        scores = softmax(logits / model.temperature)[aim[held] < len(names), :-1].max(axis=1, initial=0)
        model.least_score = float(min(0.5, np.quantile(scores, lost))) if len(scores) else 0.5
    return model


def learn(labelled: DataFrame, per_language: int = 400, most_texts: int = 80_000, most_chars: int = 20_000) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``), the same for the same rows.

    Every language takes part, with about ``per_language`` texts, or fewer if all of them together would
    exceed ``most_texts``. They are drawn by a hash of the id; of a text longer than ``most_chars``, a stretch of
    that length is used, from a place that the hash picks. Rows with a NULL in any of the three are not used.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna()
    counts = stored(rows.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    languages = counts.count()
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 2), np.float32), np.zeros(2), 1.0, 0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1e6
    drawn = rows.join(broadcast_if_small(counts), "lang").filter(draw < min(per_language, most_texts / languages) / F.col("n"))
    spare = F.greatest(F.length("text") - most_chars, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id", F.lit("stretch")), spare + 1).cast("int") + 1
    sample = drawn.select("doc_id", F.substr("text", start, F.lit(most_chars)).alias("text"), "lang").toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column ``lang_pred``, ``score``, ``rejected`` for the whole text of each row."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def run(texts: pa.Array) -> pa.Array:
        # One text at a time: a batch is never held as Python strings, too.
        return pa.array([shared.value.judge(x.as_py()) for x in texts], kind)

    return F.arrow_udf(run, "lang_pred string, score double, rejected boolean")(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out.

    The third is chosen by a checksum of the id, so accuracy can be measured on documents that
    the model has not seen. A text that is NULL or has no letter gives ``und`` with score 0.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(docs, model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score", "p.rejected"
    )
