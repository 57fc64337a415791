"""Personal data in texts: exact formats, and further spans found by weak supervision.

Everything that touches texts is a column expression. The labelers' votes are counted by pattern;
only these counts, whose number the labelers bound, reach Python, where reliabilities are estimated
and the span classifier is trained.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.shared import read_table, stored

#: Formats in the order in which spans are listed. The lookbehinds and possessive repetitions skip
#: starts that cannot match, so long runs of digits or letters take linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Where the labelers look: tokens of 7 or more characters with a digit, and capitalised words in a row.
CANDIDATES = {
    "name": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++)++(?![\p{L}\p{N}])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{7,}+",
}
PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words before a secret, and before a number that is none.
SECRET_WORDS = r"(?i)\b(?:token|secret|password|passwd|pwd|api[ _-]?key|key|bearer|auth|credential|passport|account|iban|ssn)\b"
PLAIN_NUMBER_WORDS = r"(?i)\b(?:version|page|chapter|section|figure|table|isbn|issn|part|order|build|release|commit)\b"
FIRST_NAMES = (
    "Alexander Alice Andrea Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Charlotte Christian Claire "
    "Daniel David Elena Elizabeth Emily Emma Eva Francisco Hans James Jan Jean John Jose Joseph Juan Julia Karen Karl "
    "Laura Linda Lisa Louis Lucas Luis Manuel Marie Maria Mark Martin Mary Michael Nicolas Olivia Patricia Paul Peter "
    "Pierre Richard Robert Sarah Sofia Sophie Stefan Susan Thomas William"
)
NO_NAMES = (
    "License Licence Public General Version Apache Creative Commons University Institute Street Road Monday Tuesday "
    "Wednesday Thursday Friday Saturday Sunday January February March April May June July August September October "
    "November December North South East West New United The This That"
)
PERSON_WORDS = r"(?i)(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|se[nñ]ora?)\b\.?|\b(?:my name is|i am|signed|contact|patient|employee))[\s:]*$"


def _any_word(words: str) -> str:
    return rf"\b(?:{words.replace(' ', '|')})\b"


def _score(yes: Column, no: Column) -> Column:
    """A labeler's vote: for, against or none."""
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _secret_votes(value: Column, left: Column) -> tuple[list[Column], list[Column]]:
    """Votes by shape, gazetteer and context, and the classifier's features."""
    mixed = value.rlike("[A-Za-z]") & value.rlike("[0-9].*[0-9].*[0-9]")
    votes = [
        _score(mixed & (F.length(value) >= 20), ~mixed | (F.length(value) < 10)),
        _score(left.rlike(SECRET_WORDS), left.rlike(PLAIN_NUMBER_WORDS)),
        _score(left.rlike(r"[=:]\s*[\"']?$"), left.rlike(r"[\p{L},]\s+$")),
    ]
    return votes, [F.length(value) >= 12, F.length(value) >= 20, mixed, left.rlike(r"[\"']$"), left.rlike(r"[=:]"), left.rlike(SECRET_WORDS)]


def _name_votes(value: Column, left: Column) -> tuple[list[Column], list[Column]]:
    known, other = value.rlike(_any_word(FIRST_NAMES)), value.rlike(_any_word(NO_NAMES))
    starts = left.rlike(r"(?:^|[.!?\n|]\s*)$")
    short = ~value.rlike(r"\x20.*\x20.*\x20")
    votes = [_score(short & value.rlike(r"^\p{L}{3,}\x20\p{L}{3,}$") & ~starts, ~short), _score(known & ~other, other), _score(left.rlike(PERSON_WORDS), starts)]
    return votes, [known, other, left.rlike(PERSON_WORDS), starts, short]


LABELERS = {"name": _name_votes, "secret": _secret_votes}


def _locate(df: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add for each pattern an array ``kind`` of its matches: start, end (code points), value, text before it.

    The pieces between the matches give the positions.
    """
    df = df.withColumns({f"{k}_found": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    some = lambda k: F.size(f"{k}_found") > 0
    df = df.withColumns({f"{k}_gaps": F.when(some(k), F.split("text", p, -1)) for k, p in patterns.items()})
    step = lambda ends, x: F.array_append(ends, F.element_at(ends, -1) + x)
    df = df.withColumns({
        f"{k}_ends": F.aggregate(
            F.zip_with(F.slice(f"{k}_gaps", 1, F.size(f"{k}_found")), f"{k}_found", lambda a, b: F.length(a) + F.length(b)),
            F.array(F.lit(0)), step,
        ) for k in patterns
    })
    match = lambda k: lambda value, i: F.struct(
        (F.get(f"{k}_ends", i + 1) - F.length(value)).alias("start"), F.get(f"{k}_ends", i + 1).alias("end"),
        value.alias("value"), F.right(F.get(f"{k}_gaps", i), F.lit(40)).alias("left"),
    )
    df = df.withColumns({k: F.when(some(k), F.transform(f"{k}_found", match(k))) for k in patterns})
    return df.drop(*(f"{k}_{x}" for k in patterns for x in ("found", "gaps", "ends")))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _candidate(kind: str):
    def build(x: Column) -> Column:
        votes, features = LABELERS[kind](x["value"], x["left"])
        bits = reduce(Column.__add__, (F.when(f, 1 << i).otherwise(0) for i, f in enumerate(features)))
        return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.array(*votes).alias("votes"), bits.alias("bits"))

    return build


def estimate(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with these votes is personal data, by expectation-maximisation.

    Each labeler has a probability of each vote for true and for false spans. Labelers are better
    than chance: a vote against is at most half as likely for a true span as for a false one, and a
    vote for the other way round. Otherwise the two sides could change places.
    """
    prior = ({1: 7.0, 0: 2.5, -1: 0.5}, {1: 0.5, 0: 4.5, -1: 5.0})
    labelers = range(len(counts[0][0])) if counts else ()
    rate = [[{v: c / 10 for v, c in p.items()} for p in prior] for _ in labelers]
    share, belief = 0.1, {}
    for _ in range(rounds):
        for votes, _n in counts:
            yes = log(share) + sum(log(rate[k][0][v]) for k, v in enumerate(votes))
            no = log(1 - share) + sum(log(rate[k][1][v]) for k, v in enumerate(votes))
            belief[votes] = 1 / (1 + exp(min(700, no - yes)))
        total = sum(n for _, n in counts)
        share = (1 + sum(belief[v] * n for v, n in counts)) / (10 + total)
        for k in labelers:
            for side in (0, 1):
                seen = dict(prior[side])
                for votes, n in counts:
                    seen[votes[k]] += n * (belief[votes] if side == 0 else 1 - belief[votes])
                rate[k][side] = {v: c / sum(seen.values()) for v, c in seen.items()}
            true, false = rate[k]
            true[-1], false[1] = min(true[-1], false[-1] / 2), min(false[1], true[1] / 2)
            true[0], false[0] = 1 - true[1] - true[-1], 1 - false[1] - false[-1]
    return belief


def train(examples: list[tuple[int, float, int]], features: int, rounds: int = 300) -> list[float]:
    """Logistic regression of beliefs on feature bits, weighted by counts. The last weight is the constant."""
    weights, total = [0.0] * (features + 1), sum(n for *_, n in examples) or 1
    rows = [([i for i in range(features) if bits >> i & 1] + [features], p, n / total) for bits, p, n in examples]
    scale = [1e-3] * (features + 1)
    for _ in range(rounds):
        slope = [1e-4 * w for w in weights]
        for active, p, n in rows:
            error = n * (1 / (1 + exp(-max(-30.0, min(30.0, sum(weights[i] for i in active))))) - p)
            for i in active:
                slope[i] += error
        for i, s in enumerate(slope):
            scale[i] += s * s
            weights[i] -= 0.5 * s / scale[i] ** 0.5
    return weights


def _classifiers(patterns: list[Row]) -> dict[str, list[float]]:
    """One span classifier for each kind, from the counts of votes and features."""
    found = {}
    for kind in LABELERS:
        rows = [(tuple(r.votes), r.bits, r.n) for r in patterns if r.kind == kind]
        counts: dict[tuple[int, ...], int] = {}
        for votes, _, n in rows:
            counts[votes] = counts.get(votes, 0) + n
        belief = estimate(list(counts.items()))
        found[kind] = train([(bits, belief[votes], n) for votes, bits, n in rows], 6)
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in each text: ``doc_id`` and ``spans``, an array of kind, start and end.

    ``email``, ``ip``, ``card`` and ``phone`` follow exact formats: leftmost matches that don't
    overlap, of which invalid ones (parts above 255, wrong check digit or length) are dropped.
    ``name`` and ``secret`` are what the trained classifiers accept, where no such span lies. Spans
    are sorted by kind in this order, then by start; positions count code points, the end exclusive.
    A NULL or empty text has no spans. Each row gives one row; other columns are ignored.
    """
    located = _locate(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), FORMATS | CANDIDATES)
    none = "array<struct<kind string, start int, end int>>"
    valid = lambda kind: lambda x: _valid(kind, x["value"])
    span = lambda kind: lambda x: F.struct(kind(x).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    named = lambda kind: span(lambda x: F.lit(kind))
    located = located.withColumn("exact", F.concat(*(
        F.coalesce(F.transform(F.filter(k, valid(k)), named(k)), F.array().cast(none)) for k in FORMATS
    )))
    free = lambda x: ~F.exists("exact", lambda e: (e["start"] < x["end"]) & (x["start"] < e["end"]))
    empty = F.array().cast("array<struct<kind string, start int, end int, votes array<int>, bits int>>")
    possible = F.concat(*(F.coalesce(F.transform(F.filter(k, free), _candidate(k)), empty) for k in CANDIDATES))
    rows = stored(located.select("doc_id", "exact", possible.alias("possible")), "personal-data")

    patterns = rows.select(F.explode("possible").alias("p")).groupBy("p.kind", "p.votes", "p.bits").agg(F.count("*").alias("n"))
    weights = _classifiers(patterns.collect())

    def accepted(x: Column) -> Column:
        total = lambda w: reduce(Column.__add__, (F.getbit(x["bits"], F.lit(i)) * v for i, v in enumerate(w[:-1]))) + w[-1]
        return reduce(Column.__or__, ((x["kind"] == k) & (total(w) > 1) for k, w in weights.items()))

    more = F.transform(F.filter("possible", accepted), span(lambda x: x["kind"]))
    return rows.select("doc_id", F.concat("exact", more).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced together, by the kind of the first. All rows and columns stay.
    """
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("doc_id"), "text")).withColumnRenamed("doc_id", "given")
    text = F.col("given.text")
    ordered = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def put(done: Column, x: Column) -> Column:
        before = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        mark = F.when(x["start"] >= done["at"], F.concat(before, F.lit("<"), x["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["text"], mark).alias("text"))

    finish = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    masked = F.when(F.size("spans") > 0, F.aggregate(ordered, start, put, finish)).otherwise(text)
    return found.select(*((masked if c == "text" else F.col("given")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by format, a digest of the exact spans, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda x: x["kind"].isin(*FORMATS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMATS), F.sha2(listed(exact), 256).alias("base_sha256"), listed("spans").alias("spans"))
