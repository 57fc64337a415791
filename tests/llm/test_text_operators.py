"""Repetition, shared passages, benchmark items, languages, grades and licences on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from brewlake.llm import graded_quality, language, licences, repetition, sentence_spans, template_leaks
from brewlake.llm.words import powers, shingles, words_of

ODD = [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "é \x1c y")]


def docs_of(spark, rows):
    """Rows with another column that shares a result's name."""
    return spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, score string")


def test_words_are_parted_by_ascii_space_only():
    words = words_of(pa.array(["A\xa0b c\x1cd e", None, "a\xa0B  C\x1cd e\n"]))
    assert words.first.tolist() == [0, 2, 2, 4]
    assert words.hash[0] == words.hash[2]
    value, first = shingles(words_of(pa.array(["a b c", "b c", "", "a b"])), 2)
    assert first.tolist() == [0, 2, 3, 3, 4] and value[1] == value[2] and value[0] == value[3]


def test_repeat_lengths_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        t = rng.integers(0, 3, rng.integers(0, 25)).tolist()
        want = [
            max((next((k for k in range(len(t)) if max(i, j) + k >= len(t) or t[i + k] != t[j + k]), 0)
                 for j in range(len(t)) if j != i), default=0) for i in range(len(t))
        ]
        assert repetition.repeat_lengths(np.array(t, np.int64)).tolist() == want


def test_repetition_report(spark):
    line = "one two three four five six seven eight nine"
    plain = " ".join(f"w{i}" for i in range(60))
    rows = [(10, f"{line}\n{plain}\n{line}"), (11, plain), (12, "it " * 50), *ODD]
    got = repetition.repetition_report(docs_of(spark, rows)).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert (by[10].n_words, by[10].n_dup_lines, by[10].n_repeat_words, by[10].longest_repeat, by[10].kept) == (78, 1, 18, 9, True)
    assert by[11].kept and not by[11].base_failed and by[12].base_failed and by[12].n_repeat_words == 50
    assert (by[1].n_words, by[1].word_chars, by[1].kept) == (0, 0, False)
    assert by[None].n_words == 3 and by[None].word_chars == 3


def test_only_the_first_copy_of_a_passage_stays(spark):
    sentence = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n)) + "."
    passage = " ".join(sentence(f"p{k}x", 12) for k in range(5))
    a, b, c = (f"{sentence(x, 30)} {passage}\n{sentence(x + 'z', 30)}" for x in "abc")
    rows = [(1, a), (2, b), (3, c), (4, f"{passage} {passage}"), (5, sentence("q", 40)), (6, None), (7, ""), (None, a), (2, b)]
    got = [(r.doc_id, r.text, r.removed) for r in sentence_spans.remove_repeated_spans(docs_of(spark, rows)).collect()]
    assert len(got) == len(rows)
    text = {d: t for d, t, _ in got}
    assert text[1] == a and text[None] == a and text[5] == rows[4][1] and text[6] is None and text[7] == ""
    for d, x in ((2, "b"), (3, "c")):
        assert text[d] == f"{sentence(x, 30)} {sentence(x + 'z', 30)}"
    assert text[4] == ""


def test_shared_passages_that_begin_and_end_within_sentences(spark):
    words = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    passage = f"{words('p', 24)}. {words('q', 10)}. {words('r', 24)}"
    rows = [(i, f"{words(x, 9)}. {words(x + 'b', 4)} {passage} {words(x + 'e', 4)}. {words(x + 'z', 30)}.") for i, x in enumerate("abc")]
    same_start = [(8, f"{words('s', 30)}. The {words('t', 40)}."), (9, f"{words('s', 30)}. The {words('u', 40)}.")]
    one = [(10, "it " * 60), (11, f"{words('v', 30)} {words('v', 30)}"), *((i, f"{words('w', 30)}. " * 2) for i in (12, None))]
    got = sentence_spans.remove_repeated_spans(docs_of(spark, rows + same_start + one)).collect()
    assert {r.doc_id: r.removed for r in got} == {0: [], 1: [2], 2: [2], 8: [], 9: [0], 10: [], 11: [], 12: [1], None: []}


def test_sentences_that_share_only_a_part_stay(spark):
    words = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    rows = [(1, f"{words('a', 25)} {words('b', 80)}."), (2, f"{words('a', 25)} {words('c', 80)}."), (3, f"{words('d', 5)}. {words('a', 25)} {words('e', 3)}.")]
    assert all(not r.removed for r in sentence_spans.remove_repeated_spans(docs_of(spark, rows)).collect())


def test_removed_sentences_equal_plain_search(spark):
    """Texts made of few sentences, so that passages repeat within and across them in all ways."""
    rng = np.random.default_rng(6)
    pool = [" ".join(f"w{rng.integers(30)}" for _ in range(rng.integers(1, 9))) + "." for _ in range(9)]
    least = 8
    docs = [(i, [pool[k] for k in rng.integers(0, len(pool), rng.integers(0, 12))]) for i in range(60)]

    def plain_spans(parts):
        words = [(w, k) for k, part in enumerate(parts) for w in part.split()]
        for k in range(len(parts)):
            at = [i for i, (_, j) in enumerate(words) if j == k]
            for a, b in {(at[0], max(at[-1] + 1, at[0] + least)), (min(at[0], at[-1] + 1 - least), at[-1] + 1)}:
                if a >= 0 and b <= len(words):
                    yield a, b, tuple(w for w, _ in words[a:b])

    seen, want = {}, {}
    for i, parts in docs:
        copied = set()
        for a, b, span in sorted(plain_spans(parts)):
            if seen.setdefault(span, (i, a)) != (i, a):
                copied.update(range(a, b))
        place = [k for k, part in enumerate(parts) for _ in part.split()]
        want[i] = [k for k in range(len(parts)) if all(p in copied for p, j in enumerate(place) if j == k)]
    got = sentence_spans.remove_repeated_spans(docs_of(spark, [(i, " ".join(p)) for i, p in docs]).repartition(4), least).collect()
    assert {r.doc_id: r.removed for r in got} == want and sum(map(len, want.values())) > 50
    texts = dict(docs)
    assert all(r.text.split() == " ".join(x for k, x in enumerate(texts[r.doc_id]) if k not in r.removed).split() for r in got)


def test_benchmark_items_with_other_values(spark):
    item = "Yesterday Maria bought 12 apples and gave 5 of them to Peter after 3 hours of walking home."
    rows = [
        (10, f"Some words first. {item} More."),
        (11, "Yesterday John bought 7 apples and gave 2 of them to Anna after 9 days of walking home"),
        (12, "yesterday some people bought pears and gave none of them away after all these days at home"),
        (13, "what is the capital city of this state"), *ODD,
    ]
    benchmark = spark.createDataFrame([(1, item), (2, "What is the capital city?"), (3, None), (4, "Of this")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in template_leaks.find_leaks(docs_of(spark, rows), benchmark).collect()}
    assert got == {(10, 1): False, (11, 1): True, (13, 2): False}
    assert template_leaks.find_leaks(docs_of(spark, rows), benchmark.limit(0)).count() == 0


def test_values_that_change_within_an_item_do_not_match(spark):
    item = "a train takes 5 hours there and then it takes 5 hours back to the same old town"
    rows = [(1, item.replace("5", "8")), (2, item.replace("5", "8", 1))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = template_leaks.find_leaks(docs_of(spark, rows), benchmark, width=12).collect()
    assert [r.doc_id for r in got] == [1]


def test_copies_of_items_full_of_numbers_and_names(spark):
    items = [
        "Solve 3x + 5 = 20 for x.", "The Treaty of Versailles ended World War I in June 1919.",
        "World War II ended in Europe on May 8, 1945.", "12 7 30 4 9 15",
    ]
    rows = [(i, f"Some words first. {t} More.") for i, t in enumerate(items)] + [(9, "12 7 30 4 9 16")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = template_leaks.find_leaks(docs_of(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.changed) for r in got) == [(i, i, 1.0, False) for i in range(4)]


def test_capitals_elsewhere_in_a_text_do_not_hide_items(spark):
    short = "What is the sum of 3 and 5?"
    long = "The old bridge was built by hand. What did the workers use for it? How long did Maria wait for the stones?"
    start = "Calculate the area of a square with 4 equal sides."
    rows = [
        (1, f"Notes: What and How in The Town\n{long}"), (2, long.replace("Maria", "Peter") + " See also: The What and How"),
        (3, "Question: What is the sum of 4 and 9?"), (4, "Please calculate the area of a square with 7 equal sides."),
        (5, "Question: Calculate the area of a square with 4 equal sides."), (6, "Five is the sum of 3 and 5?"),
    ]
    benchmark = spark.createDataFrame([(1, long), (2, short), (3, start)], "item_id long, text string")
    got = template_leaks.find_leaks(docs_of(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.share, r.changed) for r in got if r.doc_id != 4} == {
        (1, 1): (1.0, False), (2, 1): (1.0, True), (3, 2): (1.0, True), (5, 3): (1.0, False),
    }
    assert [(r.item_id, r.changed) for r in got if r.doc_id == 4] == [(3, True)]


def test_short_items_match_as_sentences_of_their_own(spark):
    rows = [
        (1, "A quiz. What is osmosis? Nobody knew."), (2, "quiz\nwhat is osmosis\nanswer"), (3, "They asked what is osmosis and left."),
        (4, "What is osmosis"), (5, "What is erosion?"), (6, "Name 3 rivers."), (7, "Name 4 rivers."), *ODD,
    ]
    benchmark = spark.createDataFrame([(1, "What is osmosis?"), (2, "Name 3 rivers."), (3, " ?!")], "item_id long, text string")
    got = template_leaks.find_leaks(docs_of(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.changed) for r in got) == [
        (1, 1, 1.0, False), (2, 1, 1.0, False), (4, 1, 1.0, False), (6, 2, 1.0, False),
    ]


def made_up_language(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_language_held_out_accuracy_and_rejection(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "er", "ung", "en"], "cc": ["eau", "oi", "que", "le"]}
    rows = [(i, made_up_language(rng, kinds[k], 60), k) for i in range(240) for k in [list(kinds)[i % 3]]]
    labelled = spark.createDataFrame([*rows[:180], (None, "x", "aa"), (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string")
    model = language.learn(labelled)
    test = spark.createDataFrame([(t, k) for _, t, k in rows[180:]] + [("Это совсем другой язык " * 5, None), ("12 !", None), (None, None)], "text string, lang string")
    got = test.select("lang", language.predict(test, model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred and not r.p.rejected for r in got[:60]) >= 58
    assert all(r.p.rejected for r in got[60:]) and got[61].p.lang_pred == got[62].p.lang_pred == "und"


def test_every_language_is_learned_from_a_bounded_sample(spark):
    rng = random.Random(5)
    kinds = {f"x{i}": [chr(0x4E00 + 8 * i + k) for k in range(8)] for i in range(12)}
    rows = [(i, made_up_language(rng, kinds[f"x{i % 12}"], 400), f"x{i % 12}") for i in range(360)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(labelled, most_texts=240, most_chars=300)
    assert model.languages == sorted(kinds)
    got = labelled.select("lang", language.predict(labelled, model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in got) >= 350


def test_grades_in_order(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    mark = {0: ["awful", "worst"], 1: ["dull"], 2: ["fine", "clear"]}
    rows = [(i, " ".join(rng.choices(words, k=40) + mark[i % 3]), i % 3) for i in range(600)]
    rated = spark.createDataFrame(rows[:450], "doc_id long, text string, grade int")
    model = graded_quality.learn(rated.drop("grade"), rated.drop("text"), grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    got = graded_quality.grade_texts(docs_of(spark, [r[:2] for r in rows[450:]]), model, least=2).collect()
    assert sum(round(r.expected_grade) == r.doc_id % 3 for r in got) >= 140
    assert graded_quality.grade_texts(docs_of(spark, ODD), model, least=1).count() == len(ODD)


def test_licence_notices(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ta") for b in ("ro", "ne", "su", "di", "work", "under")]
    prose = ["\n".join(" ".join(rng.choices(words, k=15)) + "." for _ in range(5)) for _ in range(80)]
    docs = docs_of(spark, [(i, t) for i, t in enumerate(prose)])
    model = licences.learn(docs)
    notices = {
        "mit": "Released under the MIT License.", "apache": "Licensed under the Apache License, Version 2.0.",
        "gpl": "This work is licensed under the GNU General Public License, version 3.", "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    }
    rows = [(i, f"{prose[i]}\n{n}") for i, n in enumerate(notices.values())] + [(10 + i, t) for i, t in enumerate(prose)]
    got = licences.find_licences(docs_of(spark, rows), model).collect()
    assert [r.licence for r in sorted(got, key=lambda r: r.doc_id)] == [*notices, *[None] * len(prose)]
    assert Counter(r.licence for r in licences.find_licences(docs_of(spark, ODD), model).collect()) == {None: len(ODD)}
    assert re.match("Released", rows[0][1].encode()[got[0].notices[0].start :].decode())


def test_licence_notices_within_long_lines(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ta") for b in ("ro", "ne", "su", "di", "work", "under")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    model = licences.learn(docs_of(spark, [(i, "\n".join(prose(15) + "." for _ in range(5))) for i in range(80)]))
    notices = {
        "mit": "Released under the MIT License.",
        "gpl": "This work is licensed under the GNU General Public License, version 3.",
    }
    rows = [(k, f"{prose(n)}. {t} {prose(n)}.") for k, (n, t) in enumerate((n, t) for n in (10, 20, 40, 80, 300) for t in notices.values())]
    both = (90, f"{prose(50)}. {notices['mit']} {prose(50)}. {notices['gpl']}")
    got = {r.doc_id: r for r in licences.find_licences(docs_of(spark, [*rows, both, (91, prose(900))]), model).collect()}
    assert [got[k].licence for k, _ in rows] == [*notices] * 5 and got[91].licence is None
    assert [n.family for n in got[90].notices] == [*notices]


def test_related_licences_are_told_apart_and_prose_has_none(spark):
    rng = np.random.default_rng(8)
    vocabulary = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me", "na") for b in ("ra", "st", "ve", "xi", "yo", "zu")] + ["the", "and", "of", "to"]
    prose = lambda n: " ".join(rng.choice(vocabulary, n)) + "."
    plain = docs_of(spark, [(i, "\n".join(prose(15) for _ in range(5))) for i in range(300)])
    model = licences.learn(plain)
    notices = {
        "lgpl": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "agpl": "This program is licensed under the GNU Affero General Public License, version 3",
        "gpl": "This program is licensed under the GNU General Public License, version 2",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    }
    held = docs_of(spark, [(i, f"{prose(20)}\n{text}\n{prose(20)}") for i, text in enumerate(notices.values())])
    assert {r.doc_id: r.licence for r in licences.find_licences(held, model).collect()} == dict(enumerate(notices))
    assert licences.find_licences(plain, model).filter("licence IS NOT NULL").count() == 0


def test_hashing_keeps_one_table_of_powers():
    longest = powers(100_000)
    for n in (10, 5_000, 70_000):
        assert all(np.shares_memory(a, b) and len(a) == n for a, b in zip(powers(n), longest))
