"""Groups of near copies equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from brewlake.llm import trie_join


def brute(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(d, len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == g)) for (d, _), s, g in zip(rows, sets, group)]


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base, rows = [rng.choices(vocabulary, k=80) for _ in range(4)], []
    for i in range(60):
        text = list(base[i % 4]) if i < 40 else rng.choices(vocabulary, k=rng.randint(1, 60))
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rows.append((i, " ".join(text)))
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows += [(60 + i, f"{passage} {' '.join(rng.choices(vocabulary, k=60))}") for i in range(5)]
    return rows + [(70, None), (71, ""), (72, " \n"), (73, "One two"), (74, "one  TWO"), (75, "one"), (76, rows[0][1])]


@pytest.mark.parametrize("block_ngrams", [trie_join.BLOCK_NGRAMS, 200])
def test_groups_equal_brute_force(spark, monkeypatch, block_ngrams):
    monkeypatch.setattr(trie_join, "BLOCK_NGRAMS", block_ngrams)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = trie_join.near_duplicates(docs, words=4, percent=85).collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows, 4, 85))


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"t{i}" for i in range(30))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text), (None, None)], "doc_id long, text string")
    got = trie_join.near_duplicates(docs).collect()
    assert [r.component_id for r in got if r.n_shingles] == [5] * 4 and len(got) == 5
    assert trie_join.near_duplicates(docs.limit(0)).count() == 0
