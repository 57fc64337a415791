"""The tree of conversations against one built in memory, from made-up turns."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from brewlake.llm import conversation_tree


def plain_tree(turns, more=()):
    talks = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, rows in talks.items():
        rows = tuple(r[2:] for r in sorted(rows))
        for depth in range(len(rows) + 1):
            members[rows[:depth]].append(conv)
        ends[rows].append(conv)
    result = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = lambda x: [y for y in members if len(y) == len(x) + 1 and y[:-1] == x]
        result.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)),
            sum(not children(x) for x in below), sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
            sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return sorted(result, key=str)


def test_tree_equals_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "MANY_CHILDREN", 3)
    draw = random.Random(4)
    turns = [(None, 1, "user", "lost"), (7, None, "user", "starts here"), (7, 0, None, None), (7, 1, "", "")]
    for conv in [*range(-3, 60), 65535, 65536, 1 << 40]:
        if conv != 7:
            turns += [(conv, n, "user" if n % 2 else "assistant", draw.choice(["a", "b c", "", "é  d\tx"])) for n in range(draw.randrange(1, 5))]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    assert sorted(map(tuple, conversation_tree.conversation_tree(df).collect()), key=str) == plain_tree(turns)
    more = spark.createDataFrame([(500,), (3,), (500,), (None,)], "conv_id long")
    assert sorted(map(tuple, conversation_tree.conversation_tree(df, more).collect()), key=str) == plain_tree(turns, [500])
    only = conversation_tree.conversation_tree(df.limit(0), more).collect()
    assert sorted(map(tuple, only)) == plain_tree([], [500, 3])


@pytest.mark.parametrize("rows", [0, 1])
def test_tree_of_few_rows(spark, rows):
    df = spark.createDataFrame([(1, 2, "user", "hello there")], "conv_id long, turn long, role string, text string").limit(rows)
    got = conversation_tree.conversation_tree(df).collect()
    assert [(r.depth, r.n_convs, r.saved_tokens) for r in sorted(got)] == [(0, 1, 0), (1, 1, 0)][: 2 * rows]
