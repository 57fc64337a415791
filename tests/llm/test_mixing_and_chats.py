"""Source mixing, personal data and conversations on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

from brewlake.llm import mixing, personal_data, reply_targets


def test_every_source_stays_within_a_block_of_its_share():
    units = {"a": 7, "b": 4, "c": 3, None: 1}
    places = mixing.pfair_places(units)
    assert sorted(x for p in places.values() for x in p) == list(range(15))
    for slot in range(16):
        for source, u in units.items():
            assert abs(sum(x < slot for x in places[source]) - slot * u / 15) < 1


def test_mixing_keeps_all_rows_in_order(spark):
    sizes = {"big": 400, "small": 40, None: 9}
    rows = [(i, None if i % 7 == 0 else f"t{i}", s, 1) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([*rows, (0, None, "big", 1), (None, "x", "big", 1)], "doc_id long, text string, source string, mix_position int")
    got = mixing.mix_sources(docs, {"big": 2, "small": 1}, block_rows=4).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(r[:3] for r in docs.collect())
    at = [r.mix_position for r in got]
    assert at == sorted(set(at)) and got[0].mix_position == 0
    first = [r.source for r in got[:36]]  # until the rows without a source run out
    for n in range(4, 37, 4):
        assert abs(first[:n].count("big") - n / 2) < 4
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_equals_the_schedule_applied_in_memory(spark):
    sizes = {None: 1, "a": 903, "b": 77, "c": 16}
    docs = spark.createDataFrame([(1000 * k + i, s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)], "doc_id long, source string")
    units = {"a": 3, "b": 2, "c": 2, None: 1}
    draws = {r.doc_id: r.h for r in docs.selectExpr("doc_id", "xxhash64(doc_id, 'mix') AS h").collect()}
    left = {s: sorted((d for d in draws if list(sizes)[d // 1000] == s), key=draws.get) for s in sizes}
    order = []  # each slot's source, by the schedule's definition: released blocks, earliest deadline first
    blocks = {s: -(-n // 8) for s, n in sizes.items()}
    while blocks:
        period = sum(units[s] for s in blocks)
        done, slot = dict.fromkeys(blocks, 0), 0
        while all(done[s] < n for s, n in blocks.items()):
            ready = [s for s in blocks if done[s] * period // units[s] <= slot]
            nth = list(blocks).index
            s = min(ready, key=lambda s: (-(-(done[s] + 1) * period // units[s]), nth(s)))
            order.append(s)
            done[s] += 1
            slot += 1
        blocks = {s: n - done[s] for s, n in blocks.items() if n > done[s]}
    want = []
    for s in order:
        want += left[s][:8]
        del left[s][:8]
    got = mixing.mix_sources(docs.repartition(7), units, block_rows=8).collect()
    assert [r.doc_id for r in got] == want


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return {
        "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
        "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_exact_formats_equal_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = [
        "a@b.cd_x@e.fg a@b@c.d.e x@nodot é@q.r 𝒳 a.b@c-d.ef.", "1.2.3.4.5.6.7.8 001.255.3.4 256.1.1.1 1.2.3 9.9.9.9999",
        "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 12345678901234567890", "+1 (974) 555-3436, +49 30 1 +12 +1.2.3.4.5.6.7.8.9",
        "0" * 20000 + " " + "a" * 20000 + "@" + "b." * 9000 + "c", None, "", "\n",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, exact string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in PATTERNS] for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert got[i] == want, i


def test_masking_uses_context_and_keeps_columns(spark):
    # Made-up person and password.
    rows = [(1, 'I am Maria Keller, mail a@b.cd. password = "abc123def456ghi789jkl0" in version 1234567', 3), (None, None, None), (2, "plain", 1), (2, "plain", 1)]
    rows += [(10 + i, f"See Annual Report for page 123456{i} of it.", 1) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = personal_data.mask_personal_data(docs)
    assert got.columns == docs.columns
    texts = Counter((r.doc_id, r.text) for r in got.collect())
    assert texts[1, 'I am <name>, mail <email>. password = "<secret>" in version 1234567'] == 1
    assert texts[2, "plain"] == 2 and texts[None, None] == 1 and texts[10, rows[4][1]] == 1


def test_labelers_reliability_separates_votes():
    belief = personal_data.estimate([((1, 1, 0), 40), ((-1, 0, -1), 400), ((0, -1, -1), 100)])
    assert belief[1, 1, 0] > 0.95 and belief[-1, 0, -1] < 0.05 and belief[0, -1, -1] < 0.05


def test_replies_read_back_from_the_loss_mask(spark):
    # Made-up turns that hold marks of the template.
    rows = [
        (1, 0, "system", "be <kind>"), (1, 1, "user", "a\\<b</turn>\n<turn assistant>\n"), (1, 2, "assistant", "x\\y</turn>"),
        (1, 3, "user", None), (1, 4, "assistant", "é𝒳\n"), (2, 0, None, "q"), (None, None, "assistant", "z"), (3, 0, "assistant", ""),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, start int")
    examples = reply_targets.example_texts(reply_targets.reply_examples(turns)).collect()
    assert len(examples) == 4
    for e in examples:
        found = [tuple(map(reply_targets.unescape, m.groups())) for m in reply_targets.TURN.finditer(e.text)]
        before = [(r or "", t or "") for c, n, r, t in rows if c == e.conv_id and (n is None or n <= e.turn)]
        assert found == before
        assert reply_targets.unescape(e.text[e.loss_start : e.loss_end]) == before[-1][1]
    digests = {r.conv_id: r for r in reply_targets.conversation_digests(turns).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars, len(digests)) == (5, 13, 0, 4)
    assert reply_targets.conversation_digests(turns.limit(0)).count() == 0


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    # Made-up turns; the second conversation ends without a reply, the third has none.
    talks = {1: "uauaa", 2: "saus", 3: "uu"}
    rows = [(c, n, {"u": "user", "a": "assistant", "s": "system"}[r], f"<{c}.{n}>") for c, t in talks.items() for n, r in enumerate(t)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    found = defaultdict(list)
    for r in reply_targets.reply_examples(turns).orderBy("conv_id", "start").collect():
        found[r.conv_id].append((len(r.turns), r.is_example))
    assert found == {1: [(2, True), (4, True), (5, True)], 2: [(2, True), (4, False)], 3: [(2, False)]}
    digests = {r.conv_id: r for r in reply_targets.conversation_digests(turns).collect()}
    assert digests.keys() == talks.keys()
    for conv, r in digests.items():
        said = [(role, text) for c, _, role, text in rows if c == conv]
        replies = "".join(text for role, text in said if role == "assistant")
        lengths = [len(f"<turn {role}>\n\\{text[:-1]}\\></turn>\n") for role, text in said]
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(said), len(replies), sha256(replies.encode()).hexdigest())
        assert r.formatted_chars == sum(lengths)
