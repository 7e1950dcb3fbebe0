"""The trie of conversations against one built in memory, on small conversations made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from trendlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def _trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        ends = ",".join(str(c) for c, last in sorted(members[node]) if last)
        rows.append((
            min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]),
            len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return Counter(rows)


@pytest.mark.parametrize(("band", "piece"), [(2, 3), (3, 256), (16, 5)])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, band, piece):
    monkeypatch.setattr(conversation_trie, "PIECE_TURNS", piece)
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
    rng = random.Random(band)
    made = {c: [(rng.choice("ua"), rng.choice(["a b", "c", ""])) for _ in range(rng.choice([1, 2, 5, 19]))] for c in range(40)}
    made |= {c: made[c % 7][: rng.randint(1, 19)] for c in range(40, 90)}
    made |= {c: made[3] for c in range(90, 110)} | {500: [("u", "x y")] * 40}
    rows = [
        (c, None if not i and c % 2 else i, r or None, t or None, "n", "d")
        for c, turns in made.items() for i, (r, t) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "left out", "n", "d")], SCHEMA)
    more = spark.createDataFrame([(3,), (999,), (None,)], "conv_id long")
    found = conversation_trie.prefix_trie(turns, more, band)
    assert Counter(map(tuple, found.collect())) == _trie(made | {999: []})


def test_repeated_turns_and_no_turns(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a", "", "")] * 3, SCHEMA)
    assert Counter(map(tuple, conversation_trie.prefix_trie(turns).collect())) == _trie({1: [("u", "a")] * 3})
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
