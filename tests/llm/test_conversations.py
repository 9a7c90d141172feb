"""The trie of conversations against one built turn by turn, on made-up chats."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from eavshift.llm.conversations import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, block string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every distinct opening of the chats, found by trying all of them."""
    members = defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        grown = {p[:-1] for p in members if p}
        out.append((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in grown for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            sha256(",".join(str(c) for c in convs if len(chats[c]) == len(path)).encode()).hexdigest()))
    return sorted(out, key=str)


def _chats(seed: int) -> dict[int, list[tuple[str, str]]]:
    rnd = random.Random(seed)
    turn = lambda: (rnd.choice(["user", "assistant"]), " ".join(rnd.choices(["yes", "no", "why"], k=rnd.randint(0, 2))))
    chats = {}
    for conv in rnd.sample(range(-300, 900), 60):
        start = rnd.choice(list(chats.values())) if chats and rnd.random() < 0.7 else []
        chats[conv] = start[:rnd.randint(0, 9)] + [turn() for _ in range(rnd.choice([0, 0, 1, 2, 7]))]
    chats[1000] = [turn() for _ in range(70)]
    return chats


@pytest.mark.parametrize("block", [1, 4])
def test_trie_equals_a_plain_one(spark, block):
    chats = _chats(block)
    rows = [(c, 10 * i if i else None, *t, "x") for c, turns in chats.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, block)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(chats)


def test_nulls_repeated_turns_and_no_turns(spark):
    rows = [(1, 0, None, "a b", "x"), (1, 0, None, "a b", "x"), (2, None, "", "a b", "x"), (2, 5, "", None, "x"), (None, 1, "user", "a", "x")]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    want = plain_trie({1: [("", "a b")] * 2, 2: [("", "a b"), ("", "")]})
    assert sorted(map(tuple, got.collect()), key=str) == want
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    assert [r["n_convs"] for r in conversation_trie(none, spark.createDataFrame([(7,), (8,)], "conv_id long")).collect()] == [2]
