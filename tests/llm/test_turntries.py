"""Tries of conversations against a plain list of all beginnings; all turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from landtake.llm import turntries

SCHEMA = "conv_id long, turn long, role string, text string, path string, first long"


def by_hand(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = Counter(t[:-1] for t in members if t)
    leaves, saved = Counter(), Counter()
    for turns, those in members.items():
        for d in range(len(turns) + 1):
            leaves[turns[:d]] += not children[turns]
            saved[turns[:d]] += (len(those) - 1) * len(turns[-1][1].encode()) if turns else 0
    return sorted(
        (min(those), len(t), min(members[t[:-1]]) if t else -1, len(those), children[t], leaves[t], saved[t],
         hashlib.sha256(",".join(map(str, sorted(ends[t]))).encode()).hexdigest())
        for t, those in members.items())


def found(spark, conversations):
    rows = [(conv, i, role, text, "x", 1) for conv, turns in conversations for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    trie = turntries.shared_beginnings(turntries.turns_in_order(spark.createDataFrame(rows, SCHEMA)))
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


@pytest.mark.parametrize("turns_in_range", [7, 60, 10**6])
def test_equals_a_list_of_all_beginnings(spark, monkeypatch, turns_in_range):
    monkeypatch.setattr(turntries, "RANGE_TURNS", turns_in_range)
    dice = random.Random(8)
    some = [("user", "hello"), ("user", "hällo 😀"), ("assistant", "hello"), ("", ""), ("a:", "b"), ("a", ":b")]
    conversations = [(i * 7 % 401, tuple(dice.choice(some[: 2 + i % 5]) for _ in range(dice.randint(1, 5)))) for i in range(300)]
    conversations += [(1000 + i, (some[0], some[1])) for i in range(90)]  # one conversation told many times
    conversations += [(2000, tuple(("user", str(i)) for i in range(150)))]
    assert found(spark, conversations) == by_hand(conversations)


def test_many_different_first_turns(spark):
    conversations = [(i, (("user", str(i)), ("user", "x"))) for i in range(700)]
    assert found(spark, conversations) == by_hand(conversations)


def test_tree_grows_through_all_layouts():
    branches = turntries.Branches()
    order = list(range(256))
    random.Random(2).shuffle(order)
    rooms = set()
    for n, byte in enumerate(order, 1):
        assert branches.get(byte) is None
        branches.put(byte, byte)
        rooms.add(branches.room)
        assert n <= branches.room and sorted(branches.items()) == [(b, b) for b in sorted(order[:n])]
    assert rooms == {4, 16, 48, 256} and all(branches.get(b) == b for b in order)


def test_nulls_and_order_of_turns(spark):
    rows = [(1, None, None, "a"), (1, 5, "user", None), (1, 2, "user", "b"), (2, 0, "", "a"), (2, 1, "user", "b"), (None, 0, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["depth"]): (r["n_convs"], r["saved_bytes"]) for r in turntries.shared_beginnings(turntries.turns_in_order(table)).collect()}
    assert got == {(1, 0): (2, 2), (1, 1): (2, 2), (1, 2): (2, 1), (1, 3): (1, 0)}


def test_borrowed_beginnings(spark):
    import zlib

    own = {c: [bytes([c, i]) * 8 for i in range(n)] for c, n in ((10, 4), (11, 2), (12, 8), (16, 8))}
    table = spark.createDataFrame([(c, ids, [1] * len(ids)) for c, ids in own.items()], "conv_id long, ids array<binary>, sizes array<int>")
    got = {r["conv_id"]: [bytes(i) for i in r["ids"]] for r in turntries.with_borrowed_beginnings(table).collect()}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        assert got[c] == own.get(c - c % 5, [])[:h] + own[c][h:]


def test_no_rows_and_no_turns(spark):
    assert found(spark, []) == []
    table = spark.createDataFrame([(3, [], []), (4, [], [])], "conv_id long, ids array<binary>, sizes array<int>")
    ends = hashlib.sha256(b"3,4").hexdigest()
    assert [tuple(r) for r in turntries.shared_beginnings(table).collect()] == [(3, 0, None, 2, 0, 1, 0, ends)]
