"""Tool calls: repeated identifiers, results without a call and long chains. All calls here are made up for the tests."""

import random

from landtake.llm.toolcalls import call_levels, link_calls

CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>, nth string"
RESULTS = "conv_id long, call_id string, turn long, content string, level int"
TOOLS = "tool string, name string, type string, required boolean"


def linked(spark, calls, results):
    calls = spark.createDataFrame([(*c, "x") for c in calls], CALLS)
    results = spark.createDataFrame([(*r, 1) for r in results], RESULTS)
    return link_calls(calls, results, spark.createDataFrame([("find", "q", "string", True)], TOOLS)).collect()


def test_no_call_or_result_is_lost(spark):
    rows = linked(spark, [
        (1, 5000, "a", "find", '{"q": "2"}', None), (1, 1, "a", "find", '{"q": "1"}', None), (1, 1, "a", "find", '{"q": "1"}', None),
        (1, 9000, "a", "find", '{"q": "3"}', None), (1, 7, "b", "find", '{"q": "x", "q": "y"}', [None]), (1, 8, None, "find", '{"q": "n"}', None),
        (None, None, "a", None, None, None), (1, None, "t", None, "", None),
    ], [(1, "a", 5001, "two"), (1, "a", 2, "one"), (1, "b", 8, "r"), (1, "z", 3, "alone"), (1, None, 4, "nameless"), (None, "a", None, None)])
    got = sorted((r.status, r.call_id or "", r.nth or 0, r.turn or 0, r.json) for r in rows)

    def json(arguments, call, result, tool='"find"'):
        return f'{{"arguments":{arguments},"id":{call},"result":{result},"tool":{tool}}}'

    assert got == sorted([
        ("ok", "a", 1, 1, json('{"q":"1"}', '"a"', '"one"')), ("ok", "a", 2, 5000, json('{"q":"2"}', '"a"', '"two"')),
        ("unanswered", "a", 3, 9000, json('{"q":"3"}', '"a"', "null")), ("invalid", "b", 1, 7, json('{"q":"x","q":"y"}', '"b"', '"r"')),
        ("unlinked", "", 0, 8, json('{"q":"n"}', "null", "null")), ("unlinked", "a", 0, 0, json("null", '"a"', "null", "null")),
        ("unanswered", "t", 1, 0, json("null", '"t"', "null", "null")), ("uncalled", "z", 1, 3, json("null", '"z"', '"alone"', "null")),
        ("uncalled", "", 0, 4, json("null", "null", '"nameless"', "null")), ("uncalled", "a", 0, 0, json("null", '"a"', "null", "null")),
    ])
    assert [r.faults for r in rows if r.call_id == "b"] == [["repeated q"]]


def test_empty_tables(spark):
    assert linked(spark, [], []) == []
    assert [r.status for r in linked(spark, [], [(1, "a", 1, "r")])] == ["uncalled"]


def test_levels_equal_the_longest_chain(spark):
    rng = random.Random(5)
    needs = {(0, str(i)): [str(i - 1)] if i else [] for i in range(100)}
    for conversation in range(1, 12):
        for i in range(12):
            needs[conversation, str(i)] = [str(j) for j in rng.sample(range(i), min(i, rng.randint(0, 3)))]
            if conversation > 7 and i == 6:
                needs[conversation, str(i)].append(rng.choice(["6", "9", "missing"]))

    def level(conversation, call, path=()):
        if call in path or (conversation, call) not in needs:
            return None
        below = [level(conversation, n, (*path, call)) for n in needs[conversation, call]]
        return None if None in below else 1 + max(below, default=-1)

    calls = spark.createDataFrame([(c, i, 1, n) for (c, i), n in needs.items()], "conv_id long, call_id string, nth long, needs array<string>")
    got = {(r.conv_id, r.call_id): r.level for r in call_levels(calls).collect()}
    assert got == {key: level(*key) for key in needs if level(*key) is not None}
    assert got[0, "99"] == 99
