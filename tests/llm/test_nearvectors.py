"""Links between vectors against a comparison of all pairs; all vectors are made up for the tests."""

import math

import numpy as np

from landtake.llm import nearvectors

SCHEMA = "vec_id long, embedding array<double>, label string, node long, links string"


def by_hand(rows, similarity):
    def usable(row):
        ok = row[0] is not None and row[1] and row[2] is not None and all(x is not None and math.isfinite(x) for x in row[1])
        return bool(ok and any(row[1]))

    n, links, root = len(rows), [0] * len(rows), list(range(len(rows)))
    unit = [np.array(r[1], float) / np.linalg.norm(r[1]) if usable(r) else None for r in rows]
    for i in range(n):
        for j in range(i):
            if unit[i] is None or unit[j] is None or rows[i][2] != rows[j][2] or len(unit[i]) != len(unit[j]):
                continue
            if float(unit[i] @ unit[j]) >= similarity:
                links[i] += 1
                links[j] += 1
                one, other = root[i], root[j]
                root = [other if r == one else r for r in root]
    least = {r: min((rows[i][0] for i in range(n) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return sorted(((rows[i][0], links[i], least[root[i]], least[root[i]] == rows[i][0]) for i in range(n)), key=str)


def found(spark, rows):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    return sorted((tuple(r) for r in nearvectors.near_duplicates(table).collect()), key=str)


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearvectors, "BLOCK", 16)  # the group of near copies spans several blocks
    dice = np.random.default_rng(5)
    centres = dice.standard_normal((6, 12))
    rows = []
    for i in range(400):
        centre = centres[i % 6] if i % 3 else dice.standard_normal(12)
        vector = centre + dice.standard_normal(12) * dice.choice([0.02, 0.15, 0.4])
        rows.append((1000 - i, [float(x) for x in vector * dice.choice([1e-3, 1, 1e6])], "ab"[i % 2]))
    rows += [(2000 + i, rows[7][1], rows[7][2]) for i in range(60)]
    want, got = by_hand(rows, nearvectors.SIMILARITY), found(spark, rows)
    assert sum(r[1] for r in want) > 3000
    assert got == want  # tables are planned to miss one pair in a thousand at the threshold, fewer above it


def test_odd_vectors_are_linked_with_none(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(1, one, "a"), (2, one, "a"), (2, one, "a"), (3, one, "b"), (4, one, None), (5, None, "a"), (6, [], "a"), (7, [0.0] * 3, "a"),
            (8, [1.0, None, 3.0], "a"), (9, [1.0, float("nan"), 3.0], "a"), (10, [1.0, float("inf"), 3.0], "a"), (11, [1.0, 2.0], "a"), (None, one, "a")]
    assert found(spark, rows) == by_hand(rows, nearvectors.SIMILARITY)


def test_no_rows(spark):
    assert found(spark, []) == []
