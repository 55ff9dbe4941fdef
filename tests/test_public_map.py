"""The public map against a plain recursive split, on random places made up for the test."""

import math
import random

import pytest

from landtake.config import AssessmentConfig
from landtake.plans import corridor_reports, public_map

import village

ASSETS = "id string, x double, y double, sum_money double"


def split(rows, side, k):
    """Squares of ``side`` over ``rows``, each split as long as no part gets too few owners."""
    def parts(rows, side):
        cells = {}
        for row in rows:
            cells.setdefault((math.floor(row[1] / side), math.floor(row[2] / side)), []).append(row)
        return cells

    def owners(rows):
        return len({row[0] for row in rows})

    found = {}
    for cell, inside in parts(rows, side).items():
        if side > 100 and all(owners(q) >= k for q in parts(inside, side // 2).values()):
            found |= split(inside, side // 2, k)
        elif owners(inside) >= k:
            paid = [row[3] for row in inside if row[3] is not None]
            found[side, *cell] = (owners(inside), len(inside), sum(paid) if paid else None)
    return found


@pytest.mark.parametrize("k", [1, 3, 10])
def test_squares_equal_a_recursive_split(spark, k):
    rng = random.Random(k)
    rows = []
    for _ in range(40):
        x, y, spread = rng.uniform(-20000, 20000), rng.uniform(-20000, 20000), rng.choice([50, 400, 3000])
        rows += [(f"o{rng.randint(0, 60)}", rng.gauss(x, spread), rng.gauss(y, spread), rng.choice([None, 5.0, 8.0])) for _ in range(rng.randint(1, 60))]
    rows += [("o1", 0.0, 0.0, None), ("o1", 0.0, 0.0, None), ("o2", 12800.0, -12800.0, 1.0)]
    unowned = [(None, 0.0, 0.0, 7.0)]
    got = public_map.hiding_squares(spark.createDataFrame(rows + unowned, ASSETS), k).collect()
    expected = split(rows, 12800, k)
    assert expected and {(r.side, r.cell_x, r.cell_y): (r.owners, r.assets, r.sum_money) for r in got} == expected
    assert len(got) == len(expected)


def test_empty_map(spark):
    assert public_map.hiding_squares(spark.createDataFrame([], ASSETS)).count() == 0


def test_village_map_and_crossings(spark):
    inputs, cfg = village.inputs(spark), AssessmentConfig(cell_size=50.0)
    squares = public_map.publishable_compensation_map(inputs, 2, cfg).collect()
    assert squares and all(r.owners >= 2 for r in squares)
    assert public_map.publishable_compensation_map(inputs, 10, cfg).count() == 0
    # F002 lies on the crossing: 20 by 10 metres of one road and 8 by 20 of the other, 80 shared.
    crossing = {r.num: r for r in corridor_reports.crossing_overlap_area(inputs, cfg).collect()}["F002"]
    assert (crossing.roads, crossing.per_road_area, crossing.area) == (2, pytest.approx(360), pytest.approx(280))
