"""Driver and car strengths against an exact solution, and by the law that defines their minimum."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paddock.operators.effects import crossed_effects
from paddock.queries.reports import driver_and_car_strength


def exact_effects(rows, penalty):
    lefts, rights = ({k: i for i, k in enumerate(sorted({r[side] for r in rows}))} for side in (0, 1))
    size = len(lefts) + len(rights)
    system, target = np.eye(size) * penalty, np.zeros(size)
    for left, right, value in rows:
        both = [lefts[left], len(lefts) + rights[right]]
        system[np.ix_(both, both)] += 1
        target[both] += value
    found = np.linalg.solve(system, target)
    return {k: found[i] for k, i in lefts.items()}, {k: found[len(lefts) + i] for k, i in rights.items()}


def test_effects_match_an_exact_solution(spark):
    draw = random.Random(6)
    rows = [(draw.choice([1, 1, draw.randint(2, 40)]), draw.randint(1, 60), draw.uniform(-0.5, 0.5)) for _ in range(1500)]
    rows += [(100 + i, 100 + i, 0.5) for i in range(3)]  # joined to nothing else
    frame = spark.createDataFrame(rows, "driver INT, car INT, value DOUBLE")
    for got, want in zip(crossed_effects(frame, "driver", "car", "value", 2.0, 1e-4), exact_effects(rows, 2.0), strict=True):
        found = {r[0]: r for r in got.collect()}
        assert found.keys() == want.keys()
        assert max(abs(found[k].effect - want[k]) for k in want) <= 1e-4
        assert sum(r["rows"] for r in found.values()) == len(rows)


def test_no_rows_have_no_effects(spark):
    lefts, rights = crossed_effects(spark.createDataFrame([], "a INT, b INT, v DOUBLE"), "a", "b", "v")
    assert lefts.count() == rights.count() == 0


def test_strengths_cover_every_entry_twice(spark, sf001):
    rows = driver_and_car_strength(spark, sf001).collect()
    entries = {kind: sum(r.entries for r in rows if r.kind == kind) for kind in ("driver", "car")}
    assert entries["driver"] == entries["car"] > 1000
    assert all((r.race_year is None) == (r.kind == "driver") and 0 < r.strength < 1 for r in rows)
    assert sum(r.entries * (r.strength - 0.5) for r in rows) == pytest.approx(-10 * sum(r.strength - 0.5 for r in rows) / 2, abs=0.5)
