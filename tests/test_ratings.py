"""Ratings against a plain-Python version of the same rule, and the model's held-out check."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from paddock.plans.ratings import BASE_RATING, K_FACTOR, driver_ratings
from paddock.session import work_folder


def brute_force(entries):
    """entries: (race_id, race_year, driver_id, place); rated season by season from season-start ratings."""
    ratings, out = {}, {}
    for year in sorted({e[1] for e in entries}):
        start = dict(ratings)
        surplus, variance, races = defaultdict(float), defaultdict(float), defaultdict(int)
        for race in {e[0] for e in entries if e[1] == year}:
            field = {d: place for r, _, d, place in entries if r == race}
            for d, place in field.items() if len(field) > 1 else ():
                rivals = [o for o in field if o != d]
                mean = sum(start.get(o, BASE_RATING) for o in rivals) / len(rivals)
                expected = 1 / (1 + 10 ** ((mean - start.get(d, BASE_RATING)) / 400))
                beaten = sum((field[o] > place) + (field[o] == place) / 2 for o in rivals) / len(rivals)
                surplus[d] += beaten - expected
                variance[d] += expected * (1 - expected)
                races[d] += 1
        for d in races:
            change = K_FACTOR * surplus[d] / (1 + K_FACTOR * math.log(10) / 400 * variance[d])
            ratings[d] = start.get(d, BASE_RATING) + change
            out[(year, d)] = (races[d], ratings[d])
    return out


def test_ratings_match_brute_force(spark):
    rng = random.Random(11)
    entries, rid = [], 0
    for year in (2001, 2002, 2003):
        for _ in range(6):
            rid += 1
            drivers = rng.sample(range(1, 15), rng.randint(1, 9))
            entries += [(rid, year, d, max(p, 1)) for p, d in enumerate(drivers)]  # two share the first place
    results = spark.createDataFrame(
        [(r, d, p) for r, _, d, p in entries] + [(rid, None, 3), (None, 2, 1)],
        "race_id BIGINT, driver_id BIGINT, position_order INT",
    )
    races = spark.createDataFrame(
        [(r, y) for r, y in {(e[0], e[1]) for e in entries}] + [(99, None)], "race_id BIGINT, race_year INT"
    )
    got = {(r.race_year, r.driver_id): (r.races, r.rating)
           for r in driver_ratings(results, races, work_folder(spark, "ratings_test")).collect()}
    want = brute_force(entries)
    assert got.keys() == want.keys()
    for key, (races_, rating) in want.items():
        assert got[key][0] == races_
        assert got[key][1] == pytest.approx(rating, abs=1e-9)


def test_team_ratings_use_each_teams_best_car(spark):
    # race_id, race_year, constructor_id, driver_id, position_order
    rows = [(1, 2001, 10, 1, 1), (1, 2001, 10, 2, 2), (1, 2001, 20, 3, 3), (1, 2001, 30, 4, 4),
            (2, 2002, 20, 3, 1), (2, 2002, 10, 1, 2), (2, 2002, 30, 4, 3), (2, 2002, 30, 5, 4)]
    results = spark.createDataFrame([(r, c, d, p) for r, _, c, d, p in rows],
                                    "race_id BIGINT, constructor_id BIGINT, driver_id BIGINT, position_order INT")
    races = spark.createDataFrame([(1, 2001), (2, 2002)], "race_id BIGINT, race_year INT")
    got = {(r.race_year, r.constructor_id): (r.races, r.rating)
           for r in driver_ratings(results, races, work_folder(spark, "team_test"), key="constructor_id").collect()}
    best = {}
    for race, year, team, _, place in rows:
        best[race, year, team] = min(place, best.get((race, year, team), place))
    want = brute_force([(*entry, place) for entry, place in best.items()])
    assert got.keys() == want.keys()
    for key, (races_, rating) in want.items():
        assert got[key][0] == races_
        assert got[key][1] == pytest.approx(rating, abs=1e-9)


def test_ratings_stay_in_range_however_many_races_a_season_has(spark):
    """Driver 1 usually wins, driver 6 usually comes last; a season has 5 or 500 races."""
    rng = random.Random(2)
    for n in (5, 500):
        rows = []
        for race in range(3 * n):
            order = sorted(range(1, 7), key=lambda d: d + rng.gauss(0, 2))
            rows += [(race, d, place) for place, d in enumerate(order, 1)]
        results = spark.createDataFrame(rows, "race_id BIGINT, driver_id BIGINT, position_order INT")
        races = spark.range(3 * n).selectExpr("id AS race_id", f"CAST(2001 + id DIV {n} AS INT) AS race_year")
        found = driver_ratings(results, races, work_folder(spark, "range_test")).where("race_year = 2003")
        ratings = {r.driver_id: r.rating for r in found.collect()}
        assert ratings[1] > ratings[6]
        assert all(abs(r - BASE_RATING) < 600 for r in ratings.values())
        assert abs(sum(ratings.values()) / 6 - BASE_RATING) < 20
