"""Rank intervals against a plain bootstrap, and shared drivers of seasons against exact counts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paddock.operators.resampling import rank_intervals
from paddock.queries.analysis import dominance_rank_intervals, dominant_driver_ranking


def plain_bootstrap(rows, resamples=6000):
    names = sorted({name for name, _ in rows})
    who = np.array([names.index(name) for name, _ in rows])
    score = np.array([s for _, s in rows], float)
    draw = np.random.default_rng(3)
    ranks = np.empty((resamples, len(names)), int)
    for i in range(resamples):
        at = draw.integers(0, len(rows), len(rows))
        n = np.bincount(who[at], minlength=len(names))
        mean = np.where(n > 0, np.bincount(who[at], score[at], len(names)) / np.maximum(n, 1), -1)
        ranks[i] = [1 + (mean > m).sum() for m in mean]
    return dict(zip(names, ranks.T, strict=True))


def test_rank_intervals_agree_with_a_plain_bootstrap(spark):
    draw = random.Random(8)
    rows = [(f"d{i}", draw.randint(1, 5) + i % 6) for i in range(12) for _ in range(3 + 5 * i)] + [("once", 10)]
    frame = spark.createDataFrame(rows, "driver STRING, points INT")
    got = sorted(rank_intervals(frame, "driver", "points").collect())
    for name, ranks in plain_bootstrap(rows).items():
        low, high = next((r.rank_low, r.rank_high) for r in got if r.driver == name)
        assert low <= high
        assert (ranks < low).mean() <= 0.08 and (ranks <= low).mean() >= 0.02
        assert (ranks > high).mean() <= 0.08 and (ranks >= high).mean() >= 0.02
    draw.shuffle(rows)
    again = rank_intervals(spark.createDataFrame(rows, "driver STRING, points INT").repartition(3), "driver", "points")
    assert sorted(again.collect()) == got
    assert rank_intervals(frame.where("false"), "driver", "points").count() == 0


def test_resamples_are_ranked_without_a_join(spark, capsys):
    frame = spark.createDataFrame([(f"d{i % 9}", i % 5) for i in range(90)], "driver STRING, points INT")
    capsys.readouterr()
    rank_intervals(frame, "driver", "points").explain()
    assert "Join" not in capsys.readouterr().out


def test_intervals_cover_the_ranking(spark, sf001):
    got = {r.driver_name: r for r in dominance_rank_intervals(spark, sf001, min_races=3).collect()}
    ranking = dominant_driver_ranking(spark, sf001, min_races=3).collect()
    assert len(got) == len(ranking) > 10
    for r in ranking:
        assert (got[r.driver_name].avg_points, got[r.driver_name].driver_rank) == (r.avg_points, r.driver_rank)


EXACT = """
WITH latest AS (SELECT raceId, max(file_date) AS file_date FROM results GROUP BY raceId),
raced AS (SELECT DISTINCT year, driverId FROM results JOIN latest USING (raceId, file_date) JOIN races USING (raceId) WHERE year IS NOT NULL),
seasons AS (SELECT DISTINCT year FROM raced)
SELECT a.year AS first_year, b.year AS second_year,
    (SELECT count(*) FROM raced x JOIN raced y USING (driverId) WHERE x.year = a.year AND y.year = b.year) AS shared,
    (SELECT count(DISTINCT driverId) FROM raced x WHERE x.year IN (a.year, b.year)) AS either
FROM seasons a JOIN seasons b ON a.year < b.year
"""
