"""Standings, the calculated table and dominance on a small hand-made season (names are invented)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import presentation

# race_id, race_year, driver_name, team, position, points, file_date
GOLDEN = [
    (1, 2020, "Ana Reyes", "Red", 1, 25.0, "2021-03-21"),
    (1, 2020, "Bo Lind", "Blue", 2, 18.0, "2021-03-21"),
    (1, 2020, "Cy Moss", "Red", 3, 15.0, "2021-03-21"),
    (1, 2020, "Di Park", "Blue", None, 0.0, "2021-03-21"),
    (2, 2020, "Bo Lind", "Blue", 1, 25.0, "2021-03-21"),
    (2, 2020, "Ana Reyes", "Red", 2, 18.0, "2021-03-21"),
    (2, 2020, "Cy Moss", "Blue", 10, 1.0, "2021-03-21"),
    (2, 2020, "Di Park", "Blue", 11, 0.0, "2021-03-21"),
    (3, 2021, "Ana Reyes", "Red", 1, 12.5, "2021-03-28"),
    (3, 2021, "Bo Lind", "Blue", 2, 9.0, "2021-03-28"),
    (4, 2021, "Bo Lind", "Blue", 2, 3.5, "2021-04-18"),
    (4, 2021, "Ana Reyes", "Red", None, 0.0, "2021-04-18"),
]
SCHEMA = "race_id BIGINT, race_year INT, driver_name STRING, team STRING, position INT, points FLOAT, file_date STRING"


@pytest.fixture()
def race_results(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA).withColumn("driver_nationality", F.lit("Arvelian"))


def test_driver_standings_share_rank_and_split_team_moves(race_results):
    rows = {
        (r.race_year, r.driver_name, r.team): (r.total_points, r.wins, r.rank)
        for r in presentation.driver_standings(race_results).collect()
    }
    assert rows[(2020, "Ana Reyes", "Red")] == (43.0, 1, 1)
    assert rows[(2020, "Bo Lind", "Blue")] == (43.0, 1, 1)
    assert rows[(2020, "Cy Moss", "Red")] == (15.0, 0, 3)
    assert rows[(2020, "Cy Moss", "Blue")] == (1.0, 0, 4)
    assert rows[(2020, "Di Park", "Blue")] == (0.0, 0, 5)
    assert rows[(2021, "Ana Reyes", "Red")] == (12.5, 1, 1)
    assert rows[(2021, "Bo Lind", "Blue")] == (12.5, 0, 2)
    assert len(rows) == 7


def test_constructor_standings(race_results):
    rows = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
            for r in presentation.constructor_standings(race_results).collect()}
    assert rows == {
        (2020, "Red"): (58.0, 1, 1), (2020, "Blue"): (44.0, 1, 2),
        (2021, "Red"): (12.5, 1, 1), (2021, "Blue"): (12.5, 0, 2),
    }


def test_repeated_row_counts_twice(race_results):
    doubled = race_results.unionByName(race_results.where(F.col("race_id") == 3))
    rows = {(r.race_year, r.driver_name): r.total_points for r in presentation.driver_standings(doubled).collect()}
    assert rows[(2021, "Ana Reyes")] == 25.0


def _calculated(spark):
    drivers = spark.createDataFrame(
        [(i, n) for i, n in enumerate(["Ana Reyes", "Bo Lind", "Cy Moss", "Di Park"])], "driver_id BIGINT, name STRING"
    )
    teams = spark.createDataFrame([(0, "Red"), (1, "Blue")], "constructor_id BIGINT, name STRING")
    ids = {"Ana Reyes": 0, "Bo Lind": 1, "Cy Moss": 2, "Di Park": 3}
    team_ids = {"Red": 0, "Blue": 1}
    results = spark.createDataFrame(
        [(r[0], ids[r[2]], team_ids[r[3]], r[4], r[5]) for r in GOLDEN],
        "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, points FLOAT",
    )
    races = spark.createDataFrame([(1, 2020), (2, 2020), (3, 2021), (4, 2021)], "race_id BIGINT, race_year INT")
    return presentation.calculated_race_results(results, drivers, teams, races)


def test_calculated_keeps_top_ten_only(spark):
    calc = _calculated(spark)
    assert calc.count() == 9
    assert calc.where("calculated_points != 11 - position").count() == 0
    assert dict(calc.dtypes)["calculated_points"] == "int"
