"""Presentation tables: race results, season standings and the calculated top-ten table.

``race_results`` joins each result to its race, the race's circuit, the driver
(as the result's drop knew it) and the constructor; a result missing any of them
is left out (``orphan_results`` lists those). Standings and dominance reports
group by names, as published, so namesakes merge and a driver who changed team
mid-season has one row per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import position_points
from paddock.operators.ranking import rank_within
from paddock.plans.drivers import with_driver_as_of

RACE_RESULTS_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
    "file_date", "created_date", "race_id",
]


def joined_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    driver_history: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Processed results joined to their four dimensions (inner equi-joins; fact table first).

    Spark picks each join's algorithm from the sides' measured sizes: the
    dimensions are broadcast while they stay under the broadcast threshold and
    shuffled otherwise.
    """
    r = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    race = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    )
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    placed = r.join(race, "race_id").join(circuit, "circuit_id").join(team, "constructor_id")
    return with_driver_as_of(placed, driver_history).withColumn("created_date", F.current_timestamp())


def race_results(
    results: DataFrame, races: DataFrame, circuits: DataFrame, driver_history: DataFrame, constructors: DataFrame
) -> DataFrame:
    """The published columns of the joined results."""
    return joined_results(results, races, circuits, driver_history, constructors).select(*RACE_RESULTS_COLUMNS)


DRIVER_KEYS = ["driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["team"]


def driver_totals(race_results: DataFrame) -> DataFrame:
    """Points (as double) and wins per season, driver name, nationality and team."""
    return race_results.groupBy("race_year", *DRIVER_KEYS).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )


def team_totals(totals: DataFrame) -> DataFrame:
    """Team totals per season from driver totals (sums of sums)."""
    return totals.groupBy("race_year", "team").agg(
        F.sum("total_points").alias("total_points"), F.sum("wins").cast("bigint").alias("wins")
    )


def rank_in_season(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Standard competition rank (1, 1, 3) within a season: points first, then wins."""
    ranked = rank_within(totals, ["race_year"], ["total_points", "wins"])
    return ranked.select(*keys, "total_points", "wins", "rank", "race_year")


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per driver name, nationality and team."""
    return rank_in_season(driver_totals(race_results), DRIVER_KEYS)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per team name (constructors sharing a name form one team)."""
    return rank_in_season(team_totals(driver_totals(race_results)), TEAM_KEYS)


def calculated_race_results(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame
) -> DataFrame:
    """Top-ten finishes of every race scored uniformly as 11 minus position.

    Circuits are not joined, so races at an unknown circuit stay. ``drivers`` is the
    current drivers table (one row per driver).
    """
    top = results.filter(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points"
    )
    return (
        top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
        .select(
            "race_year", "team_name", "driver_name", "position", "points",
            position_points(11, F.col("position")).cast("int").alias("calculated_points"),
        )
    )


def seasons_touched(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct seasons (NULL is one) of the race results a drop delivered."""
    return race_results.filter(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()
