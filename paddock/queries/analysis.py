"""Dominance reports over the calculated top-ten table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.writers import overwrite_table
from paddock.plans import analysis
from paddock.queries import as_of_latest, new_lake
from paddock.session import stored


def _calculated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_of_latest(spark, tables_dir).calculated_race_results()


def dominant_drivers(spark: SparkSession, tables_dir: str, min_races: int = analysis.DRIVER_MIN_RACES) -> DataFrame:
    return analysis.dominant_drivers(_calculated(spark, tables_dir), min_races)


def dominant_drivers_era(spark: SparkSession, tables_dir: str, first: int = analysis.ERA[0],
                         last: int = analysis.ERA[1], min_races: int = analysis.DRIVER_MIN_RACES) -> DataFrame:
    return analysis.dominant_drivers(_calculated(spark, tables_dir), min_races, first, last)


def dominant_teams(spark: SparkSession, tables_dir: str, min_races: int = analysis.TEAM_MIN_RACES) -> DataFrame:
    return analysis.dominant_teams(_calculated(spark, tables_dir), min_races)


def dominant_teams_era(spark: SparkSession, tables_dir: str, first: int = analysis.ERA[0],
                       last: int = analysis.ERA[1], min_races: int = analysis.TEAM_MIN_RACES) -> DataFrame:
    return analysis.dominant_teams(_calculated(spark, tables_dir), min_races, first, last)


def dominant_driver_ranking(spark: SparkSession, tables_dir: str,
                            min_races: int = analysis.DRIVER_MIN_RACES) -> DataFrame:
    """The ranking over a stored calculated table, published as a view every session of the
    application can read (``global_temp``); returned as read through that view."""
    lake = new_lake(spark, "ranking")
    table = lake.table("presentation", "calculated_race_results")
    overwrite_table(as_of_latest(spark, tables_dir).calculated_race_results(), table)
    name = f"dominant_driver_ranking_{lake.tag}"
    analysis.dominant_driver_ranking(spark.table(table), min_races).createOrReplaceGlobalTempView(name)
    return spark.table(f"global_temp.{name}")


def dominance_rank_intervals(spark: SparkSession, tables_dir: str,
                             min_races: int = analysis.DRIVER_MIN_RACES) -> DataFrame:
    """How certain each place in the ranking of dominant drivers is."""
    scores = _calculated(spark, tables_dir).select("driver_name", "calculated_points")
    return analysis.dominance_rank_intervals(stored(scores, "scores"), min_races)


def dominant_driver_trend(spark: SparkSession, tables_dir: str, k: int = 10,
                          min_races: int = analysis.DRIVER_MIN_RACES) -> DataFrame:
    calculated = _calculated(spark, tables_dir)
    ranking = analysis.dominant_driver_ranking(calculated, min_races)
    return analysis.dominant_driver_trend(calculated, ranking, k)
