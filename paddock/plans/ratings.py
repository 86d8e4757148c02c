"""Driver ratings: an Elo-style rating updated season after season in date order.

Each rated entry in a race plays the rest of its field: its expected score is
the Elo expectation against the mean rating of the other entries, its actual
score the share of them it beat, equal places counting half. Drivers play drivers;
teams, each by its best car, play teams. No pair of entries is ever formed.

Seasons are applied in date order: the races of a season are rated from the
ratings at the start of that season, then the next season starts from the result.
A season's change grows with its races at first and levels off at the rating that
explains its scores, so a season of many races doesn't overshoot. The number of passes is the number of
seasons (a calendar bound, not a data bound). The rated entries are written once,
one folder per season, so each pass reads only its season; each pass writes the
ratings it produces, which cuts the lineage. Both live in a new folder under the
session's shared folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASE_RATING = 1500.0
K_FACTOR = 32.0
SLOPE = math.log(10) / 400  # of the expected score, over its own variance


def rated_entries(results: DataFrame, races: DataFrame, key: str = "driver_id") -> DataFrame:
    """One entry per (race, rated entity) and the share of the other entries it beat (``beaten``).

    ``key`` names the entity: ``driver_id`` rates drivers, ``constructor_id`` rates
    teams by their best car in each race. The entity column is named ``driver_id``
    inside the rating steps. Races with a single entry are left out.
    """
    rows = results.where(
        F.col("race_id").isNotNull() & F.col(key).isNotNull() & F.col("position_order").isNotNull()
    )
    entries = rows.groupBy("race_id", F.col(key).alias("driver_id")).agg(F.min("position_order").alias("place"))
    race = Window.partitionBy("race_id")
    by_place = race.orderBy("place")
    size = F.count("*").over(race)
    # Equal places lie between the rank and the number of entries placed as high or higher.
    middle = (F.rank().over(by_place) + F.count("*").over(by_place)) / 2
    scored = entries.select("race_id", "driver_id", size.alias("n"), (size - middle).alias("behind")).where("n > 1")
    return (
        scored.select("race_id", "driver_id", (F.col("behind") / (F.col("n") - 1)).alias("beaten"))
        .join(races.select("race_id", "race_year"), "race_id")
        .where(F.col("race_year").isNotNull())
    )


def season_changes(entries: DataFrame, ratings: DataFrame, k: float = K_FACTOR) -> DataFrame:
    """Rating change per driver over one season's entries, from the ratings at its start."""
    rated = entries.join(ratings, "driver_id", "left").withColumn(
        "rating", F.coalesce("rating", F.lit(BASE_RATING))
    )
    field = rated.groupBy("race_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    others = (F.col("total") - F.col("rating")) / (F.col("n") - 1)
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (others - F.col("rating")) / 400.0))
    scored = rated.join(field, "race_id").withColumn("expected", expected)
    surplus = F.sum(F.col("beaten") - F.col("expected"))
    variance = F.sum(F.col("expected") * (1 - F.col("expected")))
    return scored.groupBy("driver_id").agg(
        (k * surplus / (1 + k * SLOPE * variance)).alias("change"), F.count("*").alias("races")
    )


def driver_ratings(
    results: DataFrame, races: DataFrame, folder: str, k: float = K_FACTOR, key: str = "driver_id"
) -> DataFrame:
    """Rating of every driver (or, with ``key="constructor_id"``, every team) after each season it
    raced: race_year, the entity id, races, change, rating.

    ``folder`` must be new; the entries and each season's ratings are written under it.
    """
    spark = results.sparkSession
    entries_path = f"{folder}/entries"
    rated_entries(results, races, key).write.partitionBy("race_year").parquet(entries_path)
    entries = spark.read.parquet(entries_path)
    seasons = sorted(r[0] for r in entries.select("race_year").distinct().collect())
    ratings = spark.createDataFrame([], "driver_id BIGINT, rating DOUBLE")
    for year in seasons:
        changes = season_changes(entries.where(F.col("race_year") == year), ratings, k)
        after = ratings.join(changes, "driver_id", "full").select(
            F.lit(year).cast("int").alias("race_year"),
            "driver_id",
            F.col("races"),
            F.col("change"),
            (F.coalesce("rating", F.lit(BASE_RATING)) + F.coalesce("change", F.lit(0.0))).alias("rating"),
        )
        season_path = f"{folder}/ratings/race_year={year}"
        after.drop("race_year").write.parquet(season_path)
        ratings = spark.read.parquet(season_path).select("driver_id", "rating")
    history = spark.read.parquet(f"{folder}/ratings") if seasons else spark.createDataFrame(
        [], "driver_id BIGINT, races BIGINT, change DOUBLE, rating DOUBLE, race_year INT"
    )
    return history.where(F.col("races").isNotNull()).select(
        F.col("race_year").cast("int").alias("race_year"), F.col("driver_id").alias(key), "races", "change", "rating"
    )
