"""How much of the results is the driver and how much the car."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.effects import crossed_effects
from paddock.plans.ratings import rated_entries


def driver_and_car_strength(results: DataFrame, races: DataFrame, penalty: float = 10.0, tolerance: float = 1e-4) -> DataFrame:
    """``kind, id, race_year, entries, strength`` of every driver and every car (a team in one season).

    A race's result is the share of the other cars that an entry left behind, equal places counting half.
    It is explained as 0.5 plus a driver's and a car's effect over all races; a strength is 0.5 plus the
    effect. Of a driver's several rows in a race the best place counts. Rows without a race,
    season, driver, team or place are left out, and so are races with one entry.
    """
    known = results.where(F.col("constructor_id").isNotNull() & F.col("position_order").isNotNull())
    best = F.min(F.struct("position_order", "constructor_id"))
    teams = known.groupBy("race_id", "driver_id").agg(best["constructor_id"].alias("constructor_id"))
    entries = rated_entries(known, races).join(teams, ["race_id", "driver_id"]).select(
        "driver_id", F.struct("constructor_id", "race_year").alias("car"), (F.col("beaten") - 0.5).alias("surplus")
    )
    drivers, cars = crossed_effects(entries, "driver_id", "car", "surplus", penalty, tolerance)
    figures = F.col("rows").alias("entries"), (F.col("effect") + 0.5).alias("strength")
    return drivers.select(
        F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.lit(None).cast("int").alias("race_year"), *figures
    ).unionByName(cars.select(F.lit("car").alias("kind"), F.col("car.constructor_id").alias("id"), "car.race_year", *figures))
