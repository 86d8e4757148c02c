"""How races were driven: gaps lap by lap, stints between stops, teammates compared, and the calendar.

Inputs use processed (snake_case) column names. Repeated rows and row order don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import dealt


def race_gap_chart(laps: DataFrame) -> DataFrame:
    """Every driver's elapsed time after each lap, with place, gap to the leader and to the car ahead.

    ``elapsed_ms`` is NULL from a driver's first missing or untimed lap on, and so are the
    figures derived from it. Drivers with equal elapsed times share a place.
    """
    driven = laps.where(F.col("lap") >= 1).select("race_id", "driver_id", "lap", "milliseconds")
    timed = dealt(driven, "race_id", "driver_id").groupBy("race_id", "driver_id", "lap").agg(F.min("milliseconds").alias("lap_ms"))
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    complete = F.count("lap_ms").over(so_far) == F.col("lap")
    elapsed = timed.withColumn("elapsed_ms", F.when(complete, F.sum("lap_ms").over(so_far)))
    field = Window.partitionBy("race_id", "lap")
    ahead = field.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    return elapsed.select(
        "race_id", "driver_id", "lap", "lap_ms", "elapsed_ms",
        F.when(F.col("elapsed_ms").isNotNull(), F.count("elapsed_ms").over(ahead) + 1).cast("int").alias("place"),
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_to_leader_ms"),
        (F.col("elapsed_ms") - F.max("elapsed_ms").over(ahead)).alias("gap_ahead_ms"),
    )


def race_stints(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each driver's laps between pit stops: length, mean and best time.

    The lap of a stop ends its stint and counts towards its length but not its times.
    Races without any recorded stop are left out.
    """
    driven = laps.select("race_id", "driver_id", "lap", "milliseconds", F.lit(True).alias("driven"), F.lit(0).alias("stop"))
    stops = pit_stops.where(F.col("driver_id").isNotNull() & F.col("lap").isNotNull()).select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(False).alias("driven"), F.lit(1).alias("stop")
    )
    # The aggregate and the window both accept rows dealt by race and driver, so they share one shuffle.
    recorded = driven.join(pit_stops.select("race_id").distinct(), "race_id", "left_semi").unionByName(stops)
    marked = (
        dealt(recorded, "race_id", "driver_id")
        .groupBy("race_id", "driver_id", "lap")
        .agg(F.min("milliseconds").alias("ms"), F.bool_or("driven").alias("driven"), F.max("stop").alias("stop"))
    )
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    numbered = marked.withColumn("stint", (F.coalesce(F.sum("stop").over(earlier), F.lit(0)) + 1).cast("int"))
    pace = F.when(F.col("stop") == 0, F.col("ms"))
    return numbered.where("driven").groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.avg(pace).alias("average_ms"),
        F.min(pace).alias("best_ms"),
    )


def pit_stop_undercuts(laps: DataFrame, pit_stops: DataFrame, closest_ms: int = 3000, within_laps: int = 5) -> DataFrame:
    """Pit stops made before a rival close ahead stopped, with the gap before and after both stops.

    A rival was ahead by at most ``closest_ms`` at the end of the lap before the stop, and stopped next 1 to
    ``within_laps`` laps after it. Of several, the closest counts, then the lowest ``driver_id``.
    ``gap_after_ms`` is the gap one lap after the rival's stop; below 0, the stop gained the place.

    Drivers meet only where one stops: every stop is listed for the few laps before it on which a driver
    behind could answer, and gaps are compared within time buckets as wide as the largest gap. A driver's times
    are looked up in one row per race, so stops travel to the laps and not the laps to the stops.
    """
    elapsed = race_gap_chart(laps).where("elapsed_ms IS NOT NULL").groupBy("race_id", "driver_id").agg(
        F.map_from_entries(F.collect_list(F.struct("lap", "elapsed_ms"))).alias("elapsed")
    )
    stops = pit_stops.where("driver_id IS NOT NULL AND lap IS NOT NULL").select("race_id", "driver_id", "lap").distinct()
    previous = F.lag("lap", 1, 0).over(Window.partitionBy("race_id", "driver_id").orderBy("lap"))
    first = F.greatest(previous + 1, F.col("lap") - within_laps)
    answered = stops.withColumn("first", first).where(F.col("first") < F.col("lap"))
    answered = answered.select("race_id", "driver_id", F.col("lap").alias("rival_lap"), F.explode(F.sequence("first", F.col("lap") - 1)).alias("lap"))

    def before(rows: DataFrame) -> DataFrame:
        """Rows with the driver's time at the end of the lap before ``lap``."""
        timed = rows.join(elapsed, ["race_id", "driver_id"]).withColumn("elapsed_ms", F.col("elapsed")[F.col("lap") - 1])
        return timed.where("elapsed_ms IS NOT NULL").drop("elapsed")

    bucket = F.floor(F.col("elapsed_ms") / closest_ms)
    rivals = before(answered).select(
        "race_id", "lap", bucket.alias("bucket"), "rival_lap", F.col("driver_id").alias("rival_id"), F.col("elapsed_ms").alias("rival_ms")
    )
    own = before(stops).withColumn("bucket", F.explode(F.array(bucket, bucket - 1)))
    met = own.join(rivals, ["race_id", "lap", "bucket"]).withColumn("gap_before_ms", F.col("elapsed_ms") - F.col("rival_ms"))
    met = met.where(F.col("gap_before_ms").between(1, closest_ms)).groupBy("race_id", "driver_id", "lap").agg(
        F.min(F.struct("gap_before_ms", "rival_id", "rival_lap")).alias("rival")
    )
    after = met.select("race_id", "driver_id", "lap", "rival.rival_id", "rival.rival_lap", "rival.gap_before_ms")
    for driver, name in (("driver_id", "own_after"), ("rival_id", "rival_after")):
        then = after.join(elapsed.withColumnRenamed("driver_id", driver), ["race_id", driver], "left")
        after = then.withColumn(name, F.col("elapsed")[F.col("rival_lap") + 1]).drop("elapsed")
    gap_after = F.col("own_after") - F.col("rival_after")
    return after.select(
        "race_id", "driver_id", "lap", "rival_id", "rival_lap", "gap_before_ms", gap_after.alias("gap_after_ms"), (gap_after < 0).alias("gained")
    )


def race_slow_phases(laps: DataFrame, pit_stops: DataFrame, slow_from: float = 1.2) -> DataFrame:
    """Phases in which the whole field of a race slowed down, as behind a safety car.

    A lap is compared with the median of its driver's laps in that race, and a lap number by the median
    over its drivers, so neither a slow car nor one driver's trouble counts. Laps with a pit stop are ignored. A
    phase is an unbroken run of lap numbers that took at least ``slow_from`` times as long as usual.
    """
    stops = pit_stops.select("race_id", "driver_id", "lap")
    timed = laps.groupBy("race_id", "driver_id", "lap").agg(F.min("milliseconds").alias("ms")).where("ms IS NOT NULL")
    running = timed.join(stops, ["race_id", "driver_id", "lap"], "left_anti")
    usual = running.groupBy("race_id", "driver_id").agg(F.median("ms").alias("usual"))
    pace = running.join(usual, ["race_id", "driver_id"]).groupBy("race_id", "lap").agg(F.median(F.col("ms") / F.col("usual")).alias("slowness"))
    race = Window.partitionBy("race_id").orderBy("lap")
    runs = pace.where(F.col("slowness") >= slow_from).withColumn("run", F.col("lap") - F.row_number().over(race))
    phases = runs.groupBy("race_id", "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.max("slowness").alias("slowness")
    )
    number = F.row_number().over(Window.partitionBy("race_id").orderBy("first_lap")).alias("phase")
    return phases.select("race_id", number, "first_lap", "last_lap", "slowness")


def _against_teammates(entries: DataFrame, place: str) -> DataFrame:
    """``race_id, driver_id, rivals, beaten``: teammates met in a race and those placed behind.

    Both follow from a driver's place within the team's entry, so no pairs are formed.
    """
    known = entries.select("race_id", "constructor_id", "driver_id", F.col(place).alias("place")).dropna()
    cars = known.groupBy("race_id", "constructor_id", "driver_id").agg(F.min("place").alias("place"))
    team = Window.partitionBy("race_id", "constructor_id")
    size = F.count("*").over(team)
    met = cars.select(
        "race_id", "driver_id", (size - 1).alias("rivals"), (size - F.count("*").over(team.orderBy("place"))).alias("beaten")
    )
    return met.where("rivals > 0").groupBy("race_id", "driver_id").agg(F.sum("rivals").alias("rivals"), F.sum("beaten").alias("beaten"))


def teammate_season_record(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: races and qualifyings with a teammate, teammates met and teammates beaten."""
    in_race = _against_teammates(results, "position_order").withColumn("raced", F.lit(True))
    in_qualifying = _against_teammates(qualifying, "position").withColumn("raced", F.lit(False))
    met = in_race.unionByName(in_qualifying).join(races.select("race_id", "race_year").distinct(), "race_id")
    figures = []
    for many, one, of_kind in (("races", "race", F.col("raced")), ("qualifyings", "qualifying", ~F.col("raced"))):
        figures.append(F.count_if(of_kind).alias(many))
        figures += [F.sum(F.when(of_kind, F.col(c)).otherwise(0)).alias(f"{one}_{c}") for c in ("rivals", "beaten")]
    return met.groupBy("race_year", "driver_id").agg(*figures)


def season_calendar_gaps(races: DataFrame) -> DataFrame:
    """Days since the season's previous race, and how many of its races share the round number.

    ``races`` has ``race_year, race_id, round, race_date``; races without a year form a season.
    """
    calendar = Window.partitionBy("race_year").orderBy("race_date", "race_id")
    return races.select(
        "race_year", "race_id", "round", "race_date",
        F.date_diff("race_date", F.lag("race_date").over(calendar)).alias("days_since_previous"),
        F.count("*").over(Window.partitionBy("race_year", "round")).alias("races_in_round"),
    )
