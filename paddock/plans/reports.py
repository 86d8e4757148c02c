"""Race, lap, pit-stop and qualifying reports over processed tables.

Inputs use processed (snake_case) column names. Aggregations are written so the
large tables are reduced before any join: per-race minima are partial aggregates,
and the lap table is only filtered against them, never shuffled whole for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.session import dealt


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """All-time record per driver id: starts, wins, podiums, points, best finish, first and last season.

    Two aggregation levels (per driver and race, then per driver) replace several
    distinct counts, so no row is expanded once per distinct aggregate.
    """
    rows = results.select("driver_id", "race_id", "position", "points").where(
        F.col("driver_id").isNotNull() & F.col("race_id").isNotNull()
    )
    per_race = rows.groupBy("driver_id", "race_id").agg(
        F.min("position").alias("best"), F.sum("points").cast("double").alias("pts")
    )
    with_year = per_race.join(races.select("race_id", "race_year"), "race_id", "left")
    career = with_year.groupBy("driver_id").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("best") == 1).alias("wins"),
        F.count_if(F.col("best") <= 3).alias("podiums"),
        F.sum("pts").alias("points"),
        F.min("best").alias("best_finish"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return career.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "starts", "wins", "podiums", "points", "best_finish",
        "first_season", "last_season",
    )


def constructor_career_summary(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """All-time record per constructor id: entries, races, wins, points and seasons active."""
    rows = results.select("constructor_id", "race_id", "position", "points").where(
        F.col("constructor_id").isNotNull() & F.col("race_id").isNotNull()
    )
    per_race = rows.groupBy("constructor_id", "race_id").agg(
        F.count("*").alias("n"),
        F.min("position").alias("best"),
        F.sum("points").cast("double").alias("pts"),
    )
    with_year = per_race.join(races.select("race_id", "race_year"), "race_id", "left")
    career = with_year.groupBy("constructor_id").agg(
        F.sum("n").alias("entries"),
        F.count("*").alias("races"),
        F.count_if(F.col("best") == 1).alias("wins"),
        F.sum("pts").alias("points"),
        F.count_distinct("race_year").alias("seasons"),
    )
    names = constructors.select("constructor_id", "name")
    return career.join(names, "constructor_id", "left").select(
        "constructor_id", "name", "entries", "races", "wins", "points", "seasons"
    )


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """The fastest lap of each race; ties give one row per (race, driver, lap).

    The per-race minimum is a partial aggregate (one row per race); laps are then
    filtered against it, and only the few winning rows are made distinct.
    """
    timed = laps.where(F.col("milliseconds").isNotNull() & F.col("race_id").isNotNull())
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    winners = timed.join(best, ["race_id", "milliseconds"], "left_semi")
    return winners.groupBy("race_id", "driver_id", "lap", "milliseconds").agg(F.min("time").alias("time"))


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap ever driven at each circuit (NULL circuit id is a group), ties kept."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    race = races.select("race_id", "circuit_id", "race_year")
    per_race = timed.groupBy("race_id").agg(F.min("milliseconds").alias("_race_best")).join(race, "race_id")
    per_circuit = per_race.groupBy(F.col("circuit_id").alias("_circuit")).agg(
        F.min("_race_best").alias("_best")
    )
    # One row per race whose best lap equals its circuit's record.
    record_races = per_race.join(
        per_circuit, per_race["circuit_id"].eqNullSafe(per_circuit["_circuit"])
    ).where(F.col("_race_best") == F.col("_best")).select("race_id", "circuit_id", "race_year", "_best")
    winners = timed.join(record_races, "race_id").where(F.col("milliseconds") == F.col("_best"))
    return winners.select(
        "circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds"
    ).distinct()


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total and longest stationary time, last lap with a stop."""
    rows = pit_stops.dropDuplicates()
    return rows.groupBy("race_id", "driver_id").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.max("lap").alias("last_lap"),
    )


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Best valid session time per qualifying entry (``M:SS.mmm`` only) and the count of valid sessions."""
    rows = qualifying.dropDuplicates()
    times = [lap_time_ms(F.col(q)) for q in ("q1", "q2", "q3")]
    sessions = sum((t.isNotNull().cast("int") for t in times), F.lit(0))
    return rows.select(
        "qualify_id", "race_id", "driver_id", "constructor_id", "position",
        F.least(*times).alias("best_ms"),
        sessions.cast("int").alias("sessions"),
    )


def positions_gained(results: DataFrame) -> DataFrame:
    """Places gained from the grid to the finish for classified cars that started on the grid."""
    return results.where((F.col("grid") > 0) & F.col("position").isNotNull()).select(
        "result_id", "race_id", "driver_id", "grid", "position",
        (F.col("grid") - F.col("position")).alias("positions_gained"),
    )


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Per race and driver: laps, laps that gained or lost a place on the previous lap, net change.

    One shuffle by (race, driver) serves both the collapse of repeated laps and the
    lap-order window: the aggregate on (race, driver, lap) and the window on
    (race, driver) both accept that partitioning.
    """
    rows = laps.where(F.col("position").isNotNull()).select("race_id", "driver_id", "lap", "position")
    per_lap = dealt(rows, "race_id", "driver_id").groupBy("race_id", "driver_id", "lap").agg(
        F.min("position").alias("position")
    )
    order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap = F.lag("lap").over(order)
    prev_pos = F.lag("position").over(order)
    marked = per_lap.select(
        "race_id", "driver_id", "lap", "position",
        F.when(prev_lap == F.col("lap") - 1, F.signum(prev_pos - F.col("position"))).alias("_move"),
    )
    return marked.groupBy("race_id", "driver_id").agg(
        F.count("*").alias("laps"),
        F.count_if(F.col("_move") > 0).alias("gains"),
        F.count_if(F.col("_move") < 0).alias("losses"),
        (F.min_by("position", "lap") - F.max_by("position", "lap")).cast("int").alias("net"),
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """For drivers sharing a team in a race, per season: races together and who finished ahead.

    Pairs are formed only inside one (race, constructor) entry list, which holds a
    team's cars in one race; the join key spreads over races and teams.
    """
    rows = results.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
        & F.col("constructor_id").isNotNull() & F.col("position_order").isNotNull()
    )
    cars = rows.groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position_order").alias("po"))
    a = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_a"), F.col("po").alias("po_a"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("po").alias("po_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    with_year = pairs.join(races.select("race_id", "race_year"), "race_id", "left")
    return with_year.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count("*").alias("races"),
        F.count_if(F.col("po_a") < F.col("po_b")).alias("a_ahead"),
        F.count_if(F.col("po_b") < F.col("po_a")).alias("b_ahead"),
    )


def circuit_races(circuits: DataFrame, races: DataFrame, race_year: int, how: str) -> DataFrame:
    """Circuits paired with one season's races by circuit id, with the given join type."""
    c = circuits.select(
        F.col("circuit_id").alias("c_id"), F.col("name").alias("circuit_name"), "location", "country"
    )
    r = races.where(F.col("race_year") == race_year).select(
        "race_id", F.col("name").alias("race_name"), "round", F.col("circuit_id").alias("r_circuit")
    )
    joined = c.join(r, c["c_id"] == r["r_circuit"], how)
    return joined.select(
        F.col("c_id").alias("circuit_id"), "circuit_name", "location", "country", "race_id", "race_name", "round"
    )


def lap_count_reconciliation(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Race and driver pairs whose lap-by-lap count differs from the laps their result states, or lacks either."""
    recorded = laps.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()).groupBy(
        "race_id", "driver_id"
    ).agg(F.count_distinct("lap").alias("lap_rows"))
    stated = results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()).groupBy(
        "race_id", "driver_id"
    ).agg(F.max("laps").alias("result_laps"))
    both = recorded.join(stated, ["race_id", "driver_id"], "full")
    agrees = F.coalesce(F.col("lap_rows") == F.col("result_laps"), F.lit(False))
    return both.where(~agrees).select("race_id", "driver_id", "lap_rows", "result_laps")


# A stop duration as delivered: seconds ("23.456"), or minutes and seconds under a red flag ("16:44.525").
SECONDS_REGEX = r"^(\d+)\.(\d{1,3})$"
MINUTES_REGEX = r"^(\d+):(\d{2})\.(\d{1,3})$"


def pit_stop_durations(pit_stops: DataFrame) -> DataFrame:
    """Stop durations parsed from their text, flagged when given in minutes (a red-flag stop).

    ``duration_ms`` is NULL for text in neither form (``\\N``); ``agrees`` compares it
    with the delivered milliseconds.
    """
    text = F.trim(F.col("duration"))

    def frac(regex: str, group: int):
        return F.rpad(F.regexp_extract(text, regex, group), 3, "0").cast("int")

    seconds = F.regexp_extract(text, SECONDS_REGEX, 1).cast("int") * 1000 + frac(SECONDS_REGEX, 2)
    minutes = (
        F.regexp_extract(text, MINUTES_REGEX, 1).cast("int") * 60000
        + F.regexp_extract(text, MINUTES_REGEX, 2).cast("int") * 1000
        + frac(MINUTES_REGEX, 3)
    )
    red_flag = text.rlike(MINUTES_REGEX)
    duration_ms = F.when(text.rlike(SECONDS_REGEX), seconds).when(red_flag, minutes)
    return pit_stops.dropDuplicates().select(
        "race_id", "driver_id", "stop", "lap", "duration",
        duration_ms.cast("int").alias("duration_ms"),
        F.coalesce(red_flag, F.lit(False)).alias("red_flag"),
        "milliseconds",
        duration_ms.eqNullSafe(F.col("milliseconds")).alias("agrees"),
    )


def qualifying_to_race_pace(qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Per race and driver: best qualifying time, best race lap, and the race lap as a share of it."""
    quali = qualifying_best_times(qualifying).where(F.col("best_ms").isNotNull()).groupBy(
        "race_id", "driver_id"
    ).agg(F.min("best_ms").alias("qualifying_ms"))
    race = laps.where(F.col("milliseconds").isNotNull()).groupBy("race_id", "driver_id").agg(
        F.min("milliseconds").alias("race_lap_ms")
    )
    return quali.join(race, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "qualifying_ms", "race_lap_ms",
        F.round(F.col("race_lap_ms") / F.col("qualifying_ms"), 6).alias("race_to_qualifying"),
    )


def retirement_causes(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Per season, team and cause: cars that weren't classified, of all the team's entries that season.

    ``results`` are delivered rows with ``statusId``, the text of a status number; ``status(statusId,
    status)`` says what the numbers mean. A number without a meaning is the cause NULL.
    """
    meaning = status.select(F.col("statusId").cast("string").alias("statusId"), F.trim("status").alias("cause"))
    out = F.col("position").isNull().alias("out")
    rows = results.join(races.select("race_id", "race_year"), F.col("raceId") == F.col("race_id")).select(
        "race_year", F.col("constructorId").alias("constructor_id"), out, F.when(out, F.col("statusId")).alias("statusId")
    )
    counted = rows.groupBy("race_year", "constructor_id", "out", "statusId").agg(F.count("*").alias("n"))
    causes = counted.join(meaning, "statusId", "left").groupBy("race_year", "constructor_id", "out", "cause").agg(F.sum("n").alias("unclassified"))
    entries = F.sum("unclassified").over(Window.partitionBy("race_year", "constructor_id"))
    return causes.withColumn("entries", entries).where("out").select(
        "race_year", "constructor_id", "cause", "unclassified", "entries", (F.col("unclassified") / F.col("entries")).alias("share")
    )


def title_decided_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the first race after which nobody could take the drivers' title from the leader any more.

    ``races`` has ``race_id, race_year, race_date``. After a race, the later ones can bring a driver at most what
    anyone got in each. Only the season's final leader can have decided it, so his running total is
    compared with the best of all others; points are never negative, so totals only grow.
    """
    season = Window.partitionBy("race_year")
    in_order = season.orderBy("race_number")
    calendar = races.where("race_year IS NOT NULL").select(
        "race_year", "race_id",
        F.row_number().over(season.orderBy("race_date", "race_id")).alias("race_number"),
        F.count("*").over(season).cast("int").alias("races"),
    )
    points = F.max(F.coalesce("points", F.lit(0.0))).cast("double").alias("points")
    scored = results.where("driver_id IS NOT NULL").groupBy("race_id", "driver_id").agg(points).join(calendar, "race_id")
    finals = scored.groupBy("race_year", "driver_id").agg(F.sum("points").alias("total"))
    leaders = finals.groupBy("race_year").agg(F.max_by("driver_id", F.struct("total", "driver_id")).alias("leader"))
    so_far = F.sum("points").over(Window.partitionBy("race_year", "driver_id").orderBy("race_number"))
    totals = scored.withColumn("total", so_far).join(leaders, "race_year")
    leads = F.col("driver_id") == F.col("leader")
    after = calendar.join(
        totals.groupBy("race_id").agg(
            F.max("points").alias("most"), F.max(F.when(leads, F.col("total"))).alias("own"), F.max(F.when(~leads, F.col("total"))).alias("best")
        ),
        "race_id", "left",
    )
    still_open = F.coalesce(F.sum("most").over(season), F.lit(0.0)) - F.coalesce(F.sum("most").over(in_order), F.lit(0.0))
    lead = F.coalesce(F.max("own").over(in_order), F.lit(0.0)) - F.coalesce(F.max("best").over(in_order), F.lit(0.0))
    decided = F.when(F.col("lead") > F.col("open"), F.struct("race_number", "race_id", "lead"))
    first = after.select("*", lead.alias("lead"), still_open.alias("open")).groupBy("race_year", "races").agg(F.min(decided).alias("first"))
    return first.join(leaders, "race_year", "left").select(
        "race_year", "races", F.when(F.col("first").isNotNull(), F.col("leader")).alias("driver_id"),
        "first.race_id", "first.race_number", "first.lead",
    )
