"""Data-quality checks run before or after loading: orphans, repeats, validation, corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.drivers import with_driver_as_of

# Validation rules for delivered results rows, in the order they are checked:
# a rule's name and the SQL condition under which a row breaks it.
RESULT_RULES: list[tuple[str, str]] = [
    ("missing_race", "raceId IS NULL"),
    ("missing_driver", "driverId IS NULL"),
    ("missing_constructor", "constructorId IS NULL"),
    ("position_mismatch", "position IS NOT NULL AND NOT (position <=> positionOrder)"),
    ("bad_points", "points IS NULL OR points < 0"),
    ("bad_laps", "laps IS NULL OR laps < 0"),
]


def first_failed_rule(rules: list[tuple[str, str]] = RESULT_RULES) -> Column:
    """Name of the first rule a row breaks, or NULL for a good row."""
    out = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        out = F.when(F.expr(broken), F.lit(name)).otherwise(out)
    return out


def split_results(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered results rows -> (good rows unchanged, bad rows with their reason)."""
    marked = delivered.withColumn("_reason", first_failed_rule())
    good = marked.where(F.col("_reason").isNull()).drop("_reason")
    bad = marked.where(F.col("_reason").isNotNull()).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), "file_date",
        F.col("_reason").alias("reason"),
    )
    return good, bad


def orphan_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    driver_history: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Result rows that an inner join to their race, circuit, driver or constructor would lose.

    The driver is checked against the version its drop knew, as race results uses.
    """
    r = results.select("result_id", "race_id", "driver_id", "constructor_id", "file_date")
    race = races.select("race_id", F.col("circuit_id").alias("_circuit"), F.lit(True).alias("_race_ok"))
    circuit = circuits.select(F.col("circuit_id").alias("_circuit"), F.lit(True).alias("_circuit_ok")).distinct()
    team = constructors.select("constructor_id", F.lit(True).alias("_team_ok")).distinct()
    checked = (
        with_driver_as_of(r, driver_history, "left")
        .join(race.dropDuplicates(["race_id"]), "race_id", "left")
        .join(circuit, "_circuit", "left")
        .join(team, "constructor_id", "left")
    )
    flags = checked.select(
        "result_id", "race_id", "driver_id", "constructor_id",
        F.col("_race_ok").isNull().alias("missing_race"),
        F.col("_driver").isNull().alias("missing_driver"),
        F.col("_team_ok").isNull().alias("missing_constructor"),
        (F.col("_race_ok").isNotNull() & F.col("_circuit_ok").isNull()).alias("missing_circuit"),
    )
    return flags.where(
        F.col("missing_race") | F.col("missing_driver") | F.col("missing_constructor") | F.col("missing_circuit")
    )


def races_missing_circuit(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races whose circuit id is NULL or names no circuit."""
    known = circuits.select(F.col("circuitId").alias("_known"))
    return races.join(known, races["circuitId"] == known["_known"], "left_anti").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "name",
        F.col("circuitId").alias("circuit_id"),
    )


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL) and extra copies of one table, in one shuffle."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
    ).select(
        "table_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
    )


def drop_corrections(delivered: DataFrame) -> DataFrame:
    """Result rows that changed, appeared or vanished between consecutive deliveries of a race.

    Deliveries are paired per race with a window over the distinct (race, drop)
    list, which is tiny; the rows of both deliveries then meet on result id.
    """
    rows = delivered.where(F.col("raceId").isNotNull())
    by_race = Window.partitionBy("_race").orderBy("earlier_drop")
    pairs = (
        rows.select(F.col("raceId").alias("_race"), F.col("file_date").alias("earlier_drop")).distinct()
        .withColumn("later_drop", F.lead("earlier_drop").over(by_race))
        .where(F.col("later_drop").isNotNull())
    )
    # Few races are delivered again; only their rows are compared.
    again = pairs.select(F.col("_race").alias("raceId")).distinct()
    rows = rows.join(again, "raceId", "left_semi").dropDuplicates()
    values = [c for c in rows.columns if c != "file_date"]
    record = F.struct(*[F.col(c) for c in values])

    def side(drop: str, name: str) -> DataFrame:
        side_rows = rows.select(F.col("raceId").alias("_r"), F.col("file_date").alias("_d"),
                                F.col("resultId").alias("result_id"), record.alias(name))
        matched = side_rows.join(pairs, (side_rows["_r"] == pairs["_race"]) & (side_rows["_d"] == pairs[drop]))
        return matched.select(F.col("_race").alias("race_id"), "earlier_drop", "later_drop", "result_id", name)

    both = side("earlier_drop", "old").join(
        side("later_drop", "new"), ["race_id", "earlier_drop", "later_drop", "result_id"], "full"
    )
    same = reduce(lambda x, y: x & y, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return both.select(
        "race_id", "result_id", "earlier_drop", "later_drop", change.alias("change")
    ).where(F.col("change").isNotNull())


def driver_identity_audit(joined_results: DataFrame) -> DataFrame:
    """Drivers whom reports by name count as several people, and different drivers whom they mix into one.

    ``joined_results`` are the rows of race_results with their ``driver_id``. One row per driver id, name and
    nationality where the id has several of these (``split``) or another id has the same name
    (``shared``). Values are compared exactly, NULL with NULL too.
    """
    groups = joined_results.groupBy("driver_id", "driver_name", "driver_nationality").agg(
        F.count("*").alias("results"), F.sum("points").cast("double").alias("points")
    )
    of_driver, of_name = Window.partitionBy("driver_id"), Window.partitionBy("driver_name")
    marked = groups.select(
        "driver_id", "driver_name", "driver_nationality",
        (F.count("*").over(of_driver) > 1).alias("split"),
        (F.min("driver_id").over(of_name) < F.max("driver_id").over(of_name)).alias("shared"),
        "results", "points",
    )
    return marked.where("split OR shared")
