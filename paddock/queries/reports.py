"""Reports over the processed tables after every drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import model, racecraft, reports
from paddock.plans.ingest import latest_results
from paddock.plans.ratings import driver_ratings
from paddock.plans.strength import driver_and_car_strength as strength
from paddock.queries import as_of_latest, feeds
from paddock.session import work_folder


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    results = v.processed("results").dropDuplicates(_result_fields(v))
    return reports.driver_career_summary(results, v.processed("races"), v.processed("drivers"))


def constructor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    results = v.processed("results").dropDuplicates(_result_fields(v))
    return reports.constructor_career_summary(results, v.processed("races"), v.processed("constructors"))


def _result_fields(v) -> list[str]:
    """Delivered result columns (lineage excluded), for collapsing exact repeats."""
    return [c for c in v.processed("results").columns if c not in ("data_source", "ingestion_date")]


def fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fastest_lap_per_race(as_of_latest(spark, tables_dir).processed("lap_times"))


def circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    return reports.circuit_lap_records(v.processed("lap_times"), v.processed("races"))


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    stops = v.processed("pit_stops").select("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds")
    return reports.pit_stop_summary(stops)


def qualifying_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    q = v.processed("qualifying").drop("data_source", "file_date", "ingestion_date")
    return reports.qualifying_best_times(q)


def positions_gained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.positions_gained(as_of_latest(spark, tables_dir).processed("results"))


def lap_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lap_position_changes(as_of_latest(spark, tables_dir).processed("lap_times"))


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    return reports.teammate_head_to_head(v.processed("results"), v.processed("races"))


def _circuit_races(how: str):
    def run(spark: SparkSession, tables_dir: str, race_year: int = 2019) -> DataFrame:
        v = as_of_latest(spark, tables_dir)
        return reports.circuit_races(v.processed("circuits"), v.processed("races"), race_year, how)

    run.__name__ = f"circuit_races_{how}"
    run.__doc__ = f"Circuits and one season's races, {how} join on circuit id."
    return run


circuit_races_inner = _circuit_races("inner")
circuit_races_left = _circuit_races("left")
circuit_races_right = _circuit_races("right")
circuit_races_full = _circuit_races("full")


def lap_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    return reports.lap_count_reconciliation(v.processed("lap_times"), v.processed("results"))


def circuit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the numeric circuit columns."""
    circuits = as_of_latest(spark, tables_dir).processed("circuits")
    numeric = ["circuit_id", "lat", "lng", "alt"]
    stats = circuits.select(*numeric).describe()
    return stats.select("summary", *[F.col(c).cast("double").alias(c) for c in numeric])


def approx_drivers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows (exact) and distinct drivers (HLL sketch, mergeable per partition) per season."""
    v = as_of_latest(spark, tables_dir)
    rows = v.processed("results").select("race_id", "driver_id").join(
        v.processed("races").select("race_id", "race_year"), "race_id"
    )
    return rows.groupBy("race_year").agg(
        F.count("*").alias("results"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", 14)), F.lit(0)).alias("drivers"),
    )


def approx_lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lap counts and approximate median and 90th percentile lap time per circuit."""
    v = as_of_latest(spark, tables_dir)
    laps = (
        v.processed("lap_times")
        .select("race_id", "driver_id", "lap", "position", "time", "milliseconds")
        .where(F.col("milliseconds").isNotNull())
        .dropDuplicates()
    )
    rows = laps.join(v.processed("races").select("race_id", "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], 10000)
    return rows.groupBy("circuit_id").agg(F.count("*").alias("laps"), q.alias("_q")).select(
        "circuit_id", "laps", F.col("_q")[0].cast("int").alias("p50_ms"), F.col("_q")[1].cast("int").alias("p90_ms")
    )


def driver_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's rating after each season, updated season by season in date order."""
    v = as_of_latest(spark, tables_dir)
    results = v.processed("results").dropDuplicates(_result_fields(v))
    return driver_ratings(results, v.processed("races"), work_folder(spark, "ratings"))


def constructor_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's rating after each season, from its best car in each race, season by season."""
    v = as_of_latest(spark, tables_dir)
    results = v.processed("results").dropDuplicates(_result_fields(v))
    return driver_ratings(results, v.processed("races"), work_folder(spark, "team_ratings"), key="constructor_id")


def finish_position_model(spark: SparkSession, tables_dir: str, first_test_season: int = 2018) -> DataFrame:
    """Held-out predictions of finishing place (seasons from ``first_test_season`` on)."""
    v = as_of_latest(spark, tables_dir)
    qualifying = v.processed("qualifying").drop("data_source", "file_date", "ingestion_date")
    data = model.features(v.processed("results"), qualifying, v.processed("races"))
    predictions, _ = model.train_and_predict(data, first_test_season)
    return predictions


def pit_stop_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct pit stop with its duration in milliseconds and a red-flag mark."""
    stops = as_of_latest(spark, tables_dir).processed("pit_stops").select(
        "race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"
    )
    return reports.pit_stop_durations(stops).drop("time")


def qualifying_to_race_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best qualifying time against best race lap per race and driver."""
    v = as_of_latest(spark, tables_dir)
    qualifying = v.processed("qualifying").drop("data_source", "file_date", "ingestion_date")
    return reports.qualifying_to_race_pace(qualifying, v.processed("lap_times"))


def race_gap_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.race_gap_chart(as_of_latest(spark, tables_dir).processed("lap_times"))


def race_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    return racecraft.race_stints(v.processed("lap_times"), v.processed("pit_stops"))


def teammate_season_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    return racecraft.teammate_season_record(v.processed("results"), v.processed("qualifying"), v.processed("races"))


def season_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    races = feeds(spark, tables_dir).read("races")
    return racecraft.season_calendar_gaps(
        races.select(
            F.col("year").alias("race_year"), F.col("raceId").alias("race_id"), "round", F.col("date").alias("race_date")
        )
    )


def driver_and_car_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strong every driver and every car was, each judged apart from the other."""
    v = as_of_latest(spark, tables_dir)
    return strength(v.processed("results"), v.processed("races"))


def pit_stop_undercuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops made shortly before a rival close ahead stopped, and whether they gained the place."""
    v = as_of_latest(spark, tables_dir)
    return racecraft.pit_stop_undercuts(v.processed("lap_times"), v.processed("pit_stops"))


def title_decided_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After which race of each season the drivers' title was decided."""
    v = as_of_latest(spark, tables_dir)
    races = v.source.read("races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("race_date"))
    return reports.title_decided_race(v.processed("results"), races)


def retirement_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why cars of each team weren't classified, season by season."""
    v = as_of_latest(spark, tables_dir)
    results = latest_results(v.source.deliveries("results", v.up_to)).dropDuplicates()
    return reports.retirement_causes(results, v.processed("races"), spark.read.parquet(f"{tables_dir}/status.parquet"))
