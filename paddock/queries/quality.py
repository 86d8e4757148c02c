"""Data-quality reports over the delivered feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from paddock.operators.writers import overwrite_table
from paddock.plans import ingest, quality
from paddock.plans.views import DEFAULT_DATA_SOURCE
from paddock.queries import as_of_latest, feeds, new_lake


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = as_of_latest(spark, tables_dir)
    return quality.orphan_results(
        v.processed("results"), v.processed("races"), v.processed("circuits"),
        v.driver_history(), v.processed("constructors"),
    )


def races_missing_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = feeds(spark, tables_dir)
    return quality.races_missing_circuit(source.read("races"), source.read("circuits"))


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrive more than once in the results, drivers, pit stop, lap and qualifying feeds."""
    source = feeds(spark, tables_dir)
    names = ("results", "drivers", "pit_stops", "lap_times", "qualifying")
    parts = [quality.repeated_rows(source.read(n), n) for n in names]
    return reduce(DataFrame.unionByName, parts)


def quarantine_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every delivered results row: bad rows go to a quarantine table, good rows are loaded."""
    source = feeds(spark, tables_dir)
    lake = new_lake(spark, "quarantine")
    good, bad = quality.split_results(source.read("results"))
    quarantine = lake.table("processed", "results_quarantine")
    overwrite_table(bad, quarantine)
    overwrite_table(
        ingest.shape("results", ingest.latest_results(good), DEFAULT_DATA_SOURCE, None),
        lake.table("processed", "results"),
        partition_by="race_id",
    )
    return spark.table(quarantine)


def drop_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.drop_corrections(feeds(spark, tables_dir).read("results"))


def driver_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version of each driver across every delivery."""
    v = as_of_latest(spark, tables_dir)
    return v.driver_history().select(
        "driver_id", "forename", "surname", "number", "nationality", "dob", "valid_from", "valid_to", "is_current"
    )


def driver_identity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where race results by driver name split one driver or merge several."""
    return quality.driver_identity_audit(as_of_latest(spark, tables_dir).joined_results())
