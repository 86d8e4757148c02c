"""Loading the processed layer from the delivered feeds, and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.writers import read_listed
from paddock.plans import ingest
from paddock.plans.views import DEFAULT_DATA_SOURCE
from paddock.queries import feeds, latest_drop, new_lake
from paddock.sources.feeds import drop_dates


def _full(name: str):
    def run(spark: SparkSession, tables_dir: str, data_source: str = DEFAULT_DATA_SOURCE,
            file_date: str | None = None) -> DataFrame:
        source = feeds(spark, tables_dir)
        lake = new_lake(spark, f"ingest_{name}")
        lake.create(spark, "processed")
        table = ingest.ingest_full(spark, source, lake, name, data_source, file_date or latest_drop(source))
        return spark.table(table)

    run.__name__ = f"ingest_{name}"
    run.__doc__ = f"Replace the processed {name} table whole with the delivered {name} feed."
    return run


ingest_circuits = _full("circuits")
ingest_races = _full("races")
ingest_constructors = _full("constructors")
ingest_pit_stops = _full("pit_stops")
ingest_lap_times = _full("lap_times")
ingest_qualifying = _full("qualifying")


def _dated(spark: SparkSession, tables_dir: str, name: str, file_date: str | None, data_source: str):
    """Bring a dated feed's table up to the drop before ``file_date`` at once, then load ``file_date`` alone."""
    source = feeds(spark, tables_dir)
    file_date = file_date or latest_drop(source)
    earlier = [d for d in drop_dates(source, name, up_to=file_date) if d < file_date]
    lake = new_lake(spark, f"ingest_{name}")
    lake.create(spark, "processed")
    if earlier:
        ingest.ingest_feed(spark, source, lake, name, data_source, earlier[-1])
    ingest.ingest_feed(spark, source, lake, name, data_source, file_date)
    return lake


def ingest_drivers(spark: SparkSession, tables_dir: str, data_source: str = DEFAULT_DATA_SOURCE,
                   file_date: str | None = None) -> DataFrame:
    """The processed drivers table after every driver delivery up to ``file_date``."""
    lake = _dated(spark, tables_dir, "drivers", file_date, data_source)
    return spark.table(lake.table("processed", "drivers"))


def ingest_results(spark: SparkSession, tables_dir: str, data_source: str = DEFAULT_DATA_SOURCE,
                   file_date: str | None = None) -> DataFrame:
    """The processed results table after every results drop up to ``file_date``."""
    lake = _dated(spark, tables_dir, "results", file_date, data_source)
    return read_listed(spark, lake.table("processed", "results"))


def results_load_audit(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Rows per race stored after loading results up to ``file_date``, largest first."""
    lake = _dated(spark, tables_dir, "results", file_date, DEFAULT_DATA_SOURCE)
    return ingest.rows_per_race(read_listed(spark, lake.table("processed", "results")))


def ingest_drop(spark: SparkSession, tables_dir: str, data_source: str = DEFAULT_DATA_SOURCE,
                file_date: str | None = None) -> DataFrame:
    """Load all eight feeds of a drop in order into a fresh processed layer; one status row per feed."""
    source = feeds(spark, tables_dir)
    lake = new_lake(spark, "ingest_drop")
    return ingest.ingest_drop(spark, source, lake, data_source, file_date or latest_drop(source))


def drop_audit(spark: SparkSession, tables_dir: str, file_date: str = "2021-03-21") -> DataFrame:
    """Rows per race in one delivered results drop, read with the schema the data itself carries."""
    delivered = feeds(spark, tables_dir).explore("results", file_date)
    return (
        delivered.groupBy(F.col("raceId").cast("bigint").alias("race_id"))
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("race_id"))
    )
