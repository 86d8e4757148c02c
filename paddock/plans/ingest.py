"""Load delivered feeds into the processed layer.

Each feed is read with its declared schema, renamed to snake_case, stamped with
lineage (``data_source``, ``file_date``, ``ingestion_date``) and written:

* circuits, constructors, pit stops, lap times and qualifying replace their table whole;
* races replace their table whole, one folder per season (``race_year``);
* drivers are upserted: a driver's row is replaced by its latest delivery;
* results replace, per race, the rows of every race a drop delivers (one folder per ``race_id``).

A ``load_log`` table records each feed's completed drops. Dated feeds use it to
load every drop after the last completed one, so loading drops one at a time,
loading several at once, and rerunning an interrupted load all end in the same
state. Text values are kept exactly as delivered (``\\N`` markers, spaces, case).
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_start, with_lineage
from paddock.lake import Lake
from paddock.operators.mutations import DuplicateKeyError, merge_rows
from paddock.operators.writers import in_partitions, many_folders, overwrite_table, replace_partitions
from paddock.plans.drivers import driver_history
from paddock.sources.feeds import LOAD_ORDER

log = logging.getLogger(__name__)

# Processed column names of each feed, in stored order, from the delivered names.
PROCESSED_NAMES: dict[str, list[tuple[str, str]]] = {
    "circuits": [
        ("circuitId", "circuit_id"), ("circuitRef", "circuit_ref"), ("name", "name"),
        ("location", "location"), ("country", "country"), ("lat", "lat"), ("lng", "lng"), ("alt", "alt"),
    ],
    "races": [
        ("raceId", "race_id"), ("round", "round"), ("circuitId", "circuit_id"), ("name", "name"),
        ("time", "time"),
    ],
    "constructors": [
        ("constructorId", "constructor_id"), ("constructorRef", "constructor_ref"), ("name", "name"),
        ("nationality", "nationality"),
    ],
    "drivers": [
        ("driverId", "driver_id"), ("driverRef", "driver_ref"), ("number", "number"), ("code", "code"),
    ],
    "results": [
        ("resultId", "result_id"), ("driverId", "driver_id"), ("constructorId", "constructor_id"),
        ("number", "number"), ("grid", "grid"), ("position", "position"),
        ("positionText", "position_text"), ("positionOrder", "position_order"), ("points", "points"),
        ("laps", "laps"), ("time", "time"), ("milliseconds", "milliseconds"),
        ("fastestLap", "fastest_lap"), ("rank", "rank"), ("fastestLapTime", "fastest_lap_time"),
        ("fastestLapSpeed", "fastest_lap_speed"),
    ],
    "pit_stops": [
        ("raceId", "race_id"), ("driverId", "driver_id"), ("stop", "stop"), ("lap", "lap"),
        ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds"),
    ],
    "lap_times": [
        ("raceId", "race_id"), ("driverId", "driver_id"), ("lap", "lap"), ("position", "position"),
        ("time", "time"), ("milliseconds", "milliseconds"),
    ],
    "qualifying": [
        ("qualifyId", "qualify_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
        ("constructorId", "constructor_id"), ("number", "number"), ("position", "position"),
        ("q1", "q1"), ("q2", "q2"), ("q3", "q3"),
    ],
}

# Folder-per-value column of the partitioned processed tables.
PARTITION_COLUMN = {"races": "race_year", "results": "race_id"}

LINEAGE = ["data_source", "file_date", "ingestion_date"]


def shape(name: str, raw: DataFrame, data_source: str, file_date: str | None) -> DataFrame:
    """Delivered rows of one feed -> processed rows: renamed, derived columns, lineage, partition column last."""
    cols = [F.col(src).alias(dst) for src, dst in PROCESSED_NAMES[name]]
    if name == "races":
        cols.append(race_start(F.col("date"), F.col("time")).alias("race_timestamp"))
    if name == "drivers":
        cols += [
            full_name(F.col("name")).alias("name"),
            F.col("dob"),
            F.col("nationality"),
        ]
    if "file_date" in raw.columns:
        cols.append(F.col("file_date"))
    tail = []
    if name == "races":
        tail = [F.col("year").alias("race_year")]
    elif name == "results":
        tail = [F.col("raceId").alias("race_id")]
    df = with_lineage(raw.select(*cols, *tail), data_source, file_date)
    last = [PARTITION_COLUMN[name]] if name in PARTITION_COLUMN else []
    body = [c for c in df.columns if c not in LINEAGE and c not in last]
    return df.select(*body, *LINEAGE, *last)


# ----------------------------------------------------------------------------- load log


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count collected while it is written (no second pass over the data)."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def log_load(spark: SparkSession, lake: Lake, feed: str, file_date: str, rows: int | None) -> None:
    """Record that ``feed`` completed drop ``file_date``, with the rows its table holds afterwards."""
    entry = spark.createDataFrame([(feed, file_date, rows)], "feed STRING, file_date STRING, rows_loaded BIGINT")
    entry = entry.withColumn("loaded_at", F.current_timestamp())
    entry.write.format("parquet").mode("append").saveAsTable(lake.table("processed", "load_log"))


def last_loaded(spark: SparkSession, lake: Lake, feed: str, layer: str = "processed") -> str | None:
    """The latest drop ``feed`` completed, or None when its table is missing or was never completed."""
    if not lake.exists(spark, layer, feed) or not lake.exists(spark, "processed", "load_log"):
        return None
    row = (
        spark.table(lake.table("processed", "load_log"))
        .filter(F.col("feed") == feed)
        .agg(F.max("file_date"))
        .first()
    )
    return row[0]


def rows_in(spark: SparkSession, lake: Lake, feed: str) -> int | None:
    """Rows the feed's table held after its latest completed load, from the load log."""
    if not lake.exists(spark, "processed", "load_log"):
        return None
    row = (
        spark.table(lake.table("processed", "load_log")).where(F.col("feed") == feed)
        .orderBy(F.desc("loaded_at")).select("rows_loaded").first()
    )
    return None if row is None else row[0]


def pending(rows: DataFrame, last: str | None, file_date: str) -> DataFrame:
    """Deliveries after the last completed drop up to ``file_date``; drop ``file_date`` itself is always redone."""
    upto = F.col("file_date") <= F.lit(file_date)
    if last is None:
        return rows.filter(upto)
    return rows.filter((upto & (F.col("file_date") > F.lit(last))) | (F.col("file_date") == F.lit(file_date)))


# ----------------------------------------------------------------------------- feeds


def ingest_full(spark: SparkSession, source, lake: Lake, name: str, data_source: str, file_date: str) -> str:
    """Replace a processed table whole with one delivery of a feed (circuits, races, constructors,
    pit stops, lap times, qualifying). Races get one folder per season.

    A table that a newer drop has filled is left as it is.
    """
    table = lake.table("processed", name)
    last = last_loaded(spark, lake, name)
    if last is not None and last > file_date:
        log_load(spark, lake, name, file_date, rows_in(spark, lake, name))
        return table
    rows, seen = counted(shape(name, source.delivery(name, file_date), data_source, file_date))
    overwrite_table(rows, table, partition_by=PARTITION_COLUMN.get(name))
    log_load(spark, lake, name, file_date, seen.get["rows"])
    return table


def latest_results(rows: DataFrame) -> DataFrame:
    """Keep, for each race, the rows of the latest drop that delivered it (NULL race id is one race).

    A drop carries every row of a race it delivers, so this is the state reached by
    applying the drops one after another. The distinct (race, drop) pairs are a
    hash aggregate with map-side combine whose output is tiny (races x drops); the
    latest drop per race is taken on those pairs, and a semi-join keeps whole
    deliveries.
    """
    deliveries = rows.select("raceId", "file_date").distinct()
    latest = deliveries.groupBy("raceId").agg(F.max("file_date").alias("_latest"))
    cond = rows["raceId"].eqNullSafe(latest["raceId"]) & (rows["file_date"] == latest["_latest"])
    return rows.join(latest, cond, "left_semi")


def ingest_results(spark: SparkSession, source, lake: Lake, data_source: str, file_date: str) -> DataFrame:
    """Load results up to drop ``file_date``; returns rows per race in the table after the load.

    The first load of an empty table applies every drop up to ``file_date`` in one
    write. After that each call reads only the drops not yet completed (normally
    just ``file_date``) and replaces the partitions of the races they deliver.
    Every load also appends the (drop, race) pairs it applied to a small delivery
    manifest, so later jobs find a drop's races without scanning the results.
    """
    table = lake.table("processed", "results")
    last = last_loaded(spark, lake, "results")
    delivered = pending(source.read("results"), last, file_date)
    if last is None:
        rows, seen = counted(shape("results", latest_results(delivered), data_source, None))
        overwrite_table(rows, table, partition_by="race_id")
        record_deliveries(spark, lake, delivered)
        total = seen.get["rows"]
    else:
        total = rows_in(spark, lake, "results") + apply_results(spark, lake, delivered, data_source).added
    log_load(spark, lake, "results", file_date, total)
    return rows_per_race(spark.table(table))


def record_deliveries(spark: SparkSession, lake: Lake, delivered: DataFrame) -> None:
    """Append the distinct (drop, race) pairs of delivered results rows to the manifest."""
    pairs = delivered.select("file_date", F.col("raceId").alias("race_id")).distinct()
    pairs.write.format("parquet").mode("append").saveAsTable(lake.table("processed", "results_manifest"))


def delivered_races(spark: SparkSession, lake: Lake, last: str | None, file_date: str) -> list:
    """Race ids delivered by the drops after ``last`` up to ``file_date`` (and by ``file_date`` itself).

    Partition values, one per race, read from the small manifest rather than the
    results. Given to a filter as literals, they let the catalog prune the
    race-partitioned tables before any folder is listed; a join-based (dynamic)
    pruning would list every race's folder first.
    """
    manifest = spark.table(lake.table("processed", "results_manifest"))
    return [r[0] for r in pending(manifest, last, file_date).select("race_id").distinct().collect()]


def newer_than_stored(spark: SparkSession, table: str, rows: DataFrame, race_ids: list) -> DataFrame:
    """Keep the races of ``rows`` whose drop is at least as new as the drop already stored for them.

    ``rows`` holds one delivery per race (see ``latest_results``) and ``race_ids`` its
    races. Applying only these makes loading commutative: deliveries may arrive
    late, twice or in any order and the table still ends with each race's newest
    delivery. Only the folders of ``race_ids`` are read from the stored table.
    """
    if not spark.catalog.tableExists(table):
        return rows
    stored = (
        in_partitions(spark.table(table), "race_id", race_ids)
        .select(F.col("race_id").alias("_race"), "file_date").distinct()
        .groupBy("_race").agg(F.max("file_date").alias("_stored"))
    )
    joined = rows.join(stored, rows["race_id"].eqNullSafe(stored["_race"]), "left")
    return joined.where(F.col("_stored").isNull() | (F.col("file_date") >= F.col("_stored"))).drop(
        "_race", "_stored"
    )


class Applied(NamedTuple):
    """The races a delivery replaced (partition values, one per race) and by how many rows the table grew."""

    races: list
    added: int


def apply_results(spark: SparkSession, lake: Lake, delivered: DataFrame, data_source: str) -> Applied:
    """Apply delivered results rows (any drops, any order) to the processed results table.

    Replaces the races whose delivery is at least as new as the stored one and records
    the deliveries in the manifest. Only those races' folders are read and counted.
    """
    table = lake.table("processed", "results")
    incoming = [r[0] for r in delivered.select("raceId").distinct().collect()]
    if not incoming:
        return Applied([], 0)
    shaped = shape("results", latest_results(delivered), data_source, None)
    fresh = newer_than_stored(spark, table, shaped, incoming).persist()
    try:
        with many_folders(spark):
            rows = dict(fresh.groupBy("race_id").count().collect())
            added = sum(rows.values())
            if rows and spark.catalog.tableExists(table):
                added -= in_partitions(spark.table(table), "race_id", list(rows)).count()
        if rows:
            replace_partitions(spark, fresh, table, "race_id")
    finally:
        fresh.unpersist()
    record_deliveries(spark, lake, delivered)
    return Applied(list(rows), added)


def rows_per_race(results: DataFrame) -> DataFrame:
    """Rows stored per race (NULL is one race) and the drop they came from, largest first."""
    # A race's stored rows all come from one drop, so grouping by both keeps one row per race.
    return results.groupBy("race_id", "file_date").agg(F.count("*").alias("rows")).select(
        "race_id", "rows", "file_date"
    ).orderBy(F.desc("rows"))


def check_one_row_per_delivery(rows: DataFrame, key: str) -> DataFrame:
    """Collapse identical repeated rows; fail if one delivery holds two different rows for one key."""
    distinct = rows.dropDuplicates()
    clash = distinct.groupBy("file_date", key).count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(
            f"delivery {clash[0]['file_date']} holds different rows for {key} {clash[0][key]}"
        )
    return distinct


def latest_drivers(rows: DataFrame) -> DataFrame:
    """One row per driver from its latest delivery (a partial aggregate, no sort)."""
    cols = [c for c in rows.columns if c != "driverId"]
    latest = rows.groupBy("driverId").agg(F.max_by(F.struct(*cols), F.col("file_date")).alias("_row"))
    return latest.select("driverId", "_row.*")


def ingest_drivers(
    spark: SparkSession, source, lake: Lake, data_source: str, file_date: str, rebuild: bool = False
) -> str:
    """Upsert every driver delivery up to ``file_date`` into the processed drivers table.

    Fails, writing nothing, if one delivery holds two different rows for a driver.
    ``rebuild`` recomputes the table from every delivery instead of upserting, for
    a table an interrupted rewrite may have left incomplete.
    """
    table = lake.table("processed", "drivers")
    last = None if rebuild else last_loaded(spark, lake, "drivers")
    todo = check_one_row_per_delivery(pending(source.read("drivers"), last, file_date), "driverId")
    shaped = shape("drivers", latest_drivers(todo), data_source, None)
    if last is None:
        shaped, seen = counted(shaped)
        overwrite_table(shaped, table)
        total = seen.get["rows"]
    else:
        # An older delivery never replaces a newer one (a replayed drop changes nothing).
        stored = spark.table(table).select(F.col("driver_id").alias("_driver"), F.col("file_date").alias("_stored"))
        newer = shaped.join(stored, shaped["driver_id"] == stored["_driver"], "left").where(
            F.col("_stored").isNull() | (F.col("file_date") >= F.col("_stored"))
        ).drop("_driver", "_stored")
        total = merge_rows(spark, table, newer, ["driver_id"])
    # The versioned history serves point-in-time joins (a result meets the driver as its drop knew him).
    newest = max(file_date, last) if last else file_date
    history = driver_history(check_one_row_per_delivery(source.deliveries("drivers", newest), "driverId"))
    overwrite_table(history, lake.table("processed", "driver_history"))
    log_load(spark, lake, "drivers", file_date, total)
    return table


def ingest_feed(spark: SparkSession, source, lake: Lake, name: str, data_source: str, file_date: str) -> str:
    """Load one feed of drop ``file_date``; returns the processed table name."""
    if name == "drivers":
        return ingest_drivers(spark, source, lake, data_source, file_date)
    if name == "results":
        ingest_results(spark, source, lake, data_source, file_date)
        return lake.table("processed", "results")
    return ingest_full(spark, source, lake, name, data_source, file_date)


def loaded_feeds(spark: SparkSession, lake: Lake, file_date: str) -> set[str]:
    """Feeds whose load of drop ``file_date`` completed."""
    if not lake.exists(spark, "processed", "load_log"):
        return set()
    log = spark.table(lake.table("processed", "load_log")).where(F.col("file_date") == F.lit(file_date))
    return {r.feed for r in log.select("feed").distinct().collect()}


def resume_drop(spark: SparkSession, source, lake: Lake, data_source: str, file_date: str) -> DataFrame:
    """Finish a load of drop ``file_date`` that stopped part way, leaving every table consistent.

    Feeds the load log marks as done for this drop are kept. Every other feed is
    loaded again: whole-table feeds are simply rewritten, results replace the same
    race partitions again, and drivers are rebuilt from every delivery because an
    interrupted rewrite of the unpartitioned table may have left it incomplete.
    Running it after a complete load changes nothing.
    """
    lake.create(spark, "processed")
    done = loaded_feeds(spark, lake, file_date)
    report = []
    for name in LOAD_ORDER:
        if name not in done:
            if name == "drivers":
                ingest_drivers(spark, source, lake, data_source, file_date, rebuild=True)
            else:
                ingest_feed(spark, source, lake, name, data_source, file_date)
        report.append((name, "success", _table_rows(spark, lake, name)))
    return spark.createDataFrame(report, "feed STRING, status STRING, rows_loaded BIGINT")


def _table_rows(spark: SparkSession, lake: Lake, name: str) -> int:
    """Rows in a processed table: from the load log when it knows, else counted."""
    rows = rows_in(spark, lake, name)
    return spark.table(lake.table("processed", name)).count() if rows is None else rows


def ingest_drop(spark: SparkSession, source, lake: Lake, data_source: str, file_date: str) -> DataFrame:
    """Load all eight feeds of one drop in order, stopping at the first failure.

    Returns one row per feed: ``success`` with the rows now in its table, ``failed``
    for the feed that raised, ``skipped`` for the feeds after it. Rerunning a drop
    repairs whatever an interrupted run left, because every feed's write replaces
    whole tables or whole partitions with the same rows.
    """
    lake.create(spark, "processed")
    report: list[tuple[str, str, int | None]] = []
    failed = False
    for name in LOAD_ORDER:
        if failed:
            report.append((name, "skipped", None))
            continue
        try:
            ingest_feed(spark, source, lake, name, data_source, file_date)
            report.append((name, "success", _table_rows(spark, lake, name)))
        except Exception as err:  # the report carries the failure; later feeds are skipped
            log.warning("feed %s of drop %s failed: %s", name, file_date, err)
            report.append((name, "failed", None))
            failed = True
    return spark.createDataFrame(report, "feed STRING, status STRING, rows_loaded BIGINT")
