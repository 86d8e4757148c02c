"""Loading drops: drop by drop equals all at once, replays change nothing, conflicts fail."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.lake import fresh_lake
from paddock.operators.mutations import DuplicateKeyError
from paddock.plans import ingest
from paddock.sources.feeds import FEEDS, TableFeeds

DROPS = ["2021-03-21", "2021-03-28", "2021-04-18"]


def _result(rid, race, driver, pos, pts, drop):
    return (rid, driver, race, 1, 1, pos, pos, str(pos), pos, pts, 50, "\\N", None, None, None, "\\N", None, "1", drop)


def _feeds(spark, results, drivers):
    """Small delivered tables for three drops; names and places are made up for the test."""
    folder = tempfile.mkdtemp(prefix="feeds-")
    spark.createDataFrame(results, FEEDS["results"].schema + ", file_date STRING").write.parquet(
        os.path.join(folder, "results.parquet"))
    spark.createDataFrame(drivers, FEEDS["drivers"].schema + ", file_date STRING").write.parquet(
        os.path.join(folder, "drivers.parquet"))
    spark.createDataFrame([(1, "ring", "Ring", "Monbri", "Arvelia", 1.0, 2.0, None, "u")],
                          FEEDS["circuits"].schema).write.parquet(os.path.join(folder, "circuits.parquet"))
    spark.createDataFrame(
        [(r, 2020 + (r > 2), r, 1, f"Race {r}", None, "14:00:00", "u") for r in (1, 2, 3)],
        FEEDS["races"].schema,
    ).withColumn("date", F.to_date(F.lit("2020-06-01"))).write.parquet(os.path.join(folder, "races.parquet"))
    spark.createDataFrame([(1, "red", "Red", None, "u")], FEEDS["constructors"].schema).write.parquet(
        os.path.join(folder, "constructors.parquet"))
    return TableFeeds(spark, folder)


RESULTS = [
    _result(1, 1, 1, 1, 25.0, DROPS[0]), _result(2, 1, 2, 2, 18.0, DROPS[0]),
    _result(3, 2, 1, 2, 18.0, DROPS[0]), _result(4, 2, 2, 1, 25.0, DROPS[0]),
    _result(4, 2, 2, 1, 25.0, DROPS[0]),
    _result(5, 3, 1, 1, 25.0, DROPS[1]), _result(6, 3, 2, 2, 18.0, DROPS[1]),
    _result(5, 3, 1, 2, 18.0, DROPS[2]), _result(6, 3, 2, 1, 25.0, DROPS[2]),
    _result(7, None, 2, 1, 1.0, DROPS[2]),
]
DRIVERS = [
    (1, "hov", 7, "HOV", ("Hov", "Tor"), None, "Arvelian", "u", DROPS[0]),
    (2, "yr", None, "\\N", ("Yr", "Ven"), None, "Istrian", "u", DROPS[0]),
    (2, "yr", None, "\\N", ("Yr", "Ven"), None, "Istrian", "u", DROPS[0]),
    (1, "hov", 7, "HOV", ("HOV", "TOR"), None, "Arvelian", "u", DROPS[1]),
]


def _state(spark, lake, name, cols):
    return sorted(tuple(r) for r in spark.table(lake.table("processed", name)).select(*cols).collect())


def test_drop_by_drop_equals_one_load(spark):
    source = _feeds(spark, RESULTS, DRIVERS)
    step, once = fresh_lake(spark, "step"), fresh_lake(spark, "once")
    for drop in DROPS:
        ingest.ingest_results(spark, source, step, "test", drop)
        ingest.ingest_drivers(spark, source, step, "test", drop)
    ingest.ingest_results(spark, source, once, "test", DROPS[-1])
    ingest.ingest_drivers(spark, source, once, "test", DROPS[-1])
    cols = ["result_id", "race_id", "position", "points", "file_date"]
    assert _state(spark, step, "results", cols) == _state(spark, once, "results", cols)
    assert _state(spark, step, "drivers", ["driver_id", "name", "file_date"]) == [
        (1, "HOV TOR", DROPS[1]), (2, "Yr Ven", DROPS[0])]
    got = _state(spark, once, "results", cols)
    assert (4, 2, 1, 25.0, DROPS[0]) in got and got.count((4, 2, 1, 25.0, DROPS[0])) == 2
    assert (5, 3, 2, 18.0, DROPS[2]) in got and (7, None, 1, 1.0, DROPS[2]) in got
    assert len(got) == 8


def test_replaying_a_drop_changes_no_data(spark):
    source = _feeds(spark, RESULTS, DRIVERS)
    lake = fresh_lake(spark, "replay")
    ingest.ingest_results(spark, source, lake, "test", DROPS[-1])
    cols = ["result_id", "race_id", "position", "points", "file_date"]
    before = _state(spark, lake, "results", cols)
    ingest.ingest_results(spark, source, lake, "test", DROPS[-1])
    assert _state(spark, lake, "results", cols) == before


def test_out_of_order_deliveries_keep_newest(spark):
    source = _feeds(spark, RESULTS, DRIVERS)
    lake = fresh_lake(spark, "order")
    rows = source.read("results")
    for drop in reversed(DROPS):
        ingest.apply_results(spark, lake, rows.where(F.col("file_date") == drop), "test")
    cols = ["result_id", "race_id", "position", "points", "file_date"]
    once = fresh_lake(spark, "order_once")
    ingest.ingest_results(spark, source, once, "test", DROPS[-1])
    assert _state(spark, lake, "results", cols) == _state(spark, once, "results", cols)


def test_conflicting_driver_rows_fail_and_write_nothing(spark):
    bad = DRIVERS + [(2, "yr", 9, "\\N", ("Yr", "Ven"), None, "Istrian", "u", DROPS[0])]
    source = _feeds(spark, RESULTS, bad)
    lake = fresh_lake(spark, "conflict")
    with pytest.raises(DuplicateKeyError):
        ingest.ingest_drivers(spark, source, lake, "test", DROPS[0])
    assert not lake.exists(spark, "processed", "drivers")


def test_row_counts_in_the_log_match_the_tables(spark):
    source = _feeds(spark, RESULTS, DRIVERS)
    lake = fresh_lake(spark, "counts")
    for drop in DROPS:
        ingest.ingest_results(spark, source, lake, "test", drop)
        ingest.ingest_drivers(spark, source, lake, "test", drop)
        for name in ("results", "drivers"):
            assert ingest.rows_in(spark, lake, name) == spark.table(lake.table("processed", name)).count()
    report = {r.feed: (r.status, r.rows_loaded) for r in
              ingest.ingest_drop(spark, source, fresh_lake(spark, "counts_drop"), "test", DROPS[-1]).collect()}
    assert report["results"] == ("success", 8)
    assert report["pit_stops"][0] == "failed" and report["lap_times"][0] == "skipped"


def test_replaying_an_older_drop_undoes_nothing(spark):
    source = _feeds(spark, RESULTS, DRIVERS)
    lake = fresh_lake(spark, "old_replay")
    for drop in DROPS:
        ingest.ingest_results(spark, source, lake, "test", drop)
        ingest.ingest_drivers(spark, source, lake, "test", drop)
    cols = ["result_id", "race_id", "position", "points", "file_date"]
    results = _state(spark, lake, "results", cols)
    drivers = _state(spark, lake, "drivers", ["driver_id", "name", "file_date"])
    history = _state(spark, lake, "driver_history", ["driver_id", "name", "valid_from"])
    ingest.ingest_results(spark, source, lake, "test", DROPS[1])
    ingest.ingest_drivers(spark, source, lake, "test", DROPS[0])
    assert _state(spark, lake, "results", cols) == results
    assert _state(spark, lake, "drivers", ["driver_id", "name", "file_date"]) == drivers
    assert _state(spark, lake, "driver_history", ["driver_id", "name", "valid_from"]) == history
    assert ingest.rows_in(spark, lake, "results") == len(results)
