"""Quality checks: orphans complement race results, validation rules, corrections, repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.plans import quality, reports
from paddock.queries import as_of_latest
from paddock.queries import quality as quality_queries


def test_orphans_plus_race_results_are_all_results(spark, sf001):
    v = as_of_latest(spark, sf001)
    results = v.processed("results").count()
    orphans = quality_queries.orphan_results(spark, sf001).count()
    assert orphans + v.race_results().count() == results


def test_first_failed_rule_order(spark):
    # resultId, raceId, driverId, constructorId, position, positionOrder, points, laps, file_date
    rows = [
        (1, None, None, 1, 1, 1, 1.0, 1, "d"),
        (2, 1, None, None, 1, 1, 1.0, 1, "d"),
        (3, 1, 1, None, 1, 1, 1.0, 1, "d"),
        (4, 1, 1, 1, 2, 1, -1.0, 1, "d"),
        (5, 1, 1, 1, None, 3, None, 1, "d"),
        (6, 1, 1, 1, 1, 1, 0.0, -2, "d"),
        (7, 1, 1, 1, 1, 1, 0.0, 3, "d"),
        (8, 1, 1, 1, 2, None, 0.0, 3, "d"),
    ]
    df = spark.createDataFrame(rows, "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
                                     "position INT, positionOrder INT, points FLOAT, laps INT, file_date STRING")
    good, bad = quality.split_results(df)
    reasons = {r.result_id: r.reason for r in bad.collect()}
    assert reasons == {1: "missing_race", 2: "missing_driver", 3: "missing_constructor", 4: "position_mismatch",
                       5: "bad_points", 6: "bad_laps", 8: "position_mismatch"}
    assert [r.resultId for r in good.collect()] == [7]


def test_drop_corrections_changed_added_removed(spark):
    cols = "resultId BIGINT, raceId BIGINT, points FLOAT, file_date STRING"
    df = spark.createDataFrame([
        (1, 5, 25.0, "a"), (2, 5, 18.0, "a"), (3, 5, 15.0, "a"), (3, 5, 15.0, "a"),
        (1, 5, 25.0, "b"), (2, 5, 0.0, "b"), (4, 5, 1.0, "b"),
        (9, 6, 1.0, "a"),
    ], cols)
    got = sorted(tuple(r) for r in quality.drop_corrections(df).collect())
    assert got == [(5, 2, "a", "b", "changed"), (5, 3, "a", "b", "removed"), (5, 4, "a", "b", "added")]


def test_repeated_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a INT, b STRING")
    row = quality.repeated_rows(df, "t").first()
    assert (row.rows, row.distinct_rows, row.extra_copies) == (3, 2, 1)
    empty = quality.repeated_rows(df.where(F.lit(False)), "t").first()
    assert (empty.rows, empty.distinct_rows, empty.extra_copies) == (0, 0, 0)


def test_lap_reconciliation_reports_pairs_that_lack_either_side(spark):
    laps = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 4, 1)], "race_id INT, driver_id INT, lap INT")
    results = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, None)], "race_id INT, driver_id INT, laps INT")
    got = sorted(tuple(r) for r in reports.lap_count_reconciliation(laps, results).collect())
    assert [g[1] for g in got] == [2, 3, 4]
