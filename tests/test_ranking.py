"""The distributed global rank equals Spark's single-partition rank window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ranking import global_rank, running_total


def _check(spark, values, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v DOUBLE")
    got = {r.id: r.rank for r in global_rank(df, "v", "rank", ranges=ranges).collect()}
    want = {r.id: r.rank for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("v")))).collect()}
    assert got == want


def test_rank_with_ties_and_nulls(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1.0, 2.5, 2.5, 7.0]) for _ in range(60)] + [rng.random() for _ in range(300)]
    for ranges in (1, 4, 64):
        _check(spark, values, ranges)


def test_rank_of_one_value_and_all_equal(spark):
    _check(spark, [4.0], 8)
    _check(spark, [2.0] * 50, 8)


def test_rank_within_partitions_matches_window(spark):
    from paddock.operators.ranking import rank_within

    rng = random.Random(8)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, 0.0, 1.5, 2.0, 9.0]), rng.choice([None, 0, 1, 2]), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "season INT, points DOUBLE, wins INT, id INT")
    got = {r.id: r.rank for r in rank_within(df, ["season"], ["points", "wins"]).collect()}
    w = Window.partitionBy("season").orderBy(F.desc("points"), F.desc("wins"))
    want = {r.id: r.rank for r in df.withColumn("rank", F.rank().over(w)).collect()}
    assert got == want


def test_running_total_matches_window(spark):
    from paddock.operators.ranking import running_total

    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b"]), rng.randint(1, 60), i, rng.choice([0.0, 0.5, 1.0, 25.0]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "name STRING, day INT, id INT, pts DOUBLE")
    got = {r.id: r.total for r in running_total(df, ["name"], ["day", "id"], "pts",
                                                F.floor(F.col("day") / 10), "total").collect()}
    w = Window.partitionBy("name").orderBy("day", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r.id: r.total for r in df.withColumn("total", F.sum("pts").over(w)).collect()}
    assert got == want


def test_running_total_keeps_the_earlier_total_over_nulls(spark):
    rows = spark.createDataFrame(
        [("a", 1, 1, 5.0), ("a", 2, 1, None), ("a", 3, 2, None), ("a", 4, 2, 2.0), ("b", 1, 1, None), ("b", 2, 2, None)],
        "who STRING, at INT, month INT, points DOUBLE",
    )
    got = running_total(rows, ["who"], ["at"], "points", F.col("month"), "total")
    totals = {(r.who, r.at): r.total for r in got.collect()}
    assert totals == {("a", 1): 5, ("a", 2): 5, ("a", 3): 5, ("a", 4): 7, ("b", 1): None, ("b", 2): None}
