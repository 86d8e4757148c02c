"""Physical plans keep filters at the scans and read only the folders and columns they need."""

from __future__ import annotations

import re

from paddock.lake import fresh_lake
from paddock.operators.writers import MOST_LITERALS, in_partitions, many_writers, overwrite_table
from paddock.plans import racecraft, reports
from paddock.sources.feeds import TableFeeds


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_a_drop_read_pushes_its_date_to_the_scan(spark, sf001, capsys):
    plan = _plan(TableFeeds(spark, sf001).delivery("results", "2021-03-21").select("resultId"), capsys)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-21)]" in plan
    assert "ReadSchema: struct<resultId:bigint,file_date:string>" in plan


def test_partition_values_prune_folders(spark, capsys):
    lake = fresh_lake(spark, "plans")
    table = lake.table("processed", "results")
    rows = spark.createDataFrame([(i, i % 5, float(i)) for i in range(50)],
                                 "result_id BIGINT, race_id BIGINT, points DOUBLE")
    overwrite_table(rows, table, partition_by="race_id")
    pruned = in_partitions(spark.table(table), "race_id", [1, 3]).select("points")
    plan = _plan(pruned, capsys)
    assert "PartitionFilters: [race_id" in plan and "ReadSchema: struct<points:double>" in plan
    assert pruned.inputFiles() and all("race_id=1" in f or "race_id=3" in f for f in pruned.inputFiles())
    assert pruned.count() == 20


def _laps(spark):
    return spark.createDataFrame([(r, d, n, d, 90_000 + d) for r in range(3) for d in range(4) for n in range(1, 6)],
                                 "race_id BIGINT, driver_id BIGINT, lap INT, position INT, milliseconds INT")


def _stops(spark):
    return spark.createDataFrame([(r, d, 2 + d) for r in range(3) for d in range(3)], "race_id BIGINT, driver_id BIGINT, lap INT")


def test_stints_keep_every_shuffle_partition(spark):
    assert racecraft.race_stints(_laps(spark), _stops(spark)).rdd.getNumPartitions() == 4


def test_position_changes_keep_every_shuffle_partition(spark):
    assert reports.lap_position_changes(_laps(spark)).rdd.getNumPartitions() == 4


def test_undercuts_never_deal_laps_by_lap(spark, capsys):
    plan = _plan(racecraft.pit_stop_undercuts(_laps(spark), _stops(spark)), capsys)
    assert "Join [race_id" in plan
    assert not re.search(r"Join \[race_id#\d+L, (driver|rival)_id#\d+L, (rival_)?lap#", plan)


def test_very_many_partition_values_are_joined(spark, capsys):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,), (-5,)], "race_id INT")
    values = [*range(MOST_LITERALS + 1), 2]
    found = in_partitions(rows, "race_id", values)
    assert "Join" in _plan(found, capsys)
    assert sorted(r[0] for r in found.collect()) == [1, 2, 2]
    assert in_partitions(rows, "race_id", [*values, None]).count() == 4


def test_partitioned_writes_keep_every_shuffle_partition(spark):
    with many_writers(spark):
        assert spark.range(1000).hint("rebalance", "id").rdd.getNumPartitions() == 4
