"""Partition replacement, row changes on Parquet tables, and table lifecycle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paddock.lake import Lake, fresh_lake
from paddock.operators import mutations
from paddock.operators.writers import (
    drop_partitions_append,
    overwrite_table,
    partition_values,
    replace_partitions,
    write_external,
)
from paddock.session import work_folder

SCHEMA = "result_id BIGINT, position INT, points FLOAT, race_id BIGINT"


@pytest.fixture()
def lake(spark):
    return fresh_lake(spark, "tabletest")


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("result_id", "position", "points", "race_id").collect())


def test_second_drop_replaces_only_its_race(spark, lake):
    table = lake.table("processed", "results")
    first = spark.createDataFrame([(1, 1, 25.0, 10), (2, 2, 18.0, 10), (3, 1, 25.0, 11)], SCHEMA)
    replace_partitions(spark, first, table, "race_id")
    again = spark.createDataFrame([(1, 2, 18.0, 10), (2, 1, 25.0, 10)], SCHEMA)
    replace_partitions(spark, again, table, "race_id")
    assert _rows(spark, table) == [(1, 2, 18.0, 10), (2, 1, 25.0, 10), (3, 1, 25.0, 11)]
    replace_partitions(spark, spark.createDataFrame([], SCHEMA), table, "race_id")
    assert len(_rows(spark, table)) == 3


def test_race_folders_hold_nothing_but_their_rows(spark, lake):
    table = lake.table("processed", "results")
    for race_id in (10, 10, 11):  # made, replaced, added
        replace_partitions(spark, spark.createDataFrame([(1, 1, 25.0, race_id)], SCHEMA), table, "race_id")
    for race_id in (10, 11):
        folder = f"{lake.location('processed')}/results/race_id={race_id}".removeprefix("file:")
        assert [name.endswith(".parquet") and name[0] != "." for name in os.listdir(folder)] == [True]


def test_incoming_columns_land_by_name(spark, lake):
    table = lake.table("processed", "results")
    replace_partitions(spark, spark.createDataFrame([(1, 1, 25.0, 10)], SCHEMA), table, "race_id")
    shuffled = spark.createDataFrame([(15.0, 3, 7, 10)], "points FLOAT, position INT, result_id BIGINT, race_id BIGINT")
    replace_partitions(spark, shuffled, table, "race_id")
    assert _rows(spark, table) == [(7, 3, 15.0, 10)]


def test_drop_then_append_ends_like_replace(spark, lake):
    a, b = lake.table("processed", "a"), lake.table("processed", "b")
    first = spark.createDataFrame([(1, 1, 25.0, 10), (3, 1, 25.0, 11), (4, 1, 9.0, None)], SCHEMA)
    again = spark.createDataFrame([(2, 1, 25.0, 10), (5, 2, 1.0, None)], SCHEMA)
    for t in (a, b):
        replace_partitions(spark, first, t, "race_id")
    replace_partitions(spark, again, a, "race_id")
    drop_partitions_append(spark, again, b, "race_id")
    assert _rows(spark, a) == _rows(spark, b)


def test_update_leaves_null_condition_rows_alone(spark, lake):
    table = lake.table("processed", "results")
    rows = [(1, 1, 25.0, 10), (2, None, 0.0, 10), (3, 12, 0.0, 11), (4, 4, 12.0, 12)]
    replace_partitions(spark, spark.createDataFrame(rows, SCHEMA), table, "race_id")
    mutations.update_rows(spark, table, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")},
                          partition_column="race_id")
    mutations.update_rows(spark, table, "position <= 10", {"points": "21 - position"}, partition_column="race_id")
    assert _rows(spark, table) == [(1, 1, 20.0, 10), (2, None, 0.0, 10), (3, 12, 0.0, 11), (4, 4, 17.0, 12)]
    assert dict(spark.table(table).dtypes)["points"] == "float"


def test_delete_removes_emptied_partitions(spark, lake):
    table = lake.table("processed", "results")
    rows = [(1, 1, 25.0, 10), (2, None, 0.0, 10), (3, 12, 0.0, 11), (4, 14, 0.0, 11)]
    replace_partitions(spark, spark.createDataFrame(rows, SCHEMA), table, "race_id")
    mutations.delete_rows(spark, table, F.col("position") > 10, partition_column="race_id")
    assert _rows(spark, table) == [(1, 1, 25.0, 10), (2, None, 0.0, 10)]
    assert partition_values(spark, table) == ["race_id=10"]


def test_update_and_delete_on_unpartitioned_table(spark, lake):
    table = lake.table("processed", "flat")
    overwrite_table(spark.createDataFrame([(1, 1, 25.0, 10), (2, None, 0.0, 10)], SCHEMA), table)
    mutations.update_rows(spark, table, "position = 1", {"points": "30"})
    mutations.delete_rows(spark, table, "position IS NULL OR position > 5")
    assert _rows(spark, table) == [(1, 1, 30.0, 10)]


def test_merge_updates_inserts_and_keeps(spark, lake):
    table = lake.table("processed", "drivers")
    schema = "driver_id BIGINT, surname STRING"
    overwrite_table(spark.createDataFrame([(i, f"s{i}") for i in range(1, 11)], schema), table)
    day2 = spark.createDataFrame([(i, f"S{i}") for i in range(6, 16)], schema)
    mutations.merge_rows(spark, table, day2, ["driver_id"])
    got = dict((r.driver_id, r.surname) for r in spark.table(table).collect())
    assert len(got) == 15
    assert got[5] == "s5" and got[6] == "S6" and got[15] == "S15"


def test_merge_rejects_duplicate_source_keys_and_changes_nothing(spark, lake):
    table = lake.table("processed", "drivers")
    schema = "driver_id BIGINT, surname STRING"
    overwrite_table(spark.createDataFrame([(1, "a")], schema), table)
    source = spark.createDataFrame([(1, "b"), (1, "c"), (2, "d"), (2, "d")], schema)
    with pytest.raises(mutations.DuplicateKeyError):
        mutations.merge_rows(spark, table, source, ["driver_id"])
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "a")]


def test_a_merge_that_fails_while_writing_leaves_every_row(spark, lake):
    table = lake.table("processed", "drivers")
    overwrite_table(spark.createDataFrame([(i, i) for i in range(100)], "driver_id BIGINT, number INT"), table)
    too_large = spark.createDataFrame([(1, 1 << 40)], "driver_id BIGINT, number BIGINT")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        mutations.merge_rows(spark, table, too_large, ["driver_id"])
    assert spark.table(table).count() == 100
    assert [t.name for t in spark.catalog.listTables(lake.database("processed"))] == ["drivers"]


def test_dropping_tables_keeps_only_external_files(spark, lake):
    df = spark.createDataFrame([(1, 1, 25.0, 10)], SCHEMA)
    managed = lake.table("presentation", "managed")
    external = lake.table("presentation", "external")
    lake.create(spark, "presentation")
    overwrite_table(df, managed)
    folder = work_folder(spark, "external")
    write_external(df, external, folder, partition_by="race_id")
    managed_folder = f"{lake.location('presentation')}/managed".replace("file:", "")
    assert os.path.isdir(managed_folder)
    spark.sql(f"DROP TABLE {managed}")
    spark.sql(f"DROP TABLE {external}")
    assert not os.path.exists(managed_folder)
    assert spark.read.parquet(folder).count() == 1


def test_reset_empties_only_layers_made_here(spark, lake):
    table = lake.table("processed", "results")
    overwrite_table(spark.createDataFrame([(1, 1, 25.0, 10)], SCHEMA), table)
    lake.reset(spark, "processed")
    assert not spark.catalog.tableExists(table)
    assert spark.catalog.databaseExists(lake.database("processed"))
    from paddock.lake import Lake

    spark.sql("CREATE DATABASE IF NOT EXISTS processed_foreign_made")
    with pytest.raises(PermissionError):
        Lake(root=lake.root, tag="foreign_made").reset(spark, "processed")


def test_emptied_partitions_of_an_attached_table_stay_empty(spark, lake):
    table, path = lake.table("processed", "kept_outside"), work_folder(spark, "outside")
    rows = spark.createDataFrame([(1, 1, 25.0, 10), (2, 1, 9.0, 11), (3, 1, 1.0, None)], SCHEMA)
    write_external(rows, table, path, partition_by="race_id")
    again = spark.createDataFrame([(4, 1, 18.0, 10)], SCHEMA)
    replace_partitions(spark, again, table, "race_id", delivered=[10, 11, None])
    assert _rows(spark, table) == [(4, 1, 18.0, 10)]
    assert [r.result_id for r in spark.read.parquet(path).collect()] == [4]


def test_many_folders_are_listed_by_few_tasks(spark):
    table = fresh_lake(spark, "folders").table("processed", "results")
    spark.sparkContext.setJobGroup("folders", "many folders")
    try:
        overwrite_table(spark.range(100).selectExpr("id AS result_id", "id AS race_id"), table, partition_by="race_id")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("folders") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 64
    assert spark.table(table).count() == 100


def test_stored_tables_are_found_with_few_tasks(spark, lake):
    rows = spark.range(80).selectExpr("id AS result_id", "1 AS position", "float(25) AS points", "id AS race_id")
    overwrite_table(spark.createDataFrame([("results",)], "feed STRING"), lake.table("processed", "load_log"))
    overwrite_table(rows, lake.table("processed", "results"), partition_by="race_id")
    again = Lake(root=lake.root, tag=f"{lake.tag}_again")
    spark.sparkContext.setJobGroup(again.tag, "find stored tables")
    again.attach(spark)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("other", "other jobs")
    stages = [s for job in tracker.getJobIdsForGroup(again.tag) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64
    assert _rows(spark, again.table("processed", "results")) == _rows(spark, lake.table("processed", "results"))
