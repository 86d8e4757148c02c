"""Row-level changes on Parquet tables: update, delete and merge (upsert).

Parquet files cannot be changed in place, so each change is a rewrite:

* a partitioned table rewrites only the partitions holding an affected row, with
  dynamic partition overwrite (which may read its own target), and drops the
  partitions a delete empties;
* an unpartitioned table is written to a new table, which takes its name once complete.

A condition that is NULL for a row counts as false: the row is left alone. New
values are computed from the old row and cast to the column's type. The rewrites
are not atomic and assume one writer per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators.writers import drop_partitions, many_folders, replace_partitions, swap_table


class DuplicateKeyError(ValueError):
    """A change source holds two different rows for one key."""


def _holds(condition: Column | str) -> Column:
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return F.coalesce(cond, F.lit(False))


def _affected(df: DataFrame, hit: Column, column: str) -> DataFrame:
    return df.filter(hit).select(F.col(column).alias("_part")).distinct()


def _in_parts(df: DataFrame, parts: DataFrame, column: str) -> DataFrame:
    return df.join(parts, df[column].eqNullSafe(parts["_part"]), "left_semi")


def rewrite_table(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Replace an unpartitioned table's rows, cast to its columns' types; returns the row count.

    A value that doesn't fit its column fails the rewrite and leaves the table unchanged.
    """
    seen = Observation()
    typed = rows.select(*(F.col(c).cast(kind).alias(c) for c, kind in spark.table(table).dtypes))
    swap_table(typed.observe(seen, F.count(F.lit(1)).alias("rows")), table)
    return seen.get["rows"]


def update_rows(
    spark: SparkSession,
    table: str,
    condition: Column | str,
    assignments: dict[str, Column | str],
    partition_column: str | None = None,
) -> None:
    """``UPDATE table SET col = expr, ... WHERE condition`` as a rewrite of the affected rows' partitions."""
    current = spark.table(table)
    hit = _holds(condition)
    types = dict(current.dtypes)
    new_cols = []
    for c in current.columns:
        if c in assignments:
            value = assignments[c]
            value = F.expr(value) if isinstance(value, str) else value
            new_cols.append(F.when(hit, value.cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            new_cols.append(F.col(c))
    if partition_column:
        parts = _affected(current, hit, partition_column)
        rows = _in_parts(current, parts, partition_column).select(*new_cols)
        replace_partitions(spark, rows, table, partition_column)
    else:
        rewrite_table(spark, table, current.select(*new_cols))


def delete_rows(
    spark: SparkSession, table: str, condition: Column | str, partition_column: str | None = None
) -> None:
    """``DELETE FROM table WHERE condition``; partitions left without rows disappear."""
    current = spark.table(table)
    hit = _holds(condition)
    if partition_column:
        # One scan finds both the partitions to rewrite and those to drop.
        parts = current.groupBy(F.col(partition_column).alias("_part")).agg(
            F.bool_or(hit).alias("_hit"), F.bool_and(hit).alias("_whole")
        ).where("_hit").persist()
        try:
            with many_folders(spark):
                emptied = [r[0] for r in parts.where("_whole").select("_part").collect()]
            kept = _in_parts(current.filter(~hit), parts.where(~F.col("_whole")), partition_column)
            replace_partitions(spark, kept, table, partition_column)
            drop_partitions(spark, table, partition_column, emptied)
        finally:
            parts.unpersist()
    else:
        rewrite_table(spark, table, current.filter(~hit))


def unique_source(source: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse identical rows of a change source; fail if a key still has two different rows."""
    distinct = source.dropDuplicates()
    clash = distinct.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"change source holds different rows for {dict(clash[0].asDict())}")
    return distinct


def merged(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert as a plan: target rows whose key the source lacks, plus every source row."""
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source)


def merge_rows(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    keys: list[str],
) -> int:
    """``MERGE INTO table USING source ON keys``: matches take the source row, others are inserted.

    Fails before writing anything if the source holds two different rows for one key.
    Returns the rows the table holds afterwards.
    """
    src = unique_source(source, keys)
    current = spark.table(table)
    return rewrite_table(spark, table, merged(current, src.select(*current.columns), keys))
