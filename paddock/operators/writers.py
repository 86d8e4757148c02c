"""Writing tables: full refresh, partition replacement and external registration.

Partition replacement is the unit of incremental loading: a drop carries every
row of each race (or season) it touches, and only those partitions are rewritten.
Tables made here are created with ``partitionOverwriteMode=dynamic`` as a table
option, and the session key is also set around each insert so tables made
elsewhere behave the same. Rows are bound to the target by name, never by
position.

Partition rewrites are not atomic across partitions and assume one writer per table.
Rerunning an interrupted load of the same drop repairs it, because every write
replaces whole partitions with the same rows. An unpartitioned table is replaced by a
complete new one, so a failed write never costs the rows it held.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREVIOUS = "__previous"
OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
COALESCE_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = "64"
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
MOST_LITERALS = 5_000


@contextmanager
def session_settings(spark: SparkSession, **settings: str):
    """Set session keys while the block runs, then restore their previous values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def dynamic_overwrite(spark: SparkSession):
    """Dynamic partition overwrite for the session while the block runs."""
    return session_settings(spark, **{OVERWRITE_MODE_KEY: "dynamic"})


def many_writers(spark: SparkSession):
    """Partitioned writes use every core until they end, however few bytes they write.

    A folder costs a file whatever its size, so tasks merged by their bytes would leave most
    cores idle: many folders to a few tasks, or one task more than there are cores. The session's
    number of shuffle partitions therefore holds. Folders are listed many at a time.

    On a local or mounted disk Hadoop would write a checksum file beside each file, which takes
    longer than the few rows of a race. Other storage isn't affected.
    """
    return session_settings(spark, **{COALESCE_KEY: "false", LISTING_TASKS_KEY: LISTING_TASKS}, **NO_CHECKSUM_FILES)


def many_folders(spark: SparkSession):
    """Folders are listed many at a time while the block runs: a task for each takes longer than the listing."""
    return session_settings(spark, **{LISTING_TASKS_KEY: LISTING_TASKS})


def _rebalanced(df: DataFrame, column: str) -> DataFrame:
    # One shuffle that clusters rows by partition value, so each partition folder gets
    # few files; adaptive execution splits a partition value that holds far more rows.
    return df.hint("rebalance", column)


def _is_external(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(table).tableType == "EXTERNAL"


def overwrite_table(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Full refresh of a Parquet table (created if missing), optionally one folder per value."""
    spark = df.sparkSession
    if partition_by and spark.catalog.tableExists(table) and _is_external(spark, table):
        with session_settings(spark, **{OVERWRITE_MODE_KEY: "static"}), many_writers(spark):
            rows = df.select(*spark.table(table).columns)
            _rebalanced(rows, partition_by).write.insertInto(table, overwrite=True)
    elif partition_by:
        writer = _rebalanced(df, partition_by).write.format("parquet").mode("overwrite")
        with many_writers(spark):
            writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic").saveAsTable(table)
    elif spark.catalog.tableExists(table):
        swap_table(df, table)
    else:
        df.write.format("parquet").saveAsTable(table)


def swap_table(df: DataFrame, table: str) -> None:
    """Replace an unpartitioned table by ``df``, which may read the table itself.

    The new rows are written completely to a table of their own, which then takes the
    old one's name. A write that fails leaves the old table as it was, and a stop while the
    names are exchanged leaves it beside its name, where ``Lake.find`` looks for it. An external table
    keeps its folder: the complete rows are copied there, and their own table goes last.
    """
    spark = df.sparkSession
    staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
    try:
        df.write.format("parquet").saveAsTable(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    if _is_external(spark, table):
        with session_settings(spark, **{OVERWRITE_MODE_KEY: "static"}):
            spark.table(staging).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
        spark.sql(f"DROP TABLE {staging}")
    else:
        previous = f"{table}{PREVIOUS}"
        spark.sql(f"DROP TABLE IF EXISTS {previous}")  # left by a stop after an earlier exchange
        spark.sql(f"ALTER TABLE {table} RENAME TO {previous}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
        spark.sql(f"DROP TABLE {previous}")


def write_external(df: DataFrame, table: str, path: str, partition_by: str | None = None) -> None:
    """Overwrite files at ``path`` and register them as an external table (dropping it keeps the files)."""
    rows = _rebalanced(df, partition_by) if partition_by else df
    writer = rows.write.format("parquet").mode("overwrite").option("path", path)
    with many_writers(df.sparkSession):
        (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(table)


def register_location(
    spark: SparkSession, table: str, path: str, partitions: dict[str, str] | None = None, files: StructType | None = None
) -> DataFrame:
    """Expose existing Parquet files as a catalog table using their own schema.

    ``partitions`` names the folder-level columns (``race_id=17``) with their types;
    folder names carry no type, so it is declared rather than guessed. The
    partitions themselves are then registered with ``recoverPartitions``. ``files`` is the
    files' schema where the caller has read it, since reading it lists every folder.
    """
    if not partitions:
        spark.catalog.createTable(table, path=path, source="parquet")
        return spark.table(table)
    with many_folders(spark):
        files = files or spark.read.parquet(path).schema
    data = [f"`{f.name}` {f.dataType.simpleString()}" for f in files.fields if f.name not in partitions]
    parts = [f"`{name}` {kind}" for name, kind in partitions.items()]
    spark.sql(
        f"CREATE TABLE {table} ({', '.join(data + parts)}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{n}`' for n in partitions)}) LOCATION '{path}'"
    )
    with many_folders(spark):
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose partition column is one of ``values`` (NULL included when listed).

    A filter of literals on the partition column lets the catalog prune folders
    before any file is listed or opened. Planning takes time for each literal, so very
    many values are joined instead.
    """
    if len(values) > MOST_LITERALS:
        listed = pa.table({"_listed": pa.array(values)})
        listed = df.sparkSession.createDataFrame(listed).select(F.col("_listed").cast(df.schema[column].dataType)).distinct()
        return df.join(listed, df[column].eqNullSafe(listed["_listed"]), "left_semi")
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def read_listed(spark: SparkSession, table: str) -> DataFrame:
    """A partitioned table whose folders are listed already, so that whoever reads the frame needn't."""
    with many_folders(spark):
        spark.table(table).isEmpty()
    return spark.table(table)


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_partitions(spark: SparkSession, table: str, column: str, values: list) -> None:
    """Remove whole partitions with their rows.

    Dropping a partition of an external table keeps its files, which would come back when
    the folder is registered again, so such partitions are emptied first.
    """
    if not values:
        return
    if _is_external(spark, table):
        nothing = ", ".join("NULL" for c in spark.table(table).columns if c != column)
        for v in (v for v in values if v is not None):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {_literal(v)}) SELECT {nothing} WHERE false")
        # No statement overwrites the NULL partition alone, so the table is written anew without it.
        if None in values and not spark.table(table).where(F.col(column).isNull()).isEmpty():
            swap_table(spark.table(table).where(F.col(column).isNotNull()), table)
    specs = ", ".join(f"PARTITION ({column} = {_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    column: str,
    delivered: DataFrame | list | None = None,
) -> None:
    """Create the table partitioned by ``column``, or replace only the partitions present in ``df``.

    ``delivered``, when given, holds every partition value the delivery touched
    (a list, or a frame with one column named ``column``). Touched partitions with
    no row left in ``df`` are dropped, so a delivery can also empty a partition.
    An empty delivery changes nothing.
    """
    if not spark.catalog.tableExists(table):
        overwrite_table(df, table, partition_by=column)
        return
    target = spark.table(table).columns
    if sorted(target) != sorted(df.columns):
        raise ValueError(f"columns of {table} are {target}, delivery has {df.columns}")
    emptied = []
    if isinstance(delivered, list):
        with many_folders(spark):
            kept = {r[0] for r in df.select(column).distinct().collect()}
        emptied = sorted(set(delivered) - kept, key=lambda v: (v is None, v))
    elif delivered is not None:
        # Only the emptied partition values reach the driver. Found before the write,
        # because ``df`` may itself be derived from the target table.
        kept = df.select(F.col(column).alias("_kept")).distinct()
        touched = delivered.select(F.col(column).alias("_touched")).distinct()
        gone = touched.join(kept, touched["_touched"].eqNullSafe(kept["_kept"]), "left_anti")
        with many_folders(spark):
            emptied = [r[0] for r in gone.collect()]
    with dynamic_overwrite(spark), many_writers(spark):
        _rebalanced(df.select(*target), column).write.insertInto(table, overwrite=True)
    drop_partitions(spark, table, column, emptied)


def drop_partitions_append(spark: SparkSession, df: DataFrame, table: str, column: str) -> None:
    """Replace partitions by dropping every incoming partition value, then appending the rows.

    Ends in the same state as ``replace_partitions``; two steps instead of one.
    """
    if not spark.catalog.tableExists(table):
        overwrite_table(df, table, partition_by=column)
        return
    values = [r[0] for r in df.select(column).distinct().collect()]
    drop_partitions(spark, table, column, values)
    target = spark.table(table).columns
    with many_writers(spark):
        _rebalanced(df.select(*target), column).write.insertInto(table, overwrite=False)


def partition_values(spark: SparkSession, table: str) -> list[str]:
    """``SHOW PARTITIONS`` as a list of ``column=value`` strings."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
