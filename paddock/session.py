"""Session helpers: the shared work folder and a session for local use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI, adaptive execution on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("paddock")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session
    without the setting gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="paddock-")
    sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/paddock/{purpose}-{uuid.uuid4().hex[:10]}"


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt by ``columns`` to as many partitions as the session sets for shuffles.

    Adaptive execution merges partitions by their compressed size, and rows of a few small numbers
    take fifty times as much memory once they are sorted. It leaves a number named outright.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written to the session's shared folder and read back.

    Later steps neither recompute it nor depend on the executors that made it, and
    Spark plans joins with its real size.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
