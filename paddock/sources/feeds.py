"""The eight racing feeds: declared schemas, delivered formats and readers.

Every feed is read with a declared schema, never an inferred one, so types are
fixed before a byte is parsed and unparseable fields become NULL instead of
changing a column's type. Two kinds of source give the same interface:

* ``FolderFeeds`` reads the files as delivered: one folder per drop date
  (``<root>/<yyyy-MM-dd>/circuits.csv``), plus the undated feeds at fixed paths
  under the root (pit stops as one JSON array, lap times and qualifying as many
  split files).
* ``TableFeeds`` reads one Parquet table per feed, where the dated feeds (drivers
  and results) carry the drop date in a ``file_date`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    name: str
    schema: str  # declared columns, in delivered order
    fmt: str  # "csv" (with header), "csv_split" (headerless parts), "jsonl", "json_array"
    path: str  # file or glob, relative to a drop folder (dated) or the raw root
    dated: bool  # delivered once per drop, in a folder named after the drop date

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()


# Declared schemas of the delivered feeds, in delivered column order.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed(
            "circuits",
            "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
            "csv", "circuits.csv", True,
        ),
        Feed(
            "races",
            "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
            "time STRING, url STRING",
            "csv", "races.csv", True,
        ),
        Feed(
            "constructors",
            "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
            "jsonl", "constructors.json", True,
        ),
        Feed(
            "drivers",
            "driverId BIGINT, driverRef STRING, number INT, code STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
            "jsonl", "drivers.json", True,
        ),
        Feed(
            "results",
            "resultId BIGINT, driverId BIGINT, raceId BIGINT, constructorId BIGINT, number INT, "
            "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
            "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed FLOAT, statusId STRING",
            "jsonl", "results.json", True,
        ),
        Feed(
            "pit_stops",
            "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
            "milliseconds INT",
            "json_array", "pit_stops.json", False,
        ),
        Feed(
            "lap_times",
            "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
            "csv_split", "lap_times/lap_times_split*.csv", False,
        ),
        Feed(
            "qualifying",
            "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "position INT, q1 STRING, q2 STRING, q3 STRING",
            "json_array", "qualifying/qualifying_split*.json", False,
        ),
    )
}

# Load order of a full drop: dimensions first, then the facts that refer to them.
LOAD_ORDER = (
    "circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying",
)

# Feeds whose rows keep the date of the drop that delivered them: a driver or a race
# may arrive again in a later drop, and the latest delivery wins.
DATED = ("drivers", "results")


def read_files(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read delivered files of one feed with its declared schema (PERMISSIVE: bad fields become NULL)."""
    reader = spark.read.schema(feed.struct)
    if feed.fmt in ("csv", "csv_split"):
        # Quoted fields double an embedded quote; backslashes (as in the \N marker) are literal.
        return reader.option("header", feed.fmt == "csv").option("escape", '"').csv(path)
    if feed.fmt == "jsonl":
        return reader.json(path)
    if feed.fmt == "json_array":
        # A whole file is one JSON value; a top-level array gives one row per element.
        # Such a file cannot be split, so a large feed should arrive as many files.
        return reader.option("multiLine", True).json(path)
    raise ValueError(f"unknown format {feed.fmt!r}")


class FolderFeeds:
    """Feeds as delivered files: ``<root>/<drop date>/<file>`` and undated files under the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str, file_date: str | None = None) -> str:
        feed = FEEDS[name]
        if feed.dated:
            return f"{self.root}/{file_date or '*'}/{feed.path}"
        return f"{self.root}/{feed.path}"

    def read(self, name: str) -> DataFrame:
        """Every delivered row; dated feeds get ``file_date`` from their folder name."""
        feed = FEEDS[name]
        df = read_files(self.spark, feed, self.location(name))
        if name in DATED:
            folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/[^/]+$", 1)
            df = df.withColumn("file_date", folder)
        return df

    def delivery(self, name: str, file_date: str) -> DataFrame:
        """The rows of one drop (for undated feeds: the whole feed)."""
        feed = FEEDS[name]
        df = read_files(self.spark, feed, self.location(name, file_date))
        if name in DATED:
            df = df.withColumn("file_date", F.lit(file_date))
        return df

    def deliveries(self, name: str, up_to: str) -> DataFrame:
        return self.read(name).filter(F.col("file_date") <= F.lit(up_to))

    def explore(self, name: str, file_date: str) -> DataFrame:
        """One drop of a feed read with a schema inferred from the data (for exploration, not loading).

        Inferred columns come back in alphabetical order, and a field holding a text
        marker becomes a string column.
        """
        feed = FEEDS[name]
        path = self.location(name, file_date)
        if feed.fmt in ("jsonl", "json_array"):
            return self.spark.read.option("multiLine", feed.fmt == "json_array").json(path)
        return self.spark.read.option("header", feed.fmt == "csv").option("inferSchema", True).csv(path)


class TableFeeds:
    """Feeds as one Parquet table each (``<folder>/<feed>.parquet``); dated feeds carry ``file_date``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        feed = FEEDS[name]
        df = self.spark.read.parquet(self.location(name))
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.struct.fields]
        if name in DATED:
            columns.append(F.col("file_date").cast("string").alias("file_date"))
        return df.select(*columns)

    def delivery(self, name: str, file_date: str) -> DataFrame:
        df = self.read(name)
        if name in DATED:
            # A plain comparison on a stored column: pushed down to the Parquet scan.
            df = df.filter(F.col("file_date") == F.lit(file_date))
        return df

    def deliveries(self, name: str, up_to: str) -> DataFrame:
        return self.read(name).filter(F.col("file_date") <= F.lit(up_to))

    def explore(self, name: str, file_date: str) -> DataFrame:
        """One drop of a feed with the schema stored in its files (no declared schema)."""
        df = self.spark.read.parquet(self.location(name))
        return df.filter(F.col("file_date") == F.lit(file_date)) if name in DATED else df


def drop_dates(source, name: str = "results", up_to: str | None = None) -> list[str]:
    """The distinct drop dates of a dated feed, ascending.

    Only the date column is scanned and aggregated on the executors; the driver
    receives one short string per delivery.
    """
    df = source.read(name).select("file_date").distinct()
    if up_to is not None:
        df = df.filter(F.col("file_date") <= F.lit(up_to))
    return sorted(r.file_date for r in df.collect() if r.file_date is not None)
