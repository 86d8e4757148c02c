"""Ready-to-run jobs over a folder of delivered feed tables.

Each function takes a Spark session and a folder holding one Parquet table per
feed (``circuits.parquet``, ``races.parquet``, ...), runs one job over all of it
and returns its result as a lazy DataFrame. Jobs that store tables write into a
fresh lake under the session's shared folder (``spark.checkpoint.dir``) and
return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paddock.lake import Lake, fresh_lake
from paddock.plans.views import AsOf
from paddock.sources.feeds import TableFeeds


def feeds(spark: SparkSession, tables_dir: str) -> TableFeeds:
    return TableFeeds(spark, tables_dir)


def latest_drop(source) -> str:
    """The date of the last drop delivered (of results or drivers, whichever came later).

    One small job: the maximum drop date of each dated feed, over the date column only.
    """
    dates = source.read("results").select("file_date").unionByName(source.read("drivers").select("file_date"))
    return dates.agg(F.max("file_date")).first()[0]


def as_of_latest(spark: SparkSession, tables_dir: str) -> AsOf:
    """Processed and presentation tables after every drop, as lazy plans."""
    source = feeds(spark, tables_dir)
    return AsOf(source, latest_drop(source))


def new_lake(spark: SparkSession, purpose: str) -> Lake:
    return fresh_lake(spark, purpose)
