"""The raw layer: catalog tables over the delivered files, nothing copied.

Each feed gets one table with its declared columns in delivered order, so the
files can be queried in SQL where they lie. Parquet feed tables are registered
as they are; delivered CSV and JSON files keep their reader options (header,
one JSON value per file).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from paddock.lake import Lake
from paddock.sources.feeds import DATED, FEEDS, LOAD_ORDER, FolderFeeds, TableFeeds

_FILE_OPTIONS = {
    "csv": ("csv", "header 'true', escape '\"'"),
    "csv_split": ("csv", "header 'false', escape '\"'"),
    "jsonl": ("json", ""),
    "json_array": ("json", "multiLine 'true'"),
}


def _columns(name: str, with_date: bool) -> str:
    ddl = FEEDS[name].schema.replace(": ", " ").replace(":", " ")
    return ddl + (", file_date STRING" if with_date else "")


def register_raw_layer(spark: SparkSession, lake: Lake, source) -> list[str]:
    """Create the raw database if missing and register one table per feed over its files."""
    lake.create(spark, "raw")
    tables = []
    for name in LOAD_ORDER:
        table = lake.table("raw", name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        if isinstance(source, TableFeeds):
            spark.sql(
                f"CREATE TABLE {table} ({_columns(name, name in DATED)}) "
                f"USING parquet LOCATION '{source.location(name)}'"
            )
        elif isinstance(source, FolderFeeds):
            fmt, options = _FILE_OPTIONS[FEEDS[name].fmt]
            opts = f"path '{source.location(name)}'" + (f", {options}" if options else "")
            spark.sql(f"CREATE TABLE {table} ({_columns(name, False)}) USING {fmt} OPTIONS ({opts})")
        else:
            raise TypeError(f"unsupported feed source {type(source).__name__}")
        tables.append(table)
    return tables
