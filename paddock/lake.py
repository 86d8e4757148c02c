"""The three storage layers and their catalog databases.

A lake is a root folder with one catalog database per layer: ``raw`` (tables over
delivered files, nothing copied), ``processed`` (typed, snake_case feeds with
lineage) and ``presentation`` (joined results, standings and reports). Managed
tables of a layer live under ``<root>/<layer>``. A tag, when given, is appended to
the database names so several lakes can share one catalog.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from paddock.operators.writers import PREVIOUS, many_folders, register_location
from paddock.session import work_folder

LAYERS = ("raw", "processed", "presentation")

# Stored tables, each with the column (and its type) that it has one folder per value of, if any.
TABLES: dict[str, dict[str, dict[str, str]]] = {
    "processed": {
        "load_log": {}, "results_manifest": {}, "circuits": {}, "races": {"race_year": "INT"}, "constructors": {},
        "drivers": {}, "driver_history": {}, "results": {"race_id": "BIGINT"}, "pit_stops": {}, "lap_times": {},
        "qualifying": {},
    },
    "presentation": {
        "race_results": {"race_id": "BIGINT"}, "driver_standings": {"race_year": "INT"},
        "constructor_standings": {"race_year": "INT"}, "calculated_race_results": {}, "fastest_laps": {},
        "season_drivers": {"race_year": "INT"},
    },
}

# Databases this process created, the only ones ``Lake.reset`` may empty.
_CREATED: set[str] = set()


@dataclass(frozen=True)
class Lake:
    root: str
    tag: str = ""

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{layer}_{self.tag}" if self.tag else layer

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def create(self, spark: SparkSession, *layers: str) -> None:
        """Create the layers' databases if missing; idempotent."""
        for layer in layers or LAYERS:
            name = self.database(layer)
            if not spark.catalog.databaseExists(name):
                spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{self.location(layer)}'")
                _CREATED.add(name)

    def attach(self, spark: SparkSession) -> None:
        """Register the tables that earlier sessions stored under this root and the catalog doesn't know.

        Spark's default catalog forgets its tables when a session ends; with a catalog that
        lasts, nothing is left to do. A root without a load log is taken for a new lake.
        """
        self.create(spark, *TABLES)
        for layer, tables in TABLES.items():
            for name in tables:
                self.find(spark, layer, name)
                if name == "load_log" and not self.exists(spark, layer, name):
                    return

    def find(self, spark: SparkSession, layer: str, name: str) -> bool:
        """Whether a table is stored; registers it if the catalog doesn't know it.

        A table whose replacement was cut short while names were exchanged gets its name back.
        """
        table, previous = self.table(layer, name), f"{name}{PREVIOUS}"
        if not self.exists(spark, layer, name) and self.exists(spark, layer, previous):
            spark.sql(f"ALTER TABLE {self.table(layer, previous)} RENAME TO {table}")
        for folder in (name, previous):
            path = f"{self.location(layer)}/{folder}"
            if not self.exists(spark, layer, name) and (files := _stored_schema(spark, path)):
                register_location(spark, table, path, TABLES[layer][name], files)
        return self.exists(spark, layer, name)

    def reset(self, spark: SparkSession, layer: str) -> None:
        """Empty a layer before a full reload: drop its database with every table, then recreate it.

        Managed tables lose their files; tables registered over outside folders keep
        them. Only a layer this process created can be reset; any other is refused,
        so a reset never deletes data someone else put there.
        """
        name = self.database(layer)
        if spark.catalog.databaseExists(name) and name not in _CREATED:
            raise PermissionError(f"{name} was not created by this process; drop it yourself to reset it")
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
        _CREATED.discard(name)
        self.create(spark, layer)

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        return spark.catalog.tableExists(self.table(layer, name))


def _stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema of a folder's Parquet files, or None if there are none."""
    try:
        with many_folders(spark):
            return spark.read.parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def fresh_lake(spark: SparkSession, purpose: str) -> Lake:
    """A new empty lake in the shared work folder, with database names of its own."""
    tag = f"{purpose}_{uuid.uuid4().hex[:8]}"
    lake = Lake(root=work_folder(spark, purpose), tag=tag)
    lake.create(spark)
    return lake
