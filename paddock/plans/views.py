"""Processed and presentation tables as of a drop, derived lazily from the deliveries.

A report that only reads tables does not need a stored copy: ``AsOf`` gives the
same rows the load jobs would store after loading every drop up to ``up_to``, as
lazy plans over the delivered feeds, so Catalyst can push filters and column
pruning all the way into the feed scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from paddock.plans import ingest
from paddock.plans.drivers import driver_history
from paddock.plans.presentation import RACE_RESULTS_COLUMNS, calculated_race_results, joined_results

DEFAULT_DATA_SOURCE = "racing_feed"


class AsOf:
    def __init__(self, source, up_to: str, data_source: str = DEFAULT_DATA_SOURCE):
        self.source = source
        self.up_to = up_to
        self.data_source = data_source

    @cached_property
    def driver_deliveries(self) -> DataFrame:
        """Driver rows of every drop up to ``up_to``, repeats collapsed; fails on conflicting rows."""
        rows = self.source.deliveries("drivers", self.up_to)
        return ingest.check_one_row_per_delivery(rows, "driverId")

    def processed(self, name: str) -> DataFrame:
        if name == "drivers":
            rows = ingest.latest_drivers(self.driver_deliveries)
            return ingest.shape("drivers", rows, self.data_source, None)
        if name == "results":
            rows = ingest.latest_results(self.source.deliveries("results", self.up_to))
            return ingest.shape("results", rows, self.data_source, None)
        return ingest.shape(name, self.source.delivery(name, self.up_to), self.data_source, self.up_to)

    def driver_history(self) -> DataFrame:
        return driver_history(self.driver_deliveries)

    def joined_results(self) -> DataFrame:
        """The rows of ``race_results`` with the ids they were joined on."""
        return joined_results(
            self.processed("results"),
            self.processed("races"),
            self.processed("circuits"),
            self.driver_history(),
            self.processed("constructors"),
        )

    def race_results(self) -> DataFrame:
        return self.joined_results().select(*RACE_RESULTS_COLUMNS)

    def calculated_race_results(self) -> DataFrame:
        return calculated_race_results(
            self.processed("results"),
            self.processed("drivers"),
            self.processed("constructors"),
            self.processed("races"),
        )
