"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.queries import as_of_latest
from paddock.queries import reports as report_queries


def test_distinct_drivers_per_season(spark, sf001):
    v = as_of_latest(spark, sf001)
    rows = v.processed("results").select("race_id", "driver_id").join(
        v.processed("races").select("race_id", "race_year"), "race_id")
    exact = {r.race_year: (r.n, r.d) for r in rows.groupBy("race_year").agg(
        F.count("*").alias("n"), F.count_distinct("driver_id").alias("d")).collect()}
    got = {r.race_year: (r.results, r.drivers) for r in report_queries.approx_drivers_per_season(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for year, (n, d) in exact.items():
        assert got[year][0] == n
        if d <= 100:
            assert got[year][1] == d
        else:
            assert abs(got[year][1] - d) <= 0.05 * d


def test_lap_time_quantiles_rank_error(spark, sf001):
    v = as_of_latest(spark, sf001)
    laps = (
        v.processed("lap_times").select("race_id", "driver_id", "lap", "position", "time", "milliseconds")
        .where(F.col("milliseconds").isNotNull()).dropDuplicates()
        .join(v.processed("races").select("race_id", "circuit_id"), "race_id")
    )
    got = report_queries.approx_lap_time_quantiles(spark, sf001)
    joined = laps.join(got, laps["circuit_id"].eqNullSafe(got["circuit_id"])).groupBy(got["circuit_id"]).agg(
        F.count("*").alias("n"), F.first("laps").alias("laps"),
        F.avg((F.col("milliseconds") <= F.col("p50_ms")).cast("double")).alias("at_p50"),
        F.avg((F.col("milliseconds") <= F.col("p90_ms")).cast("double")).alias("at_p90"),
    )
    rows = joined.collect()
    assert rows
    for r in rows:
        assert r.n == r.laps
        # The share of laps at or below the value lies within q +/- 0.01.
        assert 0.49 <= r.at_p50 <= 0.51
        assert 0.89 <= r.at_p90 <= 0.91
