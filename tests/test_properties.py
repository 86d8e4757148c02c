"""Partition replacement behaves like a dictionary of races, whatever the deliveries."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.lake import fresh_lake
from paddock.operators.writers import replace_partitions

SCHEMA = "result_id BIGINT, points DOUBLE, race_id BIGINT"

# A delivery: race id (NULL allowed) -> its rows (repeats allowed, possibly none delivered at all).
deliveries = st.lists(
    st.dictionaries(
        st.one_of(st.none(), st.integers(1, 6)),
        st.lists(st.tuples(st.integers(1, 40), st.sampled_from([0.0, 1.0, 18.0, 25.0])), min_size=1, max_size=3),
        max_size=4,
    ),
    min_size=1,
    max_size=4,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drops=deliveries)
def test_each_race_holds_its_latest_delivery(spark, drops):
    table = fresh_lake(spark, "prop").table("processed", "results")
    model: dict = {}
    for drop in drops:
        rows = [(rid, pts, race) for race, race_rows in drop.items() for rid, pts in race_rows]
        replace_partitions(spark, spark.createDataFrame(rows, SCHEMA), table, "race_id")
        model.update(drop)
    want = sorted(((rid, pts, race) for race, race_rows in model.items() for rid, pts in race_rows),
                  key=lambda r: (r[2] is None, r[2] or 0, r[0], r[1]))
    got = sorted((tuple(r) for r in spark.table(table).select("result_id", "points", "race_id").collect()),
                 key=lambda r: (r[2] is None, r[2] or 0, r[0], r[1]))
    assert got == want
