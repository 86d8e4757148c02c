"""Global competition rank without moving all rows to one task.

``rank() OVER (ORDER BY v DESC)`` with no partition sends every row to a single
task. Here the rank of a value is computed as one plus the number of rows with a
greater value, in three distributed steps:

1. count rows per distinct value (a partial aggregate);
2. cut the distinct values into ranges at approximate quantiles and total each range
   (one small row per range);
3. inside each range, a window partitioned by range adds the counts of greater
   values; the totals of the ranges above are added as an offset.

Only the range boundaries (a few hundred numbers) reach the driver. NULL values
rank after every non-NULL value, as in ``ORDER BY v DESC``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, value: str, rank_name: str = "rank", ranges: int = 64) -> DataFrame:
    """Add ``rank_name``: standard competition rank of ``value`` descending over the whole frame."""
    counts = df.groupBy(value).agg(F.count("*").alias("_n"))
    probs = [i / ranges for i in range(1, ranges)]
    known = counts.filter(F.col(value).isNotNull())
    cuts = sorted(set(known.approxQuantile(value, probs, 0.001))) if probs else []
    # Range 0 holds the greatest values (above every cut); NULL gets a range of its own after every other.
    cuts_below = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col(value))) \
        if cuts else F.lit(0)
    in_range = counts.withColumn(
        "_range", F.when(F.col(value).isNull(), F.lit(len(cuts) + 1)).otherwise(F.lit(len(cuts)) - cuts_below)
    )
    totals = in_range.groupBy("_range").agg(F.sum("_n").alias("_total"))
    # At most ``ranges + 1`` rows: one task is enough for the running total of the ranges.
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(above), F.lit(0)))
    inside = Window.partitionBy("_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    lookup = (
        in_range.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .join(F.broadcast(offsets.select("_range", "_offset")), "_range")
        .select(
            F.col(value).alias("_value"),
            (F.col("_offset") + F.col("_before") + 1).cast("int").alias(rank_name),
        )
    )
    return df.join(lookup, df[value].eqNullSafe(lookup["_value"])).drop("_value")


def rank_within(df: DataFrame, partition: list[str], order: list[str], rank_name: str = "rank") -> DataFrame:
    """Standard competition rank of ``order`` (all descending) within ``partition``.

    The window runs over the distinct (partition, order) values with their row
    counts, not over the rows: a value's rank is one plus the rows of its partition
    with a greater value. Equal values share a rank; NULLs rank last. The ranks then
    join back to the rows on equality (NULL-safe), so no task ever sorts all rows of
    one partition, however large it is.
    """
    values = df.groupBy(*partition, *order).agg(F.count("*").alias("_n"))
    greater = (
        Window.partitionBy(*partition).orderBy(*[F.desc(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = values.select(
        *[F.col(c).alias(f"_k_{c}") for c in partition + order],
        (F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1).cast("int").alias(rank_name),
    )
    cond = None
    for c in partition + order:
        eq = df[c].eqNullSafe(ranks[f"_k_{c}"])
        cond = eq if cond is None else cond & eq
    return df.join(ranks, cond).drop(*[f"_k_{c}" for c in partition + order])


def running_total(
    df: DataFrame, partition: list[str], order: list[str], value: str, chunk: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``partition`` ordered at or
    before each row (by ``order``, all ascending).

    ``chunk`` must not decrease along ``order`` (a month of a date, say). A window per
    (partition, chunk) gives the running sum inside a chunk; the totals of the earlier
    chunks come from one row per chunk and are added. So no window ever holds more
    than one chunk of a partition.
    """
    rows = df.withColumn("_chunk", chunk)
    keys = partition + ["_chunk"]
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_chunk_total"))
    earlier = Window.partitionBy(*partition).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.sum("_chunk_total").over(earlier).alias("_offset"),
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_inside = rows.withColumn("_inside", F.sum(value).over(inside))
    cond = None
    for k in keys:
        eq = with_inside[k].eqNullSafe(offsets[f"_o_{k}"])
        cond = eq if cond is None else cond & eq
    joined = with_inside.join(offsets, cond)
    # NULL values add nothing; the total is NULL only while no row so far has a value.
    total = F.coalesce(F.col("_offset") + F.coalesce("_inside", F.lit(0)), "_inside")
    return joined.withColumn(name, total).drop(
        "_chunk", "_inside", "_offset", *[f"_o_{k}" for k in keys]
    )
