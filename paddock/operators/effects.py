"""Two crossed sets of effects, such as drivers and cars, estimated together.

Each row's value is explained as the sum of one left and one right effect. The effects minimise the
squared errors plus a penalty on their own squares, so rarely seen items stay near zero.

The right effects are eliminated, and what remains is solved by conjugate gradients over the distinct
(left, right) pairs: a pass is two joins and two sums over those pairs, whatever the number of
rows behind them. Only a few numbers per pass reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import stored


def crossed_effects(
    rows: DataFrame, left: str, right: str, value: str, penalty: float = 10.0, tolerance: float = 1e-4
) -> tuple[DataFrame, DataFrame]:
    """``(left, rows, effect)`` and ``(right, rows, effect)``, each within ``tolerance`` of the exact minimum's.

    The three named columns hold no NULLs. Every row of the solved system exceeds its other coefficients by
    at least ``penalty``, so no effect is further off than the largest residual divided by it.
    """
    pairs = stored(
        rows.groupBy(F.col(left).alias("left"), F.col(right).alias("right")).agg(F.count("*").alias("n"), F.sum(value).alias("total")),
        "effect-pairs",
    )

    def across(effects: DataFrame, name: str) -> DataFrame:
        """What the right side's best answer to the left ``effects`` takes from each left item."""
        answer = pairs.join(effects, "left").groupBy("right").agg((F.sum(F.col("n") * F.col(name)) / (F.sum("n") + penalty)).alias("answer"))
        return pairs.join(answer, "right").groupBy("left").agg(F.sum(F.col("n") * F.col("answer")).alias("taken"))

    means = pairs.groupBy("right").agg((F.sum("total") / (F.sum("n") + penalty)).alias("mean"))
    state = pairs.join(means, "right").groupBy("left").agg(
        (F.sum("n") + penalty).alias("weight"),
        F.lit(0.0).alias("effect"),
        F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("residual"),
    )
    state = stored(state.withColumn("step", F.col("residual") / F.col("weight")), "effects")
    figures = F.sum(F.col("residual") ** 2 / F.col("weight")).alias("size"), F.max(F.abs("residual")).alias("worst")
    now = state.agg(*figures).first()
    while now.worst is not None and now.worst > penalty * tolerance:
        moved = state.join(across(state.select("left", "step"), "step"), "left")
        moved = stored(moved.withColumn("change", F.col("weight") * F.col("step") - F.col("taken")).drop("taken"), "effects")
        length = now.size / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = moved.select(
            "left", "weight", "step",
            (F.col("effect") + length * F.col("step")).alias("effect"),
            (F.col("residual") - length * F.col("change")).alias("residual"),
        )
        before, now = now, state.agg(*figures).first()
        state = state.withColumn("step", F.col("residual") / F.col("weight") + now.size / before.size * F.col("step"))
    explained = F.sum(F.col("total") - F.col("n") * F.col("effect"))
    rights = pairs.join(state.select("left", "effect"), "left").groupBy("right").agg(
        F.sum("n").alias("rows"), (explained / (F.sum("n") + penalty)).alias("effect")
    )
    lefts = state.select("left", (F.col("weight") - penalty).cast("bigint").alias("rows"), "effect")
    return lefts.withColumnRenamed("left", left), rights.withColumnRenamed("right", right)
