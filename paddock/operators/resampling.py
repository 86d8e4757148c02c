"""How certain a ranking by average score is, from resamples of the scored rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_intervals(
    rows: DataFrame, key: str, score: str, resamples: int = 2000, middle: float = 0.9, seed: int = 17
) -> DataFrame:
    """``key, rank_low, rank_high``: the ranks between which each key stays in the middle of all resamples.

    A resample draws rows with replacement and ranks the keys by their mean ``score``, the
    highest first; ties share a rank, and keys without a drawn row come last. How often a row is
    drawn follows a Poisson distribution with mean one, so rows with equal key and score are
    drawn together, from their count: the rows are read once, and the work after that
    depends on the keys and distinct scores only. ``score`` should be a number with few
    distinct values. Draws depend on the key and seed alone, so reruns agree.
    """
    counts = rows.where(F.col(score).isNotNull()).groupBy(key, F.col(score).cast("double").alias("score")).agg(F.count("*").alias("n"))
    scored = counts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("score", "n"))).alias("scores"))
    seeded = scored.select(F.col(key).alias("key"), F.xxhash64(key, F.lit(seed)).alias("seed"), "scores.score", "scores.n")

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, start, scores, n in frame.itertuples(index=False):
                random = np.random.default_rng(start % 2**64)
                drawn = random.poisson(n, (resamples, len(n)))
                times = drawn.sum(axis=1)
                mean = np.where(times > 0, drawn @ scores / np.maximum(times, 1), -np.inf)
                yield pd.DataFrame({"key": [name] * resamples, "resample": np.arange(resamples), "mean": mean})

    kind = rows.schema[key].dataType.simpleString()
    means = seeded.mapInPandas(draw, f"key {kind}, resample int, mean double")
    tail = (1 - middle) / 2
    # A resample holds one row per key, so ranking it in a window needs no second pass and no join.
    ranked = means.withColumn("rank", F.rank().over(Window.partitionBy("resample").orderBy(F.desc("mean"))))
    return ranked.groupBy(F.col("key").alias(key)).agg(
        F.expr(f"percentile_disc({tail:.6f}) WITHIN GROUP (ORDER BY rank)").cast("int").alias("rank_low"),
        F.expr(f"percentile_disc({tail:.6f}) WITHIN GROUP (ORDER BY rank DESC)").cast("int").alias("rank_high"),
    )
