"""Mixing sources to target weights by Pareto order sampling of documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.text import stored, words

WEIGHTS = (5.0, 2.0, 1.0)
BINS = 4096
RANDOM_STEPS = 1 << 52


def whole_pages_first(text: str = "text", fragment: int = 50) -> Column:
    """A preference that takes texts of fewer than ``fragment`` words half as often as longer ones."""
    return F.when(F.size(words(F.col(text))) < fragment, 0.5).otherwise(1.0)


def shares(total: float, weights: np.ndarray, most: np.ndarray) -> np.ndarray:
    """``total`` divided by weight, no share above its ``most``; what is cut off is divided again."""
    share = np.zeros(len(weights))
    open_ = (weights > 0) & (most > 0)
    while open_.any() and total > 0:
        fair = total * weights / weights[open_].sum()
        full = open_ & (fair >= most)
        if not full.any():
            share[open_] = fair[open_]
            break
        share[full] = most[full]
        total -= most[full].sum()
        open_ &= ~full
    return share


def _rates(totals: list, weights: Sequence[float], most_copies: float) -> list[tuple]:
    """Per source and preference: the source's size and target, and the copies to take of each document."""
    rows: dict[str | None, list] = {}
    for r in totals:
        rows.setdefault(r["source"], []).append(r)
    sources = sorted(rows, key=lambda s: (s is None, s or ""))
    size = np.array([sum(r["size"] for r in rows[s]) for s in sources], float)
    weight = np.array([weights[i % len(weights)] for i in range(len(sources))], float)
    target = shares(size.sum(), weight, most_copies * size)
    found = []
    for s, of_source, aim in zip(sources, size, target, strict=True):
        own = rows[s]
        sizes = np.array([r["size"] for r in own], float)
        taken = shares(aim, sizes * [r["preference"] for r in own], most_copies * sizes)
        copies = taken / np.maximum(sizes, 1)
        found += [(s, r["preference"], int(of_source), float(aim), float(c)) for r, c in zip(own, copies, strict=True)]
    return found


def mixture(
    documents: DataFrame,
    preference: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    most_copies: float = 3,
    seed: int = 11,
) -> DataFrame:
    """How many copies of each document a mixture takes, so that sources share its words by weight.

    The mixture has as many words as ``documents(doc_id, text, source)``. Sources in code
    point order, null last, take the ``weights`` in turn; no source is taken more than
    ``most_copies`` times over. ``preference``, an expression with few distinct positive
    values, favours some documents of a source over others (all are equal without it).

    A document due 1.3 copies is taken once for certain, and a second time with odds of
    0.3: the open copies of a source are ranked by random odds over inclusion odds and
    taken in that order until the source's words are reached, to within one document.
    Documents due a whole number of copies add nothing to that ranking and are spread over it.

    Returns ``doc_id, size, source_size, target, copies`` for every row. Null and empty
    texts have size 0 and are never copied. The same ids give the same sample on every
    run; rows that repeat a doc_id draw the same random number. One row per source and
    preference reaches the driver.
    """
    preference = F.lit(1.0) if preference is None else preference.cast("double")
    sized = stored(
        documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), preference.alias("preference")),
        "sizes",
    )
    totals = sized.groupBy("source", "preference").agg(F.sum("size").alias("size")).collect()
    rates = documents.sparkSession.createDataFrame(
        _rates(totals, weights, most_copies),
        "of_source string, of_preference double, source_size bigint, target double, due double",
    )
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("preference") == F.col("of_preference"))
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(RANDOM_STEPS)) + 0.5) / RANDOM_STEPS
    chance = F.col("due") - F.floor("due")
    odds = (F.col("random") / (1 - F.col("random"))) / (F.col("chance") / (1 - F.col("chance")))
    ranked = (
        sized.join(rates, same)
        .withColumns({"random": random, "chance": chance, "whole": F.floor("due")})
        .withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(F.col("random")))
        .withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)))
        .withColumn("open_size", F.when(F.col("chance") > 0, F.col("size")).otherwise(0))
    )
    bins = ranked.groupBy("source", "bin").agg(
        F.sum("open_size").alias("words"), F.sum(F.col("whole") * F.col("size")).alias("certain")
    )
    source = Window.partitionBy("source")
    before = bins.select(
        F.col("source").alias("in_source"),
        F.col("bin").alias("in_bin"),
        (F.sum("words").over(source.orderBy("bin")) - F.col("words")).alias("before"),
        F.sum("certain").over(source).alias("certain"),
    )
    running = Window.partitionBy("source", "bin").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranked.withColumn("running", F.sum("open_size").over(running)).join(
        before, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bin") == F.col("in_bin"))
    )
    reached = F.col("before") + F.col("running") - F.col("size") / 2 <= F.col("target") - F.col("certain")
    once_more = F.when((F.col("chance") > 0) & (F.col("size") > 0) & reached, 1).otherwise(0)
    return placed.select("doc_id", "size", "source_size", "target", (F.col("whole") + once_more).alias("copies"))


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document's row as often as :func:`mixture` takes it, columns unchanged.

    Rows without a doc_id are drawn by their text.
    """
    by_text = F.xxhash64("text").cast(documents.schema["doc_id"].dataType)
    named = documents.withColumn("_id", F.coalesce("doc_id", by_text))
    copies = mixture(named.withColumn("doc_id", F.col("_id")), **options).where("copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    repeated = named.join(copies, "_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*documents.columns)
