"""Document quality by co-training: a text classifier and a metadata classifier teach each other.

Few documents have labels. Each classifier labels the unlabelled ones it is sure about
for the other, over some rounds; then both are calibrated and their votes are combined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import stored

SURE = 0.98
HELD_OUT = 0.3
CERTAIN = 1e-6
FEW_TERMS = 0.0003  # the penalty on weights: telling terms are rare
STEPS = 300
LESSONS_A_TASK = 10_000


def _text_terms() -> Column:
    """What the text view sees: its distinct words and symbol runs, and how repetitive and long it is."""
    terms = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+|[^\s\p{L}\p{N}]+"), F.lit(0))
    found = F.array_distinct(terms)
    size = F.floor(F.log2(F.size(terms) + F.lit(1.0)))
    variety = F.floor(10 * F.size(found) / F.greatest(F.size(terms), F.lit(1)))
    return F.concat(found, F.array(F.concat(F.lit("size "), size), F.concat(F.lit("variety "), size, F.lit(" "), variety)))


def _metadata_terms() -> Column:
    """What the metadata view sees: where the page is from, its language and its stated length."""
    length = F.floor(F.log2(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)) + F.lit(1.0)))
    return F.array(
        F.concat(F.lit("source "), F.coalesce("source", F.lit(""))),
        F.concat(F.lit("lang "), F.coalesce("lang", F.lit(""))),
        F.concat(F.lit("length "), length),
    )


VIEWS = {"text": (_text_terms, 1 << 16), "metadata": (_metadata_terms, 1 << 12)}


def _features(documents: DataFrame) -> DataFrame:
    """``doc_id`` and, per view, the numbers of its terms."""

    def numbered(terms: Column, size: int) -> Column:
        return F.transform(terms, lambda term: F.pmod(F.xxhash64(term), F.lit(size)).cast("int"))

    return documents.select("doc_id", *(numbered(terms(), size).alias(view) for view, (terms, size) in VIEWS.items()))


def _margins(weights: np.ndarray, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The summed weights of each row's terms; every row has some."""
    return np.add.reduceat(weights[terms], np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0)


def _probability_of(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def sparse_logistic(terms: np.ndarray, sizes: np.ndarray, good: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Terms with a weight, their weights and the intercept of a logistic regression with an L1 penalty.

    Accelerated gradient steps, each term with a step as long as its curvature allows.
    """
    n, row = len(good), np.repeat(np.arange(len(good)), sizes)
    known, terms, seen = np.unique(terms, return_inverse=True, return_counts=True)
    telling = seen > penalty * n  # no rarer term can outweigh its penalty
    terms, row = terms[telling[terms]], row[telling[terms]]
    terms = (np.cumsum(telling) - 1)[terms]
    known = known[telling]
    width = 1 + np.bincount(row, minlength=n)
    curve = np.bincount(terms, weights=width[row], minlength=len(known)) / (4 * n)
    weights, intercept = np.zeros(len(known)), 0.0
    ahead, ahead_intercept, pace = weights, intercept, 1.0
    for _ in range(STEPS):
        margin = np.bincount(row, weights=ahead[terms], minlength=n) + ahead_intercept
        error = (_probability_of(margin) - good) / n
        moved = ahead - np.bincount(terms, weights=error[row], minlength=len(known)) / curve
        new = np.sign(moved) * np.maximum(np.abs(moved) - penalty / curve, 0)
        new_intercept = ahead_intercept - error.sum() / (width.mean() / 4)
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        glide = (pace - 1) / next_pace
        ahead, ahead_intercept = new + glide * (new - weights), new_intercept + glide * (new_intercept - intercept)
        weights, intercept, pace = new, new_intercept, next_pace
    return known[weights != 0], weights[weights != 0], intercept


def calibration(margin: np.ndarray, good: np.ndarray, penalty: float = 0.001) -> tuple[float, float]:
    """Slope and shift of the line that turns margins into log odds."""
    rows = np.stack([margin / (np.abs(margin).max() or 1), np.ones(len(margin))], axis=1)
    line = np.zeros(2)
    for _ in range(25):
        chance = _probability_of(rows @ line)
        slopes = rows.T @ (chance - good) / len(good) + penalty * line * [1, 0]
        bends = (rows * (chance * (1 - chance))[:, None]).T @ rows / len(good) + np.diag([penalty, 1e-9])
        line = line - np.clip(np.linalg.solve(bends, slopes), -5, 5)
    return line[0] / (np.abs(margin).max() or 1), line[1]


def _learn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One task's weights for one view, calibrated on rows that no view learns from; term -1 is the intercept."""
    view, tasks = key[0], key[2]
    held_out = rows["held_out"].to_numpy()

    def columns(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.concatenate(part["terms"].to_list()), part["terms"].str.len().to_numpy(), part["good"].to_numpy()

    terms, weights, intercept = sparse_logistic(*columns(rows[~held_out]), FEW_TERMS)
    everything = np.zeros(VIEWS[view][1])
    everything[terms] = weights
    held_terms, sizes, good = columns(rows[held_out])
    slope, shift = calibration(_margins(everything, held_terms, sizes) + intercept, good)
    log_odds = np.append(slope * weights, slope * intercept + shift) / tasks
    return pd.DataFrame({"view": view, "term": np.append(terms, -1), "weight": log_odds})


class QualityModel(NamedTuple):
    """Per view, the log odds that each term adds (the last entry is the start), and the log odds of a good
    document before seeing either; no views: nothing was learnt."""

    views: dict[str, np.ndarray]
    prior: float

    def log_odds(self, features: DataFrame) -> DataFrame:
        """``features`` with a column ``<view>_odds`` per view."""
        names = [f"{view}_odds" for view in self.views]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                odds = []
                for view, weights in self.views.items():
                    sizes = np.diff(batch[view].offsets.to_numpy())
                    odds.append(pa.array(_margins(weights, batch[view].flatten().to_numpy(), sizes) + weights[-1]))
                yield pa.RecordBatch.from_arrays([*batch.columns, *odds], [*batch.schema.names, *names])

        kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in features.schema.fields)
        return features.mapInArrow(add, ", ".join([kept, *(f"{name} double" for name in names)]))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _taught(labelled: DataFrame, lessons: dict[str, DataFrame], tasks: int) -> dict[str, np.ndarray]:
    """Both views, each trained on the labelled rows and its lessons.

    Lessons are dealt out to ``tasks``, the labelled rows go to each, and the weights are averaged.
    """
    rows = []
    for view, (_, size) in VIEWS.items():
        columns = F.lit(view).alias("view"), F.col(view).alias("terms"), "good", "held_out"
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task")
        rows.append(labelled.select(*columns, everywhere))
        if view in lessons:
            dealt = F.pmod(F.xxhash64("doc_id"), F.lit(tasks)).cast("int").alias("task")
            rows.append(lessons[view].withColumn("held_out", F.lit(False)).select(*columns, dealt))
    together = rows[0]
    for more in rows[1:]:
        together = together.unionByName(more)
    learnt = together.groupBy("view", "task", F.lit(tasks).alias("tasks")).applyInPandas(_learn, "view string, term int, weight double")
    views = {view: np.zeros(size + 1) for view, (_, size) in VIEWS.items()}
    for row in learnt.groupBy("view", "term").agg(F.sum("weight").alias("weight")).collect():
        views[row.view][row.term] = row.weight
    return views


def train(documents: DataFrame, labels: DataFrame, rounds: int = 2, most_labelled: int = 8000, share: float = 0.1) -> QualityModel:
    """Co-train on a random sample of the labelled documents and, each round, on a new share of the unlabelled ones.

    ``labels(doc_id, good)`` states 1.0 for good and 0.0 for bad documents; rows without a
    label are ignored. ``most_labelled`` bounds the labelled sample, to within chance; the
    ``share`` grows with the corpus. With labels of one class only, the model gives every
    document that class's share. At most one weight per term number reaches the driver.
    """
    labels = labels.where("good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))
    labels = stored(labels, "quality-labels")
    chosen = stored(labels.sample(min(1.0, most_labelled / max(1, labels.count())), seed=2), "chosen-labels")
    own = documents.select("doc_id", "text", "source", "lang", "n_chars")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(100)) < 100 * HELD_OUT
    labelled = stored(_features(own.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id").withColumn("held_out", held_out), "labelled")
    classes = labelled.groupBy("held_out", "good").count().collect()
    size = sum(r["count"] for r in classes)
    good = sum(r["count"] * r.good for r in classes) / size if size else 0.5
    good = min(max(good, CERTAIN), 1 - CERTAIN)
    prior = math.log(good / (1 - good))
    if len(classes) < 4:
        return QualityModel({}, prior)
    model = QualityModel(_taught(labelled, {}, 1), prior)
    for number in range(rounds):
        pool = own.sample(share, seed=4 + number).join(labels, "doc_id", "left_anti")
        pool = stored(model.log_odds(_features(pool)), "unlabelled")
        lessons = {}
        for view, other in zip(VIEWS, reversed(VIEWS), strict=True):
            sure = pool.withColumn("good", _probability(F.col(f"{view}_odds")))
            lessons[other] = sure.where((F.col("good") >= SURE) | (F.col("good") <= 1 - SURE)).withColumn("good", F.round("good"))
        model = QualityModel(_taught(labelled, lessons, 1 + pool.count() // LESSONS_A_TASK), prior)
    return model


def scored(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``doc_id, text_score, metadata_score, score, kept`` for every row of ``documents``.

    The scores are probabilities of a good document, by each view and by both. The views
    are taken as independent evidence: their log odds are added and the prior, which
    both contain, is subtracted once. ``kept`` marks scores of at least ``least``.
    Nulls in text or metadata count as empty; repeated rows score alike.
    """
    rows = model.log_odds(_features(documents)) if model.views else documents
    prior = F.lit(model.prior)
    odds = {view: F.col(f"{view}_odds") for view in model.views}
    both = sum(odds.values(), prior * (1 - len(odds)))
    return rows.select(
        "doc_id",
        *(_probability(odds.get(view, prior)).alias(f"{view}_score") for view in VIEWS),
        _probability(both).alias("score"),
        (_probability(both) >= least).alias("kept"),
    )
