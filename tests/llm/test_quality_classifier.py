"""The classifiers' solver against its optimality conditions, and what the views learn from each other."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import quality_classifier


def test_the_solver_reaches_the_minimum():
    draw = np.random.default_rng(1)
    rows = [np.unique(draw.choice(40, size=draw.integers(1, 12))) for _ in range(400)]
    sizes, terms = np.array([len(r) for r in rows]), np.concatenate(rows)
    good = np.array([float(3 in r or draw.random() < 0.3) for r in rows])
    known, weights, intercept = quality_classifier.sparse_logistic(terms, sizes, good, 0.01)
    everything = np.zeros(40)
    everything[known] = weights
    error = 1 / (1 + np.exp(-np.array([everything[r].sum() for r in rows]) - intercept)) - good
    slope = np.array([error[[t in r for r in rows]].sum() for t in range(40)]) / len(rows)
    assert 3 in known and len(known) < 40
    assert abs(error.mean()) < 1e-3
    assert np.allclose(slope[known], -0.01 * np.sign(weights), atol=1e-3)
    assert (np.abs(slope) <= 0.011).all()


@pytest.fixture(scope="module")
def two_dialects(spark):
    """Good pages come from one source and bad ones from another; only pages in the first dialect have labels."""
    draw = np.random.default_rng(4)
    words = {(good, dialect): [f"{'ab'[good]}{'xy'[dialect]}{i}" for i in range(12)] for good in (0, 1) for dialect in (0, 1)}
    rows = []
    for i in range(1200):
        good, dialect = i % 2, i // 2 % 2
        text = " ".join([*draw.choice(words[good, dialect], 8), *draw.choice(["the", "of", "and"], 4)])
        rows.append((i, text, "en", f"site {good}", 100, good, dialect))
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, good INT, dialect INT")


@pytest.mark.parametrize(("rounds", "learnt"), [(0, False), (1, True)])
def test_the_text_view_learns_new_words_from_the_metadata_view(two_dialects, rounds, learnt):
    labels = two_dialects.where("dialect = 0").select("doc_id", F.col("good").cast("double").alias("good"))
    model = quality_classifier.train(two_dialects, labels, rounds=rounds, share=0.8)
    scores = quality_classifier.scored(two_dialects, model).join(two_dialects, "doc_id").where("dialect = 1")
    right = scores.agg(F.avg(((F.col("text_score") > 0.9) == (F.col("good") == 1)).cast("int")), F.stddev("text_score")).first()
    assert (right[0] > 0.95 and right[1] > 0.3) if learnt else right[1] < 0.1


def test_labels_of_one_class_and_odd_rows(spark, documents, odd_texts):
    rows = documents(odd_texts)
    for labels in ([], [(i, 1.0) for i in range(5)] + [(5, None)]):
        model = quality_classifier.train(rows, spark.createDataFrame(labels, "doc_id BIGINT, good DOUBLE"))
        assert len({r.score for r in quality_classifier.scored(rows, model).collect()}) == 1
    many = documents([*odd_texts, *(["good words here", "bad text there"] * 60)])
    labels = many.where("text LIKE '%words%' OR text LIKE '%text%'").select("doc_id", F.col("text").startswith("good").cast("double").alias("good"))
    assert quality_classifier.scored(many, quality_classifier.train(many, labels)).where("score IS NULL").count() == 0
    assert quality_classifier.scored(documents([]), quality_classifier.train(many, labels)).count() == 0
