"""Hard negatives against scoring all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paddock.llm.hard_negatives import _highest, hard_negatives, scan

ROWS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, rank INT, score STRING"


def plain_negatives(rows, positives, negatives):
    whole = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label in rows}
    found = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, vector = whole[anchor]
        scores = {i: int(vector @ v) for i, (_, v) in whole.items() if i != anchor and len(v) == len(vector)}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if whole[i][0] == label][:positives]:
            hard = [i for i in order if whole[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(found)


def test_negatives_equal_scoring_all_pairs(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 24))
    rows = [(i, (centres[i % 4] + draw.normal(scale=0.8, size=24)).tolist(), int(draw.integers(3))) for i in range(500)]
    rows += [(1000 + i, rows[20][1], i % 3) for i in range(40)]  # ties
    rows += [(2000 + i, draw.normal(size=5).tolist(), i % 2) for i in range(30)]  # another length
    rows += [(3000, [0.0] * 24, 1)]
    unusable = [(11110, None, 1), (11120, [None] * 24, 1), (11130, [float("nan")] * 24, 1), (11140, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in [*rows, *rows[:25], *unusable]], ROWS)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, block=64)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain_negatives(rows, 3, 4)
    assert len(want) > 300
    assert sorted(tuple(r) for r in got.collect()) == want


def test_anchors_dealt_to_all_blocks_are_never_broadcast(spark, capsys):
    rows = [(i, [float(i % 7), 1.0], i % 3, 1, "x") for i in range(60)]
    capsys.readouterr()
    hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).explain()
    assert "SortMergeJoin [length" in capsys.readouterr().out


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


def test_a_scan_drops_candidates_before_their_scores_are_complete():
    draw = np.random.default_rng(2)
    columns = draw.normal(scale=0.05, size=(64, 1000))
    anchor = draw.normal(scale=0.05, size=64)
    anchor[:4], columns[:4, :20] = 3.0, 1.0
    widths = []

    def kept(least, most):
        widths.append(len(least))
        return _highest(5)(least, most)

    rows, score = scan(columns, columns.min(axis=1), columns.max(axis=1), anchor, np.arange(1000), kept)
    assert widths[0] == 1000 and widths[1] <= 20
    assert set(np.argsort(-(anchor @ columns))[:5]) <= set(rows)
    assert np.allclose(score, anchor @ columns[:, rows])
