"""Hard negatives for contrastive training, found by scanning vectors dimension by dimension.

Vectors lie in blocks of columns, one per dimension. An anchor reads the columns in the
descending order of its own components. What the unread ones can still add or take bounds every
score, so candidates that can't matter any more drop out long before their scores are complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.text import stored

FIRST_DIMENSIONS = 8
ANCHORS_A_GROUP = 1024
VECTOR = "vec_id bigint, label bigint, embedding array<double>"
BLOCK = "length int, ids binary, labels binary, columns binary"
Kept = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _comparable(vectors: DataFrame, steps: int) -> DataFrame:
    """The vectors that take part, their components as whole numbers of 1/``steps``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    row = F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("embedding"))
    return rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of one length, ``size`` at a time, as columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["embedding"].offsets.to_numpy())
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                for part in (rows.slice(at, size) for at in range(0, rows.num_rows, size)):
                    columns = part["embedding"].flatten().to_numpy().reshape(part.num_rows, -1).T
                    values = [part["vec_id"].to_numpy(), part["label"].to_numpy(), columns]
                    packed = [pa.array([np.ascontiguousarray(v).tobytes()], pa.binary()) for v in values]
                    yield pa.record_batch([pa.array([length], pa.int32()), *packed], ["length", "ids", "labels", "columns"])

    return vectors.mapInArrow(pack, BLOCK)


def scan(columns: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, rows: np.ndarray, kept: Kept):
    """The candidates among ``rows`` that stay to the end, with their scores.

    ``low`` and ``high`` are the extremes of each column. ``kept`` tells which candidates are still
    needed, given the least and the highest score that each can reach.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * low, anchor * high
    least, most = (np.append(np.cumsum(side[order][::-1])[::-1], 0.0) for side in (np.minimum(*ends), np.maximum(*ends)))
    score = np.zeros(len(rows))
    at, to = 0, FIRST_DIMENSIONS
    while at < len(order) and len(rows):
        read = order[at:to]
        part = columns[read] if len(rows) == columns.shape[1] else columns[np.ix_(read, rows)]
        score += anchor[read] @ part
        at, to = min(to, len(order)), 2 * to
        stays = kept(score + least[at], score + most[at])
        rows, score = rows[stays], score[stays]
    return rows, score


def _highest(count: int) -> Kept:
    """Keeps what can be among the ``count`` highest scores."""

    def kept(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= count:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -count)[-count]

    return kept


def _highest_within(windows: np.ndarray, count: int) -> Kept:
    """Keeps what can be among the ``count`` highest scores of any window (from, to)."""

    def kept(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        needed = np.zeros(len(least), bool)
        for start, end in windows:
            possible = (most >= start) & (least <= end)
            certain = least[(least >= start) & (most <= end)]
            if len(certain) > count:
                possible &= most >= np.partition(certain, -count)[-count]
            needed |= possible
        return needed

    return kept


def _first(ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores are, ties by smaller id."""
    return np.lexsort((ids, -score))[:count]


Find = Callable[[dict, np.ndarray, np.ndarray, Callable], Iterator[tuple]]


def _scanned(blocks: DataFrame, tiles: int, anchors: DataFrame, groups: int, find: Find, schema: str) -> DataFrame:
    """What ``find`` yields for every anchor in every block; anchors travel to the blocks in ``groups``."""
    fields = F.collect_list(F.struct(*anchors.columns)).alias("anchors")
    dealt = anchors.groupBy(F.size("embedding").alias("length"), (F.xxhash64("vec_id") % F.lit(groups)).alias("group")).agg(fields)
    everywhere = dealt.select("length", "anchors", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"))
    types = {"bigint": pa.int64(), "int": pa.int32()}
    names, kinds = zip(*map(str.split, schema.split(", ")), strict=True)

    def scan_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                length = batch["length"][row].as_py()
                ids, labels = (np.frombuffer(batch[name][row].as_buffer(), np.int64) for name in ("ids", "labels"))
                columns = np.frombuffer(batch["columns"][row].as_buffer()).reshape(length, len(ids))
                low, high = columns.min(axis=1), columns.max(axis=1)
                found = []
                for anchor in batch["anchors"][row].as_py():
                    vector = np.array(anchor["embedding"])
                    found += find(anchor, ids, labels, lambda rows, kept, v=vector: scan(columns, low, high, v, rows, kept))
                values = zip(*found, strict=True) if found else [()] * len(names)
                yield pa.record_batch([pa.array(v, types[k]) for v, k in zip(values, kinds, strict=True)], names)

    # Every anchor stands here once per block, which is too much to broadcast from a table of any size.
    return blocks.join(everywhere.hint("merge"), ["length", "tile"]).drop("tile").mapInArrow(scan_pairs, schema)


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, ties by smaller vec_id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    steps: int = 256,
    block: int = 8192,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For every anchor of ``vectors(vec_id, embedding, label)`` and each of its ``positives`` nearest
    rows of the same label: the ``negatives`` nearest rows of other labels whose score lies between
    the two percentages of the positive's. A score is the inner product of the vectors in whole
    steps of 1/``steps``, so it is exact (up to 2^53) and the same on every run; ties go to the smaller vec_id.
    ``is_anchor`` is a condition on ``vec_id`` and ``label``.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Vectors are
    compared with those of their own length. Of rows that repeat a vec_id, the one with the smallest label,
    then vector, counts. Further columns are ignored. Anchors with no positive, and positives
    with no such negative, have no rows.
    """
    usable = stored(_comparable(vectors, steps), "comparable-vectors")
    blocks = stored(_blocks(usable, block), "vector-blocks")
    tiles = max(1, blocks.count())
    blocks = blocks.withColumn("tile", F.pmod(F.xxhash64("ids"), F.lit(tiles)).cast("int"))
    anchors = usable.where(is_anchor)
    groups = 1 + anchors.count() // ANCHORS_A_GROUP

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: Callable) -> Iterator[tuple]:
        rows, score = scores(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), _highest(positives))
        for i in _first(ids[rows], score, positives):
            yield anchor["vec_id"], int(ids[rows[i]]), int(score[i])

    near = _scanned(blocks, tiles, anchors, groups, same_label, "anchor_id bigint, vec_id bigint, score bigint")
    near = _ranked(near, ["anchor_id"], positives)
    wanted = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    seeking = stored(anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")

    def other_labels(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: Callable) -> Iterator[tuple]:
        scored = [p["score"] for p in anchor["positives"]]
        windows = np.array([(-(-least_percent * s // 100), most_percent * s // 100) for s in scored])
        rows, score = scores(np.flatnonzero(labels != anchor["label"]), _highest_within(windows, negatives))
        for positive, (start, end) in zip(anchor["positives"], windows, strict=True):
            inside = np.flatnonzero((score >= start) & (score <= end))
            for i in inside[_first(ids[rows[inside]], score[inside], negatives)]:
                yield anchor["vec_id"], positive["vec_id"], positive["score"], int(ids[rows[i]]), int(score[i])

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
    found = _ranked(_scanned(blocks, tiles, seeking, groups, other_labels, schema), ["anchor_id", "positive_id"], negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
