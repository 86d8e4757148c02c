"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are sorted by the cells of a grid over their leading principal axes, with cells
as wide as the distance allowed. Intervals of that sequence are joined recursively, and
intervals whose boxes lie further apart than that distance are skipped unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from paddock.llm.components import connected_components, spanning_links
from paddock.llm.text import stored

FANOUT_BITS = 5
LEAF = 256
BLOCKS = 32
BLOCK_BYTES = 16 << 20
SLACK = 1e-9  # boxes are compared with room for rounding


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _component(vectors: DataFrame) -> type:
    """The narrowest type that holds the components as they are."""
    return np.float32 if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else np.float64


def _axes(vectors: DataFrame, n: int, sample: int) -> np.ndarray:
    """The leading principal axes of the unit vectors, from a random sample of bounded size."""
    rows = vectors.select("embedding").sample(min(1.0, sample / max(1, n)), seed=3).limit(2 * sample).collect()
    units = _unit(np.array([r[0] for r in rows] or [vectors.first()[0]]))
    _, axes = np.linalg.eigh(units.T @ units)
    return axes[:, ::-1][:, : min(8, axes.shape[1])]


def _sequence(vectors: DataFrame, axes: np.ndarray, width: float, block: int) -> DataFrame:
    """The vectors in grid order, packed in blocks of up to ``block`` with the box each block fills."""
    dims, kind = axes.shape[1], _component(vectors)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            cells = np.floor(_unit(flat.reshape(batch.num_rows, -1)) @ axes / width).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells))], [*batch.schema.names, "cell"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            while len(rest) >= block:
                yield boxed(rest[:block], number)
                rest, number = rest[block:], number + 1
        if rest is not None and len(rest):
            yield boxed(rest, number)

    def boxed(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        units = _unit(np.stack(rows["embedding"]))
        at = units @ axes
        box = {f"low_{d}": [at[:, d].min()] for d in range(dims)} | {f"high_{d}": [at[:, d].max()] for d in range(dims)}
        packed = np.stack(rows["embedding"]).astype(kind).tobytes()
        columns = {"ids": [rows["id"].to_numpy()], "copies": [rows["copies"].to_numpy()], "vectors": [packed]}
        return pd.DataFrame({"block": [number]} | box | columns)

    box = ", ".join(f"{side}_{d} double" for side in ("low", "high") for d in range(dims))
    schema = vectors.schema.simpleString()[len("struct<") : -1].replace(":", " ", 3)
    placed = vectors.mapInArrow(place, f"{schema}, cell array<int>")
    ordered = placed.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id").select("id", "copies", "embedding")
    packed = ordered.mapInPandas(pack, f"block bigint, {box}, ids array<bigint>, copies array<bigint>, vectors binary")
    return stored(packed, "grid-order")


def _near_blocks(blocks: DataFrame, dims: int, width: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks whose boxes come within ``width``, found from large intervals down to blocks."""
    names = [f"{side}_{d}" for side in ("low", "high") for d in range(dims)]
    # A block's place in the sequence: the blocks of earlier partitions plus its number in its own.
    part = F.shiftright("block", 32)
    sizes = blocks.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    place = F.col("before") + F.col("block") - F.shiftleft("part", 32)
    numbered = blocks.join(before, part == F.col("part")).select("block", *names, place.alias("at"))
    numbered = stored(numbered, "boxes")
    levels = 0
    while numbered.count() > 1 << (FANOUT_BITS * levels):
        levels += 1
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a bigint, b bigint")
    for level in range(levels - 1, -1, -1) if levels else [0]:
        node = F.shiftright("at", FANOUT_BITS * level).cast("bigint")
        boxes = numbered.groupBy(node.alias("node")).agg(
            F.min("block").alias("block"), *((F.min if n.startswith("low") else F.max)(n).alias(n) for n in names)
        )
        parent = F.shiftright("node", FANOUT_BITS)
        left = boxes.select(parent.alias("a"), F.struct("*").alias("x"))
        right = boxes.select(parent.alias("b"), F.struct("*").alias("y"))
        gaps = [
            F.greatest(F.col("x")[f"low_{d}"] - F.col("y")[f"high_{d}"], F.col("y")[f"low_{d}"] - F.col("x")[f"high_{d}"], F.lit(0.0))
            for d in range(dims)
        ]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= (width + SLACK) ** 2
        found = pairs.join(left, "a").join(right, "b").where((F.col("x.node") <= F.col("y.node")) & near)
        pairs = found.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), "x.block", F.col("y.block").alias("other"))
    return pairs.select("block", "other")


def _joined(left: np.ndarray, right: np.ndarray, axes: np.ndarray, width: float) -> Iterator[tuple[slice, slice]]:
    """Recursively halves two intervals of vectors; yields the small interval pairs that may hold links."""
    at, other = left @ axes, right @ axes

    def join(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        x, y = at[a], other[b]
        gap = np.maximum(np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)), 0)
        if gap @ gap > (width + SLACK) ** 2:
            return
        if len(x) <= LEAF and len(y) <= LEAF:
            yield a, b
        elif len(x) >= len(y):
            middle = (a.start + a.stop) // 2
            yield from join(slice(a.start, middle), b)
            yield from join(slice(middle, a.stop), b)
        else:
            middle = (b.start + b.stop) // 2
            yield from join(a, slice(b.start, middle))
            yield from join(a, slice(middle, b.stop))

    yield from join(slice(0, len(left)), slice(0, len(right)))


def _links(distinct: DataFrame, length: int, similarity: float, block: int, sample: int) -> DataFrame:
    """``id, links, near`` of distinct vectors of one length: how many vectors are near, and one that leads to their class.

    A block travels once per block near it, so blocks grow with the table instead of becoming more,
    up to what a task holds with ease. ``block`` is the least size.
    """
    n, kind = distinct.count(), _component(distinct)
    block = max(block, min(n // BLOCKS, BLOCK_BYTES // (np.dtype(kind).itemsize * max(1, length))))
    axes = _axes(distinct, n, sample)
    width = float(np.sqrt(2 - 2 * similarity))
    blocks = _sequence(distinct.select("id", "copies", "embedding"), axes, width, block)
    pairs = _near_blocks(blocks, axes.shape[1], width)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch[name][row] for name in batch.schema.names}
                ids, others = (value[k].values.to_numpy() for k in ("ids", "other_ids"))
                copies, other_copies = (value[k].values.to_numpy() for k in ("copies", "other_copies"))
                left, right = (_unit(np.frombuffer(value[k].as_buffer(), kind).reshape(-1, length)) for k in ("vectors", "other_vectors"))
                same = value["block"] == value["other"]
                links, back = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64)
                found = []
                for a, b in _joined(left, right, axes, width):
                    near = left[a] @ right[b].T >= similarity
                    if same:
                        near[np.arange(a.start, a.stop)[:, None] == np.arange(b.start, b.stop)] = True
                    links[a] += near @ other_copies[b]
                    back[b] += copies[a] @ near
                    i, j = np.nonzero(near)
                    i, j = spanning_links(i, j + near.shape[0], sum(near.shape))
                    own = np.concatenate([np.arange(a.start, a.stop), np.arange(b.start, b.stop) + len(ids)])
                    found.append(np.stack([own[i], own[j]]))
                both = np.concatenate([ids, others])
                i, j = spanning_links(*np.concatenate(found, axis=1), len(both)) if found else ([], [])
                label = both.copy()
                label[i] = both[j]
                counts = np.concatenate([links - 1, back * 0] if same else [links, back])
                told = (counts > 0) | (label != both)
                yield pa.record_batch({"id": pa.array(both[told]), "links": pa.array(counts[told]), "near": pa.array(label[told])})

    names = ["ids", "copies", "vectors"]
    first = blocks.select("block", *names)
    second = blocks.select(F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in names))
    found = pairs.join(first, "block").join(second, "other").mapInArrow(link, "id bigint, links bigint, near bigint")
    return stored(found, "vector-links")


def near_vectors(vectors: DataFrame, similarity: float = 0.9, block: int = 1024, sample: int = 10_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is at least ``similarity``
    (above 0). ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id reachable over links, and ``kept`` marks the row that carries it.

    Vectors that are null, zero, or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths with each other; each length is joined on its own. Equal
    vectors are compared once and counted as often as they occur, rows that repeat a vec_id
    included. ``sample`` bounds the vectors that the principal axes are taken from; the axes
    decide what can be skipped, not what is linked.
    """
    usable = vectors.select("vec_id", F.when(_usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    distinct = stored(
        usable.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    lengths = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    found = distinct.sparkSession.createDataFrame([], "id bigint, links bigint, near bigint")
    for length in sorted(lengths):
        found = found.unionByName(_links(distinct.where(F.size("embedding") == length), length, similarity, block, sample))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = connected_components(found.where("id <> near").select(F.col("id").alias("a"), F.col("near").alias("b")))
    known = distinct.select("embedding", "id").join(counts, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
    rows = usable.join(known, "embedding", "left")
    component = F.coalesce("component_id", "id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
