"""Repeated passages: words in a window of words that also starts earlier in the corpus are removed.

A count-min sketch of the whole corpus tells which windows may repeat. It overestimates
counts and never underestimates them, so the exact grouping that follows sees every
repeated window and few others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Odd 64-bit multipliers: two to combine the words of a window, the rest to spread keys over a row of the sketch.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ROWS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
BLOCK = 1 << 14
PORTION = 1 << 21


def rolled(values: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values."""
    if size == 1:
        return values
    half = size // 2
    part = rolled(values, half, base)
    n = max(0, len(values) - 2 * half + 1)
    whole = part[:n] * np.uint64(pow(base, half, 1 << 64)) + part[half : half + n]
    return whole if size % 2 == 0 else whole[: n - 1] * np.uint64(base) + values[size - 1 :]


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value in every run of ``width`` values, the leftmost of equal ones."""
    least, at, covered = values, np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        covered += step
    return at


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with a few megabytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // PORTION
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


class Windows:
    """All windows of words of some documents."""

    def __init__(self, texts: Iterable[bytes | None], window: int):
        self.texts = [(text or b"").split() for text in texts]
        self.sizes = np.array([len(words) for words in self.texts], np.int64)
        self.words = np.frombuffer(b"".join(map(xxhash.xxh64_digest, chain.from_iterable(self.texts))), np.uint64)
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.window = window
        n = max(0, len(self.words) - window + 1)
        self.starts = np.flatnonzero(self.rows[:n] == self.rows[window - 1 :][:n])
        if n:
            self.parts = rolled(self.words, window // 2, BASES[0]) * np.uint64(BASES[1])
            self.chosen = leftmost_least(self.parts, window - window // 2 + 1)[self.starts]
        else:
            self.parts, self.chosen = np.empty(0, np.uint64), np.empty(0, np.int64)

    def keys(self) -> np.ndarray:
        """What the sketch counts: of each window the half-length part with the smallest hash.

        Equal windows choose equal parts at different places, so a part is counted at least
        as often as each of its windows occurs; neighbouring windows mostly share theirs.
        """
        return self.parts[np.unique(self.chosen)]

    def repeated(self, sketch: np.ndarray) -> np.ndarray:
        """Starts of the windows that the sketch estimates to occur twice or more."""
        places = np.unique(self.chosen)
        again = np.ones(len(places), bool)
        for row, cells in enumerate(_cells(self.parts[places], sketch.shape[1] * 8)):
            again &= (sketch[row, cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        found = np.zeros(len(self.parts), bool)
        found[places[again]] = True
        return self.starts[found[self.chosen]]

    def fingerprints(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96 bits that identify each window's word sequence, as a 64-bit and a 32-bit integer."""
        first, second = (rolled(self.words, self.window, base)[starts] for base in BASES)
        return first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


    def kept(self, starts: np.ndarray, first_here: pa.ListArray) -> np.ndarray:
        """Which words stay, given the windows that may repeat and, per document, those that occur in it first.

        Of the latter a document keeps its earliest; all other windows in ``starts`` go.
        """
        keys, _ = self.fingerprints(starts)
        cuts = np.searchsorted(self.rows[starts], np.arange(len(self.texts) + 1))
        goes = np.ones(len(starts), bool)
        for row in np.flatnonzero(np.diff(cuts)):
            here = first_here[row].values
            if here is not None:
                own, at = np.unique(keys[cuts[row] : cuts[row + 1]], return_index=True)
                goes[cuts[row] + at[np.isin(own, here.to_numpy(zero_copy_only=False))]] = False
        change = np.zeros(len(self.words) + 1, np.int64)
        change[starts[goes]] += 1
        change[starts[goes] + self.window] -= 1
        return np.cumsum(change[:-1]) == 0


def _cells(keys: np.ndarray, cells: int) -> list[np.ndarray]:
    shift = np.uint64(64 - (cells.bit_length() - 1))
    return [((keys * np.uint64(row)) >> shift).astype(np.int64) for row in ROWS]


def _count(seen: np.ndarray, again: np.ndarray, cells: np.ndarray) -> None:
    """Mark cells as seen, and those that were seen before or occur twice here as seen again."""
    if len(cells) == 0:
        return
    cell, times = np.unique(cells, return_counts=True)
    byte, first = np.unique(cell >> 3, return_index=True)
    bits = (128 >> (cell & 7)).astype(np.uint8)
    once = np.bitwise_or.reduceat(bits, first)
    twice = np.bitwise_or.reduceat(np.where(times > 1, bits, 0).astype(np.uint8), first)
    again[byte] |= twice | (seen[byte] & once)
    seen[byte] |= once


def repeat_sketch(documents: DataFrame, window: int, cells: int) -> np.ndarray:
    """The merged sketch, reduced to one bit per cell: whether its count is two or more.

    Counts stop at two, so each task keeps two bits per cell for its own documents; the
    sketches are added block by block. ``cells`` is a power of two, so the result has a
    fixed size (a quarter of ``cells`` in bytes).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros((2, len(ROWS), cells // 8), np.uint8)
        for batch in batches:
            for part in _portions(batch):
                keys = Windows(part["text"].to_pylist(), window).keys()
                for row, found in enumerate(_cells(keys, cells)):
                    _count(seen[row], again[row], found)
        for block, (one, two) in enumerate(zip(seen.reshape(-1, BLOCK), again.reshape(-1, BLOCK), strict=True)):
            if one.any():
                parts = {"seen": pa.array([one.tobytes()], pa.binary()), "again": pa.array([two.tobytes()], pa.binary())}
                yield pa.record_batch({"block": pa.array([block], pa.int32())} | parts)

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        seen, again = np.zeros((2, BLOCK), np.uint8)
        for one, two in zip(parts["seen"], parts["again"], strict=True):
            one = np.frombuffer(one, np.uint8)
            again |= np.frombuffer(two, np.uint8) | (seen & one)
            seen |= one
        return pd.DataFrame({"block": [key[0]], "again": [again.tobytes()]})

    tasks = documents.sparkSession.sparkContext.defaultParallelism
    counted = documents.select(F.col("text").cast("binary")).coalesce(tasks)
    merged = counted.mapInArrow(count, "block int, seen binary, again binary").groupBy("block")
    sketch = np.zeros((len(ROWS) * cells // 8 // BLOCK, BLOCK), np.uint8)
    for block, again in merged.applyInPandas(add, "block int, again binary").toLocalIterator():
        sketch[block] = np.frombuffer(again, np.uint8)
    return sketch.reshape(len(ROWS), -1)


def without_repeated_passages(documents: DataFrame, window: int = 20, cells: int = 1 << 26) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``documents(doc_id, text)``.

    A word goes if it lies in a window of ``window`` words whose sequence also starts
    earlier: in a document with a smaller doc_id, or further up in the same one. What is
    left is joined by single spaces. Windows are judged on the input, so the first copy
    of a passage always stays whole.

    Null and empty texts, and texts shorter than a window, lose nothing. Rows that repeat a
    doc_id aren't compared with each other, only with other documents; rows without a
    doc_id come after all others. Further columns are ignored.

    ``cells`` sizes the sketch (a power of two, at least 131,072). It should exceed the
    number of words divided by ten; a smaller one sends more windows to the exact
    grouping and changes nothing else.
    """
    sketch = documents.sparkSession.sparkContext.broadcast(repeat_sketch(documents, window, cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                windows = Windows(part["text"].to_pylist(), window)
                starts = windows.repeated(sketch.value)
                first, second = windows.fingerprints(starts)
                ids = part["doc_id"].take(pa.array(windows.rows[starts]))
                yield pa.record_batch({"a": pa.array(first), "b": pa.array(second), "doc_id": ids})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                windows = Windows(part["text"].to_pylist(), window)
                stays = windows.kept(windows.repeated(sketch.value), part["first_here"])
                flags = np.split(stays, np.cumsum(windows.sizes)[:-1])
                kept = [b" ".join(compress(words, flag)) for words, flag in zip(windows.texts, flags, strict=True)]
                n_kept = np.bincount(windows.rows[stays], minlength=part.num_rows)
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "text": pa.array(kept, pa.binary()).cast(pa.string()),
                        "n_words": pa.array(windows.sizes),
                        "n_removed": pa.array(windows.sizes - n_kept),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    found = texts.mapInArrow(candidates, "a bigint, b int, doc_id bigint")
    first = found.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"))
    lists = first.groupBy("first_id").agg(F.collect_list("a").alias("first_here"))
    joined = texts.join(lists, texts.doc_id.eqNullSafe(lists.first_id), "left").select("doc_id", "text", "first_here")
    return joined.mapInArrow(remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")
