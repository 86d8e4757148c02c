"""Packing documents into training sequences of one length with a bounded number of open sequences.

Each task keeps a fixed number of sequences open and puts a document where it fits best. If
it fits nowhere, the fullest sequence goes out. What is still open when the tasks end is
merged in a second, much smaller step.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.bpe import _byte_characters
from paddock.llm.text import stored

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_BYTES = 16 << 20
SCHEMA = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, task bigint"
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]


@lru_cache(maxsize=1)
def byte_encoder(tokenizer: str) -> tiktoken.Encoding:
    """The encoder that the content of a byte-level tokenizer file describes."""
    spec = json.loads(tokenizer)
    vocabulary = spec["model"]["vocab"]
    pairs = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
    made = [vocabulary[pair.replace(" ", "")] for pair in pairs]
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"] or made != sorted(made):
        raise ValueError("only byte-level tokenizers with ids in the order of their merges can be used")
    byte = {character: b for b, character in _byte_characters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding("given", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class OpenSequences:
    """At most ``most`` sequences with room left; pieces go where they fit best."""

    def __init__(self, window: int, most: int, least_piece: int):
        self.window, self.most, self.least_piece = window, most, least_piece
        self.rooms: list[tuple[int, int]] = []  # (room left, number), the fullest first
        self.pieces: dict[int, list[tuple]] = {}
        self.count = 0

    def open(self) -> tuple[int, int]:
        """Room and number of a new sequence."""
        self.count += 1
        self.pieces[self.count] = []
        return self.window, self.count

    def put(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> Iterator[int]:
        """Places up to ``window`` ids of a document; yields the numbers of finished sequences.

        If fewer ids than that fit nowhere, the fullest sequence is finished. It takes their beginning
        along, unless its room is smaller than ``least_piece``.
        """
        at = bisect_left(self.rooms, (len(ids), 0))
        if at == len(self.rooms) == self.most and len(ids) < self.window:
            room, fullest = self.rooms.pop(0)
            if room >= self.least_piece:
                self.pieces[fullest].append((doc_id, start, ids[:room].tobytes(), doc_tokens, self.window - room))
                start, ids = start + room, ids[room:]
            yield fullest
            at = bisect_left(self.rooms, (len(ids), 0))
        room, number = self.rooms.pop(at) if at < len(self.rooms) else self.open()
        self.pieces[number].append((doc_id, start, ids.tobytes(), doc_tokens, self.window - room))
        if room == len(ids):
            yield number
        else:
            insort(self.rooms, (room - len(ids), number))


def _poured(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Open sequences poured one after the other into full ones, the rest into lengths that are powers of two."""
    rows = rows.sort_values(["task", "sequence_id", "offset"])
    total = sum(map(len, rows["ids"])) // 4
    sizes = [window] * (total // window) + [1 << b for b in reversed(range(window.bit_length())) if total % window >> b & 1]
    found, number, offset = [], 0, 0
    for row in rows.itertuples():
        at, ids = 0, row.ids
        while at < len(ids):
            taken = ids[at : at + 4 * (sizes[number] - offset)]
            found.append((row.doc_id, row.start + at // 4, taken, row.doc_tokens, number, offset))
            at, offset = at + len(taken), offset + len(taken) // 4
            if offset == sizes[number]:
                number, offset = number + 1, 0
    return pd.DataFrame(found, columns=COLUMNS[:-1])


def packed(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end: int = 1,
    open_sequences: int = 128,
    least_piece: int = 32,
    merged_tasks: int = 16,
) -> DataFrame:
    """``doc_id, start, ids, doc_tokens, sequence_id, offset``: every document's token ids, dealt out to sequences.

    A document of ``documents(doc_id, text)`` is the ids of its text and the id ``end``; null
    and empty texts are that one id. ``ids`` holds a piece as little-endian unsigned 32-bit
    integers, ``start`` counts the document's ids before it, and ``offset`` is its place in
    the sequence. Documents longer than ``window`` give full sequences and a rest; shorter
    ones and rests stay whole unless their beginning tops up a sequence that goes out, by
    ``least_piece`` ids or more, or they are merged at the end. No sequence is longer than
    ``window``; shorter ones need padding, or are as long as a power of two.

    Rows with equal or missing ids are packed like any other, and further columns are ignored.
    A task holds ``open_sequences`` sequences, and the merge those of ``merged_tasks`` tasks at a
    time. The tokenizer file (default: ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``)
    is read where the job starts and sent along, a few megabytes whatever the corpus.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer.value)
        task = TaskContext.get().partitionId()
        sequences = OpenSequences(window, open_sequences, least_piece)
        rows: list[tuple] = []

        def finish(number: int, left_over: int | None = None) -> None:
            pieces = sequences.pieces.pop(number)
            rows.extend((*piece[:4], task << 32 | number, piece[4], left_over) for piece in pieces)

        def table() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            return pa.record_batch([pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)], schema=schema)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end).astype("<u4")
                for start in range(0, len(ids), window):
                    for number in sequences.put(doc_id, start, ids[start : start + window], len(ids)):
                        finish(number)
                held += ids.nbytes
                if held > BATCH_BYTES:
                    yield table()
                    rows.clear()
                    held = 0
        for number in list(sequences.pieces):
            finish(number, task)
        yield table()

    schema = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in COLUMNS])
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    dealt = stored(texts.mapInArrow(pack, SCHEMA), "packed")

    def pour(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _poured(rows, window).assign(sequence_id=lambda found: ~(key[0] << 32 | found["sequence_id"]))

    group = F.floor(F.col("task") / merged_tasks).alias("group")
    merged = dealt.where("task IS NOT NULL").groupBy(group).applyInPandas(pour, SCHEMA.removesuffix(", task bigint"))
    return dealt.where("task IS NULL").drop("task").unionByName(merged)
