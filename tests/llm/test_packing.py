"""Packed sequences against the tokenizers library: every id in exactly one place, and little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from paddock.llm import packing


def checked(spark_rows, texts, window):
    """Asserts that the pieces hold exactly the documents' ids without gaps; returns the sequences' lengths."""
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for doc_id, text in texts.items():
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(documents.pop(doc_id))
        assert [i for _, ids, _ in pieces for i in ids] == want
        assert {total for *_, total in pieces} == {len(want)}
        assert [start for start, *_ in pieces] == np.cumsum([0, *(len(ids) for _, ids, _ in pieces)])[:-1].tolist()
    assert not documents
    lengths = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window
        lengths.append(end)
    return lengths


def padding(lengths, window):
    return sum(window - n for n in lengths if n & (n - 1)) / sum(lengths)


def test_every_token_has_one_place(documents, odd_texts):
    draw = random.Random(5)
    texts = [*odd_texts, "end <|endoftext|> here", *("word " * draw.randint(0, 90) for _ in range(900))]
    rows = packing.packed(documents(texts).repartition(3), window=64, open_sequences=8, least_piece=4, merged_tasks=2).collect()
    lengths = checked(rows, dict(enumerate(texts)), 64)
    assert padding(lengths, 64) < 0.03


def test_short_documents_stay_whole(documents):
    texts = ["a b c", "d e f g", "h i"] * 40
    rows = packing.packed(documents(texts).coalesce(1), window=1024).collect()
    lengths = checked(rows, dict(enumerate(texts)), 1024)
    assert padding(lengths, 1024) == 0
    assert len(rows) <= len(texts) + len(lengths)


def test_repeated_and_missing_ids_and_no_documents(documents):
    rows = packing.packed(documents(["one", "one", "two"], [4, 4, None]), window=16).collect()
    assert sorted((r.doc_id is None, len(r.ids) // 4) for r in rows) == [(False, 2), (False, 2), (True, 2)]
    assert packing.packed(documents([])).count() == 0


def test_a_tokenizer_of_another_kind_is_refused(documents):
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(words, encoding="utf-8") as file, pytest.raises(ValueError, match="byte-level"):
        packing.byte_encoder(file.read())
