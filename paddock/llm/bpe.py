"""Byte-pair encoding of texts with a given vocabulary, sharing work between words with equal beginnings."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
KNOWN_WORDS = 100_000
KNOWN_PAIRS = 200_000
LONG_WORD = 200
CHUNK = 1024
DECODED_AT_ONCE = 100_000


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(rest)}


class WordPairEncoder:
    """Encodes lower-cased words with end-of-word marks, given the content of a tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {self.ids[a + b]: (self.ids[a], self.ids[b]) for a, b in pairs}
        self.made = dict.fromkeys(self.ids.values(), -1) | {self.ids[a + b]: rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.sizes = {i: len(t.removesuffix(WORD_END)) or len(t) for i, t in self.tokens.items()}
        self.longest = max(self.sizes[i] for i in self.ids.values())
        self.inner = self._suffixes({t: i for t, i in self.ids.items() if not t.endswith(WORD_END)})
        self.final = self._suffixes({t.removesuffix(WORD_END): i for t, i in self.ids.items() if t.endswith(WORD_END)})
        self.characters = _byte_characters()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _suffixes(self, tokens: dict[str, int]) -> dict[str, int]:
        """Every suffix of the tokens that encode to themselves: its own token, or -1 if it is none."""
        whole = {t: i for t, i in tokens.items() if self._whole(i)}
        return {t[at:]: -1 for t in whole for at in range(len(t))} | whole

    def _whole(self, token: int) -> bool:
        """Whether merging a token's characters gives the token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self._whole(left) and self._whole(right) and self._apart(left, right, self.made[token])

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether two neighbouring tokens both form, no merge across their border coming first.

        Walks back through the merges that made the tokens, the latest first. ``until`` is
        the rank of the merge that joins the two, if one does.
        """
        left_until = right_until = until
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and rank != until:
                return False
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.parts[right][0]
            else:
                return True

    def last_token(self, word: str, end: int, last: Sequence[int], suffixes: dict[str, int]) -> int:
        """The last token of a word's first ``end`` characters, from the last tokens of all shorter prefixes.

        A sequence of tokens is the encoding of its text if and only if each neighbouring
        pair is, so exactly one suffix fits the encoding of what stands before it.
        """
        for start in range(end - 1, -1, -1):
            token = suffixes.get(word[start:end])
            if token is None:
                break
            if token >= 0:
                if not start:
                    return token
                pair = last[start - 1], token
                fits = self.pairs.get(pair)
                if fits is None:
                    fits = self.pairs[pair] = self._apart(*pair)
                if fits:
                    return token
        raise ValueError(f"the vocabulary can't spell {word[max(0, end - self.longest):end]!r}")

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in sorted order: what a word shares with the one before it is encoded once."""
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        before = ""
        last: list[int] = []  # of each prefix of the word before, itself left out
        for spelt, word in sorted((self._spelt(word), word) for word in words):
            shared = 0
            for one, other, _ in zip(before, spelt, last):
                if one != other:
                    break
                shared += 1
            del last[min(shared, len(spelt) - 1) :]
            for end in range(len(last) + 1, len(spelt)):
                last.append(self.last_token(spelt, end, last, self.inner))
            self.words[word] = self._read_back(spelt, last)
            before = spelt

    def _spelt(self, word: str) -> str:
        """A word as the vocabulary writes it, one character for each of its bytes."""
        if word.isascii() and word.isprintable():
            return word
        return word.encode().decode("latin-1").translate(self.characters)

    def _read_back(self, word: str, last: Sequence[int]) -> bytes:
        """The ids of a whole word, from the last tokens of its shorter prefixes."""
        token = self.last_token(word, len(word), last, self.final)
        at, found = len(word) - self.sizes[token], array("I", [token])
        while at:
            found.append(token := last[at - 1])
            at -= self.sizes[token]
        found.reverse()
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()

    def spell(self, word: str) -> bytes:
        """One word's ids without its neighbours, in a few bytes of memory for each of its own."""
        spelt, last = self._spelt(word), array("I")
        for end in range(1, len(spelt)):
            last.append(self.last_token(spelt, end, last, self.inner))
        return self._read_back(spelt, last)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        pieces = [list(self._pieces(text)) for text in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        new = set().union(*pieces) - self.words.keys()
        special = new & self.special.keys()
        self.words |= {s: self.special[s].to_bytes(4, "little") for s in special}
        long = {word for word in new - special if len(word) > LONG_WORD}  # they share little and would fill the cache
        self.words |= {word: self.spell(word) for word in long}
        self.learn(new - special - long)
        ids = [b"".join(map(self.words.__getitem__, p)) for p in pieces]
        for word in long:
            del self.words[word]
        return ids

    def _pieces(self, text: str) -> Iterator[str]:
        parts = self.cut.split(text) if self.cut and "<" in text else [text]
        for part in parts:
            if part in self.special:
                yield part
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # sigma has no final form here
                yield from PIECES.findall(plain.lower())

    def decode(self, ids: bytes) -> str:
        """The tokens of encoded ids joined by single spaces, special tokens included."""
        found = np.frombuffer(ids, "<u4")
        parts = (found[at : at + DECODED_AT_ONCE].tolist() for at in range(0, len(found), DECODED_AT_ONCE))
        return " ".join(" ".join(map(self.tokens.__getitem__, part)) for part in parts)


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordPairEncoder:
    """One encoder per Python worker; it remembers words between batches and tasks."""
    return WordPairEncoder(tokenizer)


def encoded(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``documents(doc_id, text)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and ``decoded``
    the text that decoding them gives. Null and empty texts have no ids. Repeated rows
    are encoded like any other; further columns are ignored. The tokenizer file (default:
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``) is read where the job starts and
    sent along, a few megabytes whatever the corpus.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer.value)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                ids = coder.encode([text or "" for text in part["text"].to_pylist()])
                decoded = pa.array(map(coder.decode, ids), pa.string())
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary()), "decoded": decoded})

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, ids binary, decoded string"
    )
