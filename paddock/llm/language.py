"""Language identification by known words first, then by ever shorter character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = regex.compile(r"\p{L}+")
LONGEST_GRAM = 4
REMEMBERED = 300_000
UNDETERMINED = "und"


def _grams(word: str, size: int) -> list[str]:
    marked = f"_{word}_"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _columns(rows: list[tuple]) -> tuple[list, list, list]:
    return tuple(map(list, zip(*rows, strict=True))) if rows else ([], [], [])


class _Frequencies:
    """Log frequencies per language of words or n-grams, with half a count added everywhere."""

    def __init__(self, entries: list[str], languages: list[int], counts: list[int], n_languages: int):
        self.rows = {entry: row for row, entry in enumerate(dict.fromkeys(entries))}
        table = np.full((len(self.rows), n_languages), 0.5)
        np.add.at(table, ([self.rows[e] for e in entries], languages), counts)
        self.scores = np.log(table / table.sum(axis=0))

    def mean(self, entries: list[str]) -> np.ndarray | None:
        """The mean score of the known ones among the entries, None if there are none."""
        known = [self.rows[e] for e in entries if e in self.rows]
        return np.add.reduce(self.scores.take(known, axis=0)) / len(known) if known else None


class LanguageModel:
    """Log frequencies per language of words and of character n-grams of 1 to 4 characters."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        """``counts`` holds ``language, word, occurrences`` rows."""
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        rows = [(word, place[lang], n) for lang, word, n in counts]
        self.tables = [_Frequencies(*_columns(rows), len(place))]
        for size in range(1, LONGEST_GRAM + 1):
            grams = [(gram, lang, n) for word, lang, n in rows for gram in _grams(word, size)]
            self.tables.append(_Frequencies(*_columns(grams), len(place)))

    def word(self, word: str) -> np.ndarray:
        """The word's log frequency per language; for an unseen word, the mean over its longest known n-grams."""
        words, *grams = self.tables
        if word in words.rows:
            return words.scores[words.rows[word]]
        for size in range(LONGEST_GRAM, 0, -1):
            score = grams[size - 1].mean(_grams(word, size))
            if score is not None:
                return score
        return np.zeros(len(self.languages))


class _Places(dict):
    """The row of each word in a table of word scores, filled as words turn up."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.empty((REMEMBERED, len(model.languages)))

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.scores):
            self.scores = np.concatenate([self.scores, np.empty_like(self.scores)])
        self.scores[len(self)] = self.model.word(word)
        self[word] = len(self)
        return self[word]


def train(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """A model from a random sample of about ``per_language`` rows of each language of ``labelled(text, lang)``.

    Rare languages are learnt from as many documents as frequent ones, all of theirs if they
    have fewer. Rows without a text or language are left out; repeated rows count each
    time. The sample bounds the model's size.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))
    shares = {lang: min(1.0, per_language / n) for lang, n in usable.groupBy("lang").count().collect()}
    sample = usable.sampleBy("lang", shares, seed=5) if shares else usable

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                seen.update((lang, word) for word in LETTERS.findall(text.lower()))
            langs, found = zip(*seen, strict=True) if seen else ((), ())
            yield pa.record_batch(
                {
                    "lang": pa.array(langs, pa.string()),
                    "word": pa.array(found, pa.string()),
                    "n": pa.array(seen.values(), pa.int64()),
                }
            )

    counts = sample.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n"))
    return LanguageModel([tuple(row) for row in counts.toLocalIterator()])


def identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents(doc_id, text)``.

    ``score`` is the probability of the language given the text's words. A text that is
    null or has no letter is ``und`` with score 0, and so is every text under a model
    without languages. Of equally likely languages the first in code point order wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        places = _Places(shared.value)
        for batch in batches:
            if len(places) > REMEMBERED:
                places = _Places(shared.value)
            found, scores = [], []
            for value in batch["text"]:
                words = LETTERS.findall((value.as_py() or "").lower())
                if not words or not languages:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                total = places.scores[at].sum(axis=0)
                best = int(total.argmax())
                found.append(languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64())}
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double"
    )
