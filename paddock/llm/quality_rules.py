"""Quality rules as a short-circuit cascade: the rule that rejects most for its cost runs first."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import BLANKS, let, words

WINDOW = 3


def _repeated(tokens: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(found: Column) -> Column:
            same = lambda x, at: F.coalesce(F.get(found, at)["h"] == x["h"], F.lit(False))
            starts = F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.aggregate(
                F.sort_array(F.transform(starts, lambda x: x["i"])),
                F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda seen, at: F.struct(
                    (seen["n"] + at + WINDOW - F.greatest(at, seen["end"])).alias("n"), (at + WINDOW).alias("end")
                ),
                lambda seen: seen["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, again))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(windows, covered))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _only(text: Column, kept: str) -> Column:
    """The number of characters of a class in the text."""
    return F.char_length(F.regexp_replace(text, f"[^{kept}]+", ""))


#: Each measure of a text, from the text (never null) and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, tokens: F.size(tokens),
    "word_chars": lambda text, tokens: F.char_length(F.regexp_replace(text, BLANKS, "")),
    "n_symbols": lambda text, tokens: _only(text, r"#*$%&|<>"),
    "n_lines": lambda text, tokens: F.size(_lines(text)),
    "n_dup_lines": lambda text, tokens: let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": lambda text, tokens: _repeated(tokens),
    "n_letters": lambda text, tokens: _only(text, r"\p{L}"),
    "n_capitals": lambda text, tokens: _only(text, r"\p{Lu}"),
}


class Rule(NamedTuple):
    """A named condition on measures; a document for which it holds is rejected."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("short", lambda m: m["n_words"] < 50),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
SHAPE_RULES = (
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("capitals", lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"]),
)
RULES = BASE_RULES + SHAPE_RULES


class _Computed(Mapping):
    """Measures as expressions of a text and its words, made when a rule asks for them."""

    def __init__(self, text: Column, tokens: Column, known: Mapping[str, Column] | None = None):
        self.text, self.tokens, self.known = text, tokens, known or {}

    def __getitem__(self, name: str) -> Column:
        return self.known[name] if name in self.known else MEASURES[name](self.text, self.tokens)

    def __iter__(self):
        return iter(MEASURES)

    def __len__(self):
        return len(MEASURES)


def measures(text: Column, names: Sequence[str] = tuple(MEASURES)) -> Column:
    """A struct of the named measures; a null text is an empty one."""
    full = F.coalesce(text, F.lit(""))
    return let(words(text), lambda w: F.struct(*(MEASURES[n](full, w).cast("bigint").alias(n) for n in names)))


def failed_rule(text: Column, rules: Sequence[Rule], known: Mapping[str, Column] | None = None) -> Column:
    """The first of ``rules`` that rejects the text, null if none does; later rules are not evaluated.

    ``known`` holds measures that are already columns.
    """
    full = F.coalesce(text, F.lit(""))

    def cascade(tokens: Column) -> Column:
        given = _Computed(full, tokens, known)
        first, *rest = [(rule.rejects(given), F.lit(rule.name)) for rule in rules]
        chain = F.when(*first)
        for condition, name in rest:
            chain = chain.when(condition, name)
        return chain

    return let(words(text), cascade) if rules else F.lit(None).cast("string")


def cheapest_first(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """The rules ordered by documents rejected per second, both measured on a random sample.

    About ``sample_rows`` documents are drawn. The order decides how much work the
    cascade does, never which documents pass.
    """
    total = documents.count()
    if not total or len(rules) < 2:
        return list(rules)
    sample = documents.select("text").sample(min(1.0, sample_rows / total), seed=7).cache()
    rate = {}
    try:
        sample.count()
        for rule in rules:
            fails = sample.agg(F.count_if(failed_rule(F.col("text"), [rule]).isNotNull()))
            seconds = []
            for _ in range(2):  # the first run also compiles
                start = time.perf_counter()
                rejected = fails.first()[0]
                seconds.append(time.perf_counter() - start)
            rate[rule.name] = rejected / min(seconds)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -rate[rule.name])


def passing(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``documents`` whose text no rule rejects, unchanged.

    A null or empty text has no words and fails the length rule. Rows are judged one by
    one, so repeated rows share their fate, and other columns take no part.
    """
    return documents.where(failed_rule(F.col("text"), cheapest_first(documents, rules)).isNull())


def assessed(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``documents(doc_id, text)``.

    ``base_failed`` marks texts that are short or repetitive; ``kept`` those that pass
    the remaining rules as well. Null texts count as empty.
    """
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    order = cheapest_first(documents, SHAPE_RULES)
    measured = documents.select("doc_id", "text", measures(F.col("text"), reported).alias("m"))
    known = {name: F.col("m")[name] for name in reported}
    base = BASE_RULES[0].rejects(known) | BASE_RULES[1].rejects(known)
    return measured.select(
        "doc_id",
        *(known[name].alias(name) for name in reported),
        base.alias("base_failed"),
        F.when(base, False).otherwise(failed_rule(F.col("text"), order, known).isNull()).alias("kept"),
    )
