"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import let

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5
RUN = 512
BLOCK_CHARS = 1024


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.char_length(value)), lambda i: F.substring(value, i, F.lit(1)))


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check of payment cards: every second one doubled, sum divisible by 10."""

    def weighed(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).when(twice > 9, twice - 9).otherwise(twice)

    numbers = F.transform(_characters(F.reverse(_digits(value))), weighed)
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x) % 10 == 0


def _mod_97(value: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    codes = F.transform(_characters(turned), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    rest = F.aggregate(codes, F.lit(0), lambda rest, x: (rest * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return rest == 1


def _n_digits(value: Column, least: int, most: int) -> Column:
    return F.char_length(_digits(value)).between(least, most)


class Kind(NamedTuple):
    """A kind of personal data.

    Patterns are written so that a failed attempt is not repeated at every character of a
    long run, and their repetitions never give back characters, so texts of any length take
    time in proportion to it.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
BASE_KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "mail|contact|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"),
        0.6,
        "ip|address|host|server|login",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: _n_digits(value, 16, 19) & _luhn(value),
        0.7,
        "card|visa|credit|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _n_digits(value, 8, 15),
        0.6,
        "phone|call|tel|mobile|fax|anruf",
    ),
)
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|MG|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# The country fixes the length, so a number ends where it should whatever follows it.
IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
FURTHER_KINDS = (
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
        _mod_97,
        0.7,
        "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "short_card",
        r"(?<![0-9+-])[0-9](?:[\x20-]?[0-9])++",
        lambda value: _n_digits(value, 13, 15) & _luhn(value),
        0.3,  # one number in ten passes the checksum by chance, so only context makes it one
        "card|amex|credit|karte|tarjeta|carte",
    ),
)
KINDS = BASE_KINDS + FURTHER_KINDS


def running_totals(steps: Column) -> Column:
    """The running totals of an array of integers.

    Appending to an array copies it, so totals are built in short runs and each run is then
    raised by what stands before it.
    """

    def totals(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(RUN))
    runs = F.transform(starts, lambda at: F.slice(totals(F.slice(steps, at, F.lit(RUN)), F.lit(0)), 2, RUN))

    def raised(runs: Column) -> Column:
        before = totals(F.transform(runs, lambda run: F.coalesce(F.try_element_at(run, F.lit(-1)), F.lit(0))), F.lit(0))
        return let(before, lambda b: F.flatten(F.transform(runs, lambda run, i: F.transform(run, lambda x: x + F.get(b, i)))))

    return let(runs, raised)


def spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind as an array of ``kind, start, end, score``, in text order.

    Offsets count characters, the end is exclusive. Matches are taken from left to right
    without overlap, and one that fails its check is dropped. Spark returns the matches but not
    their places, which follow from the lengths of the pieces between them.
    """

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, kind.pattern), F.lit(1), F.size(found))
        steps = F.zip_with(between, found, lambda gap, match: F.char_length(gap) + F.char_length(match))
        ends = let(steps, running_totals)
        return F.zip_with(found, ends, lambda match, end: F.struct(match.alias("match"), end.alias("end")))

    def scored(found: Column, blocks: Column) -> Column:
        def part(at: Column, size: Column) -> Column:
            block = F.floor(at / BLOCK_CHARS).cast("int")
            return F.substring(F.concat_ws("", F.get(blocks, block), F.get(blocks, block + 1)), at % BLOCK_CHARS + 1, size)

        start = found["end"] - F.char_length(found["match"])
        from_ = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        before = part(from_, start - from_)
        after = part(found["end"], F.lit(CONTEXT_CHARS))
        near = F.concat_ws("\n", before, after).rlike(rf"(?i)\b({kind.context})")
        score = F.when(near, min(1.0, kind.score + CONTEXT_SCORE)).otherwise(kind.score)
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), found["end"].alias("end"), score.alias("score"))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def confirmed(found: Column) -> Column:
        sure = F.filter(placed(found), lambda x: kind.confirmed(x["match"]))
        return let(sure, lambda sure: F.when(F.size(sure) == 0, none).otherwise(with_context(sure)))

    def with_context(sure: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))  # a place in a long text is slow to reach
        rated = let(blocks, lambda blocks: F.transform(sure, lambda found: scored(found, blocks)))
        return F.filter(rated, lambda x: x["score"] >= LEAST_SCORE)

    return let(matches, lambda found: F.when(F.size(found) == 0, none).otherwise(confirmed(found)))


def with_personal_data(documents: DataFrame, kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """``documents`` with a column ``personal_data``: all spans, by kind in the order given, then by start.

    Null and empty texts have none. Rows are searched one by one; a column named
    ``personal_data`` is replaced, all others are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumn("personal_data", F.concat(*(spans(text, kind) for kind in kinds)))


def span_list(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
