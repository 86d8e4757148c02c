"""What every text operator agrees on: words are runs of anything but ASCII blanks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.session import stored

__all__ = ["let", "stored", "words"]

BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none.

    In Python ``bytes.split()`` without arguments cuts at exactly the same characters.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)
