"""Boilerplate lines: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import stored

FEWEST_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate(documents: DataFrame, site: str, ratio: float) -> DataFrame:
    """``site, lines``: the hashes of each site's boilerplate lines; sites without any are left out.

    A line counts once per distinct text of the site, so copies of a page don't make its
    lines frequent. A site can have at most (distinct lines per page) / ``ratio`` such
    lines, so its list stays short however many pages it has.
    """
    with_words = F.filter(_lines(F.col("text")), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.array_distinct(F.transform(with_words, lambda line: F.xxhash64(line)))
    pages = documents.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), hashes.alias("lines"))
    pages = pages.dropDuplicates(["site", "page"])
    counted = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").count()
    totals = pages.groupBy(F.col("site").alias("of_site")).agg(F.count("*").alias("pages"))
    frequent = counted.where(F.col("count") >= FEWEST_PAGES).join(totals, F.col("site").eqNullSafe(F.col("of_site")))
    return frequent.where(F.col("count") > ratio * F.col("pages")).groupBy("site").agg(F.collect_set("line").alias("lines"))


def without_boilerplate(documents: DataFrame, site: str = "source", ratio: float = 0.1) -> DataFrame:
    """``documents`` with every line dropped that more than ``ratio`` of its site's pages contain.

    Pages are the distinct texts of a site and ``site`` names the column that groups them;
    rows without a site form one group. Copies of a page count once, so their text stays
    however many there are; near copies count one by one and keep theirs up to ``ratio``.
    A line on one or two pages is never boilerplate. Lines are compared as
    they are, lines without a word stay, and a null text stays null. All other columns and
    all rows are kept, repeated ones too; a page may end up with an empty text.
    """
    found = stored(boilerplate(documents, site, ratio), "boilerplate")
    found = found.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    kept = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("_lines", F.xxhash64(line)))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = documents.join(found, documents[site].eqNullSafe(found["_site"]), "left")
    return joined.withColumn("text", text).select(*documents.columns)
