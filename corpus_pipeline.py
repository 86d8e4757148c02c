"""From raw documents to token ids: filter, clean, deduplicate, mix and encode a corpus.

``run`` applies the stages in order, each to all that the one before it kept. Every stage
but the last returns the columns of ``documents``. Between stages the documents are written
as Parquet to the session's shared folder, so a lost executor costs one task, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import bpe, line_dedup, mixing, quality_rules, simhash
from paddock.llm.text import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.passing(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that their source repeats from page to page."""
    return line_dedup.without_boilerplate(docs, "source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over 3-word shingles differ in at most 3 bits."""
    return simhash.without_near_duplicates(docs, shingle=3, bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources share the words by weight."""
    return mixing.mixed(docs, preference=mixing.whole_pages_first())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mixture and the text they decode to."""
    return bpe.encoded(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in a folder; returns the encoded mixture."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
