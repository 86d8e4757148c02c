"""Ready-to-run jobs over a folder of corpus tables (``documents.parquet``, ``embeddings.parquet``, ...).

Each function takes a Spark session and the folder, applies one operator to the whole
table with its production parameters and returns one row per document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    bpe,
    embedding_dedup,
    language,
    line_dedup,
    mixing,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, learnt from labels: good quality and not toxic."""
    documents = _table(spark, tables_dir, "documents")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = _table(spark, tables_dir, "labels").select("doc_id", good.cast("double").alias("good"))
    return quality_classifier.scored(documents, quality_classifier.train(documents, labels))


def passage_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 20-word passages that also stand further up in the corpus."""
    kept = substring_dedup.without_repeated_passages(_table(spark, tables_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture takes whose sources weigh 5, 2 and 1 in turn.

    Within a source, documents of at least 50 words are taken twice as often as fragments.
    """
    documents = _table(spark, tables_dir, "documents")
    taken = mixing.mixture(documents, preference=mixing.whole_pages_first())
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts per kind and a digest of the basic kinds."""
    found = personal_data.with_personal_data(_table(spark, tables_dir, "documents")).select("doc_id", "personal_data")
    names = [kind.name for kind in personal_data.BASE_KINDS]
    of_kind = lambda *kinds: F.filter("personal_data", lambda span: span["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(name)).cast("bigint").alias(f"n_{name}") for name in names),
        F.sha2(personal_data.span_list(of_kind(*names)).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("personal_data")).alias("spans"),
    )


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that more than a tenth of its source's distinct texts share."""
    return line_dedup.without_boilerplate(_table(spark, tables_dir, "documents"), "source")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether it passes the quality rules."""
    return quality_rules.assessed(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vectors each embedding is linked to at a cosine of 0.9, and its class."""
    return embedding_dedup.near_vectors(_table(spark, tables_dir, "embeddings"), similarity=0.9)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its class of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, bits=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones; ``held_out`` marks the rest."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identified(documents, language.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return bpe.encoded(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048, with a checksum of each piece."""
    return packing.packed(_table(spark, tables_dir, "documents"), window=2048).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
