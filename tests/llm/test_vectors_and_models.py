"""Embedding links against all pairs, the encoder against the tokenizers library, the classifier on held-out labels."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import bpe, embedding_dedup, quality_classifier
from paddock.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, leaf) for leaf in range(1000, 1040)]
    links = spark.createDataFrame([*chain, *star, (5, 5), *chain[:3]], "a BIGINT, b BIGINT")
    got = {r.node: r.component_id for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1040)]} | {5: 5}


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(scale=0.25, size=8)).tolist() for i in range(400)]
    vectors += vectors[:30] + [[2 * x for x in vectors[0]]]
    unusable = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [0.0], []]
    rows = [(i, v, i) for i, v in enumerate(vectors + unusable)]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, links INT"), block=64)
    got = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    classes = np.arange(len(vectors))
    for _ in vectors:
        classes = np.array([classes[row].min() for row in near])
    expected = {i: (int(near[i].sum()) - 1, int(classes[i])) for i in range(len(vectors))}
    assert got == expected | {len(vectors) + i: (0, len(vectors) + i) for i in range(len(unusable))}


def test_blocks_grow_with_the_table(spark, monkeypatch):
    counts, near_blocks = [], embedding_dedup._near_blocks

    def counted(blocks, *rest):
        counts.append(blocks.count())
        return near_blocks(blocks, *rest)

    monkeypatch.setattr(embedding_dedup, "_near_blocks", counted)
    draw = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 6)))]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"), block=16)
    assert found.count() == 3000
    assert counts[0] <= 40  # of 188 with 16 vectors each


def test_vectors_of_several_lengths(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0, 0.0], [2.0, 0.1], [1.0], [0.0, 1.0, 0.1], [-1.0], [3.0], [5.0, 0.0, 0.0], [5.0, 0.0, 0.0, 0.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(rows).collect()}
    linked = {0: (1, 0), 2: (1, 0), 1: (1, 1), 4: (1, 1), 3: (1, 3), 6: (1, 3)}
    assert got == linked | {i: (0, i) for i in (5, 7, 8)}


def test_no_usable_vector(spark):
    empty = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert embedding_dedup.near_vectors(empty).count() == 0


def test_encoding_equals_the_library(documents, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(4)
    texts = [*odd_texts, "It's <|endoftext|> here", "ΣΑΣ İstanbul ½ 123 !!??", "aaaaaaaaaaa aoaoaoao"]
    texts += ["".join(draw.choices("etaoinéß", k=size)) for size in (199, 200, 201, 150_000)]
    texts += ["".join(draw.choices("etaoin shrdlu'é", k=200)) for _ in range(200)]
    for text, row in zip(texts, bpe.encoded(documents(texts)).orderBy("doc_id").collect(), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_that_begin_alike_are_encoded_like_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = "internationalisierungen\u00e9\u00df"
    text = " ".join([whole[:size] for size in range(1, len(whole) + 1)] + [whole + "\u00e9t\u00e9", "intern\u00e9", "e", "\u00e9"])
    row = bpe.encoded(documents([text])).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents_to_encode(documents):
    assert bpe.encoded(documents([])).count() == 0


def test_the_classifier_separates_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double").alias("good"))
    taught = labels.where("doc_id % 3 <> 0")
    found = quality_classifier.scored(rows, quality_classifier.train(rows, taught, rounds=1))
    right = found.join(labels.where("doc_id % 3 = 0"), "doc_id").agg(F.avg((F.col("kept") == (F.col("good") == 1)).cast("int")))
    assert found.count() == rows.count() and right.first()[0] > 0.9


def test_a_classifier_without_labels_gives_everything_the_same_score(spark, documents, odd_texts):
    rows = documents(odd_texts)
    model = quality_classifier.train(rows, spark.createDataFrame([], "doc_id BIGINT, good DOUBLE"))
    assert {r.score for r in quality_classifier.scored(rows, model).collect()} == {0.5}


def test_the_pipeline_keeps_columns_until_the_last_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] >= counts[3] > 0
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "ids", "decoded"]
