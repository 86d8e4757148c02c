"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components, spanning_links
from paddock.llm.text import stored

SEED = 42
HALF = 32
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half the shingles' XXH64 hashes set it.

    ASCII letters are lower-cased. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[shingle - 1 :] or ends[-1:]
    spans = list(map(slice, starts, [e - 1 for e in last]))
    ones = np.zeros(64, np.uint64)
    for at in range(0, len(spans), SLICE):
        digests = b"".join(map(xxhash.xxh64_digest, map(line.__getitem__, spans[at : at + SLICE]), repeat(SEED)))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` of every row: its text's fingerprint as a signed 64-bit integer."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(found, pa.int64())})

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        prints, "doc_id bigint, fp bigint"
    )


def _blocks(prints: DataFrame, block: int) -> DataFrame:
    """Fingerprints grouped by each of their halves, large groups cut into blocks of about ``block``.

    ``side`` says which half the group shares (``half``); ``rest`` and ``ids`` list the members.
    """
    low, high = F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned("fp", HALF)
    halves = prints.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), high.alias("half"), low.alias("rest")),
                F.struct(F.lit(1).alias("side"), low.alias("half"), high.alias("rest")),
            )
        ).alias("h"),
    ).select("id", "h.*")
    groups = halves.groupBy("side", "half").count().where(F.col("count") > block)
    cuts = stored(groups.withColumn("cuts", F.ceil(F.col("count") / block)).drop("count"), "large-halves")
    part = F.coalesce(F.pmod(F.xxhash64("id"), "cuts"), F.lit(0))
    return (
        halves.join(cuts, ["side", "half"], "left")
        .groupBy("side", "half", part.alias("part"), F.col("cuts").isNotNull().alias("cut"))
        .agg(F.collect_list(F.struct("rest", "id")).alias("members"))
        .select("side", "half", "part", "cut", F.col("members.rest").alias("rest"), F.col("members.id").alias("ids"))
    )


def _links_within(bits: int):
    """Links between the two blocks of each row, as few pairs as connect them."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for left, right, ids, others, apart in zip(
                batch["rest"], batch["rest_2"], batch["ids"], batch["ids_2"], batch["apart"], strict=True
            ):
                near = np.bitwise_count(np.bitwise_xor.outer(left, right)) + apart <= bits
                i, j = np.nonzero(near)
                both = np.concatenate([ids, others])
                if len(i) > 1:
                    i, j = spanning_links(i, j + len(ids), len(both))
                else:
                    j = j + len(ids)
                found_a.append(both[i])
                found_b.append(both[j])
            found = pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})
            yield found[found["a"] != found["b"]]

    return links


def near_links(prints: DataFrame, bits: int = 3, block: int = 1024) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints ``(id, fp)`` differing in at most ``bits`` (up to 3) bits.

    Of two such fingerprints one 32-bit half differs in at most one bit. Every half is
    indexed under 32 variants, each with one bit left out, and halves are joined where a
    variant is equal and the bit left out is not; equal halves meet in their own group.
    The rest of the fingerprint is then compared. Large groups are compared block by
    block, and a block pair returns a spanning set of links instead of all of them.

    Blocks are never broadcast: Spark would judge them by compressed files, and variants by
    the files of the blocks that they repeat.
    """
    if not 0 <= bits <= 3:
        raise ValueError("two halves find differences of up to 3 bits")
    blocks = stored(_blocks(prints, block), "halves")
    same = blocks.where((F.size("ids") > 1) | F.col("cut"))
    other = same.select(
        "side", "half", F.col("part").alias("part_2"), F.col("rest").alias("rest_2"), F.col("ids").alias("ids_2")
    ).where("cut")
    pair = ["rest", "ids", "rest_2", "ids_2"]
    alone = same.select("rest", "ids", F.col("rest").alias("rest_2"), F.col("ids").alias("ids_2"))
    across = same.where("cut").join(other.hint("merge"), ["side", "half"]).where("part < part_2").select(*pair)
    bit = F.expr("shiftleft(1L, bit)")
    variants = blocks.select("side", "half", "rest", "ids", F.explode(F.sequence(F.lit(0), F.lit(HALF - 1))).alias("bit"))
    is_set = F.col("half").bitwiseAND(bit) != 0
    key = (F.col("side") * HALF + F.col("bit")).cast("bigint")
    key = F.shiftleft(key, HALF).bitwiseOR(F.col("half").bitwiseAND(F.bitwise_not(bit)))
    clear = variants.where(~is_set).select(key.alias("variant"), "rest", "ids")
    filled = variants.where(is_set).select(key.alias("variant"), F.col("rest").alias("rest_2"), F.col("ids").alias("ids_2"))
    off_by_one = clear.join(filled.hint("merge"), "variant").select(*pair, F.lit(1).alias("apart"))
    pairs = alone.union(across).withColumn("apart", F.lit(0)).union(off_by_one)
    return pairs.mapInPandas(_links_within(bits), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links between fingerprints that
    differ in at most ``bits`` bits, the row itself included. A null text counts as one
    without words; all such texts share fingerprint zero and are linked. Repeated rows
    each return a row. Other columns are ignored; an empty frame gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    linked = connected_components(stored(near_links(distinct, bits), "near-links"))
    classes = distinct.join(linked, distinct.id == linked.node, "left").select(
        "fp", F.coalesce("component_id", "id").alias("component_id")
    )
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(classes, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Of rows that repeat a doc_id one stays. Rows without a doc_id are not compared and all stay.
    """
    unnamed = documents.where(F.col("doc_id").isNull())
    classes = near_duplicates(documents.where(F.col("doc_id").isNotNull()), shingle, bits)
    kept = classes.where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns).union(unnamed)
