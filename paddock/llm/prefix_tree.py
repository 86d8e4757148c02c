"""The tree of conversation beginnings, built by peeling turns off from the deepest level up.

Conversations are sorted by their turns and cut into runs. Each task peels its run: at every
depth, conversations that end there join the nodes that survived from below, equal beginnings
are merged, and the last turn is stripped. Only the beginnings of a run's first and last
conversation can continue in another run; their parts are merged in a second, small peel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import stored, words

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "depth bigint, conv_id bigint, " + ", ".join(f"{name} bigint" for name in SUMS)
PART = f"name string, parent string, words bigint, {NODE}"
PEELED = f"{PART}, parent_conv_id bigint, ends_sha256 string, run bigint, ended array<string>"
NO_CONVERSATION = np.iinfo(np.int64).max
IDS_A_ROW = 256
NONE_ENDED = hashlib.sha256().hexdigest()


def with_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of ``conversations(conv_id, turn, role, text)`` in order, one row per conversation.

    Null turn numbers come first, and equal ones are ordered by role and text. Null roles and
    texts become empty. Rows without a conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    rows = conversations.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
    return rows.agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _turn_key(role: Column, text: Column) -> Column:
    return F.array(F.xxhash64(role, text), F.xxhash64(F.lit(1), text, role))


class Run:
    """Conversations in the order of their turns: ids, number of turns, and for each turn a two-part key and its words."""

    def __init__(self, table: pa.Table):
        self.ids = table["conv_id"].to_numpy()
        keys, counts = (table[name].combine_chunks() for name in ("keys", "words"))
        self.sizes = np.diff(counts.offsets.to_numpy())
        self.first = np.cumsum(self.sizes) - self.sizes
        self.keys = keys.flatten().to_numpy().reshape(-1, 2)
        self.words = counts.flatten().to_numpy()
        self.shared = self._shared()

    def _shared(self) -> np.ndarray:
        """How many turns each conversation shares with the next one from the start."""
        shared = np.zeros(max(len(self.ids) - 1, 0), np.int64)
        least = np.minimum(self.sizes[1:], self.sizes[:-1])
        alike = np.flatnonzero(least > 0)
        while len(alike):
            at = shared[alike]
            alike = alike[(self.keys[self.first[alike] + at] == self.keys[self.first[alike + 1] + at]).all(axis=1)]
            shared[alike] += 1
            alike = alike[shared[alike] < least[alike]]
        return shared

    def names(self, conversation: int) -> list[str]:
        """A name for each beginning of a conversation, the same in every run."""
        digest = hashlib.blake2b(digest_size=16)
        found = [digest.hexdigest()]
        for turn in range(self.sizes[conversation]):
            digest.update(self.keys[self.first[conversation] + turn].tobytes())
            found.append(digest.hexdigest())
        return found

    def peeled(self) -> Iterator[pd.DataFrame]:
        """The run's nodes level by level from the deepest; nodes with a ``name`` are parts that other runs may add to."""
        left, right = self.names(0), self.names(len(self.ids) - 1)
        by_size = np.argsort(self.sizes, kind="stable")
        alive = pd.DataFrame({"first": [], "last": [], "conv_id": []} | {name: [] for name in SUMS}, dtype=np.int64)
        below = None
        for depth in range(self.sizes.max(), -1, -1):
            ended = by_size[slice(*np.searchsorted(self.sizes[by_size], [depth, depth + 1]))]
            new = pd.DataFrame({"first": ended, "last": ended, "conv_id": self.ids[ended], "n_convs": 1})
            level = pd.concat([alive, new.assign(n_children=0, n_leaves=0, saved_tokens=0)])
            order = np.argsort(level["first"].to_numpy(), kind="stable")
            level = level.iloc[order]
            first, last = level["first"].to_numpy(), level["last"].to_numpy()
            heads = np.ones(len(level), bool)
            heads[1:] = (first[1:] != last[:-1] + 1) | (self.shared[np.minimum(last[:-1], len(self.ids) - 2)] < depth)
            at = np.flatnonzero(heads)
            node = {"depth": depth, "conv_id": np.minimum.reduceat(level["conv_id"].to_numpy(), at)}
            node |= {name: np.add.reduceat(level[name].to_numpy(), at) for name in SUMS}
            nodes = pd.DataFrame(node)
            nodes["first"], nodes["last"] = first[at], last[np.append(at[1:], len(level)) - 1]
            nodes["words"] = self.words[self.first[nodes["first"]] + depth - 1] if depth else 0
            at_left, at_right = nodes["first"] == 0, nodes["last"] == len(self.ids) - 1
            nodes["name"] = np.where(at_left, left[min(depth, len(left) - 1)], np.where(at_right, right[min(depth, len(right) - 1)], None))
            if below is not None:  # now the parents of the level below are known
                place = np.empty(len(level), np.int64)
                place[order] = np.cumsum(heads) - 1
                parents = nodes.iloc[place[: len(below)]]
                below["parent"], below["parent_conv_id"] = parents["name"].to_numpy(), parents["conv_id"].to_numpy()
                yield below
            is_open = nodes["name"].notna()
            nodes.loc[~is_open] = finished(nodes[~is_open])
            node_of = np.repeat(np.arange(len(nodes)), np.diff(np.append(at, len(level))))
            self._add_ends(nodes, node_of[order >= len(alive)], level["first"].to_numpy()[order >= len(alive)])
            # Parts stay in their level; above them only their place in the run goes on.
            alive = nodes[["first", "last", "conv_id", *SUMS]].assign(n_children=1)
            alive.loc[is_open, ["conv_id", *SUMS]] = [NO_CONVERSATION, 0, 0, 0, 0]
            below = nodes.drop(columns=["first", "last"])
        yield below.assign(parent=None, parent_conv_id=None)

    def _add_ends(self, nodes: pd.DataFrame, node_of: np.ndarray, ended: np.ndarray) -> None:
        """Lists the conversations that end in each node: a digest for whole nodes, the ids for parts."""
        digests, lists = [NONE_ENDED] * len(nodes), [None] * len(nodes)
        whole = nodes["name"].isna().to_numpy()
        cuts = np.flatnonzero(np.diff(node_of)) + 1
        for group in np.split(np.arange(len(node_of)), cuts) if len(node_of) else []:
            node, ids = node_of[group[0]], [str(i) for i in self.ids[ended[group]].tolist()]
            if whole[node]:
                digests[node] = hashlib.sha256(",".join(ids).encode()).hexdigest()
            else:
                lists[node] = [",".join(ids[i : i + IDS_A_ROW]) for i in range(0, len(ids), IDS_A_ROW)]
        nodes["ends_sha256"], nodes["ended"] = digests, lists


def finished(nodes: pd.DataFrame) -> pd.DataFrame:
    """Nodes whose conversations and children are all counted, with their own share of the sums."""
    leaves = nodes["n_leaves"].where(nodes["n_children"] > 0, 1)
    return nodes.assign(n_leaves=leaves, saved_tokens=nodes["saved_tokens"] + (nodes["n_convs"] - 1) * nodes["words"])


def _joined_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peels the parts that several runs hold of one node, from the deepest level up."""
    found = list(frames)
    if not found:
        return
    parts = pd.concat(found)
    levels = dict(list(parts.groupby("depth")))
    children = None
    for depth in sorted(levels, reverse=True):
        level = pd.concat([levels[depth], children])
        first = {"parent": "first", "words": "max", "conv_id": "min"}
        nodes = finished(level.groupby("name", as_index=False).agg(first | dict.fromkeys(SUMS, "sum"))).assign(depth=depth)
        children = nodes.drop(columns=["name", "parent"]).assign(name=nodes["parent"], parent=None, n_children=1, words=0)
        yield nodes[parts.columns]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's list of ids, read piece by piece in order."""
    name, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        for node, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if node != name:
                found += [(name, digest.hexdigest())] if name else []
                name, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pa.record_batch([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["name", "ends_sha256"])
    if name:
        yield pa.record_batch([[name], [digest.hexdigest()]], ["name", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations(conv_id, turns)``, from the empty one (depth 0) down.

    ``turns`` is an array of (role, text) as :func:`with_turns` gives it; a null array has no turns.
    A conversation belongs to the node of each of its beginnings. Columns:

    * ``conv_id``, the smallest id that belongs to the node; with ``depth`` it names the node
    * ``parent_conv_id``, the parent's ``conv_id`` (null at the root)
    * ``n_convs``, conversations that belong to it; ``n_children``; ``n_leaves``, nodes without
      children from it down, itself included
    * ``saved_tokens``, the words that needn't be read again if each node from it down is read once
    * ``ends_sha256``, the SHA-256 digest of the ids that end in it, ascending and joined by commas

    Repeated conversations count each time, and further columns are ignored. An empty table
    has no nodes. A task holds a run of conversations at 24 bytes a turn, the second peel two
    conversations per run.
    """
    none = F.array().cast("array<bigint>")
    keys = F.flatten(F.transform("turns", lambda t: _turn_key(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))))
    counts = F.transform("turns", lambda t: F.size(words(t["text"])).cast("bigint"))
    keyed = conversations.select("conv_id", F.coalesce(keys, none).alias("keys"), F.coalesce(counts, none).alias("words"))

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            for nodes in Run(pa.Table.from_batches(rows)).peeled():
                yield pa.RecordBatch.from_pandas(nodes.assign(run=run_number()), schema, preserve_index=False)

    def run_number() -> int:
        return TaskContext.get().partitionId()

    types = {"string": pa.string(), "bigint": pa.int64(), "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, PEELED.split(", "))])
    runs = keyed.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    peeled = stored(runs.mapInArrow(peel, PEELED), "peeled")

    parts = peeled.where("name IS NOT NULL")
    ended = parts.select("name", "run", F.posexplode("ended").alias("place", "ids"))
    digests = ended.repartition("name").sortWithinPartitions("name", "run", "place").select("name", "ids")
    digests = digests.mapInArrow(_digests, "name string, ends_sha256 string")
    joined = parts.select(*(field.split()[0] for field in PART.split(", "))).repartition(1).mapInPandas(_joined_parts, PART)
    joined = stored(joined.join(digests, "name", "left").fillna({"ends_sha256": NONE_ENDED}), "joined-parts")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    whole = peeled.where("name IS NULL")
    below = whole.where("parent IS NOT NULL").drop("parent_conv_id").select("parent", *(c for c in columns if c != "parent_conv_id"))
    below = below.unionByName(joined.where("parent IS NOT NULL").select(*below.columns))
    above = joined.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = joined.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (
        whole.where("parent IS NULL").select(*columns)
        .unionByName(below.join(above, "parent").select(*columns))
        .unionByName(root.select(*columns))
    )
