"""Prefix trie of conversations, by peeling off last turns.

All conversations that start with the same turns share a node. The trie is built from its deepest level up.
Each level merges the conversations that end there with the nodes that survive from below, whose last turn
is stripped; what these groups add up to is the finished level. So one pass finds the nodes and their sums,
a hot prefix is summed up before it is shuffled, and each level is stored before the next one starts.

A turn is its role and text, a null one being empty; blanks part its words. Turns follow their number, null
first; equal numbers go by role, then by the start of the text and its digest. Repeated rows are turns of
their own. Rows without a conversation id are left out. The digests of one conversation have to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import new_path, store

# The deepest levels are peeled in one go while they hold this many turns in all: a job for each of them
# would cost more than its work, and a single very long conversation has hundreds of such levels.
FEW_TURNS = 10_000
_ID_BLOCK = 1_000_000

_PATH = "path array<struct<node: binary, words: long>>"
_SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NODE = f"depth int, node binary, parent binary, {_SUMS}"


def _paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): each conversation's nodes from the first turn on, with the words of their last turns.

    A node is named by a digest over its parent's name and its own turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
                    F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ordered = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
               .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
               .select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words")))

    def name(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for digests, words in zip(batch["digests"], batch["words"]):
                node, path = b"", []
                for d, w in zip(digests, words):
                    node = hashlib.blake2b(node + d, digest_size=16).digest()
                    path.append({"node": node, "words": w})
                paths.append(path)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths})

    return ordered.mapInPandas(name, f"conv_id long, {_PATH}")


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's ids in rising order, joined by commas.

    Ids are first joined in blocks of neighbouring numbers, so that the last step reads a few long texts,
    one after the other, however many conversations are equal.
    """
    block = F.floor(F.col("conv_id") / _ID_BLOCK)
    blocks = (ends.groupBy("node", block.alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = sha = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["node"] == node:
                    sha.update(b",")
                else:
                    if sha:
                        done.append((node, sha.hexdigest()))
                    node, sha = row["node"], hashlib.sha256()
                sha.update(row["ids"].encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()),
                                              "ends_sha256": pa.array([s for _, s in done], pa.string())})
        if sha:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})

    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def _name(path: str):
    """Name of the node that a path leads to; the root's is empty."""
    return F.coalesce(F.try_element_at(F.col(path), F.lit(-1))["node"], F.unhex(F.lit("")))


def _ended(paths: DataFrame) -> DataFrame:
    """One row per distinct conversation: its path, how many are equal to it, the smallest id and the ids' digest."""
    named = paths.withColumn("node", _name("path"))
    equal = named.groupBy("path", "node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    return equal.join(_digests_of_ids(named.select("node", "conv_id")), "node").drop("node")


def _peel_subtree(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Nodes of one small subtree down from depth ``top``, level by level like the whole trie."""
    ended: dict[int, list] = {}
    for row in rows.itertuples(index=False):
        ended.setdefault(len(row.path), []).append(row)
    level, out = {}, []
    for depth in range(max(ended), top - 1, -1):
        merged: dict[bytes, list] = {}  # node: path, conv_id, members, children, leaves, saved tokens, digest
        for row in ended.get(depth, []):
            merged[row.path[depth - 1]["node"]] = [row.path, row.conv_id, row.n_convs, 0, 0, 0, row.ends_sha256]
        for path, conv_id, n_convs, _, leaves, saved, _ in level.values():
            node = merged.setdefault(path[depth - 1]["node"], [path, conv_id, 0, 0, 0, 0, None])
            node[1] = min(node[1], conv_id)
            for i, n in enumerate((n_convs, 1, leaves, saved), start=2):
                node[i] += n
        for name, node in merged.items():
            path, conv_id, n_convs, children, leaves, _, ends = node
            node[4] = leaves or 1
            node[5] += (n_convs - 1) * path[depth - 1]["words"]
            out.append((depth, name, path[depth - 2]["node"] if depth > 1 else b"", conv_id, n_convs, children, node[4],
                        node[5], ends, list(path[:depth]) if depth == top else None))
        level = merged
    return pd.DataFrame(out, columns=["depth", "node", "parent", "conv_id", "n_convs", "n_children", "n_leaves",
                                      "saved_tokens", "ends_sha256", "path"])


def _merged(level: DataFrame, depth: int) -> DataFrame:
    """Finished nodes of one level from the conversations ending there and the surviving nodes below."""
    last = F.try_element_at("path", F.lit(-1))["words"]
    nodes = level.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.max("ends_sha256").alias("ends_sha256"))
    saved = F.col("below") + (F.col("n_convs") - 1) * F.coalesce(last, F.lit(0))
    parent = _name("above") if depth else F.lit(None).cast("binary")
    return (nodes.withColumn("above", F.slice("path", 1, max(depth - 1, 0)))
            .select(F.lit(depth).alias("depth"), _name("path").alias("node"), parent.alias("parent"), "conv_id", "n_convs",
                    "n_children", "n_leaves", saved.alias("saved_tokens"), "ends_sha256", "path"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, few_turns: int = FEW_TURNS) -> DataFrame:
    """Every node of the prefix trie over rows of (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds conversations without any turn, which end at the root. Columns: conv_id,
    the smallest id of the conversations that start with the node's turns; depth; parent_conv_id, the same of
    its parent; n_convs, n_children, n_leaves (childless nodes at or below it); saved_tokens, the words that
    sharing turns at or below it saves; ends_sha256 of the sorted ids that end at the node. Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    paths = _paths(turns)
    if conversations is not None:
        paths = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
                 .join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.array().cast(_PATH[5:])).alias("path")))
    ended = store(_ended(store(paths, "paths")), "conversations").withColumn("depth", F.size("path"))
    ending = dict(ended.groupBy("depth").count().collect())
    if not ending:
        return spark.createDataFrame([], f"conv_id long, depth long, parent_conv_id long, {_SUMS[14:]}")

    # Find the deepest levels that hold few turns in all.
    depth, surviving, turns_below = max(ending), 0, 0
    while depth > 1:
        surviving += ending.get(depth, 0)
        turns_below += surviving
        if turns_below > few_turns:
            break
        depth -= 1
    levels = new_path(spark, "trie")
    deep = (ended.where(F.col("depth") > depth).groupBy(F.element_at("path", depth + 1)["node"])
            .applyInPandas(lambda rows: _peel_subtree(rows, depth + 1), f"{_NODE}, {_PATH}"))
    deep.write.parquet(f"{levels}/part=deep")
    schema = f"{_NODE}, {_PATH}"
    below = spark.read.schema(schema).parquet(f"{levels}/part=deep").where("path is not null")

    for d in range(depth, -1, -1):
        zero = F.lit(0).cast("long")
        surviving = below.select(F.slice("path", 1, d).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("child"),
                                 "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))
        new = ended.where(F.col("depth") == d).select("path", "conv_id", "n_convs", zero.alias("child"), zero.alias("n_leaves"),
                                                      zero.alias("saved_tokens"), "ends_sha256")
        _merged(surviving.unionByName(new), d).write.parquet(f"{levels}/part={d}")
        below = spark.read.schema(schema).parquet(f"{levels}/part={d}")

    nodes = spark.read.schema(_NODE).parquet(levels)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
