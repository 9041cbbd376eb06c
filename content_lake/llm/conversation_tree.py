"""The tree of shared beginnings of conversations, for reusing work on common prefixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_lake.llm.staging import written

KEY = 16  # bytes of a turn's digest in a path
ROWS = 100_000  # different conversations that a task compares at once
ID_RANGE_BITS = 16  # conversations are listed in blocks of ids that agree above these bits
NODE = (
    "key binary, parent_key binary, chain long, conv_id long, depth long, parent_conv_id long, ending long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, bytes long"
)


class RangeMinimum:
    """Sparse table: the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:-width], below[width:]))
            width *= 2

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of each range from ``first`` to ``last``."""
        level = np.log2(last - first + 1).astype(int)
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            rows = level == k
            found[rows] = np.minimum(self.levels[k][first[rows]], self.levels[k][last[rows] - (1 << k) + 1])
        return found

    def reach(self, row: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """Furthest row down (step 1) or up (step -1) to which every neighbour shares ``least`` or more.

        Value i is what rows i - 1 and i share. A binary search per row, longest ranges first.
        """
        at = row.copy()
        for k in reversed(range(len(self.levels))):
            target = at + step * (1 << k)
            first = np.minimum(at, target) + 1
            inside = np.flatnonzero((target >= 0) & (target < len(self.levels[0])))
            further = inside[self.levels[k][first[inside]] >= least[inside]]
            at[further] = target[further]
        return at


def shared_turns(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Number of first turns that each sorted path shares with the one before; -1 for the first path."""
    shared = np.minimum(length, np.concatenate([[0], length[:-1]]))
    row = np.repeat(np.arange(len(length)), shared)
    place = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = (turns[start[row] + place] != turns[start[row - 1] + place]).any(axis=1)
    np.minimum.at(shared, row[differ], place[differ])
    shared[0] = -1
    return shared


def prefix_keys(path: bytes) -> np.ndarray:
    """Digest of each beginning of a path, the empty one first."""
    digest, keys = hashlib.md5(usedforsecurity=False), []
    for at in range(0, len(path) + 1, KEY):
        keys.append(digest.digest())
        digest.update(path[at : at + KEY])
    return np.array(keys, object)


def nodes_of(paths: pd.DataFrame, part: int) -> Iterator[pd.DataFrame]:
    """Nodes of the tree of sorted, different paths.

    A prefix is new in the first path that has it, so (path, depth) lists the nodes with
    each subtree in one piece. Right extents give a node's members, left extents its parent.
    Nodes that reach the first or last path may go on in another part. They carry a key,
    count only what lies below them without a key, and are listed once for each of the two
    paths (``chain``), the second time with zeros.
    """
    n, path = len(paths), paths["path"].tolist()
    length = np.array([len(p) // KEY for p in path], np.int64)
    start = np.cumsum(length) - length
    shared = shared_turns(np.frombuffer(b"".join(path), "<u8").reshape(-1, 2), start, length)
    neighbours = RangeMinimum(shared)
    new = length - shared
    first = np.concatenate([[0], np.cumsum(new)])
    row = np.repeat(np.arange(n), new)
    depth = np.arange(first[-1]) - first[row] + shared[row] + 1
    right = neighbours.reach(row, depth, 1)
    above = neighbours.reach(row, depth - 1, -1)
    parent = np.where(depth > 0, first[above] + depth - 1 - shared[above] - 1, -1)

    members = np.concatenate([[0], np.cumsum(paths["members"].to_numpy(np.int64))])
    ids = paths["conv_id"].to_numpy(np.int64)
    conv_id, n_convs = RangeMinimum(ids).of(row, right), members[right + 1] - members[row]
    sizes = np.concatenate([*paths["sizes"], [0]]).astype(np.int64)
    size = np.where(depth > 0, sizes[start[row] + depth - 1], 0)
    is_open = (row == 0) | (right == n - 1)
    closed_children = np.bincount(parent[~is_open], minlength=len(row))
    leaf = ~is_open & (closed_children == 0)
    below = lambda values: (total := np.concatenate([[0], np.cumsum(values)]))[first[right + 1]] - total[:-1]

    top, last = prefix_keys(path[0]), prefix_keys(path[-1])
    key = np.full(len(row), None, object)
    key[row == 0] = top
    on_last = (row > 0) & is_open
    key[on_last] = last[depth[on_last]]
    has_open_parent = (parent >= 0) & is_open[parent]
    table = pd.DataFrame({
        "key": key, "parent_key": np.where(has_open_parent, key[parent], None), "chain": 2 * part + on_last, "conv_id": conv_id, "depth": depth,
        "parent_conv_id": pd.Series(conv_id[parent], dtype="Int64").mask(has_open_parent | (parent < 0)),
        "ending": pd.Series(ids[row], dtype="Int64").mask(length[row] != depth), "n_convs": n_convs, "n_children": closed_children,
        "n_leaves": below(leaf), "saved_bytes": below(np.where(is_open, 0, (n_convs - 1) * size)), "bytes": size,
    })
    yield table
    again = table[(row == 0) & (right == n - 1)].copy()
    again["chain"] = 2 * part + 1
    again[["n_convs", "n_children", "n_leaves", "saved_bytes"]] = 0
    yield again


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Written table of each conversation's ``path``, the digests of its turns in order, and their text ``sizes``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    turn = F.when(F.col("position").isNotNull(), F.struct("position", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")))
    told = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return written(told.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.bytes").alias("sizes")), "conversation_paths")


def _completed(parts: DataFrame) -> DataFrame:
    """Nodes found in several parts as one row each, with what lies below them in all parts.

    Each such node is counted on one of the paths that lead through it. A sum from a path's
    end up to its beginning gives every node on it what it has below, so the work grows with
    the number of turns on these paths.
    """
    pieces = parts.where("key is not null")
    nodes = pieces.groupBy("key").agg(
        F.first("parent_key", True).alias("parent_key"), F.min("chain").alias("owner"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.min("ending").alias("ending"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")], F.max("bytes").alias("bytes"),
    )
    children = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = written(nodes.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"), "tree_nodes")
    own = nodes.select("key", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    upwards = "sum(if(chain = owner, {}, 0)) over (partition by chain order by depth desc rows unbounded preceding)"
    sums = (
        pieces.select("key", "chain", "depth").join(own, "key")
        .select("key", F.expr(upwards.format("leaf")).alias("leaves"), F.expr(upwards.format("saved")).alias("saved"))
        .groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    )
    return nodes.join(sums, "key").withColumns({"n_leaves": F.col("n_leaves") + F.col("leaves"), "saved_bytes": F.col("saved_bytes") + F.col("saved")})


def prefix_tree(paths: DataFrame) -> DataFrame:
    """Every different beginning of conversations as a node, from the table of ``conversation_paths``.

    A node is named by the smallest conv_id that starts with it and its depth in turns;
    ``parent_conv_id`` is its parent's. ``ending`` is the smallest conv_id that has no more
    turns, null if all go on. ``n_convs`` counts the conversations below, ``n_leaves`` the
    nodes without children; ``saved_bytes`` is the text that need not be handled again if each
    node is handled once. The root has depth 0. No conversations give no nodes.

    Equal conversations are one path, and sorted paths are dealt in ranges, so no beginning
    is too common for a task.
    """
    different = written(paths.groupBy("path").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("conv_id"), F.first("sizes").alias("sizes")), "different_paths")

    def tree(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            yield from nodes_of(pd.concat(held, ignore_index=True), TaskContext.get().partitionId())

    ranges = different.repartitionByRange(different.count() // ROWS + 1, "path").sortWithinPartitions("path")
    parts = written(ranges.mapInPandas(tree, NODE), "tree_parts")
    shown = ["conv_id", "depth", "parent_conv_id", "ending", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    open_nodes = written(_completed(parts).select("key", "parent_key", *[c for c in shown if c != "parent_conv_id"]), "tree_nodes")
    inside = parts.where("key is null").select("parent_key", *shown)
    rest = open_nodes.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent_key", *shown)
    nodes = inside.union(rest)
    names = open_nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below_open = nodes.where("parent_key is not null").join(names, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("parent_key is null").select(shown).union(below_open.select(shown))


def equal_conversations(paths: DataFrame) -> DataFrame:
    """Conversations that are equal turn by turn: ``ending``, their smallest conv_id, and ``conv_ids``.

    A group is listed in blocks of ascending ids from separate ranges, so a conversation copied any number
    of times is never gathered in one row.
    """
    blocks = paths.groupBy("path", F.shiftright("conv_id", ID_RANGE_BITS).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    smallest = paths.groupBy("path").agg(F.min("conv_id").alias("ending"))
    return blocks.join(smallest, "path").select("ending", "conv_ids")


def ending_digests(groups: DataFrame) -> DataFrame:
    """``ending`` and the SHA-256 of the group's ids, ascending and joined by commas, read block by block."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, digest = None, None
        for batch in batches:
            done = []
            for ending, ids in zip(batch["ending"], batch["ids"]):
                if ending != group:
                    if digest:
                        done.append((group, digest.hexdigest()))
                    group, digest = ending, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["ending", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(group, digest.hexdigest())], columns=["ending", "ends_sha256"])

    texts = groups.select("ending", F.get("conv_ids", F.lit(0)).alias("first"), F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    return texts.repartition("ending").sortWithinPartitions("ending", "first").drop("first").mapInPandas(digests, "ending long, ends_sha256 string")


def tree_report(turns: DataFrame) -> DataFrame:
    """The nodes of the prefix tree with a digest of the conversations that end at each.

    ``turns`` has conv_id, position, role and text; a null position stands for a conversation
    without turns. A null role or text is empty. Rows without conv_id belong to no conversation.
    """
    paths = conversation_paths(turns)
    nodes = written(prefix_tree(paths).withColumnRenamed("saved_bytes", "saved_tokens"), "tree")
    none = nodes.where("ending is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    some = nodes.where("ending is not null").join(ending_digests(equal_conversations(paths)), "ending")
    return none.unionByName(some).drop("ending")
