"""The tree of openings that conversations share, with what sharing them saves.

Each distinct sequence of first turns is a node.  A prefix is known by a
digest that grows turn by turn, so long conversations can be cut into blocks.
Nodes are first counted by digest over the whole table.  Then blocks of
conversations are dealt into shards; a shard numbers its nodes by a minimal
perfect hash, keeps their figures in flat arrays and adds them up along the
parents' slots, deepest nodes first.  A node counts in the shard of its first
member only, so the shards' sums add up to those of the whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetrecon.llm.grams import mixed
from assetrecon.llm.tables import stored

BLOCK_TURNS = 1024
SHARD_ROWS = 500_000
# Members of a node are first joined to text by ranges of so many ids.
ID_RANGE_BITS = 12
DIGEST = ["a", "b"]
PARENT = ["parent_a", "parent_b"]
SUMS = ["n_children", "n_leaves", "saved_tokens"]


def block_of(place: str) -> Column:
    return F.floor(F.col(place) / BLOCK_TURNS)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, ``position`` from 0, role and text of each turn, with null role or text as empty.

    Turns are in the order of ``turn``, null first; role and text decide
    between equal ones, and repeated rows are turns of their own.  Turns with
    a null conv_id belong to no conversation and are left out.  Long
    conversations are ordered in blocks, so none needs a single task.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(block_of("turn"), F.lit(-(1 << 62))).alias("block"),
    )
    sizes = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = sizes.select("conv_id", "block", F.sum("size").over(before).alias("before")).where("before > 0")
    within = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")) - 1
    return rows.withColumn("within", within).join(later, ["conv_id", "block"], "left").select(
        "conv_id", (F.coalesce("before", F.lit(0)) + F.col("within")).alias("position"), "role", "text"
    )


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix: depth, its digest and its parent's, the last text's bytes, whether more follows.

    A digest is the exclusive or of its turns' hashes, two of 64 bits, each
    over the turn's position, role and text.  The empty prefix has digest 0
    and counts as its own parent.
    """
    hashed = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(name) for seed, name in enumerate(DIGEST)]
    rows = stored(
        ordered_turns(turns).select(
            "conv_id", "position", *hashed, F.octet_length("text").cast("long").alias("bytes"), block_of("position").alias("block")
        ),
        "turns",
    )
    blocks = rows.groupBy("conv_id", "block").agg(*[F.bit_xor(c).alias(c) for c in DIGEST])
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv_id", "block", *[F.bit_xor(c).over(before).alias(f"before_{c}") for c in DIGEST]).where("block > 0")
    within = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    grown = rows.select("*", *[F.bit_xor(c).over(within).alias(f"within_{c}") for c in DIGEST]).join(carried, ["conv_id", "block"], "left")
    digest = {c: F.col(f"within_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in DIGEST}
    lengths = rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"))
    none = F.lit(0).cast("long")
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", none.alias("depth"), *[none.alias(c) for c in (*DIGEST, *PARENT, "bytes")], F.col("depth").isNotNull().alias("continues")
    )
    nodes = grown.select(
        "conv_id", (F.col("position") + 1).alias("depth"), *[digest[c].alias(c) for c in DIGEST],
        *[digest[c].bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c in DIGEST], "bytes",
    ).join(lengths.withColumn("last", F.lit(True)), ["conv_id", "depth"], "left")
    return stored(roots.unionByName(nodes.withColumn("continues", F.col("last").isNull()).drop("last")), "prefixes")


class NodeTable:
    """A minimal perfect hash from digests to the slots 0 to n - 1.

    Digests that meet no other one at their place of a level get the next free
    slots; the others go on to the next level.  Each slot keeps its digest, so
    every lookup is verified.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.a, self.b = np.zeros(len(a), np.uint64), np.zeros(len(b), np.uint64)
        used = 0
        while len(a):
            at = self.place(a, b, len(self.levels), 2 * len(a))
            alone = np.bincount(at, minlength=2 * len(a))[at] == 1
            slots = np.full(2 * len(a), -1, np.int64)
            slots[at[alone]] = used + np.arange(int(alone.sum()))
            self.a[slots[at[alone]]], self.b[slots[at[alone]]] = a[alone], b[alone]
            self.levels.append(slots)
            used, a, b = used + int(alone.sum()), a[~alone], b[~alone]

    @staticmethod
    def place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a + mixed(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table doesn't hold."""
        found, left = np.full(len(a), -1, np.int64), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            slot = slots[self.place(a[left], b[left], level, len(slots))]
            right = (slot >= 0) & (self.a[slot] == a[left]) & (self.b[slot] == b[left])
            found[left[right]] = slot[right]
            left = left[~right]
        return found


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard's nodes with the children, childless nodes and savings that count here.

    Sums move from node to parent within a block; what comes from a
    conversation's later blocks is already in its last row of this one.
    """
    table = pa.Table.from_batches(list(batches))
    if not len(table):
        return
    column = {name: table.column(name).to_numpy() for name in table.column_names}
    a, b, up_a, up_b = (column[c].view(np.uint64) for c in (*DIGEST, *PARENT))
    digests = np.unique(np.stack([np.concatenate([a, up_a]), np.concatenate([b, up_b])], axis=1), axis=0)
    nodes, n = NodeTable(*digests.T.copy()), len(digests)
    slot, above, depth = nodes.slots(a, b), nodes.slots(up_a, up_b), column["depth"]
    children = np.zeros(n, np.int64)
    np.add.at(children, above, column["n_children"])
    sums = {name: np.zeros(n, np.int64) for name in SUMS[1:]}
    for name, values in sums.items():
        np.add.at(values, slot, column[name])
    inner = column["inner"].astype(bool)
    parent, level = np.zeros(n, np.int64), np.zeros(n, np.int64)
    parent[slot[inner]], level[slot[inner]] = above[inner], depth[inner]
    order = np.argsort(-level, kind="stable")
    order = order[level[order] > 0]
    for own in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        for values in sums.values():
            np.add.at(values, parent[own], values[own])
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (nodes.a.view(np.int64), nodes.b.view(np.int64), children, *sums.values())], names=[*DIGEST, *SUMS]
    )


def subtree_sums(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """``SUMS`` of every node, by digest."""
    counted = nodes.select(
        "conv_id", "depth", (F.col("depth") > 0).cast("long").alias("n_children"), (~F.col("continues")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    rows = members.select("conv_id", "depth", *DIGEST, *PARENT).join(counted, ["conv_id", "depth"], "left").fillna(0, SUMS)
    rows = stored(rows.withColumn("block", block_of("depth")), "counted")
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in SUMS[1:]])
    after = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    later = blocks.select(
        "conv_id", ((F.col("block") + 1) * BLOCK_TURNS - 1).alias("depth"), *[F.sum(c).over(after).alias(f"later_{c}") for c in SUMS[1:]]
    ).where("later_n_leaves is not null")
    rows = rows.join(later, ["conv_id", "depth"], "left").withColumns(
        {c: F.col(c) + F.coalesce(f"later_{c}", F.lit(0)) for c in SUMS[1:]}
    )
    shards = -(-members.count() // SHARD_ROWS) or 1
    return (
        rows.repartition(shards, "conv_id", "block")
        .select("depth", (F.col("depth") % BLOCK_TURNS > 0).cast("int").alias("inner"), *DIGEST, *PARENT, *SUMS)
        .mapInArrow(add_up, ", ".join(f"{c} long" for c in (*DIGEST, *SUMS)))
        .groupBy(*DIGEST).agg(*[F.sum(c).alias(c) for c in SUMS])
    )


def hashed_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, read part by part."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (a, b), parts in groupby(rows, key=lambda row: row[:2]):
        digest = hashlib.sha256(next(parts)[2].encode())
        for part in parts:
            digest.update(b"," + part[2].encode())
        yield pa.RecordBatch.from_pydict({"a": [a], "b": [b], "ends_sha256": [digest.hexdigest()]})


def ending_members(members: DataFrame) -> DataFrame:
    """For nodes where conversations end: SHA-256 of their ids in ascending order, joined by commas."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    parts = members.where("not continues").groupBy(*DIGEST, F.shiftright("conv_id", ID_RANGE_BITS).alias("part")).agg(F.array_join(ids, ",").alias("ids"))
    return parts.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "part").select(*DIGEST, "ids").mapInArrow(
        hashed_members, "a long, b long, ends_sha256 string"
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the node's smallest member, ``n_convs`` counts its members,
    ``n_leaves`` the childless nodes below it or itself, and ``saved_tokens``
    the text bytes not stored again by keeping shared turns once.
    ``ends_sha256`` covers the ids of members that end here.
    ``conversations`` may name further members, without turns; they end at
    the root.  Other columns are ignored, and an empty table has no nodes.
    """
    members = prefixes(turns, turns if conversations is None else conversations)
    nodes = stored(
        members.groupBy(*DIGEST).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("continues").alias("continues"),
            *[F.min(c).alias(c) for c in ("depth", "bytes", *PARENT)],
        ),
        "nodes",
    )
    parents = nodes.select(*[F.col(c).alias(p) for c, p in zip(DIGEST, PARENT)], F.col("conv_id").alias("parent"))
    return (
        nodes.join(subtree_sums(members, nodes), DIGEST).join(ending_members(members), DIGEST, "left").join(parents, PARENT)
        .select(
            "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"), "n_convs", *SUMS,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
