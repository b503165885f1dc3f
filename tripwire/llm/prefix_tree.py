"""The prefix tree of conversations: what they share from their first turn on.

A turn becomes a code of 16 bytes, which holds its text's size, and a
conversation the row of its turns' codes. These rows are dealt by range to
shards, each of which numbers its own turns in order and builds a ternary
search tree: the turns that can follow a node form a binary search tree, kept
shallow by inserting the median conversation first. One sweep from the
last node to the first then adds up members, leaves and savings.

Only nodes on the way to a conversation at which a shard begins can be in
several shards. The last shard that has such a node counts it as a node, and
each shard adds its own members, so that sums over the shards are right.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.workspace import materialize

CODE_BYTES = 16
MOST_TURNS = 1 << 17  # of a shard, on average
SAMPLES_PER_SHARD = 16
NO_IDS = hashlib.sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_code(role: Column, text: Column) -> Column:
    """32 hexadecimal digits: the start of a digest of role and text, and the text's size in bytes."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"))
    return F.concat(F.left(digest, F.lit(24)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation; path: the codes of its turns, in order."""
    coded = turns.select("conv_id", F.struct("turn", turn_code(F.col("role"), F.col("text")).alias("code")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))["code"]
    return coded.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.unhex(F.array_join(ordered, "")).alias("path"))


@dataclass
class Ending:
    """Conversations that are equal throughout."""

    path: bytes
    n: int
    least: int
    ids_sha256: str


@dataclass
class Tree:
    """A ternary search tree. Node 0 is the root; a node comes after the one that it follows in conversations."""

    turn: list[int] = field(default_factory=lambda: [-1])
    parent: list[int] = field(default_factory=lambda: [-1])
    smaller: list[int] = field(default_factory=lambda: [-1])
    larger: list[int] = field(default_factory=lambda: [-1])
    follows: list[int] = field(default_factory=lambda: [-1])  # any node that follows; the others hang on it

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.smaller, -1), (self.larger, -1), (self.follows, -1)):
            column.append(value)
        return len(self.turn) - 1

    def step(self, at: int, turn: int, insert: bool = False) -> int:
        """The node where ``turn`` follows node ``at``, or -1."""
        side, node, beside = self.follows, self.follows[at], at
        while node >= 0 and self.turn[node] != turn:
            side, beside = (self.smaller if turn < self.turn[node] else self.larger), node
            node = side[node]
        if node < 0 and insert:
            node = side[beside] = self._new(turn, at)
        return node


def medians_first(n: int) -> Iterator[int]:
    """The numbers below n, the middle one of each stretch before the rest of it."""
    stretches = [(0, n)]
    while stretches:
        begin, end = stretches.pop()
        if begin < end:
            middle = (begin + end) // 2
            yield middle
            stretches += [(middle + 1, end), (begin, middle)]


def nodes_of(endings: list[Ending], begins: bytes, next_begins: bytes | None) -> pa.RecordBatch:
    """The nodes of one shard's sorted conversations.

    ``begins`` and ``next_begins`` are where this shard and the next one begin.
    Nodes on the way there have a ``key``, and may be in other shards, too.
    """
    codes, turns = np.unique(np.frombuffer(b"".join(x.path for x in endings), f"V{CODE_BYTES}"), return_inverse=True)
    number = {code.tobytes(): i for i, code in enumerate(codes)}
    size = [int.from_bytes(code.tobytes()[-4:]) for code in codes]
    first = np.append(0, np.cumsum([len(x.path) // CODE_BYTES for x in endings]))
    tree, ends = Tree(), {}
    for i in medians_first(len(endings)):
        at = 0
        for turn in turns[first[i] : first[i + 1]].tolist():
            at = tree.step(at, turn, insert=True)
        ends[at] = endings[i]

    keys, later = {0: b""}, {0} if next_begins is not None else set()
    for path, seen in ((begins, None), (next_begins or b"", later)):
        at, digest = 0, hashlib.md5()
        for i in range(0, len(path), CODE_BYTES):
            code = path[i : i + CODE_BYTES]
            at = tree.step(at, number[code]) if code in number else -1
            if at < 0:
                break
            digest.update(code)
            keys[at] = digest.digest()
            if seen is not None:
                seen.add(at)

    total = len(tree.turn)
    members, least, children, leaves, saved = [0] * total, [None] * total, [0] * total, [0] * total, [0] * total
    for at in range(total - 1, -1, -1):
        if ending := ends.get(at):
            members[at] += ending.n
            least[at] = ending.least if least[at] is None else min(least[at], ending.least)
        counts = at not in later
        leaves[at] += counts and tree.follows[at] < 0
        if at:
            saved[at] += (members[at] - counts) * size[tree.turn[at]]
            up = tree.parent[at]
            members[up] += members[at]
            least[up] = least[at] if least[up] is None else min(least[up], least[at])
            children[up] += counts
            leaves[up] += leaves[at]
            saved[up] += saved[at]
    depth = [0] * total
    for at in range(1, total):
        depth[at] = depth[tree.parent[at]] + 1
    up = tree.parent
    columns = {
        "key": (pa.binary(), [keys.get(at) for at in range(total)]), "parent_key": (pa.binary(), [keys.get(x) for x in up]),
        "conv_id": (pa.int64(), least), "depth": (pa.int64(), depth), "parent_conv_id": (pa.int64(), [None if x < 0 or x in keys else least[x] for x in up]),
        "n_convs": (pa.int64(), members), "n_children": (pa.int64(), children), "n_leaves": (pa.int64(), leaves), "saved_tokens": (pa.int64(), saved),
        "ends_sha256": (pa.string(), [ends[at].ids_sha256 if at in ends else None for at in range(total)]),
    }
    return pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, (kind, values) in columns.items()})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = MOST_TURNS) -> DataFrame:
    """Every node of the prefix tree of conversations (conv_id, turn, role, text), from the root without a turn on.

    A node stands for conversations that are equal up to its depth. Columns:
    conv_id (the smallest of them), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (below or at the node), saved_tokens (bytes
    of text that need not be stored or computed again at the node and below it) and
    ends_sha256 (a digest of the ids of conversations that end there).

    Turns are taken in order of ``turn``, a null first; equal numbers are taken in a fixed
    order. A null role or text is an empty one; a repeated row is a further
    turn; rows without a conv_id are no conversation. ``conversations``
    (conv_id) names conversations that may have no turns, which end at the
    root. Without any conversation there are no rows. A conversation's codes, 16
    bytes for each turn, have to fit in memory; its texts don't.
    """
    spark = turns.sparkSession
    # Ids of equal conversations are listed in stretches of the ids, so that no task gathers all of them.
    stretch = F.expr("shiftright(conv_id, 16)")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    listed = paths(turns, conversations).groupBy("path", stretch.alias("stretch")).agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))
    listed = materialize(spark, listed, "conversation-paths")

    n_turns = F.octet_length("path") / CODE_BYTES
    total = listed.agg(F.sum(n_turns)).first()[0] or 0
    per_shard = int(min(most_turns, max(total / spark.sparkContext.defaultParallelism, 1024)))
    chosen = F.pmod(F.xxhash64("path"), F.lit(max(1, per_shard // SAMPLES_PER_SHARD))) < n_turns
    sample = sorted(bytes(r["path"]) for r in listed.where(chosen).select("path").distinct().collect())
    begins = sample[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("shard", pa.array([bisect_right(begins, x) for x in batch.column("path").to_pylist()], pa.int32()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings: list[Ending] = []
        shard, digest = -1, hashlib.sha256()

        def built() -> pa.RecordBatch:
            endings[-1].ids_sha256 = digest.hexdigest()
            return nodes_of(endings, begins[shard - 1] if shard else b"", begins[shard] if shard < len(begins) else None)

        for batch in batches:
            for row in batch.to_pylist():
                if endings and row["shard"] != shard:
                    yield built()
                    endings = []
                shard = row["shard"]
                if endings and endings[-1].path == row["path"]:
                    endings[-1].n += row["n"]
                    digest.update(b",")
                else:
                    if endings:
                        endings[-1].ids_sha256 = digest.hexdigest()
                    endings.append(Ending(row["path"], row["n"], row["least"], ""))
                    digest = hashlib.sha256()
                digest.update(row["ids"].encode())
        if endings:
            yield built()

    dealt = listed.mapInArrow(deal, "path binary, stretch long, n long, least long, ids string, shard int")
    dealt = dealt.repartition("shard").sortWithinPartitions("shard", "path", "stretch")
    nodes = materialize(spark, dealt.mapInArrow(build, f"key binary, parent_key binary, {NODE}"), "conversation-nodes")
    sums = (F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    shared = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
    )
    # At most the longest conversation's turns for each place between two shards.
    names = F.broadcast(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    found = nodes.where("key IS NULL").unionByName(shared).join(names, "parent_key", "left")
    return found.withColumns({
        "parent_conv_id": F.coalesce("parent_conv_id", "_parent"), "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_IDS)),
    }).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
