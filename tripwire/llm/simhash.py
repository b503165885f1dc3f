"""Near-duplicate documents by SimHash fingerprints, compared around the anchors of a covering code.

Two fingerprints that differ in at most four of 64 bits differ in at most one
bit of some third of them. Fifteen bits of each third belong to a Hamming code,
whose codewords cover all words within one bit, and the others stand for
themselves: together they are the anchors. Each fingerprint has a home, its
nearest anchor in each third, and is also sent to every anchor within the
covering radius plus the one bit. Any two that link then meet at the home of
one of them, where all 64 bits are compared. Links become components.

Equal fingerprints are one row before they are compared. Home rows of an
anchor with very many of them are spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import components
from tripwire.llm.text import text_udf, words_of
from tripwire.workspace import materialize

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
#: First bit and length of the parts; of each, 15 bits are coded.
PARTS = ((0, 21), (21, 21), (42, 22))
CODED = 15
HOMES_PER_TASK = 4096
PAIRS_AT_ONCE = 1 << 19

#: For each 15-bit word the bit that leads to its codeword (0: it is one), and the bits that lead to all codewords within two.
_SYNDROME = np.zeros(1 << CODED, np.int64)
for _bit in range(CODED):
    _SYNDROME ^= np.where(np.arange(1 << CODED) >> _bit & 1, _bit + 1, 0)


def _flip(position: np.ndarray) -> np.ndarray:
    return np.where(position > 0, 1 << np.maximum(position - 1, 0), 0)


@text_udf("bigint")
def fingerprint(text: pa.Array) -> pa.Array:
    """The SimHash of four-word shingles (A-Z in lower case, repeats counted) as a signed number; 0 without words.

    A text of fewer words is one shingle.
    """
    words = words_of(text)
    joined, place = words.joined(lower=True)
    n = np.diff(words.first)
    shingles = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    first = np.append(0, np.cumsum(shingles))
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    last = np.minimum(begin + SHINGLE_WORDS, np.repeat(words.first[1:], shingles))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(place[begin].tolist(), (place[last] - 1).tolist(), strict=True)), np.uint64, len(begin))

    out = np.zeros(len(n), np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, first[filled], axis=0, dtype=np.int32)
        out[filled] = np.packbits(2 * ones > shingles[filled, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return pa.array(out.view(np.int64))


def anchors_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, index of the fingerprint, whether it is at home there) of every anchor that a fingerprint is sent to."""
    prints = prints.view(np.uint64)
    every = np.arange(len(prints))
    anchor, index, home = [], [], []

    def send(part: int, at: np.ndarray, which: np.ndarray, is_home: bool) -> None:
        anchor.append(at | part << 24)
        index.append(which)
        home.append(np.full(len(which), is_home))

    for part, (first, length) in enumerate(PARTS):
        bits = (prints >> np.uint64(first) & np.uint64((1 << length) - 1)).astype(np.int64)
        coded, rest = bits & (1 << CODED) - 1, bits >> CODED << CODED
        syndrome = _SYNDROME[coded]
        nearest = coded ^ _flip(syndrome)
        send(part, nearest | rest, every, True)
        for bit in range(CODED, length):
            send(part, nearest | rest ^ 1 << bit, every, False)
        for bit in range(1, CODED + 1):  # two flips whose positions have the syndrome as their exclusive or lead to a codeword
            other = syndrome ^ bit
            pair = np.flatnonzero((syndrome > 0) & (bit < other))
            send(part, (coded ^ 1 << (bit - 1) ^ _flip(other))[pair] | rest[pair], every[pair], False)
    return np.concatenate(anchor), np.concatenate(index), np.concatenate(home)


def _links(group: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each group, home rows against all; groups are sorted, home rows first."""
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(start, len(group)))
    homes = np.add.reduceat(home.astype(np.int64), start)
    left, right = [], []
    row_home, row_start = np.repeat(homes, size), np.repeat(start, size)
    # Each row meets the home rows before it in its group: home pairs once, visitors all.
    meets = np.minimum(np.arange(len(group)) - row_start, row_home)
    total = np.cumsum(meets)
    begin = 0
    while begin < len(group):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PAIRS_AT_ONCE, side="right")))
        n = meets[begin:end]
        a = np.repeat(np.arange(begin, end), n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(row_start[begin:end], n)
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        left.append(a[near])
        right.append(b[near])
        begin = end
    return spanning(np.concatenate(left), np.concatenate(right), len(group))


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node that it is connected to): what a and b connect, with fewer links than nodes."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            break
    node = np.flatnonzero(root != np.arange(n))
    return node, root[node]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that connect all those within ``max_bits`` (4 at most) of each other."""
    if max_bits >= 2 * len(PARTS):
        raise ValueError("the parts are too few for this distance")
    spark = prints.sparkSession

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy()
            anchor, index, home = anchors_of(fp)
            yield pa.RecordBatch.from_pydict({"anchor": pa.array(anchor.astype(np.int32)), "home": pa.array(home), "fp": pa.array(fp[index])})

    sent = prints.select("fp").mapInArrow(send, "anchor int, home boolean, fp long")
    # At most one anchor in HOMES_PER_TASK / 3 fingerprints is crowded, and never more than there are anchors.
    crowded = sent.where("home").groupBy("anchor").count().where(F.col("count") > HOMES_PER_TASK).collect()
    tasks = {r["anchor"]: -(-r["count"] // HOMES_PER_TASK) for r in crowded}
    if tasks:
        split = spark.createDataFrame(list(tasks.items()), "anchor int, tasks int")
        sent = sent.join(split, "anchor", "left").fillna(1, ["tasks"])
        own = F.array(F.pmod(F.xxhash64("fp"), F.col("tasks")).cast("int"))
        everywhere = F.sequence(F.lit(0), F.col("tasks") - 1)
        # A home row is at home in one task and a visitor in the others, so that homes of different tasks meet.
        sent = sent.withColumn("task", F.explode(everywhere)).withColumn("home", F.col("home") & (F.col("task") == own[0]))
    else:
        sent = sent.withColumn("task", F.lit(0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None

        def links(rows: pa.Table) -> pa.RecordBatch:
            fp = rows["fp"].to_numpy()
            group = rows["anchor"].to_numpy().astype(np.int64) << 32 | rows["task"].to_numpy()
            a, b = _links(group, fp.view(np.uint64), rows["home"].to_numpy(), max_bits)
            return pa.RecordBatch.from_pydict({"a": pa.array(fp[a]), "b": pa.array(fp[b])})

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kept = pa.concat_tables([kept, rows]) if kept is not None else rows
            group = kept["anchor"].to_numpy().astype(np.int64) << 32 | kept["task"].to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            if whole:
                yield links(kept.slice(0, whole))
                kept = kept.slice(whole)
        if kept is not None and kept.num_rows:
            yield links(kept)

    dealt = sent.repartition("anchor", "task").sortWithinPartitions("anchor", "task", F.desc("home"))
    return dealt.mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id that links lead to, itself included) of every document.

    Texts without words have fingerprint 0 and link like others; a null text
    is such a text. A null doc_id belongs to a component but never names it.
    Repeated rows each have their row; an empty table gives none.
    """
    prints = materialize(docs.sparkSession, docs.select("doc_id", fingerprint("text").alias("fp")), "fingerprints")
    each = materialize(docs.sparkSession, prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-groups")
    found = components(near_links(each, max_bits)).withColumnRenamed("node", "fp")
    member = each.join(found, "fp", "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    named = member.groupBy("component").agg(F.min("least").alias("component_id"))
    member = member.join(named, "component").select("fp", "component_id")
    return prints.join(member, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_copies(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, with all columns.

    Of rows with the same id one stays, and one without an id only if no row of
    its group has one. Different texts that share an id are judged each for itself.
    """
    # Stored, so that the numbers hold.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number"))
    rows = materialize(docs.sparkSession, rows, "numbered-documents")
    prints = rows.select("number", "row.doc_id", fingerprint("row.text").alias("fp"))
    prints = materialize(docs.sparkSession, prints, "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "number")).alias("first")
    each = materialize(docs.sparkSession, prints.groupBy("fp").agg(first), "fingerprint-groups")
    found = components(near_links(each, max_bits)).withColumnRenamed("node", "fp")
    member = each.join(found, "fp", "left").select("first", F.coalesce("component", "fp").alias("component"))
    kept = member.groupBy("component").agg(F.min("first").alias("first")).select("first.number")
    # Hashing the numbers spares a sort of the texts.
    return rows.join(kept.hint("shuffle_hash"), "number", "left_semi").select("row.*")
