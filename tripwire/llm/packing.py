"""Best-fit packing of documents into training sequences of a fixed length.

Documents become token ids, those longer than a sequence are cut into pieces,
and the pieces are packed in bulk-synchronous rounds from the longest to the
shortest. A round takes all pieces of one length: a successor sweep finds the
smallest gap that holds them, a piece's rank among its equals decides which
sequence with that gap it gets, the gaps shrink, and what is left goes to the
next larger gap or opens sequences. Pieces of one length are alike, and so are
gaps, so the state of the rounds is a count per length, never more numbers
than a sequence has places; ranks and places of the pieces are computed by all
executors. The result is that of best-fit decreasing over the whole corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.text import text_blocks
from tripwire.llm.token_ids import TokenIds
from tripwire.workspace import materialize

CAPACITY = 4096
BUCKETS = 64


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` token ids: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds.load(tokenizer)
        for block in text_blocks(batches):
            ids, first = encoder.encode(block.column("text"), end_id)
            length = np.diff(first)
            n = -(-length // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            size = np.minimum(capacity, length[row] - start)
            begin = first[row] + start
            cut = [ids[a : a + k] for a, k in zip(begin.tolist(), size.tolist(), strict=True)]
            columns = {
                "doc_id": block.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(size), "ids_crc32": pa.array([zlib.crc32(x) for x in cut], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(np.cumsum(size) - size, size.sum()), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows of (length, rank, sequence, each, offset), sorted: the pieces of this
    length from this rank on fill the sequences from this one on, ``each`` of
    them in a sequence, from this offset on. A gap shrinks by more than half
    whenever it is used, so there are at most some ``3 * capacity *
    log2(capacity)`` rows however many pieces there are.
    """
    gaps: list[int] = []  # sizes of gaps, sorted
    having: dict[int, list[tuple[int, int]]] = {}  # by gap: runs of sequences (first, how many)
    plan, opened = [], 0
    for length in range(capacity, 0, -1):
        rank, left = 0, int(counts[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                gap = gaps[at]
                first, n = having[gap].pop()
                if not having[gap]:
                    del gaps[at], having[gap]
            each = gap // length
            used = min(n, -(-left // each))
            placed = min(left, used * each)
            plan.append((length, rank, first, each, capacity - gap))
            rest = placed - (used - 1) * each  # pieces in the last sequence
            for new, begin, size in ((gap - each * length, first, used - 1), (gap - rest * length, first + used - 1, 1), (gap, first + used, n - used)):
                if new and size:
                    if new not in having:
                        insort(gaps, new)
                    having.setdefault(new, []).append((begin, size))
            rank, left = rank + placed, left - placed
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, buckets: int = BUCKETS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a doc_id, a piece number and a length from 1 to ``capacity``.

    ``pieces`` is read twice and should be stored. Counts by length and hash
    bucket, ``capacity * buckets`` at most, go to the driver; buckets split
    lengths that many documents share.
    """
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)).cast("int"))
    counts = np.zeros((capacity + 1, buckets), np.int64)
    found = pieces.groupBy(F.col("length").cast("int").alias("length"), "_bucket").count().toArrow()
    counts[found["length"].to_numpy(), found["_bucket"].to_numpy()] = found["count"].to_numpy()
    before = np.cumsum(counts, axis=1) - counts
    plan = best_fit(counts.sum(axis=1), capacity)
    far = int(counts.sum()) + 1
    keys = plan[:, 0] * far + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = before[length, batch.column("_bucket").to_numpy()] + batch.column("_rank").to_numpy() - 1
            step = plan[np.searchsorted(keys, length * far + rank, side="right") - 1]
            ahead = rank - step[:, 1]
            each = np.maximum(step[:, 3], 1)
            batch = batch.drop_columns(["_bucket", "_rank"])
            yield batch.append_column("sequence_id", pa.array(step[:, 2] + ahead // each)).append_column("offset", pa.array(step[:, 4] + ahead % each * length))

    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")).cast("long"))
    schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in pieces.schema if c.name != "_bucket")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack all documents (doc_id, text): one row per piece with its sequence and its offset there.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read; ``end_id`` ends each document. A null text is empty, which leaves
    the end id alone. Repeated rows are packed each for itself; further columns
    of ``docs`` are left out; an empty table gives no pieces.
    """
    return pack(materialize(docs.sparkSession, tokenized_pieces(docs, tokenizer, capacity, end_id, with_ids), "packing"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of pieces packed ``with_ids``: sequence_id, ids and the documents in it, in order."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id", F.flatten("inside.ids").alias("ids"), F.col("inside.doc_id").alias("doc_ids")
    )
