"""A reproducible shuffle into shards, by a Feistel permutation of global row numbers.

Rows are numbered without gaps in an order that depends on their key alone.
A Feistel network permutes the numbers; where it leads out of their range it
is applied again until it leads back (cycle walking), which keeps it
one-to-one. A row's shard and slot then follow from its place by arithmetic,
and the row at a given shard and slot from the inverse.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.text import mix

ROUNDS = 6
BUCKETS = 4096


def permute(numbers: np.ndarray, total: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The place of each number below ``total`` in the shuffle of ``seed``, or with ``inverse`` the number at a place."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * ROUNDS % (1 << 63)))
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> shift, out[outside] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[outside] = left << shift | right
        outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n_shards: int, total: int, seed: int = 0) -> int:
    """The global row number that ``assign_shards`` puts at a slot of a shard."""
    return int(permute(np.array([slot * n_shards + shard]), total, seed, inverse=True)[0])


def assign_shards(rows: DataFrame, keys: list[str], n_shards: int, seed: int = 0, buckets: int = BUCKETS) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (all from 0) to every row.

    Row numbers follow (hash bucket of the first key, keys): the same rows get
    the same numbers on any cluster and file layout. Rows that are equal in
    all keys may swap places. Shards differ by one row at most, and slots have
    no gaps. Nulls are ordinary key values; columns that already have one of
    the three names are replaced; an empty table stays empty.

    Only counts per bucket go to the driver, ``buckets`` numbers at most. Each
    bucket is sorted in one task: use more buckets for more than some 10**10 rows.
    """
    bucket = F.pmod(F.xxhash64(F.col(keys[0])), F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for b, n in rows.groupBy(bucket.alias("bucket")).count().collect():
        counts[b] = n
    first, total = np.cumsum(counts) - counts, int(counts.sum())

    @F.pandas_udf("row_number long, place long")
    def place(b: pd.Series, n: pd.Series) -> pd.DataFrame:
        number = first[b.to_numpy()] + n.to_numpy() - 1
        return pd.DataFrame({"row_number": number, "place": permute(number, total, seed)})

    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)).cast("long")
    placed = rows.withColumn("_bucket", bucket).withColumn("_placed", place("_bucket", in_bucket))
    at: Column = F.col("_placed.place")
    return placed.withColumns(
        {"row_number": F.col("_placed.row_number"), "shard": (at % n_shards).cast("int"), "slot": F.expr(f"_placed.place div {n_shards}")}
    ).drop("_bucket", "_placed")
