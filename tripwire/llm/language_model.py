"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Executors count the n-grams of the training texts. They are dealt to shards by
their context, the words before the last one, so that all that may follow a
context lies in one shard. A shard stores its n-grams as sorted arrays of hashes with
their counts, and for each context its total and how many words follow it
once, twice and three times. It then hands on the shorter n-grams, each with
the number of different words that it was seen after, which is what Kneser-Ney
smoothing counts below the highest order.

The arrays are files in the shared run folder. Workers map them into memory,
where they need no more of it than the pages that they touch. Counts by hash
never meet in the driver; it gets a few sums for each shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.text import mix, text_blocks, text_udf, words_of
from tripwire.workspace import materialize, new_run_dir

ORDER = 2
SHARD_NGRAMS = 1 << 20
HELD_TOKENS = 1 << 20  # that a task counts before it hands the counts on
START, END = np.uint64(0), np.uint64(1)
SCORE = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def tokens_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(token, bounds) of texts: hashes of their words with A-Z in lower case, each text followed by an end."""
    words = words_of(text)
    return np.insert(words.hashes(lower=True), words.first[1:], END), words.first + np.arange(len(words.first))


def contexts_of(token: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """For each token the hash of the words before it: one, two, and so on up to ``order`` - 1."""
    begin = np.repeat(bounds[:-1], np.diff(bounds))
    place = np.arange(len(token))
    context, out = np.zeros(len(token), np.uint64), []
    for back in range(1, order):
        before = np.where(place - back >= begin, token[np.maximum(place - back, 0)], START)
        context = mix(context * np.uint64(0x9E3779B97F4A7C15) + before + np.uint64(back))
        out.append(context)
    return out


def ngram_key(columns: list[np.ndarray]) -> np.ndarray:
    """A hash of n-grams, given as tokens and, for more than one word, the hashes of their contexts, the longest first."""
    token = columns[0] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mix(columns[1] ^ token if len(columns) > 1 else token)


def summed(columns: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """One entry for each n-gram, in order of its key: its columns, its summed counts and its key."""
    key = ngram_key(columns)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    sums = [np.add.reduceat(c[order], first) if len(first) else c for c in counts]
    return [c[order[first]] for c in columns], sums, key[first]


def shard_of(columns: list[np.ndarray], bits: int) -> np.ndarray:
    """Where n-grams are: with their context, single words by themselves."""
    by = columns[min(1, len(columns) - 1)]
    return (mix(by) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(by), np.int64)


def dealt(bits: int, columns: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row for each shard that gets some of the n-grams, with their columns and counts as bytes."""
    shard = shard_of(columns, bits)
    order = np.argsort(shard, kind="stable")
    own, first = np.unique(shard[order], return_index=True)
    parts = [np.split(x[order], first[1:]) if len(own) else [] for x in (*columns, *counts)]
    yield pa.RecordBatch.from_pydict({
        "shard": pa.array(own.astype(np.int32)), "sums": pa.nulls(len(own), pa.list_(pa.int64())),
        "parts": pa.array([[x.tobytes() for x in of] for of in zip(*parts, strict=True)], pa.list_(pa.binary())),
    })


DEALT = "shard int, sums array<bigint>, parts array<binary>"


def _file(folder: str, n: int, shard: int, name: str) -> str:
    return os.path.join(folder, f"{n}-{shard}-{name}.npy")


def _store(folder: str, n: int, shard: int, **arrays: np.ndarray) -> None:
    """Each file appears whole under its name, also if a task is tried again."""
    for name, array in arrays.items():
        path = _file(folder, n, shard, name)
        part = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
        with open(part, "wb") as file:
            np.save(file, array)
        os.replace(part, path)


@dataclass
class LanguageModel:
    """folder: of the arrays; sums: by n the number of n-grams seen once, twice, three and four times, of all of them, of their counts and of their training tokens."""

    folder: str
    order: int
    bits: int
    sums: dict[int, list[int]] = field(default_factory=dict)

    def __getstate__(self) -> dict[str, object]:
        return {k: v for k, v in self.__dict__.items() if k != "_maps"}  # each worker maps the files itself

    @property
    def train_tokens(self) -> int:
        return self.sums[1][6]

    def discounts(self, n: int) -> np.ndarray:
        """What is taken from counts of 0, 1, 2 and more; 3/4 where there are too few n-grams to tell."""
        once, twice, thrice, four = self.sums[n][:4]
        if not (once and twice and thrice and four):
            return np.array([0, 0.75, 0.75, 0.75])
        share = once / (once + 2 * twice)
        return np.array([0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]).clip([0, 0.01, 0.01, 0.01], [0, 1, 2, 3])

    def _found(self, n: int, context: np.ndarray | None, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By token the count of its n-gram, its training count (for n = 1) and the sums of its context."""
        count, plain, about = np.zeros(len(token), np.int64), np.zeros(len(token), np.int64), np.zeros((len(token), 4), np.int64)
        columns = [token] if context is None else [token, context]
        key, shard = ngram_key(columns), shard_of(columns, self.bits)
        order = np.lexsort((key, shard))  # neighbouring searches touch neighbouring pages
        own, first = np.unique(shard[order], return_index=True)
        for s, some in zip(own.tolist(), np.split(order, first[1:]) if len(own) else [], strict=True):
            self._look_up(n, s, "keys", key[some], some, {"counts": count} | ({"plain": plain} if n == 1 else {}))
            if n > 1:
                self._look_up(n, s, "contexts", context[some], some, {"about": about})
        if n == 1:
            once, twice, thrice, _, every, total, _ = self.sums[1]
            about[:] = total, once, twice, every - once - twice
        return count, plain, about

    def _array(self, n: int, shard: int, name: str) -> np.ndarray:
        maps = self.__dict__.setdefault("_maps", {})
        if (n, shard, name) not in maps:
            path = _file(self.folder, n, shard, name)
            maps[n, shard, name] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return maps[n, shard, name]

    def _look_up(self, n: int, shard: int, name: str, wanted: np.ndarray, place: np.ndarray, into: dict[str, np.ndarray]) -> None:
        """Find the wanted hashes in a sorted array, and put what other arrays have beside them at their places."""
        array = self._array(n, shard, name)
        if len(array):
            at = np.minimum(np.searchsorted(array, wanted), len(array) - 1)
            hit = np.flatnonzero(array[at] == wanted)
            for beside, values in into.items():
                values[place[hit]] = self._array(n, shard, beside)[at[hit]]

    def chances(self, token: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability, training count) of each token after those before it."""
        chance = np.full(len(token), 1 / (self.sums[1][4] + 1))  # all words that were never seen are one
        known = np.zeros(len(token), np.int64)
        for n, context in enumerate([None, *contexts_of(token, bounds, self.order)], 1):
            count, plain, about = self._found(n, context, token)
            known = plain if n == 1 else known
            discount = self.discounts(n)
            total = np.maximum(about[:, 0], 1)
            spared = about[:, 1:] @ discount[1:]
            own = np.maximum(count - discount[np.minimum(count, 3)], 0)
            chance = np.where(about[:, 0] > 0, (own + spared * chance) / total, chance)
        return chance, known

    def score(self, text: pa.Array) -> pa.Array:
        """Of each text the number of its tokens, of those that were seen in training, its score by single words with one added to each count, and its log10 probability."""
        token, bounds = tokens_of(text)
        chance, known = self.chances(token, bounds)
        base = np.log10((known + 1) / (self.train_tokens + self.sums[1][4] + 1))
        first = bounds[:-1]
        columns = {
            "n_tokens": np.diff(bounds), "n_known": np.add.reduceat((known > 0).astype(np.int64), first) if len(first) else first,
            "base_score": np.add.reduceat(base, first) if len(first) else base, "score": np.add.reduceat(np.log10(chance), first) if len(first) else base,
        }
        return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], list(columns))

    def scores(self, text: Column | str) -> Column:
        """:meth:`score` as a function of a text column."""
        return text_udf(SCORE)(self.score)(text)


def train(docs: DataFrame, order: int = ORDER, shard_ngrams: int = SHARD_NGRAMS) -> LanguageModel:
    """A model of the texts of ``docs`` (column ``text``), from n-grams of up to ``order`` words.

    A null text is an empty one, which is an end alone; repeated rows count
    each; without rows, all tokens are unknown. The session's run folder has to
    be one that all executors can open as files.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    if "://" in folder:
        raise ValueError(f"workers can't map files of {folder} into memory; set spark.checkpoint.dir to a mounted folder")
    os.makedirs(folder)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // 8 // shard_ngrams)).bit_length()
    model = LanguageModel(folder, order, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(x) for x in zip(*held, strict=True)]
            held.clear()
            columns, (n,), _ = summed(columns, [np.ones(len(columns[0]), np.int64)])
            yield from dealt(bits, columns, [n, n])

        for block in text_blocks(batches):
            token, bounds = tokens_of(block.column("text"))
            held.append([token, *contexts_of(token, bounds, order)[::-1]])
            if sum(len(x[0]) for x in held) > HELD_TOKENS:
                yield from counted()
        if held:
            yield from counted()

    def merge(n: int, shard: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Store a shard's n-grams; give its sums and the n-grams of one word less."""
        kinds = [np.uint64] * n + [np.int64] * 2
        parts = [np.concatenate([np.frombuffer(part[i], kind) for part in rows["parts"].to_pylist()]) for i, kind in enumerate(kinds)]
        columns, (times, plain), key = summed(parts[:n], parts[n:])
        _store(folder, n, shard, keys=key, counts=times.astype(np.min_scalar_type(times.max())))
        if n == 1:
            _store(folder, n, shard, plain=plain)
        else:
            contexts, which = np.unique(columns[1], return_inverse=True)
            seen = [np.bincount(which, x, len(contexts)).astype(np.int64) for x in (times, times == 1, times == 2, times > 2)]
            _store(folder, n, shard, contexts=contexts, about=np.stack(seen, axis=1))
            shorter = [columns[0], *columns[2:]]
            shorter, sums, _ = summed(shorter, [np.ones(len(plain), np.int64), plain])
            yield from dealt(bits, shorter, sums)
        sums = [*(int((times == i).sum()) for i in (1, 2, 3, 4)), len(times), int(times.sum()), int(plain.sum())]
        yield pa.RecordBatch.from_pydict({"shard": pa.array([-1], pa.int32()), "sums": pa.array([sums], pa.list_(pa.int64())), "parts": pa.nulls(1, pa.list_(pa.binary()))})

    ngrams = docs.select("text").mapInArrow(count, DEALT)
    for n in range(order, 0, -1):

        def merged(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(merge(n, key[0].as_py(), rows))

        ngrams = materialize(spark, ngrams.groupBy("shard").applyInArrow(merged, DEALT), "ngrams")
        sums = ngrams.where("shard = -1").select(*(F.sum(F.get("sums", F.lit(i))) for i in range(7))).first()
        model.sums[n] = [x or 0 for x in sums]
        ngrams = ngrams.where("shard >= 0")
    return model
