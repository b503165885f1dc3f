"""Accept or reject URLs by rules, and those that no rule covers by their characters.

Two character models, one of accepted and one of rejected URLs, give each
character a probability that depends on up to five characters before it;
counts of longer contexts are smoothed with those of shorter ones. A URL is
rejected when its log-likelihood under the rejected model exceeds that under
the accepted one by more than a threshold, per character. URLs that a rule
decides are the training data: four fifths give counts, the rest sets the
threshold.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.text import LOWER, mix, text_blocks, text_udf
from tripwire.workspace import new_run_dir

ORDER = 5
END = 256  # the character after a URL's last byte
SHARD_NGRAMS = 1 << 20  # characters of training URLs for each file of counts
HELD_NGRAMS = 1 << 21  # that a task counts before it hands the counts on
FALSE_REJECTIONS = 0.01
STEPS = 2000  # of the threshold, from -10 to 10
FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """Fits its host and all subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end, in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(?:(?!://).)*+://([^/?#]*+)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(?:(?!://).)*+://[^/?#]*+([^?#]*+)", 1)


def by_rule(host: Column, path: Column, rules: list[Rule], give: str) -> Column:
    """``give`` (name or verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(host, path), F.lit(getattr(rule, give))).otherwise(found)
    return found


def _ngrams(url: pa.Array) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """(row, starts, keys): for each character the URL that it is in, whether it is its first, and for n = 1, 2, ... the n characters up to it.

    Each URL has an end as its last character, and those before its first are
    blanks. A key holds n and the characters themselves, nine bits each.
    """
    url = pc.fill_null(url, "")
    size = pc.binary_length(url).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(url)), size + 1)
    letter = np.full(len(row), END, np.uint64)
    ends = np.cumsum(size + 1) - 1
    inside = np.ones(len(row), bool)
    inside[ends] = False
    letter[inside] = LOWER[np.frombuffer("".join(url.to_pylist()).encode(), np.uint8)]
    letter += np.uint64(1)
    place = np.arange(len(row)) - np.repeat(ends - size, size + 1)

    def keys() -> Iterator[np.ndarray]:
        key = np.zeros(len(row), np.uint64)
        for back in range(ORDER + 1):
            before = np.where(place[back:] >= back, letter[: len(letter) - back], 0).astype(np.uint64)
            key[back:] |= before << np.uint64(9 * back)
            yield key | np.uint64((back + 1) << 9 * (ORDER + 1))

    return row, place == 0, keys()


def _shard(key: np.ndarray, bits: int) -> np.ndarray:
    return (mix(key) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(key), np.int64)


def _summed(key: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its summed counts (a row for each class)."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(counts[:, order], first, axis=1) if len(first) else counts


@dataclass
class UrlModel:
    """Counts of character n-grams in accepted and in rejected URLs, as sorted arrays in files that workers map into memory.

    urls and characters: how many of them each class has.
    """

    folder: str
    bits: int
    urls: list[int]
    characters: list[int]
    threshold: float = 0.0

    def __getstate__(self) -> dict[str, object]:
        return {k: v for k, v in self.__dict__.items() if k != "_maps"}  # each worker maps the files itself

    def path(self, shard: int, name: str) -> str:
        return os.path.join(self.folder, f"{shard}-{name}.npy")

    def _arrays(self, shard: int) -> tuple[np.ndarray, np.ndarray] | None:
        maps = self.__dict__.setdefault("_maps", {})
        if shard not in maps:
            paths = [self.path(shard, name) for name in ("keys", "counts")]
            maps[shard] = tuple(np.load(p, mmap_mode="r") for p in paths) if os.path.exists(paths[1]) else None
        return maps[shard]

    def counts(self, key: np.ndarray) -> np.ndarray:
        """How often accepted and rejected URLs have each n-gram."""
        wanted, which = np.unique(key, return_inverse=True)
        found = np.zeros((2, len(wanted)), np.int64)
        shard = _shard(wanted, self.bits)
        order = np.argsort(shard, kind="stable")
        own, first = np.unique(shard[order], return_index=True)
        for s, some in zip(own.tolist(), np.split(order, first[1:]) if len(own) else [], strict=True):
            if arrays := self._arrays(s):
                keys, counts = arrays
                at = np.minimum(np.searchsorted(keys, wanted[some]), len(keys) - 1)
                hit = keys[at] == wanted[some]
                found[:, some[hit]] = counts[:, at[hit]]
        return found[:, which]

    def score(self, url: pa.Array) -> np.ndarray:
        """Mean log-likelihood ratio of rejected to accepted per character; 0 for an empty or null URL."""
        row, starts, ngrams = _ngrams(url)
        chance = np.full((2, len(row)), 1 / 256)
        context = np.repeat(np.array(self.characters)[:, None], len(row), axis=1)
        for key in ngrams:
            n = self.counts(key)
            chance = (n + 2 * chance) / (context + 2)
            # What ends with a character is the context of the next one; before the first are only blanks.
            context = np.where(starts, np.array(self.urls)[:, None], np.roll(n, 1, axis=1))
        ratio = np.log(chance[1]) - np.log(chance[0])
        filled = pc.fill_null(pc.binary_length(url), 0).to_numpy(zero_copy_only=False)
        return np.where(filled > 0, np.bincount(row, ratio, minlength=len(url)) / (filled + 1), 0.0)


def fit(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, shard_ngrams: int = SHARD_NGRAMS) -> UrlModel:
    """Train on all rows of (url, verdict allow or block); others are passed over. Without examples of both, nothing is rejected.

    The counts are exact and grow with the URLs. They go from executors to
    files in the session's run folder, which all executors have to see as
    files; the driver gets totals and a histogram of scores.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col("verdict").isin("allow", "block") & F.col("url").isNotNull())
    known = known.select("url", (F.col("verdict") == "block").alias("rejected"), (F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0).alias("held"))
    training = known.where("NOT held")
    urls, characters = [0, 0], [0, 0]
    for rejected, n, size in training.groupBy("rejected").agg(F.count("url"), F.sum(F.octet_length("url") + 1)).collect():
        urls[rejected], characters[rejected] = n, size
    folder = new_run_dir(spark, "url-model")
    if "://" in folder:
        raise ValueError(f"workers can't map files of {folder} into memory; set spark.checkpoint.dir to a mounted folder")
    os.makedirs(folder)
    bits = (sum(characters) // shard_ngrams).bit_length()
    model = UrlModel(folder, bits, urls, characters)

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        key, counts = _summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held], axis=1))
        shard = _shard(key, bits)
        order = np.argsort(shard, kind="stable")
        own, first = np.unique(shard[order], return_index=True)
        parts = [[x.tobytes() for x in np.split(of[order], first[1:])] for of in (key, *counts)]
        return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), *(pa.array(x, pa.binary()) for x in parts)], ["shard", "key", "allowed", "blocked"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for block in text_blocks(batches, "url"):
            row, _, ngrams = _ngrams(block["url"])
            rejected = block["rejected"].to_numpy(zero_copy_only=False)[row]
            held += [_summed(key, np.stack([~rejected, rejected]).astype(np.int64)) for key in ngrams]
            if sum(len(key) for key, _ in held) > HELD_NGRAMS:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def store(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Each file appears whole under its name, the counts last, also if a task is tried again."""
        key, *counts = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("key", np.uint64), ("allowed", np.int64), ("blocked", np.int64)))
        key, counts = _summed(key, np.stack(counts))
        for name, array in (("keys", key), ("counts", counts)):
            path = model.path(group[0].as_py(), name)
            part = f"{path}.{os.urandom(8).hex()}"
            with open(part, "wb") as file:
                np.save(file, array)
            os.replace(part, path)
        return pa.table({"stored": pa.array([len(key)], pa.int64())})

    counted = training.mapInArrow(count, "shard int, key binary, allowed binary, blocked binary")
    counted.groupBy("shard").applyInArrow(store, "stored long").agg(F.sum("stored")).collect()

    def step(url: pa.Array) -> pa.Array:
        return pa.array(np.clip((model.score(url) + 10) / 20 * STEPS, 0, STEPS).astype(np.int32))

    scores = np.zeros((2, STEPS + 1), np.int64)
    for rejected, at, n in known.where("held").groupBy("rejected", text_udf("int")(step)("url").alias("at")).count().collect():
        scores[int(rejected), at] = n
    model.threshold = threshold(scores[0], false_rejections) if scores.sum(axis=1).all() else float("inf")
    return model


def threshold(accepted: np.ndarray, false_rejections: float) -> float:
    """The lowest score, and at least 0, that no more than this share of accepted URLs exceeds."""
    above = accepted.sum() - np.cumsum(accepted)
    return max(0.0, (int(np.argmax(above <= false_rejections * accepted.sum())) + 1) * 20 / STEPS - 10)


def filter_urls(pages: DataFrame, rules: list[Rule], false_rejections: float = FALSE_REJECTIONS) -> DataFrame:
    """Add host, path, rule, score and verdict to every page, replacing columns of these names.

    A rule's verdict holds; other URLs are judged by the models. A null or
    empty URL scores 0 and is allowed; repeated rows all count in training.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.withColumns({"host": host, "path": path}).withColumns(
        {"rule": by_rule(F.col("host"), F.col("path"), rules, "name"), "verdict": by_rule(F.col("host"), F.col("path"), rules, "verdict")}
    )
    model = fit(ruled.select("url", "verdict"), false_rejections)
    score = text_udf("double")(lambda url: pa.array(model.score(url)))
    judged = F.when(F.col("score") > model.threshold, "block").otherwise("allow")
    return ruled.withColumn("score", score("url")).withColumn("verdict", F.coalesce("verdict", judged))
