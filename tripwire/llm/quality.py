"""Quality rules whose cutoffs are certified on labelled documents.

Five rules measure junk: symbols, capitals and exclamation marks per word,
words that repeat the one before them, and words in repeated three-word
windows. Their cutoffs form a ladder from mild to strict. For each stratum
(language by default) the ladder is tested from the mild end on holdout
labels: a level is certified if, were the true share of good documents that it
rejects above ``risk``, so few rejections as seen would have at most the
probability that the stratum is allowed (an exact binomial tail; the allowed
error is divided by the number of strata, and a ladder ends at its first
failure, so that all certificates hold together). Of the certified levels the
one that best separates good from poor documents is used. A stratum with too
few labels to certify anything keeps its documents.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.text import SPACE, run_hashes, span_hashes, text_udf, words_of
from tripwire.workspace import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Each rule's cutoffs, from the mildest level to the strictest; a document fails above the cutoff.
LADDER = {
    "symbols": (2, 1.5, 1, 0.8, 0.6, 0.45, 0.3, 0.2, 0.1, 0.05),
    "capitals": (5, 4.5, 4, 3.5, 3, 2.5, 2, 1.5, 1.2, 1),
    "exclamations": (2, 1.5, 1, 0.8, 0.6, 0.45, 0.3, 0.2, 0.1, 0.05),
    "same_as_before": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05),
    "repeated": (0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
}
LEVELS = 10
RISK = 0.01
ERROR = 0.05

MEASURES = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, level: int>"


@text_udf(MEASURES)
def measure(text: pa.Array) -> pa.Array:
    """Counts of each text, and the mildest ladder level that it fails (one more than there are if none)."""
    words = words_of(text)
    data, n = words.data, np.diff(words.first)
    word = words.hashes()
    before = np.zeros(len(word), bool)
    row = words.row
    before[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])

    repeated = np.zeros(len(word) + 2, bool)
    window = run_hashes(word, 3)
    if len(window):
        at = np.flatnonzero(row[2:] == row[:-2])
        key = window[at] + row[at].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(word), bool)
        twice[at[order[1:][same]]] = twice[at[order[:-1][same]]] = True
        repeated = np.convolve(twice, [1, 1, 1])[: len(word)] > 0 if len(twice) else repeated
    repeated = repeated[: len(word)]

    ends = np.flatnonzero(data == 0x0A)
    starts, ends = np.sort(np.append(words.bounds[:-1], ends + 1)), np.sort(np.append(ends, words.bounds[1:]))
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    line_row = np.searchsorted(words.bounds, starts, side="right") - 1
    lines = span_hashes(data, starts, ends) + line_row.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    once = np.unique(lines, return_index=True)[1]

    symbols = words.bytes_per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    repeats = words.per_text(repeated)
    per_word = {
        "symbols": symbols, "capitals": words.bytes_per_text((data >= 0x41) & (data <= 0x5A)), "exclamations": words.bytes_per_text(data == 0x21),
        "same_as_before": words.per_text(before), "repeated": repeats,
    }
    level = np.full(len(n), LEVELS + 1)
    for rule, count in per_word.items():
        share = count / np.maximum(n, 1)
        level = np.minimum(level, 1 + np.searchsorted(-np.array(LADDER[rule], float), -share, side="right"))
    columns = {
        "n_words": n, "word_chars": words.bytes_per_text(~SPACE[data] & (data & 0xC0 != 0x80)), "n_symbols": symbols,
        "n_dup_lines": np.bincount(line_row, minlength=len(n)) - np.bincount(line_row[once], minlength=len(n)), "n_repeat_words": repeats, "level": level.astype(np.int32),
    }
    return pa.StructArray.from_arrays([pa.array(x if k == "level" else x.astype(np.int64)) for k, x in columns.items()], list(columns))


def at_most(k: int, n: int, share: float) -> float:
    """The exact probability of at most k hits in n draws that each hit with probability ``share``."""
    ways = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(share) + (n - i) * log1p(-share) for i in range(k + 1))
    return min(1.0, sum(map(exp, ways)))


def certified_level(good: np.ndarray, poor: np.ndarray, risk: float, error: float) -> int:
    """The ladder level to use, or 0. good, poor: labelled documents by the mildest level that they fail, from level 1 on."""
    best, most = 0, 0
    lost, caught = np.cumsum(good), np.cumsum(poor)
    for level in range(1, LEVELS + 1):
        if at_most(int(lost[level - 1]), int(good.sum()), risk) > error:
            break
        if caught[level - 1] - lost[level - 1] > most:
            best, most = level, caught[level - 1] - lost[level - 1]
    return best


def failed(measures: Column) -> Column:
    """The fixed rules: fewer than 50 words, or over half of the words in repeated windows."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"])


def fit_levels(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, level) from measured documents (doc_id, stratum, measures) and labels (doc_id, quality 1 or 0).

    Labels with a null and documents without a label have no part in it; a
    document that has several labels counts as poor if one says so.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = measured.select("doc_id", "stratum", F.col("measures.level").alias("level")).join(known, "doc_id").groupBy("stratum", "level", "quality").count()
    counts = materialize(measured.sparkSession, counts, "quality-counts")
    strata = max(1, counts.select("stratum").distinct().count())

    def choose(found: pd.DataFrame) -> pd.DataFrame:
        by = np.zeros((2, LEVELS + 2), np.int64)
        np.add.at(by, (found["quality"].clip(0, 1).to_numpy(int), found["level"].to_numpy(int)), found["count"].to_numpy())
        return pd.DataFrame({"stratum": found["stratum"].iloc[:1], "used": certified_level(by[1, 1:], by[0, 1:], risk, error / strata)})

    levels = counts.groupBy("stratum").applyInPandas(choose, "stratum string, used int")
    return F.broadcast(levels) if strata <= 100_000 else levels


def judged(measured: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``kept`` to measured rows."""
    found = measured.join(levels.withColumnRenamed("stratum", "_stratum"), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    passed = F.col("measures.level") > F.coalesce("used", F.lit(0))
    return found.withColumn("kept", ~failed(F.col("measures")) & passed).drop("_stratum", "used")


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Every document's doc_id, stratum, measures and verdict ``kept``.

    A null text is an empty one, which fails; a null stratum is a stratum;
    repeated rows get the same verdict each; an empty table gives no rows.
    """
    measured = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), measure("text").alias("measures"))
    measured = materialize(docs.sparkSession, measured, "quality")
    return judged(measured, fit_levels(measured, labels, risk, error))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The documents that pass, with all their columns. Texts are measured a second time instead of being shuffled."""
    measured = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), measure("text").alias("measures"))
    levels = fit_levels(measured, labels, risk, error)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(stratum).cast("string").alias("stratum"), measure("text").alias("measures"))
    return judged(row, levels).where("kept").select("row.*")
