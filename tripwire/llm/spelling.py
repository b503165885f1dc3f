"""Spelling variants of the words of a corpus, by bit-sliced position indexes.

Two words are near if one inserted, deleted or replaced letter leads from one
to the other. Such words agree outside a quarter of the shorter one, so words
meet in groups that agree there. A few groups at a time form a vocabulary with
one bitset for each position and letter. All of its words are then searched in
parallel, letter by letter: one set holds the words that match without an
error so far, and three hold those with one error, compared at the same
position, one before it and one after it.

Groups with very many words are dealt again, by words that agree in all letters
but one. Those are bounded by the alphabet, so no group can grow with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.text import text_blocks
from tripwire.workspace import materialize

#: Runs of Latin letters; A-Z are in lower case by then.
RUN = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5  # a form is so many times as frequent as its variant
WORDS_HELD = 1 << 18  # distinct words that a task counts before it hands them on
PARTS = 4
CROWDED = 4096
BLOCK = 1024


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words of all texts, with A-Z in lower case. A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = {w: n for w, n in seen.items() if len(w) >= least_letters}
            return pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

        for block in text_blocks(batches):
            for text in pc.ascii_lower(block.column("text")).to_pylist():
                seen.update(RUN.findall(text or ""))
            if len(seen) > WORDS_HELD:
                yield counted()
                seen.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_within(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, near word) of all near words in a list, as places there."""
    size = np.array([len(w) for w in words])
    order = np.argsort(-size, kind="stable")  # the words still searched are always the first ones
    size = size[order]
    letters = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), np.uint32)
    alphabet, letter = np.unique(letters, return_inverse=True)
    first = np.cumsum(size) - size
    width = -(-len(words) // 64)
    nothing = np.zeros((len(alphabet), width), np.uint64)

    def packed(bits: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(bits), width * 64), bool)
        wide[:, : bits.shape[1]] = bits
        return np.packbits(wide, axis=1, bitorder="little").view(np.uint64)

    def having(position: int) -> np.ndarray:
        """By letter, the words that have it at a position."""
        n = int(np.searchsorted(-size, -position))
        if not n:
            return nothing
        return packed(letter[first[:n] + position] == np.arange(len(alphabet))[:, None])

    lengths = {int(n): packed((size == n)[None])[0] for n in np.unique(size)}
    none = np.zeros(width, np.uint64)
    exact = np.full((len(words), width), ~np.uint64(0))
    replaced, shorter, longer = (np.zeros_like(exact) for _ in range(3))
    before, here, after = nothing, having(0), having(1)
    out: list[tuple[np.ndarray, np.ndarray]] = []
    for position in range(int(size[0]) + 1):
        n = int(np.searchsorted(-size, -position))  # words that have a letter here
        if n < len(exact):
            ended = slice(n, len(exact))
            length = [lengths.get(position + x, none) for x in (-1, 0, 1)]
            near = shorter[ended] & length[0] | replaced[ended] & length[1] | (longer[ended] | exact[ended]) & length[2]
            word, found = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
            out.append((order[word + n], order[found]))
        if not n:
            break
        own = letter[first[:n] + position]
        same, earlier, later = here[own], before[own], after[own]
        exact, replaced, shorter, longer = exact[:n], replaced[:n], shorter[:n], longer[:n]
        replaced = replaced & same | exact & ~same
        shorter = shorter & earlier | exact
        longer = (longer | exact) & later
        exact = exact & same
        before, here, after = here, after, having(position + 2)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _agreeing() -> Column:
    """The same for words that have equal letters outside of begin to end, where the shorter one has ``short`` letters."""
    head, tail = F.expr("left(word, begin)"), F.expr("right(word, short - end)")
    return F.xxhash64("short", "begin", "end", head, tail)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n), once for each two near words of ``words`` (word, n), both ways."""
    # The shorter one of two near words is as long as either, or one letter shorter.
    sides = words.select("word", "n", F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("short")).where("short > 0")
    parts = F.expr(f"transform(sequence(0, {PARTS - 1}), i -> struct(short * i div {PARTS} AS begin, short * (i + 1) div {PARTS} AS end))")
    holes = sides.select("word", "n", "short", F.inline(parts))
    holes = holes.select("word", "n", "short", F.col("begin").cast("int").alias("begin"), F.col("end").cast("int").alias("end"))
    keyed = holes.withColumn("key", _agreeing())
    crowded = materialize(words.sparkSession, keyed.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded-words")
    usual = keyed.join(crowded, "key", "left_anti").select("key", "short", "word", "n")
    letters = keyed.join(crowded, "key", "left_semi").where("begin < end").withColumn("begin", F.explode(F.expr("sequence(begin, end - 1)")))
    letters = letters.withColumn("end", F.col("begin") + 1).withColumn("key", _agreeing()).select("key", "short", "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            count = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))  # a word can be in several groups
            word, n = pa.array(count.keys(), pa.string()), pa.array(count.values(), pa.int64())
            a, b = (pa.array(x) for x in near_within(list(count)))
            return pa.RecordBatch.from_pydict({"word": word.take(a), "near": word.take(b), "near_n": n.take(b)})

        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            key = held["key"].to_numpy()
            starts = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)  # the last group may go on
            begin = 0
            while starts[-1] - begin >= BLOCK:
                end = int(starts[np.searchsorted(starts, begin + BLOCK)])
                yield found(held.slice(begin, end - begin))
                begin = end
            held = held.slice(begin)
        if held is not None and held.num_rows:
            yield found(held)

    # Words of like length are next to each other, so that a search ends for all of them at about the same letter.
    dealt = usual.union(letters).repartition("key").sortWithinPartitions("short", "key")
    return dealt.mapInArrow(search, "word string, near string, near_n long").repartition("word").dropDuplicates(["word", "near"])


def roots_of(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root) from (word, form): where forms lead in the end, after ``longest`` steps at most."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(longest - 1, 0).bit_length()):  # each time the steps are twice as long
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = materialize(forms.sparkSession, roots, "word-roots")
    return roots


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every word of the texts (column ``text``) with the form that it is probably a variant of.

    Returns word, form, root, n (occurrences), n_near (how many words are near)
    and form_n. A word's form is its most frequent near word (of equals the
    first in code-point order), if that is at least ``ratio`` times as frequent,
    else null. The root is where forms lead in the end, the word itself
    without a form. Null and empty texts have no words; repeated rows count each; an
    empty table gives no rows; other columns are not read.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    spark = docs.sparkSession
    words = materialize(spark, count_words(docs, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    chosen = words.join(near, "word", "left").withColumn("_chosen", form_n >= ratio * F.col("n"))
    judged = chosen.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("_chosen"), F.col("best.form")).alias("form"), F.when(F.col("_chosen"), form_n).alias("form_n"),
    )
    judged = materialize(spark, judged, "word-forms")
    most = words.agg(F.max("n")).first()[0] or least_count
    # Each step leads to a word that is ``ratio`` times as frequent.
    roots = roots_of(judged.where("form IS NOT NULL"), int(log(max(most / least_count, 1), ratio)) + 1)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
