"""Remove passages that a document shares with an earlier one, by compressed full-text indexes.

Every run of 50 words is looked for in all documents with a smaller id. The
runs are dealt to indexes by their anchor, the 12 words among them whose hash
is lowest, so that equal runs meet in one index and no document is sent to all
of them. Neighbouring runs with one anchor travel as one segment. Segments of
anchors that only one document has are dropped, equal segments are one, and
the rest is indexed shard by shard: streaming the segments backwards through
the index gives, for each run, the smallest document that has it.

Anchors that very many runs would share come last in the order of hashes. A
run then has such an anchor only if it lies wholly in a common passage, and
segments of common passages are equal: their number doesn't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.fm_index import smallest_owners
from tripwire.llm.text import BASE, BASE_INVERSE, mix, powers, run_hashes, text_blocks, words_of
from tripwire.workspace import materialize

WINDOW = 50
ANCHOR_WORDS = 12
PLACES = 1 << 16
COMMON = 4  # times the mean count of a place
LONGEST_SEGMENT = 64  # windows; a text of one repeated word would be one segment
INDEX_WORDS = 250_000


def _common_anchors(docs: DataFrame) -> np.ndarray:
    """By hash place, whether anchors there are common in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for block in text_blocks(batches):
            words = words_of(block.column("text"))
            anchors = run_hashes(words.hashes(), ANCHOR_WORDS)
            total += np.bincount((anchors % np.uint64(PLACES)).astype(np.int64), minlength=PLACES)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": pa.array(place.astype(np.int32)), "n": pa.array(total[place])})

    found = docs.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(PLACES, np.int64)
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    return total > COMMON * max(1.0, total.mean())


def segments_of(text: pa.Array, window: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, first window, number of windows, anchor, hash of the words) of the segments of each text."""
    words = words_of(text)
    word = words.hashes()
    anchor_words = min(ANCHOR_WORDS, window)
    anchors = run_hashes(word, anchor_words)
    order = anchors >> np.uint64(1) | common[(anchors % np.uint64(PLACES)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    span, covered = window - anchor_words + 1, 1
    while covered < span and len(order) > span - 1:
        step = min(covered, span - covered)
        order, covered = np.minimum(order[:-step], order[step:]), covered + step
    windows = np.maximum(np.diff(words.first) - window + 1, 0)
    row = np.repeat(np.arange(len(windows)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = words.first[row] + inside
    anchor = order[start] if len(start) else np.zeros(0, np.uint64)
    new = np.ones(len(row), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    run = np.arange(len(row)) - np.repeat(begin, np.diff(np.append(begin, len(row))))
    begin = np.flatnonzero(run % LONGEST_SEGMENT == 0)
    n = np.diff(np.append(begin, len(row)))
    total = np.append(np.uint64(0), np.cumsum(word * powers(BASE, len(word)), dtype=np.uint64))
    first = start[begin]
    content = mix((total[first + n + window - 1] - total[first]) * powers(BASE_INVERSE, len(word) + 1)[first])
    return row[begin], inside[begin], n, anchor[begin].view(np.int64), content.view(np.int64)


def _segments(docs: DataFrame, window: int, kind: str) -> DataFrame:
    common = _common_anchors(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            row, start, n, anchor, content = segments_of(block.column("text"), window, common)
            at = pa.array(row)
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id").take(at), "text_key": block.column("text_key").take(at), "start": pa.array(start.astype(np.int32)),
                "windows": pa.array(n.astype(np.int32)), "anchor": pa.array(anchor), "content": pa.array(content),
            })

    return docs.mapInArrow(cut, f"doc_id {kind}, text_key long, start int, windows int, anchor long, content long")


def _with_words(docs: DataFrame, wanted: DataFrame, window: int, kind: str) -> DataFrame:
    """The words of wanted segments, which are read from their first document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = words_of(block.column("text"))
            joined, place = words.joined()
            lists = block.column("segments")
            inside = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            first = words.first[row] + inside.field("start").to_numpy()
            last = first + inside.field("windows").to_numpy() + window - 1
            cut = [joined[a:b] for a, b in zip(place[first].tolist(), (place[last] - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "anchor": inside.field("anchor"), "content": inside.field("content"), "first_id": block.column("doc_id").take(pa.array(row)), "words": pa.array(cut, pa.binary()),
            })

    lists = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("segments"))
    return docs.join(lists, ["doc_id", "text_key"]).select("doc_id", "text", "segments").mapInArrow(cut, f"anchor long, content long, first_id {kind}, words binary")


def _search(segments: DataFrame, window: int, kind: str) -> DataFrame:
    """For each segment the runs of its windows (from, to) that a document before its first one has."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        words = words_of(rows["words"].combine_chunks().cast(pa.string()))
        _, code = np.unique(words.hashes(), return_inverse=True)
        size = np.diff(words.first)
        first = words.first[:-1] + np.arange(len(size))
        codes = np.insert(code + 1, words.first[1:], 0)
        _, owner = np.unique(rows["first_id"].to_numpy(), return_inverse=True)
        least = smallest_owners(codes, first, size, owner, window)
        row = np.repeat(np.arange(len(size)), size + 1)
        taken = (least >= 0) & (least < owner[row])
        edge = np.diff(np.concatenate([[0], taken.astype(np.int8), [0]]))  # a segment's last words start no window
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        of = row[begin]
        runs = pa.StructArray.from_arrays([pa.array((x - first[of]).astype(np.int32)) for x in (begin, end)], ["begin", "end"])
        offsets = pa.array(np.searchsorted(of, np.arange(len(size) + 1)).astype(np.int32))
        columns = {name: rows[name].combine_chunks() for name in ("anchor", "content", "first_id")}
        return pa.RecordBatch.from_pydict(columns | {"runs": pa.ListArray.from_arrays(offsets, runs)})

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors one after the other, whole, until they fill an index."""
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for block in text_blocks(iter([batch]), "words"):
                anchor = block.column("anchor").to_numpy()
                if size >= 6 * INDEX_WORDS:
                    before = held[-1].column("anchor")[-1].as_py()
                    same = int(np.searchsorted(anchor != before, True)) if anchor[0] == before else 0
                    if same < len(anchor):
                        yield search(pa.Table.from_batches([*held, block.slice(0, same)]))
                        held, size, block = [], 0, block.slice(same)
                held.append(block)
                size += block.column("words").nbytes
        if held:
            yield search(pa.Table.from_batches(held))

    dealt = segments.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(shards, f"anchor long, content long, first_id {kind}, runs array<struct<begin: int, end: int>>")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, passages) of documents that share ``window`` words or more with one of a smaller id.

    ``docs`` has doc_id (never null), text and text_key, which tells texts of one id apart.
    Passages are spans of words (begin, end) and may overlap.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    segments = materialize(spark, _segments(docs, window, kind), "segments")
    spread = segments.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    segments = materialize(spark, segments.join(spread, "anchor", "left_semi"), "shared-segments")
    first = F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("first")
    wanted = segments.groupBy("anchor", "content").agg(first).select("anchor", "content", "first.*")
    found = _search(_with_words(docs, wanted, window, kind), window, kind)
    # What a later document shares with the first one of an equal segment is all of it.
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("windows").alias("end")))
    runs = F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(F.col("runs"))
    passages = F.transform("_runs", lambda r: F.struct((F.col("start") + r["begin"]).alias("begin"), (F.col("start") + r["end"] + window - 1).alias("end")))
    taken = segments.join(found, ["anchor", "content"]).withColumn("_runs", runs).where(F.size("_runs") > 0)
    return taken.select("doc_id", "text_key", passages.alias("p")).groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("p")).alias("passages"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Every document (doc_id, text) without the passages that it shares with a document of a smaller id.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words, joined
    by one space) and, if asked for, the kept ``text``. Passages are judged on
    the documents as they are, not on what is left of them. A null text has no
    words; a document without an id is left whole and takes nothing from
    others; repeated rows keep their passages, as none of them comes first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Both joins of the texts have the same keys, columns and filter, so that Spark shuffles the texts once.
    keyed = docs.where("doc_id IS NOT NULL").select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    passages = repeated_passages(keyed, window)
    joined = keyed.join(passages, ["doc_id", "text_key"], "left").select("doc_id", "text", "passages")
    nameless = docs.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast(passages.schema["passages"].dataType).alias("passages"))
    joined = joined.union(nameless)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = words_of(block.column("text"))
            lists = block.column("passages")
            n = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            row, spans = np.repeat(np.arange(len(n)), n), lists.flatten()
            edge = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(edge, words.first[row] + spans.field("begin").to_numpy(), 1)
            np.add.at(edge, words.first[row] + spans.field("end").to_numpy(), -1)
            kept = np.cumsum(edge[:-1]) == 0
            total = words.per_text(kept)
            words.start, words.end = words.start[kept], words.end[kept]
            text, place = words.joined()
            first = place[np.append(0, np.cumsum(total))]
            texts = [text[a : max(a, b - 1)] for a, b in zip(first.tolist(), first[1:].tolist(), strict=False)]
            columns = {
                "doc_id": block.column("doc_id"), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(np.diff(words.first) - total),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"text": pa.array(texts, pa.binary()).cast(pa.string())} if with_text else {}))

    return joined.mapInArrow(keep, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text)
