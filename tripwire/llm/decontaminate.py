"""Documents that contain benchmark items, verbatim or rephrased, by latent semantic retrieval.

Terms are words without punctuation, weighted by how few documents of the
whole corpus have them. A randomised singular value decomposition of the
benchmark's weighted passages, whose large products the executors compute,
gives a latent space. Overlapping windows of every document are projected into
it and compared with all passages by cosine. A long item has several passages,
twice as long as a window and half overlapping, so that every window of a copy
lies within one; short items are compared with shorter windows. Windows whose
weight lies mostly in terms that no item has can't reach the least cosine and
aren't projected. Every window above it is a candidate, which counts if the longest common subsequence of its terms and the item's
is long enough; a looser match must have the item's answer, its last sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.text import BETWEEN_TERMS, Words, first_of_each, text_blocks, words_of
from tripwire.workspace import materialize

SLOTS = 1 << 17  # terms are told apart by hash places; rare ones share a place
WINDOW = 32
SHORT = 8  # items of up to so many terms are compared with every window of their own length
LEAST_COSINE = 0.5
RANK = 1024
PASSAGES_AT_ONCE = 512  # half the rank, as parts are uneven and no passage may be lost in the latent space
WINDOWS_AT_ONCE = 1 << 14
SURE, LIKELY, ANSWERED = 0.8, 0.5, 0.8
MOST_BROADCAST = 1_000_000  # keys of leaking texts, 8 bytes each


def terms_of(text: pa.Array) -> tuple[Words, np.ndarray]:
    words = words_of(text, BETWEEN_TERMS)
    return words, words.hashes(lower=True)


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(SLOTS)).astype(np.int64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each hash place, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS + 1, np.int64)
        for block in text_blocks(batches):
            words, terms = terms_of(block.column("text"))
            slots = _slots(terms)
            total[:SLOTS] += np.bincount(slots[first_of_each(words.row * SLOTS + slots)], minlength=SLOTS)
            total[SLOTS] += block.num_rows
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(slot.astype(np.int32)), "n": pa.array(total[slot])})

    found = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS + 1)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return np.log((2 + total[SLOTS]) / (1 + total[:SLOTS]))


@dataclass
class Item:
    item_ids: list[object]  # of all items with this text
    terms: list[int]
    answer: list[int]


@dataclass
class Index:
    """items; by passage its item and the length of windows to compare; by hash place its row in basis or -1; basis: latent vectors of terms; latent: those of passages, of length 1."""

    items: list[Item]
    item: np.ndarray
    width: np.ndarray
    place: np.ndarray
    basis: np.ndarray
    latent: np.ndarray


def width_for(terms: int) -> int:
    """The length of windows in which an item of so many terms has enough weight."""
    return terms if terms <= SHORT else WINDOW // 2 if terms <= 3 * WINDOW // 8 else WINDOW


def passages_of(benchmark: DataFrame) -> DataFrame:
    """(item, width, passage) of each different text; item is the hash of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = words_of(block.column("text"), BETWEEN_TERMS)
            joined, place = words.joined()
            n = np.diff(words.first)
            parts = np.where(n > 0, 1 + np.maximum(-(-(n - 2 * WINDOW) // WINDOW), 0), 0)
            row = np.repeat(np.arange(len(n)), parts)
            first = words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
            last = np.minimum(first + 2 * WINDOW, words.first[row + 1])
            texts = [joined[a:b] for a, b in zip(place[first].tolist(), place[last].tolist(), strict=True)]
            width = [width_for(x) for x in n[row].tolist()]
            yield pa.RecordBatch.from_pydict({"item": block.column("item").take(pa.array(row)), "width": pa.array(width, pa.int32()), "passage": pa.array(texts, pa.binary()).cast(pa.string())})

    texts = benchmark.where("text <> ''").select("text").distinct()
    return texts.select(F.xxhash64("text").alias("item"), "text").mapInArrow(cut, "item long, width int, passage string")


def answer_of(text: str) -> str:
    """The last sentence or line that has a word."""
    parts = [x for x in re.split(r"[.?!]\s|\n", text) if re.search(r"\w", x)]
    return parts[-1] if parts else ""


def build_index(benchmark: DataFrame, passages: DataFrame, weights: np.ndarray, rank: int = RANK, seed: int = 0) -> Index:
    """The latent space of about PASSAGES_AT_ONCE passages (item, width, passage), by a randomised singular value decomposition."""
    rows = passages.collect()
    keyed = benchmark.select("item_id", "text", F.xxhash64("text").alias("item"))
    texts: dict[int, str] = {}
    ids: dict[int, list[object]] = {}
    for r in keyed.join(passages.select("item").distinct(), "item", "left_semi").collect():
        texts[r["item"]] = r["text"]
        ids.setdefault(r["item"], []).append(r["item_id"])
    whole, whole_terms = terms_of(pa.array(texts.values(), pa.string()))
    answers, answer_terms = terms_of(pa.array([answer_of(x) for x in texts.values()], pa.string()))
    known = [
        Item(ids[item], whole_terms[a:b].tolist(), answer_terms[c:d].tolist())
        for item, a, b, c, d in zip(texts, whole.first, whole.first[1:], answers.first, answers.first[1:], strict=False)
    ]
    number = {item: i for i, item in enumerate(texts)}
    text = pa.array([r["passage"] for r in rows], pa.string())
    _, terms = terms_of(text)
    vocabulary = np.unique(_slots(terms))
    place = np.full(SLOTS, -1, np.int32)
    place[vocabulary] = np.arange(len(vocabulary))
    dimensions = min(rank, len(rows))

    def matrix(text: pa.Array) -> np.ndarray:
        own, own_terms = terms_of(text)
        slots = _slots(own_terms)
        out = np.zeros((len(text), len(vocabulary)), np.float32)
        np.add.at(out, (own.row, place[slots]), weights[slots])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def gram_times(right: np.ndarray) -> np.ndarray:
        """A'A times a thin matrix, summed over the parts of A that executors hold."""

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(right)
            for batch in batches:
                a = matrix(batch.column("passage"))
                total += a.T @ (a @ right)
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()])})

        parts = passages.select("passage").coalesce(8).mapInArrow(part, "part binary").toLocalIterator()
        return sum((np.frombuffer(p["part"], np.float32).reshape(right.shape) for p in parts), np.zeros_like(right))

    sketch = np.random.default_rng(seed).standard_normal((len(vocabulary), dimensions)).astype(np.float32)
    q = np.linalg.qr(gram_times(sketch))[0] if dimensions else sketch
    values, vectors = np.linalg.eigh(q.T @ gram_times(q)) if dimensions else (np.zeros(0), np.zeros((0, 0)))
    basis = (q @ vectors[:, values > 1e-6]).astype(np.float32)
    latent = matrix(text) @ basis
    item, width = (np.array(x, np.int64) for x in ([number[r["item"]] for r in rows], [r["width"] for r in rows]))
    return Index(known, item, width, place, basis, latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9))


def common_share(item: list[int], terms: list[int]) -> float:
    """Length of the longest common subsequence, as a share of the item's terms; the rows of its table are the bits of one number."""
    if not item:
        return 0.0
    where: dict[int, int] = {}
    for i, term in enumerate(item):
        where[term] = where.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for term in terms:
        if match := where.get(term):
            both = row & match
            row = (row + both | row - both) & full
    return (len(item) - row.bit_count()) / len(item)


def _squared_norms(slots: np.ndarray, start: np.ndarray, end: np.ndarray, width: int, index: Index, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared length of each window's vector, and of its part in terms that items have. A repeated term is one dimension, with the sum of its weights."""
    norm, known = np.zeros(len(start)), np.zeros(len(start))
    for begin in range(0, len(start), WINDOWS_AT_ONCE):
        some = slice(begin, begin + WINDOWS_AT_ONCE)
        at = start[some, None] + np.arange(width)
        slot = np.where(at < end[some, None], slots[np.minimum(at, len(slots) - 1)], -1)
        slot.sort(axis=1)
        new = np.ones(slot.shape, bool)
        new[:, 1:] = slot[:, 1:] != slot[:, :-1]
        first = np.flatnonzero(new)
        term = slot.ravel()[first]
        squared = np.where(term >= 0, np.diff(np.append(first, slot.size)) * weights[term], 0) ** 2
        norm[some] = np.bincount(first // width, squared, len(slot))
        known[some] = np.bincount(first // width, np.where(index.place[term] >= 0, squared, 0), len(slot))
    return norm, known


def _candidates(words: Words, terms: np.ndarray, index: Index, weights: np.ndarray) -> dict[tuple[int, int], list[tuple[float, int, int]]]:
    """By row and item, (cosine, first term, length) of every window that is like a passage of the item."""
    slots = _slots(terms)
    weight = weights[slots]
    n = np.diff(words.first)
    found: dict[tuple[int, int], list[tuple[float, int, int]]] = {}
    for width in np.unique(index.width).tolist():
        own = np.flatnonzero(index.width == width)
        stride = 1 if width <= SHORT else width // 2
        windows = np.where(n > 0, 1 + np.maximum(n - width + stride - 1, 0) // stride, 0)
        row = np.repeat(np.arange(len(n)), windows)
        start = words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)) * stride
        end = np.minimum(start + width, words.first[row + 1])
        norm, known = _squared_norms(slots, start, end, width, index, weights)
        near = np.flatnonzero((known >= LEAST_COSINE**2 * norm) & (norm > 0))
        for some in np.array_split(near, len(near) // 2048 + 1):
            vector = np.zeros((len(some), index.basis.shape[1]), np.float32)
            for i in range(width):
                at = start[some] + i
                inside = np.flatnonzero(at < end[some])
                which = index.place[slots[at[inside]]]
                inside, which = inside[which >= 0], which[which >= 0]
                vector[inside] += index.basis[which] * weight[start[some][inside] + i, None].astype(np.float32)
            cosine = vector @ index.latent[own].T / np.sqrt(norm[some])[:, None]
            for w, passage in zip(*np.nonzero(cosine >= LEAST_COSINE), strict=True):
                key = int(row[some[w]]), int(index.item[own[passage]])
                found.setdefault(key, []).append((float(cosine[w, passage]), int(start[some[w]]), width))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common_share, answer_share) of each document and benchmark item that it contains.

    Every document is searched whole, once for each 512 passages of items. Null and empty
    texts contain nothing and are contained in nothing; repeated documents and
    items are found each for itself; without either table there are no rows.
    """
    weights = term_weights(docs)
    passages = materialize(docs.sparkSession, passages_of(benchmark), "benchmark-passages")
    # So many passages are alike in hash places only by accident; those of one item fall into one part.
    parts = -(-passages.count() // PASSAGES_AT_ONCE) or 1
    parted = passages.withColumn("part", F.pmod("item", F.lit(parts)))
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, common_share double, answer_share double"
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type

    def search(index: Index) -> DataFrame:
        def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                words, terms = terms_of(block.column("text"))
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for (row, i), windows in _candidates(words, terms, index, weights).items():
                    item = index.items[i]
                    # Over more than its own length, the few words of a short item turn up in order by chance.
                    reach = len(item.terms) if len(item.terms) > SHORT else 0
                    for cosine, at, width in sorted(windows, reverse=True):
                        near = terms[max(words.first[row], at - reach) : min(words.first[row + 1], at + width + reach)].tolist()
                        share, answer = common_share(item.terms, near), common_share(item.answer, near)
                        if share >= SURE or share >= LIKELY and answer >= ANSWERED:
                            best[row, i] = max(best.get((row, i), (0.0, 0.0, 0.0)), (share, answer, cosine))
                        if share == 1:  # the others can't exceed it
                            break
                leaks = [(row, item_id, *x) for (row, i), x in best.items() for item_id in index.items[i].item_ids]
                rows, ids, cosines, shares, answers = zip(*leaks, strict=True) if leaks else ((),) * 5
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block.column("doc_id").take(pa.array(rows, pa.int64())), "item_id": pa.array(ids, item_type), "cosine": pa.array(cosines, pa.float64()),
                    "common_share": pa.array(shares, pa.float64()), "answer_share": pa.array(answers, pa.float64()),
                })

        return docs.select("doc_id", "text").mapInArrow(search_blocks, schema)

    found = search(build_index(benchmark, parted.where("part = 0"), weights))
    for part in range(1, parts):
        found = found.union(search(build_index(benchmark, parted.where(F.col("part") == part), weights)))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns. Each is judged by its own text, whatever its id."""
    spark = docs.sparkSession
    by_text = docs.where("text <> ''").select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = materialize(spark, find_leaks(by_text, benchmark).select(F.col("doc_id").alias("key")).distinct(), "leaking-texts")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("key"))
    few = leaks.count() <= MOST_BROADCAST
    return rows.join(F.broadcast(leaks) if few else leaks, "key", "left_anti").select("row.*")
