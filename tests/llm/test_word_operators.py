"""Spelling variants, the prefix tree of conversations and the language model, against plain-Python versions on rows made up for the test."""

import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from tripwire.llm import language_model, prefix_tree, spelling
from tripwire.llm.language_model import LanguageModel


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def made_up_words(n: int, letters: str, sizes: range, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(n)})


@pytest.mark.parametrize("letters, sizes", [("ab", range(1, 9)), ("abcß", range(5, 8)), ("a", range(1, 200)), ("xyz", range(3, 4))])
def test_near_within(letters, sizes):
    words = made_up_words(600, letters, sizes)
    found = list(zip(*(x.tolist() for x in spelling.near_within(words)), strict=True))
    assert len(set(found)) == len(found)
    assert set(found) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)}


@pytest.mark.parametrize("crowded", [4096, 3])
def test_variants(spark, monkeypatch, crowded):
    """Also where nearly all groups are crowded and dealt again."""
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    words = made_up_words(500, "abé", range(3, 9))
    n = {w: random.Random(w).choice([1, 2, 3, 10, 30, 160, 900]) for w in words}
    text = " ".join(itertools.chain.from_iterable([w] * k for w, k in n.items()))
    rows = [(text, 1), (None, 2), ("", 3), ("12 _ 中 ÀBC1ÀbC!", 4), ("z" * 100_000, 5), ("z" * 99_999, 5)]
    docs = spark.createDataFrame(rows, "text string, word int")
    n |= {"z" * 100_000: 1, "z" * 99_999: 1, "Àbc": 2}  # only A-Z change their case
    n = {w: k for w, k in n.items() if len(w) >= 3 and k >= 2}
    close = {w: [x for x in n if near(w, x)] for w in n}
    form = {w: min(close[w], key=lambda x: (-n[x], x), default=w) for w in n}
    form = {w: f if n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(docs, least_letters=3, least_count=2).collect()}
    assert found == {w: (form[w], root(w), n[w], len(close[w]), n[form[w]] if form[w] else None) for w in n}
    assert any(form[f] for f in form.values() if f)
    assert spelling.group_variants(docs.limit(0)).count() == 0


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    """The nodes as prefix_tree gives them, by listing the members of every prefix."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = Counter()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        ends = sorted(c for c in own if len(conversations[c]) == len(path))
        out[
            min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ] += 1
    return out


@pytest.mark.parametrize("most_turns", [8, 60, 1 << 17])
def test_prefix_tree(spark, most_turns):
    """Also with shards so small that most nodes are in several of them."""
    rng = random.Random(5)
    said = [("user", "é" * i) for i in range(3)] + [("assistant", "ok"), ("", "")]
    talks = {c * 40_000: rng.choices(said, weights=[9, 3, 3, 2, 1], k=rng.choice([1, 2, 3, 5, 9])) for c in range(150)}
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", "x")], "conv_id long, turn int, role string, text string, path string")
    talks |= {-7: [], 1: []}
    silent = spark.createDataFrame([(-7,), (1,), (1,), (None,)], "conv_id long").distinct()
    assert Counter(map(tuple, prefix_tree.prefix_tree(turns, silent, most_turns).collect())) == tree_of(talks)
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0
    only = prefix_tree.prefix_tree(turns.limit(0), silent.where("conv_id = 1")).collect()
    assert [tuple(r) for r in only] == [(1, 0, None, 1, 0, 1, 0, hashlib.sha256(b"1").hexdigest())]


def test_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "'abc' AS text")
    nodes = {r["depth"]: r for r in prefix_tree.prefix_tree(turns, most_turns=100).collect()}
    assert len(nodes) == 30_001 and nodes[30_000]["n_leaves"] == nodes[0]["n_leaves"] == 1 and nodes[0]["saved_tokens"] == 0


class PlainModel:
    """Interpolated modified Kneser-Ney smoothing by its formula, for n-grams of any order."""

    def __init__(self, texts: list[list[str]], order: int):
        self.order = order
        self.counts = [Counter() for _ in range(order + 1)]
        for tokens in texts:
            padded = ["<s>"] * (order - 1) + tokens
            self.counts[order].update(tuple(padded[i : i + order]) for i in range(len(tokens)))
        for n in range(order - 1, 0, -1):
            self.counts[n].update(x[1:] for x in self.counts[n + 1])
        self.follow = [defaultdict(list) for _ in range(order + 1)]
        for n in range(1, order + 1):
            for x, k in self.counts[n].items():
                self.follow[n][x[:-1]].append(k)

    def discount(self, n: int, k: int) -> float:
        seen = Counter(self.counts[n].values())
        if not all(seen[i] for i in (1, 2, 3, 4)):
            return min(k, 1) * 0.75
        k = min(k, 3)
        return max(0.01, k - (k + 1) * seen[1] / (seen[1] + 2 * seen[2]) * seen[k + 1] / seen[k]) if k else 0

    def chance(self, words: tuple[str, ...], n: int) -> float:
        if n == 0:
            return 1 / (len(self.counts[1]) + 1)
        words = words[-n:]
        lower, follow = self.chance(words, n - 1), self.follow[n][words[:-1]]
        if not follow:
            return lower
        k = self.counts[n][words]
        return (max(k - self.discount(n, k), 0) + sum(self.discount(n, x) for x in follow) * lower) / sum(follow)

    def score(self, tokens: list[str]) -> float:
        padded = ["<s>"] * (self.order - 1) + tokens
        return sum(math.log10(self.chance(tuple(padded[i : i + self.order]), self.order)) for i in range(len(tokens)))


@pytest.mark.parametrize("order, shard_ngrams", [(1, 1 << 20), (2, 50), (3, 1 << 20), (3, 50)])
def test_language_model(spark, order, shard_ngrams):
    rng = random.Random(1)
    words = ["a", "B", "b", "É", "the", "cat", "sat", "mat", "x1", *map(str, range(60))]
    texts = ["\t ".join(rng.choices(words, weights=[1 + 300 // (i + 1) for i in range(len(words))], k=rng.choice([0, 1, 5, 40]))) for _ in range(200)]
    lower = [[*(w if w == "É" else w.lower() for w in x.split()), "</s>"] for x in texts]
    docs = spark.createDataFrame([(i, x or None, 1) for i, x in enumerate(texts)], "doc_id int, text string, shard int")
    model = language_model.train(docs.where("doc_id >= 40"), order, shard_ngrams)
    plain = PlainModel(lower[40:], order)
    known = Counter(w for x in lower[40:] for w in x)
    assert model.train_tokens == known.total()
    for r in docs.select("doc_id", model.scores("text").alias("s")).collect():
        tokens, s = lower[r["doc_id"]], r["s"]
        assert (s["n_tokens"], s["n_known"]) == (len(tokens), sum(w in known for w in tokens))
        assert s["base_score"] == pytest.approx(sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in tokens))
        assert s["score"] == pytest.approx(plain.score(tokens))


def test_language_model_without_texts(spark):
    docs = spark.createDataFrame([(None,), ("two words",)], "text string")
    model: LanguageModel = language_model.train(docs.limit(0))
    assert [r[0]["score"] for r in docs.select(model.scores("text")).collect()] == [0, 0]
