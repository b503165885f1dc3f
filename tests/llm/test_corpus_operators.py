"""Operators over whole tables: round trips and brute-force versions, on documents made up for the test and on the landed tables."""

import os
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripwire.llm import decontaminate, licences, packing, queries, sharding, substrings
from tripwire.llm.components import components
from tripwire.llm.token_ids import TokenIds


@pytest.mark.parametrize("total", [1, 2, 3, 1000, 4097])
def test_permutation(total):
    places = sharding.permute(np.arange(total), total, seed=7)
    assert sorted(places) == list(range(total))
    assert sharding.permute(places, total, seed=7, inverse=True).tolist() == list(range(total))


def test_shards(spark):
    rows = spark.createDataFrame([(i % 900 if i % 7 else None, i, "old") for i in range(1003)], "doc_id int, n int, shard string")
    found = sharding.assign_shards(rows, ["doc_id", "n"], 8, seed=3).collect()
    again = sharding.assign_shards(rows.repartition(5), ["doc_id", "n"], 8, seed=3).collect()
    assert {r["n"]: (r["shard"], r["slot"]) for r in found} == {r["n"]: (r["shard"], r["slot"]) for r in again}
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values()) and {len(x) for x in slots.values()} == {125, 126}
    assert all(sharding.row_at(r["shard"], r["slot"], 8, 1003, seed=3) == r["row_number"] for r in found[:20])
    assert sharding.assign_shards(rows.limit(0), ["doc_id"], 8).count() == 0


def test_token_ids_are_those_of_the_library(spark, small):
    path = queries.tokenizer_path()
    odd = [None, "", " a  b\tc\x0b d'll it's I'M À É é e\u0301 İ ΣΣ x1y2 <|endoftext|> a\0b ﬁ #a: <b", "\n\n", "\0 ", "!!, a,b. c;d 'tis ... x", "z" * 5000]
    texts = [r["text"] for r in queries.table(spark, small, "documents").select("text").limit(60).collect()] + odd
    ids, first = TokenIds.load(path).encode(pa.array(texts, pa.string()), 1)
    library = Tokenizer.from_file(path)
    for text, a, b in zip(texts, first, first[1:], strict=False):
        assert ids[a:b].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_round_trip(spark, small):
    docs = queries.table(spark, small, "documents").select("doc_id", "text").union(spark.createDataFrame([(None, None), (None, "")], "doc_id long, text string"))
    packed = packing.pack_documents(docs, queries.tokenizer_path(), capacity=512, with_ids=True)
    rows = packed.collect()
    ids = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for r in rows:
        assert ids[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"] and len(r["ids"]) == r["length"]
    assert sum(map(len, ids.values())) == sum(r["length"] for r in rows) and max(map(len, ids.values())) <= 512
    assert len(ids) <= 1.02 * sum(r["length"] for r in rows) / 512 + 1
    assert packing.pack_documents(docs.limit(0), queries.tokenizer_path()).count() == 0


def test_packing_is_best_fit_decreasing():
    rng = np.random.default_rng(3)
    counts = np.append(0, rng.integers(0, 6, 64)) * (rng.random(65) < 0.5)
    gaps = []
    for length in range(64, 0, -1):
        for _ in range(counts[length]):
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                gap = 64
            else:
                gaps.remove(gap)
            gaps.append(gap - length)
    plan = packing.best_fit(counts, 64)
    opened = 1 + max(first + (min(end, counts[length]) - rank - 1) // each for (length, rank, first, each, _), end in zip(plan, [*(b[1] if b[0] == a[0] else 10**9 for a, b in zip(plan, plan[1:], strict=False)), 10**9], strict=True))
    assert opened == len(gaps)


def passages():
    rng = random.Random(4)
    shared = [f"s{i}" for i in range(60)]
    own = [[f"d{d}w{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 120))] for d in range(40)]
    texts = [" ".join(w[:30] + shared + w[30:]) if d % 3 == 0 else "\n".join(w) for d, w in enumerate(own)]
    texts += [texts[0], texts[4], "again " * 300, "again " * 200, texts[3].replace("s30", "other"), "", " ".join(shared[:49])]
    return [(i, x) for i, x in enumerate(texts)]


def test_repeated_passages(spark):
    rows = passages()
    docs = spark.createDataFrame([*rows, (None, rows[0][1]), (999, None), (0, rows[0][1])], "doc_id int, text string")
    first, expected = {}, {}
    for d, text in rows:
        words = text.split()
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), d) < d:
                gone |= set(range(i, i + 50))
        expected[d] = " ".join(w for i, w in enumerate(words) if i not in gone)
    found = substrings.remove_repeats(docs).collect()
    assert len(found) == len(rows) + 3
    for r in found:
        assert r["text"] == (rows[0][1] if r["doc_id"] is None else expected.get(r["doc_id"], "")).replace("\n", " ").strip()
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 400)] + [(500, 500)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(101)} | {i: 200 for i in range(200, 400)}


def test_benchmark_items_are_found(spark):
    rng = random.Random(6)
    vocabulary = [f"term{i}" for i in range(5000)]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, text(30) + ". The answer is " + text(3)) for i in range(30)]
    docs = {i: text(200) for i in range(300)}
    docs[3] += " " + items[5][1] + "%%% " + text(50)
    kept = [w for w in items[6][1].split() if w in "The answer is" or rng.random() < 0.75]
    docs[4] = text(70) + " " + " so ".join([" ".join(kept[:15]), " ".join(kept[15:-3] + items[6][1].split()[-3:])])  # rephrased
    rows = spark.createDataFrame([*docs.items(), (None, None), (900, "")], "doc_id int, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id int, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(rows, benchmark).collect()) == [(3, 5), (4, 6)]
    assert decontaminate.without_leaks(rows, benchmark).count() == 300
    assert decontaminate.find_leaks(rows, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(rows.limit(0), benchmark).count() == 0


def test_copies_of_short_and_long_benchmark_items_are_found(spark):
    rng = random.Random(7)
    vocabulary = [f"term{i}" for i in range(5000)]
    sizes = [1, 2, 5, 8, 9, 12, 13, 20, 64, 65, 200, 1000]
    items = [(n, " ".join(rng.sample(vocabulary, n))) for n in sizes]
    others = [w for w in vocabulary if w not in {items[0][1], *items[1][1].split()}]
    docs = [(n, " ".join([*rng.choices(others, k=rng.randrange(90, 120)), item, *rng.choices(others, k=100)])) for n, item in items]
    docs += [(2000 + i, " ".join(rng.choices(others, k=300))) for i in range(100)]
    rows = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame([*items, (5000, items[2][1])], "item_id int, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(rows, benchmark).collect())
    assert [x for x in found if x[1] > 2] == sorted([(n, n) for n in sizes if n > 2] + [(5, 5000)])
    assert {(1, 1), (2, 2)} <= set(found)


def test_benchmark_item_after_a_repeated_word_of_it(spark):
    item = [f"item{i}" for i in range(20)]
    text = " ".join([item[0]] * 40 + [f"other{i}" for i in range(30)] + item + [f"more{i}" for i in range(60)])
    docs = spark.createDataFrame([(1, text), (2, " ".join([item[0]] * 200))], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert [(r["doc_id"], r["common_share"]) for r in found] == [(1, 1.0)] and found[0]["cosine"] < 1.001


def test_licences_on_unseen_wordings(spark):
    rng = random.Random(8)
    plain = ["\n".join(" ".join(rng.choices(["the", "of", "version", "license", "tree", "runs", "under", "blue", "work"], k=9)) for _ in range(20)) for _ in range(60)]
    notices = {"MIT": "All code here is released under the MIT license", "Apache-2.0": "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (see file)", "GPL-3.0": "this work is licensed under the gnu general public license, version 3"}
    docs = [(i, x) for i, x in enumerate(plain)] + [(100 + i, plain[i] + "\n\n" + x) for i, x in enumerate(notices.values())] + [(None, None), (300, "")]
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["family"], r["line"]) for r in found if r["family"] != "unknown"} == {(100 + i, f, 21) for i, f in enumerate(notices)}


def test_licence_notice_that_many_documents_carry(spark):
    rng = random.Random(10)
    words = [f"word{i}" for i in range(300)] + ["the", "of", "under", "license", "released"] * 10
    plain = ["\n".join(" ".join(rng.choices(words, k=9)) for _ in range(5)) for _ in range(300)]
    docs = [(i, x + ("\nReleased under the MIT License." if i % 3 == 0 else "")) for i, x in enumerate(plain)]
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id int, text string")).where("family = 'MIT'").collect()
    assert sorted((r["doc_id"], r["line"]) for r in found) == [(i, 5) for i in range(0, 300, 3)]


def test_wrapped_licence_notices(spark):
    rng = random.Random(11)
    texts = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    }
    words = [f"word{i}" for i in range(300)] + ["the", "of", "to", "use", "in"] * 10
    docs, expected = [], set()
    for i in range(120):
        lines = [" ".join(rng.choices(words, k=9)) for _ in range(6)]
        if i % 2:
            family = list(texts)[i // 2 % 3]
            lines += ["", *textwrap.wrap(texts[family], (40, 72, 76, 80)[i // 6 % 4]), "", "end of it"]
            expected.add((i, family, 7))
        docs.append((i, "\n".join(lines)))
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"], r["family"], r["line"]) for r in found if r["family"] != "unknown") == sorted(expected)


def test_pipeline_stages(spark, odd):
    docs = queries.table(spark, odd, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(spark, stage(spark, docs, odd), "stage")
        assert docs.columns == queries.table(spark, odd, "documents").columns
        assert docs.count() < before or name == "personal data"
        before = docs.count()
    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert os.path.isfile(queries.tokenizer_path())
