"""Stages that drop documents look at each row's own text and keep its columns, whatever their names. The texts are made up for the test."""

import random

from tripwire.llm import decontaminate, simhash


def made_up_text(seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_clean_documents_stay_beside_leaking_ones(spark):
    item = made_up_text(1, 25)
    texts = [made_up_text(i) for i in range(2, 8)]
    rows = [(None, f"{texts[0]} {item}", 0), (None, texts[1], 1), (7, f"{item} {texts[2]}", 2), (7, texts[3], 3), (8, None, 4), (None, "", 5), (9, texts[4], 6), (9, texts[4], 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key int").selectExpr("*", "key AS _leak", "key AS row")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    kept = decontaminate.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["key"] for r in kept.collect()) == [1, 3, 4, 5, 6, 7]


def test_copies_go_without_touching_other_columns(spark):
    a, b = made_up_text(20), made_up_text(21)
    docs = spark.createDataFrame([(2, a, 0), (1, a, 1), (None, a, 2), (None, b, 3)], "doc_id int, text string, number int").selectExpr("*", "number AS _row")
    kept = simhash.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["number"], r["_row"]) for r in kept.collect()) == [(1, 1), (3, 3)]
