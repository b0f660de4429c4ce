"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

from peoplestar.llm.search import search, sign_documents


def terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def best(docs: dict, items: dict, k: int) -> dict:
    found = {i: c for i, text in docs.items() if (c := terms(text))}
    documents, tokens = len(found), sum(c.total() for c in found.values())
    holding = Counter(t for c in found.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = {}
    for item, text in items.items():
        scores = []
        for i, c in found.items():
            m = 25 + 75 * c.total() * documents // tokens
            score = sum(n * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, n in terms(text).items() if c[t])
            scores += [(-score, i)] if score else []
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, docs: dict, items: dict, k: int = 10) -> dict:
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = search(table, sign_documents(table), asked, k).collect()
    assert len({(r.item_id, r.rank) for r in rows}) == len(rows)
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows}


def test_equals_scores_of_all_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    assert found(spark, docs, items) == best(docs, items, 10)


def test_odd_texts_copies_and_long_ones(spark):
    # made-up texts: none, blanks, a hundred copies, one very long one, other scripts
    docs = {1: None, 2: "", 3: " .,\n", 4: "Ünïcode 日本 x", 5: "rare " + "common " * 50_000, 6: "RARE word", 7: "\x00",
            **{100 + i: "common words in a copy" for i in range(100)}}
    items = {1: "rare common", 2: None, 3: "nowhere", 4: "日本 日本 copy", 5: "the Common Words"}
    assert found(spark, docs, items, 3) == best(docs, items, 3)


def test_empty_tables_find_nothing(spark):
    assert found(spark, {}, {1: "word"}) == {}
    assert found(spark, {1: "word"}, {}) == {}


def test_texts_that_share_an_item_id_are_one_item(spark):
    docs = spark.createDataFrame([(1, "one", 5), (2, "two", 6)], "doc_id long, text string, item int")
    items = spark.createDataFrame([(7, "one"), (7, "one"), (7, "two")], "item_id long, text string")
    assert {r.doc_id for r in search(docs, sign_documents(docs), items).collect()} == {1, 2}
