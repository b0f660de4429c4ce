"""Phrases against counts of every run of words."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from peoplestar.llm import phrases
from peoplestar.llm.phrases import mine_phrases


def mined(docs: list[tuple], least: int, top: int) -> list[tuple]:
    count, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            count[lang].update(tuple(run[i : i + k]) for k in (1, 2, 3) for i in range(len(run) - k + 1))
    out = []
    for lang, f in count.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        covered = {q for p, n in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n >= 50 * often[q]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def found(spark, docs: list[tuple], least: int = 10, top: int = 2000) -> list[tuple]:
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, word string").repartition(3)
    return sorted(tuple(r) for r in mine_phrases(table, least, top).collect())


@pytest.mark.parametrize("common", [phrases.COMMON, 0.005])
def test_equals_counts_of_all_runs(spark, small_dir, monkeypatch, common):
    monkeypatch.setattr(phrases, "COMMON", common)
    monkeypatch.setattr(phrases, "HELD", 3_000)
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert found(spark, docs, 5, 300) == mined(docs, 5, 300)


def test_pieces_overlaps_languages_and_covered_pairs(spark):
    # made-up texts: repeats that overlap, breaks within a phrase, no language, no text
    docs = [("en", "New York City. " * 12 + "new\tYORK, city new york"), ("en", None), ("en", ""), ("xx", " .,\n"),
            (None, "so so so so so so so so so so so so so"), ("und", "só é \x00 " * 11), ("de", "new york " * 3)]
    got = found(spark, docs)
    assert got == mined(docs, 10, 2000)
    assert "new york city" in {r[2] for r in got if r[0] == "en"} and "new york" not in {r[2] for r in got}


def test_empty_table(spark):
    assert found(spark, []) == []


def test_counters_are_merged_without_second_copies():
    rng = np.random.default_rng(0)
    tracemalloc.start()
    try:
        rows = [tuple(rng.integers(0, 1 << 40, 250_000) for _ in range(5)) for _ in range(4)]
        held = tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        merged = phrases._added(rows)
        assert tracemalloc.get_traced_memory()[1] < 1.9 * held
    finally:
        tracemalloc.stop()
    assert len(merged[0]) == len(np.unique(merged[0])) > 900_000


def test_held_counters_are_handed_over_with_little_memory_beside_them():
    rng = np.random.default_rng(0)
    held = phrases._Counters()
    tracemalloc.start()
    try:
        for _ in range(4):
            held.add(*(rng.integers(0, 1 << 16, 250_000).astype(np.uint64) for _ in range(3)), np.ones(250_000, np.int64))
        size = tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        held.merge()
        total = sum(int(share[3].sum()) for share in held.taken())
        assert tracemalloc.get_traced_memory()[1] < 1.2 * size
    finally:
        tracemalloc.stop()
    assert total == 1_000_000 and held.size == 0
