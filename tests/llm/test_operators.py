"""Each text operator against a brute-force version or held-out accuracy, and on odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peoplestar.llm import fingerprints, licenses, markov, mixing, near_duplicates, neighbours, quality, toxicity

# Made-up texts: nothing, white space, one word, repeats, other scripts, one very long.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "word"), (5, "word"), (6, "Word"), (7, "日本語 ▁ é"),
       (8, "a b c d e f g h i j"), (9, "a b c d e f g h i j"), (10, "long text of words " * 20_000), (11, "\x00"),
       (12, "MIT License, mit license! General Public\nLicense")]


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    # columns whose names the operators use themselves
    return docs.withColumn("score", F.lit("x")).withColumn("label", F.lit(None).cast("int")).withColumn("rate", F.lit(1))


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def components(texts: dict, size: int, threshold: int) -> dict:
    sets = {i: {tuple(w[j : j + size]) for j in range(max(len(w) - size + 1, 1))} if (w := words(t)) else set()
            for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j]) if i < j else 0
            if both and 100 * both >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def edits(count: int) -> list[tuple[int, str]]:
    """Made-up copies of one text, each with other words changed, and texts that share half of it."""
    base = [f"w{i}" for i in range(200)]
    changed = [[f"x{k}" if i in (k % 200, 7 * k % 200, 13 * k % 200) else w for i, w in enumerate(base)] for k in range(count)]
    half = [base[:100] + [f"y{k}_{i}" for i in range(100)] for k in range(count // 4)]
    return [(i, " ".join(t)) for i, t in enumerate(changed + half)]


@pytest.mark.parametrize(("size", "threshold"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, docs, odd, size, threshold):
    rows = [docs.select("doc_id", "text"), odd.select(F.col("doc_id") + 10_000, "text"),
            spark.createDataFrame(edits(60), "doc_id long, text string").select(F.col("doc_id") + 20_000, "text")]
    table = rows[0].union(rows[1]).union(rows[2])
    expected = components({r.doc_id: r.text for r in table.collect()}, size, threshold)
    got = near_duplicates.near_duplicates(table, size, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.component_id == r.doc_id) for r in got) and len(got) == len(expected)


def test_different_texts_stay_without_or_with_shared_ids(spark):
    import corpus_pipeline

    # made-up texts: two without an id, two that share one, and a copy
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = list(zip([None, None, 7, 7, 8], [*texts, texts[0]], strict=True))
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.text for r in kept.collect()) == texts


def test_neighbours_reach_the_recall_and_leave_out_unusable_vectors(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/../sf0.1/embeddings.parquet").select("vec_id", "embedding")
    # made-up rows: null, zero, not a number, and copies of one vector
    odd = spark.createDataFrame([(100_001, None), (100_002, [0.0] * 64), (100_003, [float("nan")] * 64),
                                 *[(100_020 + i, [0.125] * 64) for i in range(60)]], "vec_id long, embedding array<float>")
    table = vectors.union(odd)
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    rows = {r.vec_id: r.embedding for r in table.collect() if r.vec_id not in (100_001, 100_002, 100_003)}
    import numpy as np

    ids, matrix = np.array(list(rows)), np.array(list(rows.values()), float)
    hits = total = 0
    for query in [i for i in rows if i % 20 == 0]:
        scores = matrix @ np.array(rows[query], float)
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != query][:20]
        hits += len({int(ids[i]) for i in order} & {v for v, _ in got[query].values()})
        total += len(order)
        assert list(got[query]) == list(range(1, 21))
    assert hits / total >= 0.9
    assert [v for v, _ in got[100_040].values()] == list(range(100_020, 100_040))


def test_neighbours_compare_bounded_blocks_of_queries(spark, small_dir, monkeypatch):
    from pyspark.sql.pandas.group_ops import PandasCogroupedOps

    vectors = spark.read.parquet(f"{small_dir}/../sf0.01/embeddings.parquet").limit(400).select("vec_id", "embedding").localCheckpoint()
    expected = sorted(neighbours.nearest_neighbours(vectors, vectors, k=5).select("query_id", "rank", "vec_id").collect())
    apply = PandasCogroupedOps.applyInArrow

    def bounded(self, compare, schema):
        def checked(left, right):
            assert right.num_rows < 100
            return compare(left, right)

        return apply(self, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", bounded)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 50, raising=False)
    assert sorted(neighbours.nearest_neighbours(vectors, vectors, k=5).select("query_id", "rank", "vec_id").collect()) == expected


def test_licenses_are_known_by_their_common_names(spark):
    # notices made up for the test
    notices = {"Licensed under CC BY 3.0": "cc-by", "Photo: CC BY-NC-SA 4.0": "cc-by-nc-sa", "under CC BY-SA.": "cc-by-sa",
               "Creative Commons Attribution 4.0": "cc-by", "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": "cc-by-nc-nd",
               "released under CC0 1.0": "cc0", "Mozilla Public License, v. 2.0": "mpl", "the ISC license": "isc",
               "Eclipse Public License": "epl", "BSD 3-Clause License": "bsd", "Licensed under CC BY-NC 4.0": "cc-by-nc",
               "SPDX-License-Identifier: MIT": "mit", "please cc by noon": "", "GNU Lesser General Public License": "gpl,lgpl"}
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()} == dict(enumerate(notices.values()))


def test_scattered_words_of_a_notice_are_no_license(spark):
    notice = next(t.text for t in licenses.TEMPLATES if t.label == "bsd" and not t.exact)
    words = notice.replace(",", "").split()
    pairs = " filler ".join(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))
    altered = " ".join([*words[:8], "(both", "kinds)", *words[8:15], *words[16:]])     # two words more, then one less
    table = spark.createDataFrame([(0, pairs), (1, f"{pairs} {notice}"), (2, altered)], "doc_id int, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()} == {0: "", 1: "bsd", 2: "bsd"}


def test_licenses_equal_a_word_by_word_search(spark, docs, odd):
    table = docs.select("doc_id", "text").union(odd.select(F.col("doc_id") + 10_000, "text"))
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    rows = licenses.scan_licenses(table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r.doc_id]))
        found = [(i, label) for p, label in phrases.items() for i in range(len(w)) if tuple(w[i : i + len(p)]) == p]
        at = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_fingerprints_follow_the_text(spark, docs, odd):
    table = docs.select("doc_id", "text").union(odd.select(F.col("doc_id") + 10_000, "text"))
    lexicon = fingerprints.term_lexicon(table)
    rows = fingerprints.with_next(fingerprints.with_fingerprint(table, lexicon, "text", "hashes"), ["doc_id", "text"], 50).collect()
    ids = sorted((r.doc_id for r in rows), reverse=True)
    assert {r.doc_id: r.next_doc_id for r in rows} == dict(zip(ids, [*ids[1:], ids[0]], strict=True))
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text or "", set()).add(tuple(r.hashes))
    assert all(len(x) == 1 for x in by_text.values())


def test_markov_model_beats_single_words_on_held_out_texts(docs, odd):
    table = docs.select("doc_id", "text")
    known, held = table.where("doc_id % 4 != 0"), table.where("doc_id % 4 = 0").union(odd.select("doc_id", "text"))
    vocabulary, model, counts = markov.train_markov_model(known)
    rows = markov.score_texts(held, vocabulary, model, counts).collect()
    c = Counter(x for r in known.collect() for x in [*words(r.text), "<end>"])
    n, v = sum(c.values()), len(c)
    texts = sorted((r.doc_id, r.text or "") for r in held.collect())
    expected = sorted((i, len(w), sum(c[x] > 0 for x in w), round(sum(math.log10((c[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w), 3))
                      for i, t in texts for w in [[*words(t), "<end>"]])
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in rows) == expected
    # training has gone on until another pass gains next to nothing
    import numpy as np

    overall = np.append(vocabulary.counts, vocabulary.class_tokens + 0.1)
    encoded = markov._encoded(known, vocabulary)
    further, likelihood = markov._baum_welch(encoded, model, overall / overall.sum())
    assert markov._baum_welch(encoded, further, overall / overall.sum())[1] - likelihood < 3e-5 * abs(likelihood)
    own = [r for r in rows if r.n_tokens < 50_000]
    assert sum(r.score for r in own) > sum(r.base_score for r in own)
    # the recursion equals a plain sum over all state paths
    import itertools

    tiny = markov.HiddenMarkovModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([[0.5, 0.2], [0.5, 0.8]]))
    seen = [0, 1, 1, 0]
    paths = sum(tiny.start[p[0]] * math.prod(tiny.moves[a, b] for a, b in itertools.pairwise(p))
                * math.prod(tiny.emits[o, s] for o, s in zip(seen, p, strict=True)) for p in itertools.product((0, 1), repeat=4))
    assert np.isclose(np.prod(tiny.chances(markov.Lattice(np.array(seen), np.array([0, 4])))), paths)


def test_long_texts_are_trained_on_block_by_block(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(2)
    model = markov.HiddenMarkovModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), rng.dirichlet(np.ones(9), 2).T)
    first = np.append(0, np.cumsum([40, 1, 7, 500, 7]))
    grid = markov.Lattice(rng.integers(0, 9, first[-1]), first)
    whole = *model.expected(grid), model.chances(grid)
    for tokens in (1, 5, 100):
        monkeypatch.setattr(markov, "TOKENS", tokens)
        assert len(grid.blocks()) > 1
        for a, b in zip((*model.expected(grid), model.chances(grid)), whole, strict=True):
            np.testing.assert_allclose(a, b)


def test_expected_counts_travel_in_compact_blocks(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    model = markov.HiddenMarkovModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), rng.dirichlet(np.ones(3000), 2).T)
    texts = [rng.integers(0, 3000, n).tolist() for n in range(1, 200)]
    encoded = spark.createDataFrame([(t,) for t in texts], "symbols array<int>").repartition(3)
    rows = markov._expected_counts(encoded, spark.sparkContext.broadcast(model)).collect()
    assert sum(len(r["counts"]) for r in rows) <= 3 * (3000 * 2 * 4 + 100)
    first = np.append(0, np.cumsum([len(t) for t in texts]))
    whole = model.expected(markov.Lattice(np.concatenate(texts), first))
    emits = np.concatenate([sum(np.frombuffer(r["counts"], np.float32) for r in rows if r["block"] == b) for b in range(3)])
    assert np.allclose(emits.reshape(-1, 2), whole[2], rtol=1e-5, atol=1e-6)
    assert np.isclose(sum(np.frombuffer(r["counts"])[-1] for r in rows if r["block"] == -1), whole[3])


def test_mix_meets_the_targets(docs, odd):
    rated = mixing.mixing_rates(docs, docs, "lang", mixing.LANGUAGE_TARGETS).withColumn("n", F.size(F.split("text", r"\s+")))
    tokens = {r.lang: r.n for r in rated.groupBy("lang").agg(F.sum(F.col("n") * F.col("rate")).alias("n")).collect()}
    for lang, share in mixing.LANGUAGE_TARGETS.items():
        assert abs(tokens[lang] / sum(tokens.values()) - share) < 0.05
    assert mixing.take_by_rate(rated.drop("n")).columns == docs.columns
    assert mixing.mixing_rates(odd, docs, "lang", mixing.LANGUAGE_TARGETS).where("rate >= 0").count() == len(ODD)
    assert mixing.mixing_rates(odd, docs.limit(0), "lang", mixing.LANGUAGE_TARGETS).where("rate = 1").count() == len(ODD)


def test_mix_meets_the_targets_of_rare_domains(spark):
    # made-up posteriors: one text in a hundred is of each rare domain
    rows = [(i, 100.0, [0.01, 0.98, 0.01] if i % 100 == 0 else [0.01, 0.01, 0.98] if i % 100 == 1 else [0.98, 0.01, 0.01])
            for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, _tokens double, _posterior array<double>")
    rate, reached = mixing.fit_rates(table, ["en", "de", "fr"], {"en": 0.4, "de": 0.4, "fr": 0.2})
    assert all(abs(reached[d] - share) < 0.002 for d, share in {"en": 0.4, "de": 0.4, "fr": 0.2}.items())
    assert table.agg(F.max(rate)).first()[0] > 20
    with pytest.warns(UserWarning, match="misses its targets"):
        mixing.fit_rates(table.where("doc_id % 100 > 1"), ["en", "de", "fr"], {"en": 0.4, "de": 0.4, "fr": 0.2})


@pytest.mark.parametrize(("module", "label", "least"), [("quality", "quality", 0.97), ("toxicity", "toxic", 0.93)])
def test_classifiers_on_held_out_labels(spark, small_dir, odd, module, label, least):
    folder = f"{small_dir}/../sf0.1"
    run = {"quality": quality.document_quality, "toxicity": toxicity.document_toxicity}[module]
    scored = run(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in scored) / len(scored) > least
    train, score = {"quality": (quality.train_quality_model, quality.score_quality),
                    "toxicity": (toxicity.train_toxicity_model, toxicity.score_toxicity)}[module]
    labels = spark.createDataFrame([(1, 1), (12, 0), (99, None)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        rows = score(odd, train(odd, known), keep=["doc_id", "text", "score"]).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert fingerprints.with_next(none, ["text"]).count() == 0
    vocabulary, model, counts = markov.train_markov_model(none)
    assert markov.score_texts(odd.select("doc_id", "text"), vocabulary, model, counts).count() == len(ODD)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
