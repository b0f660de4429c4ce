"""Token counts and piece encoding against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from peoplestar.llm.pieces import PieceModel, RememberedIds, decode_pieces, encode_pieces
from peoplestar.llm.token_counts import count_tokens

# Made-up texts that stress cutting: white space of all kinds, no white space, other scripts.
ODD = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a  b", "a   b", "é  é à 　  x",
       "tab\t\tand\n\n new  lines \r\n", "x<|endoftext|> y <|endoftext|>", "it's we'll 12345 6,7.8",
       "▁under ▁▁ line", "日本語のテキスト 中文 🙂🙂", "\x00 \x01", "word" * 3000, "many words " * 4000,
       "<s> </s> <0x0A> <unk>", "a", "a"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library_on_whole_texts(spark, small_dir, odd, name):
    docs = odd.select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").select(F.col("doc_id") + 1000, "text"))
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path(name))
        expected = lambda text: len(library.encode(text, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path(name))
        expected = lambda text: len(model.encode(text))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = count_tokens(docs, path(name)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), expected(text)), text[:80]
        assert r.over_limit == (r.n_tokens > 512)


def test_empty_table_and_extra_columns(odd):
    assert count_tokens(odd.limit(0), path("byte_bpe_50k.json")).count() == 0
    assert count_tokens(odd, path("byte_bpe_50k.json")).columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert encode_pieces(odd.limit(0), path("piece_bpe_32k.model")).count() == 0


def test_pieces_without_dropout_equal_the_library(spark, small_dir):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    for r in encode_pieces(docs, path("piece_bpe_32k.model"), dropout=0).collect():
        assert r.piece_ids == model.encode(r.text)


def test_dropout_varies_the_pieces_and_keeps_the_text(spark, small_dir, odd):
    model = path("piece_bpe_32k.model")
    docs = odd.select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").select(F.col("doc_id") + 1000, "text"))
    one = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, model, seed=1), model).collect()}
    assert len(one) == docs.count()
    assert all(r.decoded == (r.text or "") for r in one.values())
    again = {r.doc_id: r.piece_ids for r in encode_pieces(docs.repartition(3), model, seed=1).collect()}
    assert again == {k: r.piece_ids for k, r in one.items()}
    other = {r.doc_id: r.piece_ids for r in encode_pieces(docs, model, seed=2).collect()}
    assert sum(other[k] != r.piece_ids for k, r in one.items()) > len(one) / 2


def test_pieces_merged_side_by_side_equal_those_merged_one_by_one():
    with open(path("piece_bpe_32k.model"), "rb") as file:
        model = PieceModel(file.read())
    # words made up for the test: repeats, characters without a piece, one longer than any class of sizes
    texts = ["a", "▁the", "aaaaaaaa", "▁internationally", "▁un͸known", "\ud800x", "ab" * 200, "▁▁▁▁▁▁▁▁▁", "été"] * 20
    keys = np.arange(len(texts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for dropout in (0, 0.1, 0.7):
        expected = [model.encode(text, int(key), dropout) for text, key in zip(texts, keys, strict=True)]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in model.encode_all(texts, keys, dropout)] == expected


def test_every_occurrence_of_a_word_draws_its_own_merges(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    # one word, repeated for the test
    docs = spark.createDataFrame([(i, "understanding " * 1000) for i in range(8)], "doc_id long, text string")
    cuts = Counter()
    for r in encode_pieces(docs, path("piece_bpe_32k.model")).collect():
        pieces = "\n".join(model.id_to_piece(r.piece_ids))
        cuts.update(pieces.split("▁")[2:-1])
    usual = "\n".join(model.encode("understanding", out_type=str))[1:]
    merges = len("▁understanding") - len(usual.split("\n"))
    whole = sum(n for cut, n in cuts.items() if cut.strip("\n") == usual)
    # a word keeps its usual cut at least if none of its merges is skipped
    assert 0.9**merges - 0.03 < whole / cuts.total() < 0.95
    assert len(cuts) > 20


def test_remembered_ids_take_little_room():
    def make(at: np.ndarray) -> list[bytes]:
        asked.append(len(at))
        return [np.full(k % 4, k, np.int32).tobytes() for k in keys[at].tolist()]

    tracemalloc.start()
    try:
        memory, asked = RememberedIds(), []
        for begin in range(0, 200_000, 20_000):
            keys = np.arange(begin, begin + 40_000)
            keys = np.append(keys, keys[:3])
            ids, ends = memory.look_up(keys.astype(np.uint64), make)
            assert ids.tolist() == np.repeat(keys, keys % 4).tolist()
            assert len(ends) == 40_003 and ends[-1] == len(ids)
        del keys, ids, ends
        assert tracemalloc.get_traced_memory()[0] < 40 * 220_000
    finally:
        tracemalloc.stop()
    assert asked == [40_000] + [20_000] * 9
