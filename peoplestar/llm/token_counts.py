"""Token counts of whole texts under a subword tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .units import Remembered, find_units
from .words import slices, text_buffers

_workers: dict[tuple[str, int], tuple[Callable[[list[str]], list[int]], Remembered]] = {}


def _tokenizer(kind: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], Remembered]:
    """The batch-length function and memory of this worker for one tokenizer."""
    key = (kind, hash(content))
    if key not in _workers:
        if kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            library = Tokenizer.from_str(content.decode())
            library.no_padding()
            library.no_truncation()

            def lengths(texts: list[str]) -> list[int]:
                return [len(x) for x in library.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)

            def lengths(texts: list[str]) -> list[int]:
                # a lone blank, whose text is empty once sentencepiece's own blank is left out, is one token
                return [len(x) or 1 for x in model.encode(texts, num_threads=1)]
        _workers[key] = lengths, Remembered()
    return _workers[key]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each text's tokens without begin, end or padding tokens.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece; the driver reads it and sends it along.
    Texts are cut before white space (see :mod:`.units`), the distinct pieces of
    slices of equal size in bytes are encoded in batches, and only lengths leave
    the function. The file's tokenizer must cut before white space itself, as
    byte-level, word-end and sentencepiece BPE vocabularies do.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` with one row per input row.
    A null text counts as empty: 0 bytes, 0 tokens. Other columns are ignored.
    """
    kind = os.path.splitext(tokenizer_path)[1]
    if kind not in (".json", ".model"):
        raise ValueError(f"not a .json or .model tokenizer: {tokenizer_path}")
    with open(tokenizer_path, "rb") as file:
        content = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, remembered = _tokenizer(kind, content)
        for batch in slices(batches):
            data, offsets = text_buffers(batch.column("text"))
            units = find_units(data, offsets, only_blanks=kind == ".model")
            raw = data.tobytes()

            def encode(at: np.ndarray) -> list[int]:
                texts = []
                for a, b, opening in zip(units.starts[at].tolist(), units.ends[at].tolist(),
                                         units.opening[at].tolist(), strict=True):
                    # sentencepiece itself puts a blank before each text it is given
                    skip = kind == ".model" and not opening
                    texts.append(raw[a + skip : b].decode())
                return lengths(texts)

            sizes, place = remembered.look_up(units.hashes, encode)
            total = np.zeros(len(units.hashes) + 1, np.int64)
            if len(place):
                np.cumsum(np.array(sizes, np.int64)[place], out=total[1:])
            tokens = np.diff(total[units.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tokens)],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents; marks those of over 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
