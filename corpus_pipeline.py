"""Turn raw documents into encoded training text.

Junk and toxic documents go, one document of each group of near-duplicates stays,
languages are brought to their target shares, and the texts are cut into pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplestar.llm.mixing import LANGUAGE_TARGETS, mixing_rates, take_by_rate
from peoplestar.llm.near_duplicates import near_duplicates
from peoplestar.llm.pieces import encode_pieces
from peoplestar.llm.quality import score_quality, train_quality_model
from peoplestar.llm.toxicity import score_toxicity, train_toxicity_model
from peoplestar.llm.work import stored


def packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as one, so that their names can't clash with those a stage adds."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`packed` put together."""
    return rows.select([F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier, learned from the labels, rejects.

    Null and empty texts are scored like others. Repeated rows all stay or all go.
    """
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unpacked(score_quality(packed(docs), model, keep=["text", "_rest"]).where("predicted = 1"), docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier, learned from the labels, rejects.

    Null and empty texts are scored like others. Repeated rows all stay or all go.
    """
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unpacked(score_toxicity(packed(docs), model, keep=["text", "_rest"]).where("predicted = 0"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates.

    Rows are told apart by a number of their own, as ids may be missing or shared. Null and empty texts
    are nobody's duplicates, so all of them stay.
    """
    rows = stored(packed(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    kept = near_duplicates(rows, id_col="_row").where("kept").select(F.col("doc_id").alias("_row"))
    return unpacked(rows.join(kept, "_row", "left_semi"), docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that languages have their target shares of tokens.

    Null and empty texts have no tokens and are taken at a rate that follows the languages' shares.
    """
    rated = mixing_rates(packed(docs), docs.select("text", "lang"), "lang", LANGUAGE_TARGETS)
    return unpacked(take_by_rate(rated, id_col="_rest.doc_id"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids, cut with merge dropout. Each repetition of a document is cut in its own way.

    Null and empty texts have no pieces.
    """
    numbered = packed(docs).withColumn("_row", F.monotonically_increasing_id())
    pieces = encode_pieces(numbered, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), id_col="_row")
    kept = [c for c in docs.columns if c != "piece_ids"]
    return pieces.select([F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in kept] + ["piece_ids"])


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_one_of_each),
    ("mixing", mix_languages),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
