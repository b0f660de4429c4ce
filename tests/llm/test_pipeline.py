"""The corpus pipeline from end to end, on odd rows."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from pyspark.sql import functions as F


def test_all_stages_keep_columns_whose_names_they_use(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # made-up rows without an id, text or language, and columns named like those that stages add
    odd = spark.createDataFrame([(None, None, None), (900_001, "", "en"), (900_002, " \n", None)], "doc_id long, text string, lang string")
    table = docs.unionByName(odd, allowMissingColumns=True)
    for name in ("rate", "score", "predicted", "_row", "domains", "label"):
        table = table.withColumn(name, F.lit(name))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(r[name] == name for r in rows for name in ("rate", "score", "predicted", "_row", "domains", "label"))
    cuts = defaultdict(list)
    for r in rows:
        if r.text and len(r.text) > 300:
            cuts[r.doc_id].append(tuple(r.piece_ids))
    repeated = [c for c in cuts.values() if len(c) > 1]
    assert repeated and all(len(set(c)) == len(c) for c in repeated)


def test_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
