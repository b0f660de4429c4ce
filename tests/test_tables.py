"""Table maintenance helpers."""

from __future__ import annotations

import pytest

from builders import D
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from peoplestar.operators import dedup

SCHEMA = StructType([StructField("id", StringType()), StructField("n", IntegerType()),
                     StructField("extra", StringType())])


def test_staging_csv_binds_by_position_and_fails_fast(spark, scratch):
    import os

    from peoplestar.sources.raw import read_staging_csv
    from peoplestar.sources.schemas import HOLIDAY

    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        # Header names differ from the schema: columns bind by position. Names are made up.
        f.write("d,us,uk,name\n2024-12-25,true,true,Winter Day\n2024-12-26,,true,\n")
    rows = sorted(read_staging_csv(spark, good, HOLIDAY).collect())
    assert [tuple(r) for r in rows] == [
        (D(2024, 12, 25), True, True, "Winter Day"), (D(2024, 12, 26), None, True, None)]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("d,us,uk,name\nnot-a-date,true,true,X\n")
    with pytest.raises(Exception):
        read_staging_csv(spark, bad, HOLIDAY).collect()


def test_copies_are_looked_for_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(dedup, "PIECE_ROWS", 10)
    t = spark.range(0, 100, 1, 1).selectExpr("id % 60 AS id", "if(id % 60 = 7, null, 'x') AS v")
    out = dedup.drop_copies(t)
    assert out.rdd.getNumPartitions() == 10
    assert sorted(map(tuple, out.collect())) == [(i, None if i == 7 else "x") for i in range(60)]
    assert dedup.drop_copies(t.limit(0)).count() == 0
