"""Every job with reference SQL returns the same rows as DuckDB over the same extracts."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_root
from peoplestar import jobs
from peoplestar.plans.reference_sql import reference_sql

SQL = reference_sql()
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, dataset):
    source_dir = data_root() / dataset
    if not source_dir.is_dir():
        source_dir = data_root().parent / dataset
    if not source_dir.is_dir():
        pytest.skip(f"no {dataset} tables")
    job = getattr(jobs, name)
    assert_same(job(spark, str(source_dir)), SQL[name], str(source_dir))
