"""Exact vector search against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import vector_search
from starforge.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, id long"


@pytest.mark.parametrize("subtree", [4096, 40])
def test_matches_full_comparison(spark, monkeypatch, subtree):
    monkeypatch.setattr(vector_search, "SUBTREE", subtree)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 8)).astype(np.float32) * draw.choice([0.1, 1, 3], (400, 1)).astype(np.float32)
    vectors[100:230] = vectors[100]  # one vector on a third of all rows
    rows = [(n, v.tolist(), 0) for n, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1010, [float("nan")] * 8, 0), (1020, [None] * 8, 0), (1030, [float("inf")] * 8, 0)]
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    expected = set()
    for query in range(0, 400, 10):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((np.arange(400), -scores)) if n != query][:5]
        expected |= {(query, rank + 1, int(n), int(scores[n])) for rank, n in enumerate(order)}
    assert {tuple(row) for row in found} == expected


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], 0), (1, [1.0, 2.0], 0), (2, [], 0)], SCHEMA)
    assert sorted(map(tuple, top_inner_products(few, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 65536), (0, 2, 2, 0)]
    assert top_inner_products(few.limit(0), F.col("vec_id") == 0).count() == 0
