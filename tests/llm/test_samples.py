"""Bounded samples, and vector search over rows that share a few ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from careerlens.llm import vector_search
from careerlens.llm.samples import hashed_sample


def test_the_hash_bound_keeps_the_sample(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    want = rows.orderBy(F.xxhash64("doc_id")).limit(100).collect()
    assert hashed_sample(rows, 20_000, 100, ["doc_id"]).collect() == want
    assert hashed_sample(rows.filter("doc_id < 50"), 50, 100, ["doc_id"]).count() == 50
    assert hashed_sample(rows.limit(0), 0, 100, ["doc_id"]).count() == 0


def test_repeated_ids_lose_no_result(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 10)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 4)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 4)
    points = [(key, [float(at % 7), float(key)]) for key in (3, 8, 20) for at in range(40)]
    table = spark.createDataFrame(points, "vec_id long, vector array<double>")
    asked = points[::9]
    found = vector_search.top_products(table, spark.createDataFrame(asked, table.schema), 6)
    want = []
    for key, vector in asked:
        others = sorted((-sum(x * y for x, y in zip(vector, other)), other_id) for other_id, other in points if other_id != key)
        want += [(key, rank, other_id, int(-score)) for rank, (score, other_id) in enumerate(others[:6], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
