"""Vectors are reused between runs, and only new texts reach the encoder."""

from __future__ import annotations

from pyspark.sql import functions as F

from careerlens.functions.encoders import token_encoder
from careerlens.operators.embedding_cache import EmbeddingCache, model_digest
from careerlens.plans import matching_jobs


def test_a_later_run_encodes_only_new_texts(spark, tmp_path):
    rows = [(1, "a b", None), (2, "a b", "c"), (3, "", "a b")]
    table = spark.createDataFrame(rows, "id long, one string, two string")
    encoded = spark.sparkContext.accumulator(0)

    def length(text):
        def count(value):
            encoded.add(1)
            return [float(len(value))]
        return F.udf(count, "array<double>")(text)

    def run(df, model="v1"):
        before = encoded.value
        cache = EmbeddingCache(spark, str(tmp_path), model)
        found = cache.embed(df, {"one_vec": "one", "two_vec": "two"}, length, "id").collect()
        return {r.id: (r.one_vec, r.two_vec) for r in found}, encoded.value - before

    want = {1: ([3.0], [0.0]), 2: ([3.0], [1.0]), 3: ([0.0], [3.0])}
    assert run(table) == (want, 3)
    assert run(table) == (want, 0)
    more = table.union(spark.createDataFrame([(4, "c", "new text")], table.schema))
    assert run(more) == (want | {4: ([1.0], [8.0])}, 1)
    assert run(table, "v2") == (want, 3)
    assert run(table.limit(0)) == ({}, 0)


def test_model_digest_follows_content_not_order(spark):
    vectors = spark.createDataFrame([("a", [1.0]), ("b", [2.0]), ("b", [2.0])], "token string, vector array<double>")
    assert model_digest(vectors) == model_digest(vectors.orderBy(F.desc("token")).repartition(3))
    assert model_digest(vectors) != model_digest(vectors.distinct())


def test_cached_recommendations_equal_uncached_ones(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    tables = [spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("postings", "resumes", "token_vectors")]
    want = matching_jobs.recommend_postings(*tables[:2], encoder=token_encoder(tables[2]))
    for _ in range(2):
        got = matching_jobs.recommend_with_model(spark, data_dir, str(tmp_path))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
