"""Matching jobs against reference SQL, plus hand-worked pooling and scoring cases."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from careerlens.operators import matching as ops
from careerlens.operators.joins import salted_join
from careerlens.plans import matching_jobs as jobs
from careerlens.plans import matching_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.qualified_resumes, sql.QUALIFIED_RESUMES_SQL),
    (jobs.title_overlap_pairs, sql.TITLE_OVERLAP_PAIRS_SQL),
    (jobs.relevant_postings, sql.RELEVANT_POSTINGS_SQL),
    (jobs.match_funnel, sql.MATCH_FUNNEL_SQL),
    (jobs.prepare_candidates, sql.PREPARE_CANDIDATES_SQL),
    (jobs.embed_postings, sql.EMBED_POSTINGS_SQL),
    (jobs.embed_candidates, sql.EMBED_CANDIDATES_SQL),
    (jobs.pair_match_scores, sql.PAIR_MATCH_SCORES_SQL),
    (jobs.recommend, sql.RECOMMEND_SQL),
    (jobs.recommend_capped, sql.RECOMMEND_CAPPED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matching_jobs(spark, data_root, folder, job, query):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), query, data_dir, ["postings", "resumes"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embed_long_texts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.embed_long_texts(spark, data_dir), sql.EMBED_LONG_TEXTS_SQL, data_dir, ["documents"])


def test_nearest_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(jobs.nearest_embeddings(spark, data_dir), sql.NEAREST_EMBEDDINGS_SQL, data_dir,
                     ["embeddings"])


def test_pool_and_pairs_follow_stored_text(spark):
    resumes = spark.createDataFrame(
        [(1, "Data Engineer", 0.9), (2, None, 0.9), (3, "Nurse", 0.85)],
        "resume_id long, job_position_name string, matched_score double")
    postings = spark.createDataFrame(
        [(1, "Data Analyst"), (2, "data analyst"), (3, "Nurse")], "id long, title string")
    qualified = ops.qualified_resumes(resumes)
    assert sorted(r.id for r in ops.relevant_postings(postings, qualified).collect()) == [1]
    pairs = ops.title_overlap_pairs(postings, qualified).collect()
    assert [(r.id, r.resume_id, r.shared_words) for r in pairs] == [(1, 1, ["Data"])]


def test_double_spaces_pair_on_the_empty_word(spark):
    resumes = spark.createDataFrame([(1, "a  b", 0.9)], "resume_id long, job_position_name string, matched_score double")
    postings = spark.createDataFrame([(7, "c  d")], "id long, title string")
    pairs = ops.title_overlap_pairs(postings, ops.qualified_resumes(resumes)).collect()
    assert [(r.id, r.shared_words) for r in pairs] == [(7, [""])]


def test_one_title_on_a_third_of_the_postings_is_split(spark, monkeypatch):
    postings = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, "Data Engineer").otherwise(
        F.concat(F.lit("Nurse "), F.col("id"))).alias("title"))
    resumes = spark.createDataFrame([(1, "Engineer Data"), (2, "Data"), (3, "Cook")],
                                    "resume_id long, job_position_name string")
    texts = ops.overlapping_texts(postings, resumes)
    assert texts.count() == 2
    monkeypatch.setattr(ops, "salted_join", partial(salted_join, hot_rows=5_000))
    # All rows of the title would read as one group of 10,000 if its join were not split.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = ops.title_overlap_pairs(postings, resumes)
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 20_000 and max(sizes) < 10_000
    assert ops.overlap_pair_count(postings, resumes).first()[0] == 20_000


def test_pair_count_joins_sets_of_words_not_texts(spark):
    postings = spark.range(5_000).select("id", F.concat(F.lit("Data Engineer "), F.col("id")).alias("title"))
    resumes = spark.range(4_000).select(F.col("id").alias("resume_id"), F.lit("Engineer Data").alias("job_position_name"))
    assert ops.overlap_pair_count(postings, resumes).first()[0] == 20_000_000
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "Cook")], "id long, title string")
    assert ops.overlap_pair_count(odd, resumes).first()[0] == 0
    assert ops.overlap_pair_count(odd.limit(0), resumes).first()[0] == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_pruned_search_equals_exhaustive(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pruned = sorted(tuple(r) for r in jobs.recommend_approx(spark, data_dir).collect())
    exact = sorted(tuple(r) for r in jobs.recommend(spark, data_dir).collect())
    assert pruned == exact
