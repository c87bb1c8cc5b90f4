"""Matching jobs: candidates, the posting pool, embeddings, pair scores and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.functions.encoders import token_encoder
from careerlens.functions.text import hashed_bag_of_words
from careerlens.operators import matching as ops
from careerlens.operators.embedding_cache import EmbeddingCache, model_digest
from careerlens.operators.joins import materialize
from careerlens.operators.pruned_search import pruned_top_k
from careerlens.operators.scoring import nearest_neighbors, pair_scores, top_k_matches
from careerlens.sources.files import read_postings_json, read_resumes_json
from careerlens.sources.tables import POSTING_FIELDS, read_table
from careerlens.workspace import new_run_dir

TOP_K = 10
POSTING_CAP = 1000


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "postings"), read_table(spark, data_dir, "resumes")


def qualified_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    resumes = read_table(spark, data_dir, "resumes")
    return ops.qualified_resumes(resumes).select("resume_id", "job_position_name", "matched_score")


def title_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, resumes = _inputs(spark, data_dir)
    return ops.title_overlap_pairs(postings, ops.qualified_resumes(resumes))


def relevant_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, resumes = _inputs(spark, data_dir)
    return ops.relevant_postings(postings, ops.qualified_resumes(resumes))


def funnel_counts(postings: DataFrame, resumes: DataFrame) -> DataFrame:
    """One row: qualifying résumés, overlapping (posting, résumé) pairs and pooled postings."""
    qualified = ops.qualified_resumes(resumes)
    parts = (
        qualified.agg(F.count(F.lit(1)).alias("n")).select(F.lit("qualified_resumes").alias("m"), "n")
        .unionByName(ops.overlap_pair_count(postings, qualified).select(
            F.lit("overlapping_pairs").alias("m"), F.col("overlapping_pairs").alias("n")))
        .unionByName(ops.relevant_postings(postings, qualified).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("pooled_postings").alias("m"), "n"))
    )
    return parts.agg(*[
        F.max(F.when(F.col("m") == name, F.col("n"))).cast("long").alias(name)
        for name in ("qualified_resumes", "overlapping_pairs", "pooled_postings")
    ])


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, resumes = _inputs(spark, data_dir)
    return funnel_counts(postings, resumes)


def prepare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    resumes = read_table(spark, data_dir, "resumes")
    return ops.prepare_candidates(ops.qualified_resumes(resumes))


def embed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.embed_postings(read_table(spark, data_dir, "postings"))


def embed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.embed_candidates(prepare_candidates(spark, data_dir))


def embed_long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.embed_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", "vec")


def candidate_vectors(resumes: DataFrame, encoder: ops.Encoder = hashed_bag_of_words) -> DataFrame:
    return ops.embed_candidates(ops.prepare_candidates(ops.qualified_resumes(resumes)), encoder)


def score_pool(postings: DataFrame, resumes: DataFrame) -> DataFrame:
    pool = ops.relevant_postings(postings, ops.qualified_resumes(resumes))
    return pair_scores(candidate_vectors(resumes), ops.embed_postings(pool))


def pair_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, resumes = _inputs(spark, data_dir)
    return score_pool(postings, resumes)


def cached_candidate_vectors(resumes: DataFrame, encoder: ops.Encoder, cache: EmbeddingCache) -> DataFrame:
    """As :func:`candidate_vectors`, encoding only texts that ``cache`` lacks."""
    columns = {"objective_vec": "career_objective", "skills_vec": "skills_text",
               "responsibilities_vec": "responsibilities_1"}
    return cache.embed(ops.prepare_candidates(ops.qualified_resumes(resumes)), columns, encoder, "candidate_id") \
        .select("candidate_id", *columns)


def recommend_postings(postings: DataFrame, resumes: DataFrame, k: int = TOP_K,
                       distinct_rows: bool = False, encoder: ops.Encoder = hashed_bag_of_words,
                       cache: EmbeddingCache | None = None, candidates: DataFrame | None = None) -> DataFrame:
    """The ``k`` best pooled postings per qualifying candidate, by the vectors of ``encoder``.

    With ``distinct_rows`` the pool is distinct over all ten fields and ties break on every
    field after the id; otherwise postings are keyed by id.  With a ``cache``, only texts that it lacks
    are encoded.  ``candidates`` may pass the candidates' vectors when they are already computed.
    """
    qualified = ops.qualified_resumes(resumes)
    if distinct_rows:
        postings = ops.distinct_postings(postings)
    pool = ops.relevant_postings(postings, qualified)
    tie_fields = tuple(POSTING_FIELDS[1:]) if distinct_rows else ()
    if cache is None:
        pool = pool.withColumn("description_vec", encoder(F.col("description")))
    else:
        pool = cache.embed(pool, {"description_vec": "description"}, encoder, "id")
    if candidates is None:
        candidates = candidate_vectors(resumes, encoder) if cache is None else \
            cached_candidate_vectors(resumes, encoder, cache)
    return recommendation_rows(top_k_matches(candidates, pool, k=k, tie_fields=tie_fields))


def recommendation_rows(best: DataFrame, *others: str) -> DataFrame:
    """Output rows: lower-cased title, and '' for a missing title or company; ``others`` stay as they are."""
    rows = best.select("candidate_id", "id", F.lower(F.col("title")).alias("title"), "company", "match_score", *others)
    return ops.fill_defaults(rows, {"title": "", "company": ""})


def publish_recommendations(recs: DataFrame, run_dir: str) -> DataFrame:
    """Write the recommendations table and return a scan of it."""
    path = f"{run_dir}/recommendations"
    recs.write.parquet(path)
    return recs.sparkSession.read.parquet(path)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, resumes = _inputs(spark, data_dir)
    return publish_recommendations(recommend_postings(postings, resumes), new_run_dir(spark, "recommend"))


def recommend_from_files(spark: SparkSession, postings_json: str, resumes_json: str, lines: bool = False) -> DataFrame:
    """As :func:`recommend`, from JSON files of postings and résumés.

    Résumé records carry no id, so they are numbered; the numbered records are written beside the
    recommendations, as ``resumes``.
    """
    run_dir = new_run_dir(spark, "recommend-files")
    # Written once, so that every later step sees the same numbers, and parses no text again.
    read_resumes_json(spark, resumes_json, lines=lines).withColumn(
        "resume_id", F.monotonically_increasing_id()).write.parquet(f"{run_dir}/resumes")
    postings = materialize(read_postings_json(spark, postings_json, lines), "postings")
    resumes = spark.read.parquet(f"{run_dir}/resumes")
    return publish_recommendations(recommend_postings(postings, resumes), run_dir)


def recommend_with_model(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """As :func:`recommend`, with texts embedded by the word vectors of the ``token_vectors`` table.

    With a ``cache_dir`` that lasts, a later run with the same word vectors encodes only new texts.
    """
    postings, resumes = _inputs(spark, data_dir)
    vectors = read_table(spark, data_dir, "token_vectors")
    run_dir = new_run_dir(spark, "recommend-with-model")
    cache = EmbeddingCache(spark, cache_dir or f"{run_dir}/embeddings", model_digest(vectors))
    return publish_recommendations(
        recommend_postings(postings, resumes, encoder=token_encoder(vectors), cache=cache), run_dir)


def cap_postings(postings: DataFrame, n: int = POSTING_CAP) -> DataFrame:
    """The ``n`` postings with the smallest ids (a global top-n, not a sample)."""
    return postings.orderBy(F.col("id").asc_nulls_last()).limit(n)


def recommend_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, resumes = _inputs(spark, data_dir)
    return recommend_postings(cap_postings(postings), resumes)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most cosine-similar other vectors of every stored vector."""
    return nearest_neighbors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", k=TOP_K)


def recommend_pruned(postings: DataFrame, resumes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` per candidate, scoring only posting clusters whose bound reaches the top ``k``."""
    qualified = ops.qualified_resumes(resumes)
    pool = ops.relevant_postings(postings, qualified).withColumn(
        "description_vec", hashed_bag_of_words(F.col("description")))
    return recommendation_rows(pruned_top_k(candidate_vectors(resumes), pool, k=k))


def recommend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, resumes = _inputs(spark, data_dir)
    return recommend_pruned(postings, resumes)
