"""Alerts on newly loaded postings that enter a candidate's ten best.

Crawls that were not seen yet are loaded and scored together, each posting with the crawl that brought
it.  They compete with the ten best that a candidate had before, crawl after crawl, so the cost follows the new
postings, not the store or the number of crawls.

A folder keeps the rankings and alerts of every step and the text vectors.  Each of them is written
once, so a job that stopped can simply run again, and a crawl seen before adds nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.functions.text import hashed_bag_of_words
from careerlens.operators import matching as ops
from careerlens.operators.embedding_cache import EmbeddingCache
from careerlens.operators.ingest import PostingStore
from careerlens.operators.matching import Encoder
from careerlens.operators.scoring import entering_matches
from careerlens.plans.feed_jobs import ingest_pages, store_for
from careerlens.plans.matching_jobs import TOP_K, candidate_vectors, recommend_postings, recommendation_rows
from careerlens.sources import feed
from careerlens.sources.tables import POSTING_FIELDS, read_table
from careerlens.workspace import new_run_dir, path_exists, write_once

log = logging.getLogger(__name__)

ALERT_COLUMNS = ["crawl_id", "candidate_id", "id", "title", "company", "match_score"]
_CRAWL = T.StructType([T.StructField("crawl_id", T.LongType())])
_STEP_SCHEMA = "crawl_id long, candidate_id long, id long, title string, company string, match_score double, " \
    "step int, kind string"


def rank_by_batch(before: DataFrame, entering: DataFrame, k: int) -> DataFrame:
    """Each candidate's ``k`` best after all batches (``kind`` best), and what was among them right after its own
    batch (``kind`` alert).

    Both tables hold candidate_id, id, match_score and further columns; ``entering`` also the number of
    its ``batch``, from 1.  Batches arrive by number.  Ties go to the smaller id.
    """
    rows = before.withColumn("batch", F.lit(0)).unionByName(entering)
    others = [c for c in rows.columns if c != "candidate_id"]
    # Sorts by score from high to low, then by id.
    row = F.struct((-F.col("match_score")).alias("rank_by"), "id", *[c for c in others if c != "id"])

    def best(found: Column) -> Column:
        return F.slice(F.array_sort(found), 1, k)

    batches = rows.groupBy("candidate_id", "batch").agg(best(F.collect_list(row)).alias("rows")) \
        .groupBy("candidate_id").agg(F.array_sort(F.collect_list(F.struct("batch", "rows"))).alias("batches"))
    none = F.array().cast(batches.schema["batches"].dataType.elementType["rows"].dataType)

    def arrive(state: Column, batch: Column) -> Column:
        kept = best(F.concat(state["best"], batch["rows"]))
        return F.struct(kept.alias("best"), F.concat(state["alert"], F.filter(
            kept, lambda r: (r["batch"] == batch["batch"]) & (r["batch"] > 0))).alias("alert"))

    last = batches.select("candidate_id", F.aggregate(
        "batches", F.struct(none.alias("best"), none.alias("alert")), arrive).alias("state"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"state.{kind}").alias("rows"))
                      for kind in ("best", "alert")])
    return last.select("candidate_id", F.explode(kinds).alias("of")).select(
        "candidate_id", "of.kind", F.explode("of.rows").alias("row")).select(
        "candidate_id", "kind", *[f"row.{c}" for c in others])


def alert_on_crawls(pages: DataFrame, resumes: DataFrame, store: PostingStore, folder: str, k: int = TOP_K,
                    encoder: Encoder = hashed_bag_of_words, model: str = "hashed-words") -> DataFrame:
    """Load the crawls of ``pages`` by start; return all alerts in ``folder`` (``ALERT_COLUMNS``).

    An alert is a posting that a crawl brought and that is among the ``k`` best of a candidate right after
    it.  ``folder`` belongs to one store, one set of résumés and one encoder, named by ``model``.
    """
    spark = pages.sparkSession
    cache = EmbeddingCache(spark, f"{folder}/embeddings", model)
    write_once(candidate_vectors(resumes, encoder), f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    start = f"{folder}/rankings/start"
    if not path_exists(spark, start):
        write_once(recommend_postings(store.read(), resumes, k, encoder=encoder, cache=cache, candidates=candidates)
                   .withColumn("crawl_id", F.lit(None).cast("long")).select(*ALERT_COLUMNS), start)

    # One table: each step adds its alerts and the ranking that it leaves.
    ranked, step, seen = f"{folder}/ranked", 1, set()
    starts = [row["crawl_id"] for row in feed.crawl_starts(pages).orderBy("crawl_start", "crawl_id").collect()]
    while True:
        # A step that stopped goes on with the crawls that it began with.
        planned = f"{folder}/steps/{step}"
        if not path_exists(spark, planned):
            new = [crawl_id for crawl_id in starts if crawl_id is not None and crawl_id not in seen]
            if not new:
                break
            write_once(spark.createDataFrame(list(enumerate(new, 1)), "batch int, crawl_id long").coalesce(1), planned)
        crawls = spark.read.parquet(planned)
        order = [row["crawl_id"] for row in crawls.orderBy("batch").collect()]  # one row a crawl
        if not path_exists(spark, f"{ranked}/step={step}"):
            before = spark.read.parquet(start) if step == 1 else spark.read.schema(_STEP_SCHEMA).parquet(ranked).filter(
                (F.col("step") == step - 1) & (F.col("kind") == "best")).select(*ALERT_COLUMNS)
            ingest_pages(pages.join(crawls, "crawl_id", "left_semi").select(pages.columns), store, with_crawl=True)
            # Read from the log, so that postings of a step that stopped after loading still give alerts.
            loaded = store.appended(_CRAWL).join(crawls, "crawl_id").select(*POSTING_FIELDS, "batch")
            pool = cache.embed(ops.relevant_postings(loaded, ops.qualified_resumes(resumes)),
                               {"description_vec": "description"}, encoder, "id")
            entering = entering_matches(candidates, pool, before, k)
            entering = recommendation_rows(entering, "batch").join(crawls, "batch")
            write_once(rank_by_batch(before, entering, k).select(*ALERT_COLUMNS, "kind"), f"{ranked}/step={step}", ["kind"])
            alerts = spark.read.schema(_STEP_SCHEMA).parquet(ranked).filter(
                (F.col("step") == step) & (F.col("kind") == "alert"))
            counts = {row["crawl_id"]: row["count"] for row in alerts.groupBy("crawl_id").count().collect()}
            for crawl_id in order:
                log.info("crawl %s gave %d alerts", crawl_id, counts.get(crawl_id, 0))
        seen.update(order)
        step += 1
    if step == 1:
        return spark.read.parquet(start).limit(0)
    return spark.read.schema(_STEP_SCHEMA).parquet(ranked).filter(F.col("kind") == "alert").select(*ALERT_COLUMNS)


def match_alerts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Tell each qualifying candidate which postings of every crawl entered their ten best.

    With a ``store_dir`` that lasts, a later run goes on from there and looks at new crawls only.
    """
    store_dir = store_dir or new_run_dir(spark, "match-alerts")
    return alert_on_crawls(read_table(spark, data_dir, "feed_history"), read_table(spark, data_dir, "resumes"),
                           store_for(spark, data_dir, store_dir), f"{store_dir}/matching")
