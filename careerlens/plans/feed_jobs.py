"""Feed jobs: staging, crawl summaries, id checks, loading into the store, and what follows.

The stored collection of a data folder is its ``postings`` table; loads never modify it but
append to a log folder of this run, and every later step reads base plus log.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.operators import lifetimes
from careerlens.operators.ingest import PostingStore, content_versions, first_sightings
from careerlens.operators.joins import materialize
from careerlens.plans.matching_jobs import publish_recommendations, recommend_postings
from careerlens.plans.posting_jobs import DEFAULT_AS_OF, publish_regional_report
from careerlens.sources import feed, staged
from careerlens.sources.files import write_json_records
from careerlens.sources.tables import POSTING_FIELDS, read_table, table_path
from careerlens.workspace import new_run_dir

log = logging.getLogger(__name__)

FEED_ORDER = ["crawl_start", "crawl_id", "location_order", "page", "position"]
STAGED_ORDER = ["staged_at", "batch_id", "position"]
# Each compaction writes the whole store, so it waits for a month of daily loads.
COMPACT_AFTER = 30

STAGED_SCHEMA = T.StructType(
    [T.StructField("crawl_id", T.LongType()), T.StructField("location_order", T.IntegerType()),
     T.StructField("page", T.IntegerType()), T.StructField("position", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in feed.STAGED_COLUMNS[4:]]
)


def stage_pages(pages: DataFrame, run_dir: str) -> DataFrame:
    """Write the staged records of ``pages`` as JSON lines; log jobs collected per run."""
    path = f"{run_dir}/staged_records"
    write_json_records(feed.staged_records(pages), path)
    written = pages.sparkSession.read.schema(STAGED_SCHEMA).json(path)
    per_run = written.groupBy("crawl_id", "location_order").agg(F.count(F.lit(1)).alias("jobs"))
    per_run.write.parquet(f"{run_dir}/jobs_per_run")
    return written


def stage_feed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_pages(read_table(spark, data_dir, "feed_pages"), new_run_dir(spark, "stage-feed"))


def feed_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.crawl_summary(read_table(spark, data_dir, "feed_pages"))


def usable_id_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.id_verdicts(read_table(spark, data_dir, "feed_pages"))


def unique_feed_postings(pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """One record per usable id across the feed: first sighting's fields and crawl, and sighting count."""
    elements = feed.job_elements(pages) if elements is None else elements
    return first_sightings(elements, FEED_ORDER, ["crawl_id"])


def feed_unique_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_feed_postings(read_table(spark, data_dir, "feed_pages")).drop("crawl_id")


def store_for(spark: SparkSession, data_dir: str, run_dir: str) -> PostingStore:
    """The stored collection of ``data_dir`` with this run's append log."""
    return PostingStore(spark, table_path(data_dir, "postings"), f"{run_dir}/postings_log")


def ingest_pages(pages: DataFrame, store: PostingStore, with_crawl: bool = False) -> DataFrame:
    """Insert every usable id of the feed that is not stored yet; return the inserted rows.

    With ``with_crawl``, the crawl that brought each posting is written along, as ``crawl_id``.
    """
    # Written once, since parsing the elements takes most of the time and two jobs read them.
    elements = materialize(feed.job_elements(pages), "job-elements")
    verdicts = elements.groupBy("id_reason").agg(F.count(F.lit(1)).alias("n")).collect()
    log.info("feed elements by id verdict: %s", {r["id_reason"]: r["n"] for r in verdicts})
    return store.insert_new(unique_feed_postings(pages, elements).select(
        *POSTING_FIELDS, *(["crawl_id"] if with_crawl else [])))


def ingest_postings(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the feed; with a ``store_dir`` that lasts, a later run inserts only what is new."""
    store = store_for(spark, data_dir, store_dir or new_run_dir(spark, "ingest"))
    return ingest_pages(read_table(spark, data_dir, "feed_pages"), store)


def load_batches(batches: DataFrame, store: PostingStore) -> DataFrame:
    """Load staged files into the store; skipped files are logged; returns inserted rows."""
    status = staged.batch_status(batches)
    for row in status.filter(F.col("skip_reason").isNotNull()).select("file_name", "skip_reason").collect():
        log.warning("staged file %s skipped: %s", row["file_name"], row["skip_reason"])
    firsts = first_sightings(staged.staged_batch_records(batches), STAGED_ORDER, extra=["batch_id"])
    inserted = store.insert_new(firsts.select("batch_id", *POSTING_FIELDS))
    for row in inserted.groupBy("batch_id").count().collect():
        log.info("staged batch %s inserted %d postings", row["batch_id"], row["count"])
    return inserted.select("batch_id", *POSTING_FIELDS)


def load_staged_batches(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the staged files; with a ``store_dir`` that lasts, a later run inserts only what is new."""
    store = store_for(spark, data_dir, store_dir or new_run_dir(spark, "load-staged"))
    return load_batches(read_table(spark, data_dir, "staged_batches"), store)


def ingest_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new feed postings, then recommend over the updated store."""
    run_dir = new_run_dir(spark, "ingest-recommend")
    store = store_for(spark, data_dir, run_dir)
    ingest_pages(read_table(spark, data_dir, "feed_pages"), store)
    recs = recommend_postings(store.read(), read_table(spark, data_dir, "resumes"))
    return publish_recommendations(recs, run_dir)


def ingest_and_regional_report(spark: SparkSession, data_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load new feed postings, then rebuild the regional subset and its reports."""
    run_dir = new_run_dir(spark, "ingest-regional")
    store = store_for(spark, data_dir, run_dir)
    ingest_pages(read_table(spark, data_dir, "feed_pages"), store)
    return publish_regional_report(store.read(), run_dir, as_of)


def staged_postings(batches: DataFrame) -> DataFrame:
    """Every record of every loadable batch as a posting row; unusable ids become null."""
    records = staged.staged_batch_records(batches)
    return records.select(F.col("usable_id").alias("id"), *POSTING_FIELDS[1:])


def recommend_from_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from the staged records, where one id can appear under several locations."""
    postings = staged_postings(read_table(spark, data_dir, "staged_batches"))
    resumes = read_table(spark, data_dir, "resumes")
    return recommend_postings(postings, resumes, distinct_rows=True)


def feed_rejects_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id verdicts per crawl and searched location, to spot runs whose pages carry broken ids."""
    return feed.id_verdicts_by_run(read_table(spark, data_dir, "feed_history"))


def crawls_in_order(pages: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """The id and the pages of each crawl, by start."""
    spark, folder = pages.sparkSession, new_run_dir(pages.sparkSession, "crawl-pages")
    # Whoever works on one crawl then reads its pages only.
    pages.write.partitionBy("crawl_id").parquet(folder)
    pages = spark.read.schema(pages.schema).parquet(folder).select(pages.columns)
    for crawl in feed.crawl_starts(pages).orderBy("crawl_start", "crawl_id").collect():  # one row a crawl
        yield crawl["crawl_id"], pages.filter(F.col("crawl_id") == crawl["crawl_id"])


def ingest_crawls(pages: DataFrame, store: PostingStore, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Load one crawl after the other, by start, into ``store``; return the rows with their crawl.

    The store is compacted whenever ``compact_after`` loads have gathered.
    """
    inserted = []
    for crawl_id, own in crawls_in_order(pages):
        if store.open_batches() >= compact_after:
            store.compact()
        rows = ingest_pages(own, store)
        log.info("crawl %s inserted %d postings", crawl_id, rows.count())
        inserted.append(rows.select(*POSTING_FIELDS, F.lit(crawl_id).cast("long").alias("crawl_id")))
    if not inserted:
        return store.appended().withColumn("crawl_id", F.lit(None).cast("long")).limit(0)
    return reduce(DataFrame.unionByName, inserted)


def scheduled_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every crawl of the feed history as one scheduled run each, all into one store."""
    store = store_for(spark, data_dir, store_dir or new_run_dir(spark, "scheduled-ingest"))
    return ingest_crawls(read_table(spark, data_dir, "feed_history"), store)


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each posting changed from crawl to crawl: one row for each run of unchanged content."""
    pages = read_table(spark, data_dir, "feed_history")
    return content_versions(feed.job_elements(pages))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each posting was first and last on offer, and when it closed, over all crawls."""
    return lifetimes.posting_lifetimes(read_table(spark, data_dir, "feed_history"))
