"""Feed jobs against their reference SQL on two data folders."""

from __future__ import annotations

import pytest

from careerlens.plans import feed_jobs, feed_sql
from tests.compare import assert_same_rows

TABLES = ["feed_pages", "postings", "staged_batches", "resumes"]

CASES = [
    (feed_jobs.feed_crawl_summary, feed_sql.FEED_CRAWL_SUMMARY_SQL),
    (feed_jobs.usable_id_rejects, feed_sql.USABLE_ID_REJECTS_SQL),
    (feed_jobs.stage_feed_postings, feed_sql.STAGE_FEED_POSTINGS_SQL),
    (feed_jobs.feed_unique_postings, feed_sql.FEED_UNIQUE_POSTINGS_SQL),
    (feed_jobs.ingest_postings, feed_sql.INGEST_POSTINGS_SQL),
    (feed_jobs.load_staged_batches, feed_sql.LOAD_STAGED_BATCHES_SQL),
    (feed_jobs.ingest_and_recommend, feed_sql.INGEST_AND_RECOMMEND_SQL),
    (feed_jobs.ingest_and_regional_report, feed_sql.INGEST_AND_REGIONAL_REPORT_SQL),
    (feed_jobs.recommend_from_staged, feed_sql.RECOMMEND_FROM_STAGED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_feed_jobs_match_sql(spark, data_root, folder, job, query):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), query, data_dir, TABLES)
