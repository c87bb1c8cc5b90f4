"""Feed staging, summaries, id checks and loads against a plain-Python reading of the pages."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from careerlens.plans import feed_jobs
from careerlens.sources.tables import table_path
from tests import feed_reading

FIELDS = ["title", "company", "location", "date", "url", "description", "salary", "source", "type"]


def _pages(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "feed_pages"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_summary_and_verdicts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    runs = list(feed_reading.read_runs(_pages(data_dir)))
    want = {(s["crawl_id"], s["location"]): s for s, _ in runs}
    got = {(r.crawl_id, r.location): r.asDict() for r in feed_jobs.feed_crawl_summary(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, summary in want.items():
        for field, value in summary.items():
            assert got[key][field] == value, (key, field)
    verdicts = Counter(rec["reason"] for _, elements in runs for rec in elements)
    spark_verdicts = {r.reason: r.elements for r in feed_jobs.usable_id_rejects(spark, data_dir).collect()}
    assert spark_verdicts == dict(verdicts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staged_records(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = Counter()
    for _, elements in feed_reading.read_runs(_pages(data_dir)):
        for rec in elements:
            want[(rec["crawl_id"], rec["page"], rec["position"], *[rec[f] for f in FIELDS])] += 1
    got = Counter((r.crawl_id, r.page, r.position, *[r[f] for f in FIELDS])
                  for r in feed_jobs.stage_feed_postings(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_postings_and_ingest(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    firsts = feed_reading.first_sightings(_pages(data_dir))
    got = {r.id: r for r in feed_jobs.feed_unique_postings(spark, data_dir).collect()}
    assert set(got) == set(firsts)
    for key, rec in firsts.items():
        assert [got[key][f] for f in FIELDS] == [rec[f] for f in FIELDS]
        assert got[key].sightings == rec["sightings"]
    stored = set(pd.read_parquet(table_path(data_dir, "postings"))["id"])
    inserted = feed_jobs.ingest_postings(spark, data_dir).collect()
    assert sorted(r.id for r in inserted) == sorted(set(firsts) - stored)


def test_repeated_page_keeps_earliest_then_smaller_body(spark):
    import datetime as dt
    import json

    t0 = dt.datetime(2026, 1, 1)
    body = lambda ids: json.dumps({"jobs": [{"id": i, "title": f"t{i}"} for i in ids]})
    rows = [
        # page 1 landed twice at the same time with different content: the smaller body wins
        (1, "Ohio", 1, 1, 200, t0, body([2])),
        (1, "Ohio", 1, 1, 200, t0, body([1])),
        # page 2 landed again later with other content: the earlier landing wins
        (1, "Ohio", 1, 2, 200, t0 + dt.timedelta(minutes=1), body([3])),
        (1, "Ohio", 1, 2, 200, t0 + dt.timedelta(days=2), body([4])),
        # an exact repeat counts once
        (1, "Ohio", 1, 3, 200, t0 + dt.timedelta(minutes=2), body([5])),
        (1, "Ohio", 1, 3, 200, t0 + dt.timedelta(minutes=2), body([5])),
    ]
    pages = spark.createDataFrame(rows, "crawl_id long, location string, location_order int, page int, "
                                  "status int, fetched_at timestamp_ntz, body string")
    staged = sorted((r.page, r.raw_id) for r in feed_jobs.feed.staged_records(pages).collect())
    assert staged == [(1, "1"), (2, "3"), (3, "5")]
    summary = feed_jobs.feed.crawl_summary(pages).first()
    assert (summary.pages_landed, summary.pages_kept, summary.jobs_kept, summary.stop_page) == (3, 3, 3, None)


def test_first_sighting_follows_crawl_start_across_crawls(spark):
    import datetime as dt
    import json

    t0 = dt.datetime(2026, 3, 1)
    body = lambda title: json.dumps({"jobs": [{"id": 42, "title": title}]})
    rows = [
        # crawl 1 has the smaller id but starts a day later than crawl 2
        (1, "Iowa", 1, 1, 200, t0 + dt.timedelta(days=1), body("from crawl 1")),
        (2, "Utah", 44, 1, 200, t0, body("from crawl 2")),
        # a late page of crawl 1 does not move its start earlier than its first landing
        (1, "Iowa", 1, 2, 200, t0 + dt.timedelta(days=3), json.dumps({"jobs": []})),
    ]
    pages = spark.createDataFrame(rows, "crawl_id long, location string, location_order int, page int, "
                                  "status int, fetched_at timestamp_ntz, body string")
    firsts = feed_jobs.unique_feed_postings(pages).collect()
    assert [(r.id, r.title, r.location, r.sightings) for r in firsts] == [(42, "from crawl 2", "Utah", 2)]
