"""Alerts after every crawl, and recommendations that start from JSON files."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F
from careerlens.plans import alert_jobs, feed_jobs, matching_jobs
from careerlens.sources.files import read_postings_json
from careerlens.sources.tables import POSTING_FIELDS, read_table
from careerlens.workspace import new_run_dir


def test_alerts_are_the_new_postings_among_the_ten_best(spark, data_root):
    data_dir = f"{data_root}/odd"
    postings, resumes = read_table(spark, data_dir, "postings"), read_table(spark, data_dir, "resumes")
    loads = feed_jobs.scheduled_ingest(spark, data_dir)
    want, stored = set(), postings.select(*POSTING_FIELDS)
    for crawl_id, _ in feed_jobs.crawls_in_order(read_table(spark, data_dir, "feed_history")):
        new = loads.filter(F.col("crawl_id") == crawl_id)
        stored = stored.unionByName(new.select(*POSTING_FIELDS))
        ids = {r.id for r in new.select("id").collect()}
        best = matching_jobs.recommend_postings(stored, resumes).collect()
        want |= {(crawl_id, *r) for r in best if r.id in ids}
    folder = new_run_dir(spark, "alerts")
    got = [tuple(r) for r in alert_jobs.match_alerts(spark, data_dir, folder).collect()]
    assert want and set(got) == want and len(got) == len(want)
    again = [tuple(r) for r in alert_jobs.match_alerts(spark, data_dir, folder).collect()]
    assert sorted(again) == sorted(got)


def _jobs_so_far(spark) -> int:
    """The number of Spark jobs that this session has run."""
    context, group = spark.sparkContext, new_run_dir(spark, "count-jobs")
    context.setJobGroup(group, "count jobs")
    context.parallelize([1], 1).count()
    return max(context.statusTracker().getJobIdsForGroup(group))


def test_ranking_by_batch_equals_ranking_after_each(spark):
    random = np.random.default_rng(3)
    rows = [(c, i, int(random.integers(0, 6)), float(random.integers(0, 9)) / 8) for c in range(20) for i in range(30)]
    table = spark.createDataFrame(rows, "candidate_id long, id long, batch int, match_score double")
    got = alert_jobs.rank_by_batch(table.filter("batch = 0").drop("batch"), table.filter("batch > 0"), 4).collect()
    want = set()
    for c in range(20):
        for batch in range(6):
            best = sorted((-score, i, b) for own, i, b, score in rows if own == c and b <= batch)[:4]
            want |= {(c, "alert", i) for _, i, b in best if b == batch > 0}
        want |= {(c, "best", i) for _, i, _ in best}
    assert {(r.candidate_id, r.kind, r.id) for r in got} == want and len(got) == len(want)


def test_recommendations_from_json_files(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    postings = read_table(spark, data_dir, "postings").select(*POSTING_FIELDS)
    resumes = read_table(spark, data_dir, "resumes")
    records = {"postings": [r.asDict() for r in postings.collect()],
               "resumes": [r.asDict(recursive=True) for r in resumes.drop("resume_id").collect()]}
    for name, rows in records.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(rows, indent=1))
        (tmp_path / f"{name}.jsonl").write_text("\n".join(map(json.dumps, rows)))
    want = sorted((r.id, r.match_score) for r in matching_jobs.recommend_postings(postings, resumes).collect())
    for ending in ("json", "jsonl"):
        rows = matching_jobs.recommend_from_files(
            spark, str(tmp_path / f"postings.{ending}"), str(tmp_path / f"resumes.{ending}"), lines=ending == "jsonl")
        assert want and sorted((r.id, r.match_score) for r in rows.collect()) == want


def test_posting_ids_in_json_may_be_text(spark, tmp_path):
    (tmp_path / "postings.json").write_text('[{"id": "5", "title": "a"}, {"id": -6}, {"id": "x"}, {"title": null}]')
    rows = read_postings_json(spark, str(tmp_path / "postings.json")).select("id", "title").collect()
    assert [tuple(r) for r in rows] == [(5, "a"), (-6, None), (None, None), (None, None)]
