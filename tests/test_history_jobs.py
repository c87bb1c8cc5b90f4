"""Jobs over several crawls, all regions, supplied models and converted résumé records."""

from __future__ import annotations

import csv
import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from careerlens.plans import conversion_jobs, feed_jobs, matching_jobs, model_jobs, posting_jobs
from careerlens.sources.tables import table_path
from careerlens.workspace import new_run_dir
from tests import feed_reading, resume_reading

FIELDS = ["title", "company", "location", "date", "url", "description", "salary", "source", "type"]
COMPARED = ["title", "company", "date", "description", "salary", "source", "type"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def history(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, list(feed_reading.read_runs(pd.read_parquet(table_path(data_dir, "feed_history"))))


def _first_per_crawl(runs):
    """{id: {(crawl start, crawl): first record}}"""
    shown: dict = {}
    for record in sorted((r for _, found in runs for r in found if r["id"] is not None), key=lambda r: r["order"]):
        shown.setdefault(record["id"], {}).setdefault(record["order"][:2], record)
    return shown


def test_feed_rejects_by_run(spark, history):
    data_dir, runs = history
    names = ["usable", "absent", "null", "empty", "zero", "invalid"]
    want = {(s["crawl_id"], s["location"]): (len(found), *[Counter(r["reason"] for r in found)[n] for n in names])
            for s, found in runs}
    rows = feed_jobs.feed_rejects_by_run(spark, data_dir).collect()
    assert {(r.crawl_id, r.location): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_posting_versions(spark, history):
    data_dir, runs = history
    want = set()
    for key, crawls in _first_per_crawl(runs).items():
        content = itertools.groupby(sorted(crawls.items()), key=lambda c: [c[1][f] for f in COMPARED])
        for version, (_, same) in enumerate(content, 1):
            same = list(same)
            want.add((key, version, same[0][0][1], same[-1][0][1], len(same), *[same[0][1][f] for f in FIELDS]))
    rows = [tuple(r) for r in feed_jobs.posting_versions(spark, data_dir).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_scheduled_ingest_keeps_one_store(spark, history):
    data_dir, runs = history
    stored = set(pd.read_parquet(table_path(data_dir, "postings"), columns=["id"])["id"])
    want = set()
    for key, crawls in _first_per_crawl(runs).items():
        if key not in stored:
            crawl = min(crawls)
            want.add((key, *[crawls[crawl][f] for f in FIELDS], crawl[1]))
    store = new_run_dir(spark, "lasting-store")
    rows = [tuple(r) for r in feed_jobs.scheduled_ingest(spark, data_dir, store).collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert feed_jobs.scheduled_ingest(spark, data_dir, store).count() == 0


def test_state_reports_hold_the_regional_report(spark, sf001):
    reports = posting_jobs.state_posting_reports(spark, sf001)
    own = reports.filter("location = 'California'").select("report", "label", "count").collect()
    assert Counter(own) == Counter(posting_jobs.regional_posting_report(spark, sf001).collect())
    assert reports.filter("report = 'recent'").count() == 51
    # A posting counts for each region that its location names.
    postings = pd.read_parquet(table_path(sf001, "postings"))
    place = postings["location"].fillna("").str.lower()
    inside = postings[place.str.contains("virginia") | (place == "va")]
    types = inside[inside["type"] != ""]["type"].value_counts(dropna=False)
    got = reports.filter("location = 'Virginia' and report = 'job_types'").collect()
    assert {r.label: r["count"] for r in got} == {k if isinstance(k, str) else None: n for k, n in types.items()}


def test_recommendations_with_a_supplied_model(spark, sf001):
    model = {r.token: np.array(r.vector, dtype=float) for r in spark.read.parquet(table_path(sf001, "token_vectors")).collect()}

    def unit(text):
        known = [model[w] for w in [w for w in (text or "").lower().split(" ") if w][:128] if w in model]
        vector = np.mean(known, axis=0) if known else np.zeros(32)
        return vector / (np.linalg.norm(vector) or 1)

    rows = matching_jobs.recommend_with_model(spark, sf001).collect()
    candidates = {r.candidate_id: r for r in matching_jobs.prepare_candidates(spark, sf001).collect()}
    pool = {r.id: unit(r.description) for r in matching_jobs.relevant_postings(spark, sf001).collect()}
    assert {r.candidate_id for r in rows} == set(candidates)
    ids, matrix = list(pool), np.array(list(pool.values()))
    for key, own in itertools.groupby(sorted(rows, key=lambda r: (r.candidate_id, -r.match_score)), lambda r: r.candidate_id):
        c = candidates[key]
        objective, skills, duties = unit(c.career_objective), unit(c.skills_text), unit(c.responsibilities_1)
        scores = 0.4 * matrix @ objective + 0.4 * matrix @ skills + 0.2 * duties @ objective
        best = sorted(zip(-np.round(scores, 6), ids))[:10]
        assert [r.match_score for r in own] == pytest.approx([-s for s, _ in best], abs=2e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_converted_resumes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = pd.read_parquet(table_path(data_dir, "resume_rows"))
    rows = conversion_jobs.convert_resumes(spark, data_dir).collect()
    text = lambda cell: None if cell is None or cell in resume_reading.NA else cell
    want = Counter(repr((text(r["job_position_name"]), resume_reading.skills(r["skills"]),
                         resume_reading.section(r, ["languages", "proficiency_levels"]),
                         text(r["skills_required"]))) for _, r in raw.iterrows())
    assert Counter(repr((r.job_position_name, r.skills, [e.asDict() for e in r.languages], r.skills_required))
                   for r in rows) == want


def test_resumes_convert_from_the_csv_file(spark, data_root, tmp_path):
    raw = pd.read_parquet(table_path(f"{data_root}/odd", "resume_rows"))
    path = tmp_path / "resumes.csv"
    # The export starts with a byte-order mark and repeats a header.
    raw.rename(columns={"responsibilities_1": "responsibilities.1"}).to_csv(
        path, index=False, encoding="utf-8-sig", quoting=csv.QUOTE_ALL)
    got = conversion_jobs.convert_resume_file(spark, str(path))
    want = conversion_jobs.convert_resumes(spark, f"{data_root}/odd")
    assert got.columns == want.columns
    assert Counter(map(repr, got.collect())) == Counter(map(repr, want.collect()))


def test_saved_model_scores_new_resumes(spark, sf001):
    folder = new_run_dir(spark, "saved-model")
    resumes = spark.read.parquet(table_path(sf001, "resumes"))
    model_jobs.train_score_model(resumes, folder)
    rows = model_jobs.score_new_resumes(spark, sf001, folder).collect()
    assert len(rows) == len(pd.read_parquet(table_path(sf001, "resume_rows")))
    known = model_jobs.score_resumes(resumes, folder).filter(F.col("skills").isNotNull()).collect()
    scores: dict = {}
    for r in rows + known:
        scores.setdefault((tuple(sorted({s for s in r.skills or [] if s is not None})), r.skills_required), set()).add(r.predicted_score)
    assert all(len(own) == 1 and None not in own for own in scores.values())


def test_posting_lifetimes(spark, history):
    data_dir, runs = history
    pages = pd.read_parquet(table_path(data_dir, "feed_history"))
    starts = pages.groupby("crawl_id")["fetched_at"].min().to_dict()
    complete = [((starts[s["crawl_id"]], s["crawl_id"]), s["location"]) for s, _ in runs if s["stop_reason"] == "empty"]
    shown: dict = {}
    for _, found in runs:
        for r in found:
            if r["id"] is not None:
                shown.setdefault(r["id"], {}).setdefault(r["location"], set()).add(r["order"][:2])
    want = set()
    for key, places in shown.items():
        closed = [min((c for c, place in complete if place == location and c > max(crawls)), default=None)
                  for location, crawls in places.items()]
        every = set().union(*places.values())
        want.add((key, min(every)[0], max(every)[0], len(places), None if None in closed else max(closed)[0]))
    rows = [tuple(r) for r in feed_jobs.posting_lifetimes(spark, data_dir).collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert any(r[4] is None for r in rows) and any(r[4] is not None for r in rows)
