"""Résumé and regional posting reports against their reference SQL, on two data folders."""

from __future__ import annotations

import pytest

from careerlens.plans import posting_jobs, posting_sql, resume_jobs, resume_sql
from careerlens.sources.tables import POSTING_FIELDS, table_path
from tests.compare import assert_same_rows

RESUME_CASES = [
    (resume_jobs.skill_counts, resume_sql.SKILL_COUNTS_SQL),
    (resume_jobs.top_skills, resume_sql.TOP_SKILLS_SQL),
    (resume_jobs.top_languages, resume_sql.TOP_LANGUAGES_SQL),
    (resume_jobs.top_majors, resume_sql.TOP_MAJORS_SQL),
    (resume_jobs.top_degrees, resume_sql.TOP_DEGREES_SQL),
    (resume_jobs.english_proficiency, resume_sql.ENGLISH_PROFICIENCY_SQL),
    (resume_jobs.avg_score_by_education_count, resume_sql.AVG_SCORE_BY_EDUCATION_COUNT_SQL),
    (resume_jobs.experience_entries, resume_sql.EXPERIENCE_ENTRIES_SQL),
    (resume_jobs.resume_report, resume_sql.RESUME_REPORT_SQL),
]

POSTING_CASES = [
    (posting_jobs.california_postings, posting_sql.REGIONAL_POSTINGS_SQL),
    (posting_jobs.title_word_counts, posting_sql.TITLE_WORD_COUNTS_SQL),
    (posting_jobs.job_type_distribution, posting_sql.JOB_TYPE_DISTRIBUTION_SQL),
    (posting_jobs.top_companies, posting_sql.TOP_COMPANIES_SQL),
    (posting_jobs.recent_postings, posting_sql.RECENT_POSTINGS_SQL),
    (posting_jobs.regional_posting_report, posting_sql.REGIONAL_POSTING_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", RESUME_CASES, ids=[j.__name__ for j, _ in RESUME_CASES])
def test_resume_reports(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir, ["resumes"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", POSTING_CASES, ids=[j.__name__ for j, _ in POSTING_CASES])
def test_posting_reports(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir, ["postings"])


def test_regions_without_postings_have_a_zero_row(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "Oslo"), (2, None)], "id long, location string").selectExpr(
        "id", "location", *[f"cast(null as string) as {f}" for f in POSTING_FIELDS if f not in ("id", "location")]
    ).write.parquet(table_path(folder, "postings"))
    spark.createDataFrame([(1, "Alabama", "AL"), (2, "Alaska", "AK")], "location_order int, location string, state_code string") \
        .write.parquet(table_path(folder, "search_locations"))
    rows = posting_jobs.state_posting_reports(spark, folder).orderBy("location_order").collect()
    assert [(r.location, r.report, r.label, r["count"]) for r in rows] == [
        ("Alabama", "recent", None, 0), ("Alaska", "recent", None, 0)]
