"""Job-market reports against their reference SQL, and the reading of salary texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careerlens.operators.job_market import pay_by_title_word, read_salary, skill_gaps
from careerlens.plans import market_jobs, market_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_their_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(market_jobs.salary_benchmark(spark, data_dir), market_sql.SALARY_BENCHMARK_SQL, data_dir,
                     ["postings", "job_listings", "job_descriptions"])
    assert_same_rows(market_jobs.skill_gap_report(spark, data_dir), market_sql.SKILL_GAP_REPORT_SQL, data_dir,
                     ["resumes", "job_descriptions"])


def test_salary_texts(spark):
    want = {
        "$40k - $60k": (50000.0, "year"), "$21.50 AN HOUR": (21.5, "hour"), "$1,234,567 a year": (1234567.0, "year"),
        " $ 1 000 ": (1000.0, "year"), "$59K-$99K": (79000.0, "year"), "$10 - $20 per hour": (15.0, "hour"),
        "$12,34": None, "40k": None, "$40k - ": None, "$40k a week": None, "$1.k": None, "up to $5": None, "": None,
        "$10 a hour": None, "$10 an year": None, "$40k\n": (40000.0, "year"), None: None,
    }
    rows = spark.createDataFrame([(text,) for text in want], "salary string")
    pay, period = read_salary(F.col("salary"))
    got = {r.salary: None if r.pay is None else (r.pay, r.period)
           for r in rows.select("salary", pay.alias("pay"), period.alias("period")).collect()}
    assert got == want


def test_a_word_counts_once_per_job(spark):
    jobs = spark.createDataFrame([("Data data Engineer", "$10"), ("data", "$30"), ("data", "$40"), ("data", "$40"),
                                  (None, "$99"), ("data", "much")], "title string, salary string")
    assert sorted(map(tuple, pay_by_title_word(jobs).collect())) == [
        ("data", "year", 4, 35.0), ("engineer", "year", 1, 10.0)]


def test_skills_are_named_as_whole_words(spark):
    resumes = spark.createDataFrame([(["Java", " machine   learning", None, "java"], "SQL\nJava\n"), (None, "learning"),
                                     ([], None)], "skills array<string>, skills_required string")
    jobs = spark.createDataFrame([("JavaScript Machine\tLearning",), ("java java sql",), (None,), ("",)], "skills string")
    assert sorted(map(tuple, skill_gaps(resumes, jobs).collect())) == [
        ("java", 1, 1, 1, 0), ("learning", 1, 0, 1, 1), ("machine learning", 1, 1, 0, 0), ("sql", 1, 0, 1, 1)]
    nobody = resumes.limit(0)
    assert skill_gaps(nobody, jobs).count() == 0
