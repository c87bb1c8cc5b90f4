"""Hand-worked edge cases of the report operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careerlens.operators import postings as post_ops
from careerlens.operators import resumes as resume_ops
from careerlens.functions.dates import parse_posting_date

POSTING_SCHEMA = ("id long, title string, company string, location string, date string, url string, "
                  "description string, salary string, source string, type string")


def _postings(spark, rows):
    full = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, POSTING_SCHEMA)


def _posting(title=None, company=None, location="California", date=None, type_=None):
    return (title, company, location, date, None, None, None, None, type_)


def test_region_matches_name_anywhere_or_exact_code(spark):
    locations = ["California", "ca", "Baja California", "Los Angeles, CA", " CA", "North Carolina", None,
                 "Southern California", "CA"]
    df = _postings(spark, [_posting(location=loc) for loc in locations])
    got = sorted(r.location for r in post_ops.filter_region(df).collect())
    assert got == sorted(["California", "ca", "Baja California", "Southern California", "CA"])


def test_null_label_takes_a_slot_before_it_is_dropped(spark):
    majors = [None] * 9 + ["N/A"] * 8 + ["CS"] * 7 + ["Math"] * 6 + ["Law"] * 5 + ["Art"] * 4
    rows = [(i, [(None, None, None, None, None, m)]) for i, m in enumerate(majors)]
    schema = ("resume_id long, education array<struct<educational_institution_name:string, degree_names:string,"
              " passing_years:string, educational_results:string, result_types:string, major_field_of_studies:string>>")
    df = spark.createDataFrame(rows, schema)
    got = [(r.label, r["count"]) for r in resume_ops.top_majors(df).collect()]
    assert got == [("N/A", 8), ("CS", 7), ("Math", 6), ("Law", 5)]
    excluded = [r.label for r in resume_ops.top_majors(df, exclude=["N/A"]).collect()]
    assert excluded == ["CS", "Math", "Law", "Art"]


def test_title_words_keep_empty_words_and_case(spark):
    titles = ["Data  Engineer"] * 6 + ["Nurse"] * 5
    df = _postings(spark, [_posting(title=t) for t in titles])
    got = {r.word: r["count"] for r in post_ops.title_word_counts(df).collect()}
    assert got == {"": 6, "Data": 6, "Engineer": 6}


def test_job_types_drop_empty_keep_null(spark):
    df = _postings(spark, [_posting(type_=t) for t in ["Full-time", "Full-time", "", None]])
    got = {r.type: r["count"] for r in post_ops.job_type_distribution(df).collect()}
    assert got == {"Full-time": 2, None: 1}


def test_top_company_titles_sorted_with_null_first(spark):
    df = _postings(spark, [_posting(title=t, company="Acme") for t in ["x", "x", None]]
                   + [_posting(title="y", company=None), _posting(title="z", company="")])
    got = {r.company: (r.job_count, r.titles) for r in post_ops.top_companies(df).collect()}
    assert got == {"Acme": (3, [None, "x"]), None: (1, ["y"]), "": (1, ["z"])}


def test_average_score_by_education_count(spark):
    entry = (None, None, None, None, None, None)
    rows = [(1, [entry, entry], 0.8), (2, [entry, entry], 0.6), (3, [entry, entry], None), (4, [], 0.9)]
    schema = ("resume_id long, education array<struct<educational_institution_name:string, degree_names:string,"
              " passing_years:string, educational_results:string, result_types:string,"
              " major_field_of_studies:string>>, matched_score double")
    got = {r.education_count: r.avg_score for r in
           resume_ops.avg_score_by_education_count(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == {0, 2} and abs(got[2] - 0.7) < 1e-12 and got[0] == 0.9


def test_posting_dates_parse_only_real_calendar_times(spark):
    texts = ["2026-06-01", "2026-06-01T10:20:30", "2026-06-01T10:20:30.1234567", "2026-13-01T00:00:00",
             "2026-02-30", "", None, "recently", "2026-06-01T24:00:00", "2026-06-01T10:20:30.5"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.p for r in df.select(parse_posting_date(df.d).alias("p")).collect()]
    assert got == [dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 1, 10, 20, 30),
                   dt.datetime(2026, 6, 1, 10, 20, 30, 123456), None, None, None, None, None, None,
                   dt.datetime(2026, 6, 1, 10, 20, 30, 500000)]


def test_recent_postings_have_no_upper_bound(spark):
    df = _postings(spark, [_posting(date=d) for d in ["2026-05-31", "2026-05-30T23:59:59", "2027-01-01"]])
    got = sorted(r.date for r in post_ops.recent_postings(df, dt.datetime(2026, 6, 30)).collect())
    assert got == ["2026-05-31", "2027-01-01"]


def test_a_failing_report_leaves_the_others_published(spark, tmp_path):
    from careerlens.plans.resume_jobs import publish_resume_report

    entry = (None, "BSc", None, None, None, "Math")
    rows = [(1, ["SQL", "Go"], [entry]), (2, ["SQL"], [entry])]
    schema = ("resume_id long, skills array<string>, education array<struct<educational_institution_name:string,"
              " degree_names:string, passing_years:string, educational_results:string, result_types:string,"
              " major_field_of_studies:string>>")
    # no languages section: the two language reports cannot be built
    resumes = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "report")
    with pytest.raises(RuntimeError, match="top_languages"):
        publish_resume_report(resumes, path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("report", "label", "count").collect())
    assert got == [("top_degrees", "BSc", 2), ("top_majors", "Math", 2),
                   ("top_skills", "Go", 1), ("top_skills", "SQL", 2)]


def test_one_bad_cell_does_not_stop_a_job(spark):
    from careerlens.functions.literals import parse_list_literal, parse_text_map

    # deliberately broken and oversized cells, made up for the test
    long_list = "[" + ", ".join(["'skill'"] * 150_000) + "]"
    cells = [(1, "{'Sector': {'IT', 'X'}}"), (2, '{"Sector": "\\ud83d"}'), (3, "[" * 100_000), (4, long_list),
             (5, "['\\ud83d', 'SQL']")]
    df = spark.createDataFrame(cells, "id int, cell string")
    rows = {r.id: r for r in df.select("id", parse_text_map("cell").alias("map"), parse_list_literal("cell").alias("list")).collect()}
    assert rows[1].map is None and rows[3].map is None and not rows[3].list.is_list
    assert rows[2].map == {"Sector": "\ufffd"}
    assert rows[4].list.is_list and len(rows[4].list["items"]) == 150_000
    assert rows[5].list["items"] == ["\ufffd", "SQL"]


def test_a_final_newline_is_not_part_of_a_date(spark):
    df = spark.createDataFrame([("2026-05-31\n",), ("2026-05-31",)], "d string")
    assert [r.v is None for r in df.select(parse_posting_date(F.col("d")).alias("v")).collect()] == [True, False]
