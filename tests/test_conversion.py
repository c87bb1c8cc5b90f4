"""CSV export cleaning: hand-worked literal cases and whole-table checks with plain Python."""

from __future__ import annotations

import ast
import json

import pandas as pd
import pytest

from careerlens.functions.literals import NA_TOKENS
from careerlens.plans import conversion_jobs
from careerlens.sources import csv_exports
from careerlens.sources.tables import table_path

RESUME_COLUMNS = (["job_position_name", "address", "career_objective", "skills"]
                  + [c for cols in csv_exports.RESUME_SECTIONS.values() for c in cols]
                  + ["educational_requirements", "experiencere_requirement", "age_requirement",
                     "responsibilities_1", "skills_required", "matched_score"])


def _resume_rows(spark, rows: list[dict]):
    full = [tuple(r.get(c) for c in RESUME_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in RESUME_COLUMNS))


def test_sections_zip_by_position_and_skills_rules(spark):
    raw = _resume_rows(spark, [
        {"skills": "['SQL', 'C++']", "degree_names": "['BSc', 'MSc']", "passing_years": "['2019']",
         "major_field_of_studies": "[None, 'N/A']", "languages": "", "proficiency_levels": None},
        {"skills": "[]"}, {"skills": "[None]"}, {"skills": ""}, {"skills": "plain text"},
    ])
    rows = csv_exports.convert_resumes(raw).collect()
    assert [r.skills for r in rows] == [["SQL", "C++"], [], None, None, ["plain text"]]
    edu = [(e.degree_names, e.passing_years, e.major_field_of_studies) for e in rows[0].education]
    assert edu == [("BSc", "2019", None), ("MSc", None, "N/A")]
    assert rows[0].languages == []


def test_benefits_and_profiles(spark):
    cols = csv_exports.JOB_DESCRIPTION_COLUMNS
    base = {c: None for c in cols}
    rows = [
        {**base, "job_id": "12.0", "benefits": "{'Dental, Gym'}", "company_profile": '{"Sector": "IT"}'},
        {**base, "job_id": "x1", "benefits": "['b', 'a', 'a']", "company_profile": '{"Sector": '},
        {**base, "job_id": "N/A", "benefits": "{'cut", "company_profile": "{'City': 'Oslo', 'Zip': 123}"},
    ]
    raw = spark.createDataFrame([("0", *[r[c] for c in cols]) for r in rows],
                                ", ".join(["_c0 string"] + [f"{c} string" for c in cols]))
    out = csv_exports.convert_job_descriptions(raw).collect()
    assert [r.job_id for r in out] == [12, None, None]
    assert [r.benefits for r in out] == [["Dental, Gym"], ["a", "b"], None]
    assert out[0].company_profile == {"Sector": "IT"}
    assert out[1].company_profile is None
    assert out[2].company_profile == {"City": "Oslo", "Zip": "123"}


def _is_list(text) -> bool:
    try:
        return isinstance(ast.literal_eval(text), list)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cell_rejects_whole_table(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    frame = pd.read_parquet(table_path(data_dir, "resume_rows"))
    want = {}
    for c in csv_exports.LIST_COLUMNS:
        present = [v for v in frame[c] if v is not None and v not in NA_TOKENS]
        want[c] = (len(present), sum(1 for v in present if not _is_list(v)))
    got = {r.column_name: (r.cells, r.rejected) for r in conversion_jobs.resume_cell_rejects(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_descriptions_whole_table(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    frame = pd.read_parquet(table_path(data_dir, "job_descriptions"))
    got = conversion_jobs.convert_job_descriptions(spark, data_dir).collect()
    assert len(got) == len(frame)
    missing = lambda v: v is None or v in NA_TOKENS
    want_ids = sorted((int(v[:-2] if v.endswith(".0") else v) if not missing(v) and v.replace(".0", "").isdigit()
                       and (v.isdigit() or v.endswith(".0") and v[:-2].isdigit()) else -1) for v in frame["job_id"])
    assert sorted(r.job_id if r.job_id is not None else -1 for r in got) == want_ids

    def profile(v):
        if missing(v):
            return None
        try:
            d = json.loads(v)
        except ValueError:
            try:
                d = ast.literal_eval(v)
            except (ValueError, SyntaxError):
                return None
        return d if isinstance(d, dict) else None

    assert sum(profile(v) is not None for v in frame["company_profile"]) == sum(
        r.company_profile is not None for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_convert_and_report_matches_plain_python(spark, data_root, folder):
    from tests import resume_reading

    data_dir = f"{data_root}/{folder}"
    got = {tuple(r) for r in conversion_jobs.convert_and_report_resumes(spark, data_dir).collect()}
    want = resume_reading.report(pd.read_parquet(table_path(data_dir, "resume_rows")))
    assert got == want and got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_description_literals_whole_table(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    frame = pd.read_parquet(table_path(data_dir, "job_descriptions"))
    missing = lambda v: v is None or v in NA_TOKENS

    def benefits(v):
        if missing(v):
            return None
        try:
            value = ast.literal_eval(v)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
        if isinstance(value, (set, frozenset, list)) and all(isinstance(x, str) for x in value):
            return tuple(sorted(set(value)))
        return None

    def profile(v):
        if missing(v):
            return None
        try:
            d = json.loads(v)
        except ValueError:
            try:
                d = ast.literal_eval(v)
            except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
                return None
        if not isinstance(d, dict):
            return None
        return tuple(sorted((str(k), None if x is None else x if isinstance(x, str) else json.dumps(x))
                            for k, x in d.items()))

    want = sorted(((benefits(b), profile(p)) for b, p in zip(frame["benefits"], frame["company_profile"])),
                  key=repr)
    got = sorted(((tuple(r.benefits) if r.benefits is not None else None,
                   tuple(sorted(r.company_profile.items())) if r.company_profile is not None else None)
                  for r in conversion_jobs.convert_job_descriptions(spark, data_dir).collect()), key=repr)
    assert got == want
