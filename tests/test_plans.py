"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

from careerlens.operators import matching as ops
from careerlens.operators import resumes as resume_ops
from careerlens.operators.postings import filter_region, title_word_counts
from careerlens.plans import matching_jobs
from careerlens.sources.tables import read_table

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_report_aggregations_stay_in_the_jvm(spark, sf001):
    resumes = read_table(spark, sf001, "resumes")
    postings = read_table(spark, sf001, "postings")
    for df in (resume_ops.skill_counts(resumes), resume_ops.top_majors(resumes), resume_ops.resume_report(resumes),
               title_word_counts(filter_region(postings))):
        plan = _plan(df)
        assert not any(op in plan for op in PYTHON), plan


def test_top_k_uses_a_group_limit(spark, sf001):
    postings = read_table(spark, sf001, "postings")
    resumes = read_table(spark, sf001, "resumes")
    plan = _plan(matching_jobs.recommend_postings(postings, resumes))
    assert "WindowGroupLimit" in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    resumes = read_table(spark, sf001, "resumes")
    skills = _formatted(resume_ops.top_skills(resumes))
    assert "ReadSchema: struct<skills:array<string>>" in skills
    qualified = _formatted(ops.qualified_resumes(resumes).select("resume_id"))
    assert "GreaterThan(matched_score,0.85)" in qualified
