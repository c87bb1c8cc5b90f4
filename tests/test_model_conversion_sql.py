"""Vocabulary, features and listing cleaning against their reference SQL."""

from __future__ import annotations

import pytest

from careerlens.plans import conversion_jobs, conversion_sql, model_jobs, model_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_and_features(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(model_jobs.skill_vocabulary(spark, data_dir), model_sql.SKILL_VOCABULARY_SQL, data_dir, ["resumes"])
    assert_same_rows(model_jobs.multi_hot_features(spark, data_dir), model_sql.MULTI_HOT_FEATURES_SQL, data_dir,
                     ["resumes"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listings(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(conversion_jobs.convert_job_listings(spark, data_dir), conversion_sql.CONVERT_JOB_LISTINGS_SQL,
                     data_dir, ["job_listings"])
