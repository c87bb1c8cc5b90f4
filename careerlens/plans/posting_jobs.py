"""Regional posting jobs over a data folder holding ``postings.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from careerlens.operators import postings as ops
from careerlens.plans.resume_jobs import write_report
from careerlens.sources.tables import read_table
from careerlens.workspace import new_run_dir

# Reference time of the recent-postings report when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 0, 0, 0)


def build_regional_subset(postings: DataFrame, run_dir: str) -> DataFrame:
    """Replace this run's regional subset table and return a scan of it."""
    return ops.materialize_subset(ops.filter_region(postings), f"{run_dir}/regional_postings")


def _regional(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return build_regional_subset(read_table(spark, data_dir, "postings"), new_run_dir(spark, job))


def california_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regional(spark, data_dir, "regional-subset")


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.title_word_counts(_regional(spark, data_dir, "title-words"))


def job_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.job_type_distribution(_regional(spark, data_dir, "job-types"))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_companies(_regional(spark, data_dir, "top-companies"))


def recent_postings(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.recent_postings(_regional(spark, data_dir, "recent"), as_of)


def publish_regional_report(postings: DataFrame, run_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Materialize the regional subset, then write its four reports as one table."""
    regional = build_regional_subset(postings, run_dir)
    return write_report(ops.regional_report(regional, as_of), f"{run_dir}/regional_report")


def regional_posting_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    run_dir = new_run_dir(spark, "regional-report")
    return publish_regional_report(read_table(spark, data_dir, "postings"), run_dir, as_of)


def state_posting_reports(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          store_dir: str | None = None) -> DataFrame:
    """Store one posting subset per searched location, then report on the stored subsets.

    The subsets are the ``region_order=...`` folders of one table; with a ``store_dir`` that lasts,
    each run replaces those of the last one.
    """
    run_dir = new_run_dir(spark, "state-reports")
    regions = read_table(spark, data_dir, "search_locations")
    subsets = ops.materialize_subset(ops.region_subsets(read_table(spark, data_dir, "postings"), regions),
                                     f"{store_dir or run_dir}/region_postings", ["region_order"])
    return write_report(ops.region_reports(subsets, regions, as_of), f"{run_dir}/region_reports")
