"""Résumé report jobs over a data folder holding ``resumes.parquet``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.operators import resumes as ops
from careerlens.sources.tables import read_table
from careerlens.workspace import new_run_dir

log = logging.getLogger(__name__)


def _resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resumes")


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.skill_counts(_resumes(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_skills(_resumes(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_languages(_resumes(spark, data_dir))


def top_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_majors(_resumes(spark, data_dir))


def top_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_degrees(_resumes(spark, data_dir))


def english_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.language_proficiency(_resumes(spark, data_dir), "English")


def avg_score_by_education_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_score_by_education_count(_resumes(spark, data_dir))


def experience_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.experience_entries(_resumes(spark, data_dir))


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a ``(report, label, count)`` table, log each report's row count, return the copy."""
    report.write.parquet(path)
    written = report.sparkSession.read.parquet(path)
    for row in written.groupBy("report").agg(F.count(F.lit(1)).alias("rows")).collect():
        log.info("report %s: %d rows", row["report"], row["rows"])
    return written


def publish_resume_report(resumes: DataFrame, path: str) -> DataFrame:
    """The daily résumé report written to ``path`` for charting.

    Each of the five reports is written to its own ``report=<name>`` folder of the table, so a
    report that fails (while planning or while running) does not keep the others from being
    published; an error at the end then names it.  The table reads back as one
    ``(report, label, count)`` table.
    """
    spark = resumes.sparkSession
    written, failed = [], {}
    for name, build in ops.report_builders().items():
        try:
            rows = build(resumes).select(F.col("label").cast("string"), F.col("count").cast("long"))
            rows.write.parquet(f"{path}/report={name}")
        except Exception as err:
            log.warning("report %s not published: %s", name, err)
            failed[name] = err
            continue
        written.append(name)
    if failed:
        raise RuntimeError(f"reports not published: {', '.join(failed)}") from next(iter(failed.values()))
    table = spark.read.schema(ops.REPORT_SCHEMA).option("basePath", path).parquet(
        *[f"{path}/report={name}" for name in written])
    table = table.select("report", "label", "count")
    for row in table.groupBy("report").agg(F.count(F.lit(1)).alias("rows")).collect():
        log.info("report %s: %d rows", row["report"], row["rows"])
    return table


def resume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report: five chart datasets, written once to this run's folder."""
    path = f"{new_run_dir(spark, 'resume-report')}/report"
    return publish_resume_report(_resumes(spark, data_dir), path)
