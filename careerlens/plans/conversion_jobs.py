"""Conversion jobs for the raw CSV exports, writing JSON lines with explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.plans.resume_jobs import publish_resume_report
from careerlens.sources import csv_exports
from careerlens.sources.files import read_csv_table, write_json_records
from careerlens.sources.tables import read_table
from careerlens.workspace import new_run_dir


def _convert_and_write(df: DataFrame, path: str) -> DataFrame:
    write_json_records(df, path)
    return df.sparkSession.read.schema(df.schema).json(path)


def convert_job_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'job-listings')}/job_listings"
    return _convert_and_write(csv_exports.convert_job_listings(read_table(spark, data_dir, "job_listings")), path)


def convert_job_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'job-descriptions')}/job_descriptions"
    raw = read_table(spark, data_dir, "job_descriptions")
    return _convert_and_write(csv_exports.convert_job_descriptions(raw), path)


def resume_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.list_cell_rejects(read_table(spark, data_dir, "resume_rows"))


def publish_resume_records(raw: DataFrame, run_dir: str) -> DataFrame:
    """Convert résumé rows to nested records and write them as JSON lines; returns the written copy."""
    records = csv_exports.convert_resumes(raw).withColumnRenamed("educationaL_requirements", "educational_requirements")
    return _convert_and_write(records.select("job_position_name", *[
        c for c in records.columns if c != "job_position_name"]), f"{run_dir}/resume_records")


def convert_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_resume_records(read_table(spark, data_dir, "resume_rows"), new_run_dir(spark, "convert-resumes"))


def convert_resume_file(spark: SparkSession, csv_path: str) -> DataFrame:
    """As :func:`convert_resumes`, from the headed CSV export itself."""
    raw = csv_exports.clean_column_names(read_csv_table(spark, csv_path))
    return publish_resume_records(raw, new_run_dir(spark, "convert-resumes"))


def convert_resume_rows(raw: DataFrame, run_dir: str) -> DataFrame:
    """Convert the résumé CSV rows, give each row an id, write them once and return the copy."""
    converted = csv_exports.convert_resumes(raw).withColumn("resume_id", F.monotonically_increasing_id())
    path = f"{run_dir}/resumes"
    converted.write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def convert_and_report_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw résumé CSV, then build the daily report from the written records."""
    run_dir = new_run_dir(spark, "convert-report")
    converted = convert_resume_rows(read_table(spark, data_dir, "resume_rows"), run_dir)
    return publish_resume_report(converted, f"{run_dir}/report")
