"""Job-market reports over postings, job exports and résumés together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.operators import job_market
from careerlens.sources.csv_exports import convert_job_descriptions
from careerlens.sources.tables import read_table


def salary_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """What jobs pay by title word, from the salary texts of all three job sources."""
    sources = {"postings": ("title", "salary"), "job_listings": ("title", "salary"),
               "job_descriptions": ("job_title", "salary_range")}
    jobs = [read_table(spark, data_dir, name).select(F.col(title).alias("title"), F.col(salary).alias("salary"))
            for name, (title, salary) in sources.items()]
    return job_market.pay_by_title_word(reduce(DataFrame.unionByName, jobs))


def skill_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every skill, the openings that ask for it and the résumés that hold, require or lack it."""
    descriptions = convert_job_descriptions(read_table(spark, data_dir, "job_descriptions"))
    return job_market.skill_gaps(read_table(spark, data_dir, "resumes"), descriptions.select("skills"))
