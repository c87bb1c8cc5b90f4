"""Reports over the stored posting collection, restricted to one region.

The region is matched on the *searched* location text: a posting is regional when its
location, lower-cased, contains the region name or equals its state code.  The subset is
materialized once and every report scans the written copy.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careerlens.functions.dates import parse_posting_date
from careerlens.functions.text import split_words
from careerlens.operators.counting import by_count, count_labels
from careerlens.workspace import write_once

REGION_NAME = "California"
REGION_CODE = "CA"


def filter_region(postings: DataFrame, name: str = REGION_NAME, code: str = REGION_CODE) -> DataFrame:
    """Rows whose location contains ``name`` or equals ``code``, ignoring case; no trimming.

    ``'Baja California'`` and ``'ca'`` match; ``'Los Angeles, CA'`` and ``' CA'`` do not.
    """
    location = F.lower(F.col("location"))
    return postings.filter(location.contains(name.lower()) | (location == F.lit(code.lower())))


def materialize_subset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the subset table at ``path`` with ``df`` and return a scan of the new copy.

    The table is a folder of versions; the new rows are committed as a new, later version, so
    readers of the latest one switch at once and nothing older is changed or deleted.
    """
    version = f"{path.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_once(df, version, partition_by)
    # An empty partitioned table has no file that could tell its columns.
    return df.sparkSession.read.schema(df.schema).parquet(version).select(df.columns)


def title_word_counts(regional: DataFrame, above: int = 5) -> DataFrame:
    """Words of the titles split at single spaces, kept when seen more than ``above`` times.

    Empty words from leading, trailing or repeated spaces count; there is no case folding.
    """
    words = regional.select(F.explode(split_words(F.col("title"))).alias("word"))
    counted = count_labels(words, "word").filter(F.col("count") > above)
    return counted.orderBy(*by_count("word"))


def job_type_distribution(regional: DataFrame) -> DataFrame:
    """Postings per ``type``; the empty type is left out, null forms one group."""
    kept = regional.filter(~F.col("type").eqNullSafe(F.lit("")))
    return count_labels(kept.select("type"), "type").orderBy(*by_count("type"))


def top_companies(regional: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with most postings, each with its sorted set of distinct titles.

    ``''`` is a company and null its own group.  A null title appears once, first.  The title
    sets are only built for the ``n`` winners: distinct (company, title) pairs are joined to
    the ``n``-row winner table, so no other company's titles are ever gathered.
    """
    counts = regional.groupBy("company").agg(F.count(F.lit(1)).alias("job_count"))
    top = counts.orderBy(F.col("job_count").desc(), F.col("company").asc_nulls_first()).limit(n)
    pairs = regional.select("company", "title").distinct()
    winners = F.broadcast(top.select(F.col("company").alias("top_company")))
    mine = pairs.join(winners, pairs["company"].eqNullSafe(winners["top_company"]), "left_semi")
    titles = mine.groupBy("company").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("title"))), lambda s: s["title"]).alias("titles")
    )
    joined = top.join(titles.withColumnRenamed("company", "t_company"),
                      top["company"].eqNullSafe(F.col("t_company")), "left")
    return joined.select("company", "job_count", "titles").orderBy(
        F.col("job_count").desc(), F.col("company").asc_nulls_first()
    )


def recent_postings(regional: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Postings dated at or after ``as_of - days``; no upper bound.

    Dates that do not parse as real calendar times are dropped.  ``posted_at`` is the parsed
    time with its fraction cut to microseconds.
    """
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    parsed = regional.withColumn("posted_at", parse_posting_date(F.col("date")))
    return parsed.filter(F.col("posted_at") >= cutoff)


def regional_report(regional: DataFrame, as_of: dt.datetime, above: int = 5, n: int = 10,
                    days: int = 30) -> DataFrame:
    """The four regional reports as one ``(report, label, count)`` table."""
    words = title_word_counts(regional, above).select(
        F.lit("title_words").alias("report"), F.col("word").alias("label"), "count")
    types = job_type_distribution(regional).select(
        F.lit("job_types").alias("report"), F.col("type").alias("label"), "count")
    companies = top_companies(regional, n).select(
        F.lit("top_companies").alias("report"), F.col("company").alias("label"),
        F.col("job_count").alias("count"))
    recent = recent_postings(regional, as_of, days).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("recent").alias("report"), F.lit(None).cast("string").alias("label"), "count")
    return words.unionByName(types).unionByName(companies).unionByName(recent)


def region_subsets(postings: DataFrame, regions: DataFrame) -> DataFrame:
    """Postings with ``region_order``, once for every region (location_order, location, state_code) they lie in.

    The rule is that of :func:`filter_region`.  It is tried on distinct location texts only; the
    postings then join on their text, so their number never multiplies the number of regions.
    """
    text = F.lower("text")
    names = regions.select(F.col("location_order").alias("region_order"), F.lower("location").alias("name"),
                           F.lower("state_code").alias("code"))
    places = postings.select(F.col("location").alias("text")).distinct().join(
        names, text.contains(F.col("name")) | (text == F.col("code"))).select("text", "region_order")
    return postings.join(places, F.col("location") == F.col("text")).drop("text")


def region_reports(subsets: DataFrame, regions: DataFrame, as_of: dt.datetime, above: int = 5, n: int = 10,
                   days: int = 30) -> DataFrame:
    """The rows of :func:`regional_report` for every region: (location_order, location, report, label, count).

    Bounds and top lists apply to each region on its own.  A region without postings has its
    ``recent`` row only, with count 0.
    """
    def counts(rows: DataFrame, report: str, label: str) -> DataFrame:
        return rows.groupBy("region_order", F.lit(report).alias("report"), F.col(label).alias("label")).agg(
            F.count(F.lit(1)).alias("count"))

    words = counts(subsets.select("region_order", F.explode(split_words(F.col("title"))).alias("word")),
                   "title_words", "word").filter(F.col("count") > above)
    types = counts(subsets.filter(~F.col("type").eqNullSafe(F.lit(""))), "job_types", "type")
    best = Window.partitionBy("region_order").orderBy(F.col("count").desc(), F.col("label").asc_nulls_first())
    companies = counts(subsets, "top_companies", "company").withColumn("place", F.row_number().over(best)) \
        .filter(F.col("place") <= n).drop("place")
    recent = counts(recent_postings(subsets, as_of, days).withColumn("none", F.lit(None).cast("string")),
                    "recent", "none")
    named = regions.select("location_order", "location")
    listed = named.join(words.unionByName(types).unionByName(companies),
                        F.col("location_order") == F.col("region_order")).drop("region_order")
    latest = named.join(recent, F.col("location_order") == F.col("region_order"), "left").select(
        "location_order", "location", F.lit("recent").alias("report"), F.lit(None).cast("string").alias("label"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    return listed.unionByName(latest)
