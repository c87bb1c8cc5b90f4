"""How long postings stay on offer, judged from repeated crawls of the job feed.

A crawl proves a posting gone from a location only if it read that location to the end.  The first
such crawl after each run is worked out on the few runs and travels with their pages, so the many job
elements are grouped by id without another join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careerlens.sources.feed import RUN_KEY, job_elements, pages_with_stops


def _with_next_complete_run(flagged: DataFrame) -> DataFrame:
    """Pages with ``gone_at``: the start of the first later crawl that read their location to the end."""
    runs = flagged.groupBy(*RUN_KEY).agg(
        F.min("crawl_start").alias("crawl_start"), F.max("run_stop_reason").alias("run_stop_reason"))
    # One row a crawl for each location, so this window stays small.
    later = Window.partitionBy("location").orderBy("crawl_start", "crawl_id").rowsBetween(1, Window.unboundedFollowing)
    complete = F.when(F.col("run_stop_reason") == "empty", F.struct("crawl_start", "crawl_id"))
    return flagged.join(runs.select(*RUN_KEY, F.min(complete).over(later)["crawl_start"].alias("gone_at")), RUN_KEY)


def posting_lifetimes(pages: DataFrame) -> DataFrame:
    """Rows (id, first_seen, last_seen, locations, closed_at) of all usable ids on kept pages.

    Times are starts of crawls.  A posting closes in a location with the first crawl that reads the
    location to the end after the last one that shows it there; gaps before do not count.
    ``closed_at`` is when it closed in the last of its locations, null while it is open in any.
    """
    elements = job_elements(pages, _with_next_complete_run(pages_with_stops(pages)), carried=("gone_at",))
    last = F.max(F.struct("crawl_start", "crawl_id", "gone_at")).alias("last")
    places = elements.filter(F.col("usable_id").isNotNull()).groupBy(F.col("usable_id").alias("id"), "location").agg(
        F.min("crawl_start").alias("first_seen"), last)
    closed_everywhere = F.count("last.gone_at") == F.count(F.lit(1))
    return places.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last.crawl_start").alias("last_seen"),
        F.count(F.lit(1)).alias("locations"), F.when(closed_everywhere, F.max("last.gone_at")).alias("closed_at"))
