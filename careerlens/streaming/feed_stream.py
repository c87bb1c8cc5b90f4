"""Continuous feed ingestion with Structured Streaming.

Landed pages arrive in any order, late and repeated.  The first sighting of an id counts, so a crawl
can only be stored once it is whole and no earlier one can still arrive.  Nothing in the pages tells
that: a crawl may skip locations, and a run may end without a stop page.  So the stream is told the
*lateness*, a promise about arrival: once a page fetched at a time t has arrived, no further page comes
from a crawl that started before t less the lateness.  Such crawls are whole, and all crawls before
them are, too.  Without a lateness, nothing is stored before the input ends.

Each micro-batch is committed once to a landed table under its batch id, partitioned by crawl (a
replayed batch finds its folder committed and leaves it as is).  A small table with one row per crawl
holds its start, its last page and whether it is stored; a new version is written with each batch.
Pages are parsed once, when their crawl is stored.  If the promise is broken, the crawl that got
another page is read again, so no id is lost, but a posting may keep the fields of a later sighting.

The store's anti join makes every step safe to repeat after a restart; the streaming checkpoint and the
versions of the crawl table are the progress record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from careerlens.operators.ingest import PostingStore
from careerlens.operators.joins import materialize
from careerlens.plans.feed_jobs import ingest_pages
from careerlens.workspace import latest_version, write_once

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("location_order", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

CRAWL_SCHEMA = "crawl_id long, crawl_start timestamp_ntz, last_page timestamp_ntz, stored boolean"


class FeedStream:
    """One ingestion stream into ``store``; ``landed_dir`` keeps its pages and its progress."""

    def __init__(self, spark: SparkSession, landed_dir: str, store: PostingStore, lateness: dt.timedelta | None = None):
        self.spark = spark
        self.landed_dir = landed_dir.rstrip("/")
        self.crawls_dir = f"{self.landed_dir}_crawls"
        self.store = store
        self.lateness = lateness

    def crawls(self) -> DataFrame:
        """What is known about each crawl so far."""
        version = latest_version(self.spark, self.crawls_dir)
        if version is None:
            return self.spark.createDataFrame([], CRAWL_SCHEMA)
        return self.spark.read.schema(CRAWL_SCHEMA).parquet(version)

    def _store_crawls(self, crawls: DataFrame) -> None:
        """Insert the new ids of ``crawls``, of which only the landed folders are read."""
        wanted = [row["crawl_id"] for row in crawls.select("crawl_id").collect()]
        if wanted:
            pages = self.spark.read.option("basePath", self.landed_dir).parquet(f"{self.landed_dir}/batch=*")
            own = pages.withColumn("crawl_id", F.col("crawl_id").cast("long")).filter(F.col("crawl_id").isin(wanted))
            ingest_pages(own.select(FEED_PAGE_SCHEMA.names), self.store)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch, and store the crawls that are whole now."""
        if batch_id == 0 and latest_version(self.spark, self.crawls_dir, "v=000000000001"):
            raise ValueError(f"{self.landed_dir} belongs to an earlier stream; go on with its checkpoint or take a new folder")
        write_once(batch.filter("crawl_id is not null"), f"{self.landed_dir}/batch={batch_id}", partition_by=["crawl_id"])
        # A crawl with new pages counts as not stored, whatever was stored of it.
        arrived = batch.filter("crawl_id is not null").groupBy("crawl_id").agg(
            F.min("fetched_at").alias("crawl_start"), F.max("fetched_at").alias("last_page"), F.lit(False).alias("stored"))
        crawls = materialize(self.crawls().unionByName(arrived).groupBy("crawl_id").agg(
            F.min("crawl_start").alias("crawl_start"), F.max("last_page").alias("last_page"), F.min("stored").alias("stored")),
            "feed-stream-crawls")
        whole = F.lit(False)
        if self.lateness is not None:
            last = crawls.agg(F.max("last_page")).first()[0]
            if last is not None:
                whole = F.coalesce(F.col("crawl_start") < F.lit(last - self.lateness), F.lit(False))
        self._store_crawls(crawls.filter(whole & ~F.col("stored")))
        write_once(crawls.withColumn("stored", F.col("stored") | whole), f"{self.crawls_dir}/v={batch_id:012d}")

    def start(self, landing_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> StreamingQuery:
        """Start ingesting parquet files that arrive in ``landing_dir``."""
        pages = (self.spark.readStream.schema(FEED_PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                 .parquet(landing_dir))
        return pages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir).start()

    def finish(self) -> DataFrame:
        """End of input: store all other crawls; return every row that the stream inserted."""
        self._store_crawls(self.crawls().filter(~F.col("stored")))
        return self.store.appended()
