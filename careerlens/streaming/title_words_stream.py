"""Regional title-word counts kept current while postings arrive as a stream.

A streaming ``groupBy(word).count()`` keeps one running count per word in Spark's state
store (partial counts are combined before the shuffle, as in batch).  After every
micro-batch the full table of counts is committed as a new version (a replayed batch keeps
its first copy); readers take the latest version and apply the ``above`` bound, so a word
appears as soon as its total passes it.  The streaming checkpoint holds the state and
the progress, so a restart resumes without counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.functions.text import split_words
from careerlens.operators.postings import filter_region
from careerlens.workspace import latest_version, write_once

POSTINGS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in
       ["title", "company", "location", "date", "url", "description", "salary", "source", "type"]]
)


def start(spark: SparkSession, source_dir: str, counts_dir: str, checkpoint_dir: str,
          files_per_trigger: int = 1):
    """Start counting title words of regional postings arriving as parquet files."""
    postings = (spark.readStream.schema(POSTINGS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(source_dir))
    words = filter_region(postings).select(F.explode(split_words(F.col("title"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{counts_dir}/v={batch_id:012d}")

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir).start())


def current_counts(spark: SparkSession, counts_dir: str, above: int = 5) -> DataFrame:
    """The words counted more than ``above`` times so far (the latest published counts)."""
    version = latest_version(spark, counts_dir)
    if version is None:
        return spark.createDataFrame([], "word string, count long")
    return spark.read.parquet(version).filter(F.col("count") > above)
