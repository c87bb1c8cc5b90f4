"""Connected components of links between ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.workspace import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Each round gives every id the smallest id among itself and its neighbours, and then joins the
    links between the ids given.  Stars take two or three rounds, long chains about the logarithm
    of their length.  Rounds are written as tables, so a lost executor repeats one round at most.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    apart = F.col("a") != F.col("b")
    links.select("a", "b").filter(apart).distinct().write.parquet(f"{folder}/links-0")
    current, named, step = spark.read.parquet(f"{folder}/links-0"), None, 0
    while not current.isEmpty():
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("next")) \
            .write.parquet(f"{folder}/next-{step}")
        following = spark.read.parquet(f"{folder}/next-{step}")
        ends = [following.select(F.col("id").alias(end), F.col("next").alias(f"next_{end}")) for end in "ab"]
        step += 1
        current.join(ends[0], "a").join(ends[1], "b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b")) \
            .filter(apart).distinct().write.parquet(f"{folder}/links-{step}")
        current = spark.read.parquet(f"{folder}/links-{step}")
        if named is None:
            named = following.select("id", F.col("next").alias("component"))
        else:
            moved = following.select(F.col("id").alias("component"), "next")
            named = named.join(moved, "component", "left").select(
                "id", F.coalesce("next", "component").alias("component"))
    return named if named is not None else current.select(F.col("a").alias("id"), F.col("b").alias("component"))
