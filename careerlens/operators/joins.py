"""Join helpers for skewed keys and shared inputs.

:func:`salted_join` spreads each hot key of an equi-join over ``salts`` tasks: rows of the larger
side get a pseudo-random salt, the other side's rows for that key are copied once per salt.  Only
keys above ``hot_rows`` are salted; other keys join unchanged.  No join here forces a broadcast:
adaptive execution broadcasts a side once its measured bytes are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.workspace import new_run_dir


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint folder and read it back.

    Used where one result feeds several branches (a count and a join, or two joins), so it is
    computed a single time; the written copy also cuts the lineage, so a lost executor never
    recomputes the inputs.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hot_keys(left: DataFrame, right: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows on either side."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    both = lc.unionByName(rc).groupBy(key).agg(F.max("_n").alias("_n"))
    return both.filter(F.col("_n") > hot_rows).select(key, F.lit(True).alias("_hot"))


def salted_join(left: DataFrame, right: DataFrame, key: str, spread_by: Column,
                salts: int = 32, hot_rows: int = 100_000) -> DataFrame:
    """Inner equi-join on ``key`` that splits hot keys over ``salts`` tasks.

    ``spread_by`` is a column of ``left`` that varies between its rows (an id); it picks each
    left row's salt, so the split is repeatable.  The result equals ``left.join(right, key)``.
    """
    # Written once, so that both sides see the same keys.
    hot = materialize(hot_keys(left, right, key, hot_rows), "hot-keys")
    lhs = left.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(salts))).otherwise(0)
    ).drop("_hot")
    rhs = right.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    return lhs.join(rhs, [key, "_salt"]).drop("_salt")
