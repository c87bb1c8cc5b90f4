"""Skew-safe joins give the same rows as plain joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from careerlens.operators.joins import hot_keys, salted_join


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # one word carries a third of the left rows
    left = spark.range(3000).select(
        F.col("id").alias("lid"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("w"), (F.col("id") % 50).cast("string"))).alias("word"))
    right = spark.range(200).select(
        F.col("id").alias("rid"), F.when(F.col("id") < 20, F.lit("hot")).otherwise(
            F.concat(F.lit("w"), (F.col("id") % 60).cast("string"))).alias("word"))
    hot = [r.word for r in hot_keys(left, right, "word", hot_rows=500).collect()]
    assert hot == ["hot"]
    salted = salted_join(left, right, "word", spread_by=F.col("lid"), salts=8, hot_rows=500)
    plain = left.join(right, "word")
    assert sorted(salted.select("lid", "rid", "word").collect()) == sorted(plain.select("lid", "rid", "word").collect())
