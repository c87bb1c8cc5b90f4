"""Feed pages and staged files as JSON: whole values only, of any size, with ids as they are written."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careerlens.sources import staged
from careerlens.sources.json_records import is_object, whole_value

# More than the 128 MB that Spark's binary JSON type holds.
MANY = 1_300_000
RECORD = '{"id": 7, "title": "a made-up record of about one hundred characters to fill up a large file", "type": ""}'


def _page(spark, body):
    return spark.range(1).select(
        F.lit(1).cast("long").alias("crawl_id"), F.lit("Ohio").alias("location"), F.lit(1).alias("location_order"),
        F.lit(1).alias("page"), F.lit(200).alias("status"), F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("fetched_at"),
        body.alias("body"))


def _file(spark, payload):
    return spark.range(1).select(F.lit(1).cast("long").alias("batch_id"), F.lit(dt.datetime(2026, 1, 1)).alias("staged_at"),
                                 F.lit("a.json").alias("file_name"), payload.alias("payload"))


@pytest.mark.parametrize(("text", "whole"), [
    ('{"a": 1}', True), (' [1, 2]\n', True), ("[1] [2]", False), ("[1], [2]", False), ('{"a": 1} x', False),
    ('{"a": [1, 2', False), ("{'a': 1}", False), ("<html>", False), ("", False), (None, False), ("null", False)])
def test_whole_values(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(whole_value(F.col("t")).alias("v")).select(
        "v", is_object(F.col("v")).alias("o")).first()
    assert (row.v is not None, row.o) == (whole, text == '{"a": 1}')
